"""Physical strategies agree, and streams survive restarts.

* Pruned search scores the same pairs whether probes are broadcast (members
  scanned in place) or tiled (members and probes shuffled into slices), and
  the box-pruned search equals the full scan.
* A stream stopped and restarted on its checkpoint, with new files arriving
  in between, ends with exactly the batch result: nothing lost, nothing
  repeated, and a restart with no new input adds nothing.
"""

import tempfile

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, rows_of_spark

from vecsim.operators import blocked, cluster, search
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries
from vecsim.streaming import streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    prof = usable(spark, data_dir)
    rq = raw_queries(spark, data_dir)
    return prof, rq, valid_queries(rq)


def test_blocked_strategies_agree(inputs):
    prof, _, q = inputs
    labels, centroids = cluster.repeatable_index(prof)
    tagged = labels.select("node_id", "features", F.col("cluster_id").alias("block_id"))
    probes = cluster.probe_clusters(q, centroids).select("query_id", F.col("cluster_id").alias("block_id"))
    bc = rows_of_spark(blocked.blocked_search(tagged, probes, q, strategy="broadcast"))
    tiled = rows_of_spark(blocked.blocked_search(tagged, probes, q, strategy="tiled", tile_rows=7,
                                                 query_tile_rows=3))
    assert_same_rows(bc, tiled, rel=0, abs_=0)


def test_stream_restart_neither_loses_nor_repeats(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rq = raw_queries(spark, data_dir)
    prof = usable(spark, data_dir)
    work = tempfile.mkdtemp(prefix="vecsim-restart-")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/checkpoint"
    cut = rq.agg(F.percentile_approx("query_id", 0.5)).first()[0]
    rq.where(F.col("query_id") <= cut).write.parquet(f"{inbox}/part1")
    src = streams.read_stream(spark, f"{inbox}/*")
    streams.search_queries(src, prof, out, ckpt).awaitTermination()
    first = streams.read_batches(spark, f"{out}/matches", streams.MATCH_SCHEMA).count()

    rq.where(F.col("query_id") > cut).write.parquet(f"{inbox}/part2")
    streams.search_queries(streams.read_stream(spark, f"{inbox}/*"), prof, out, ckpt).awaitTermination()
    streams.search_queries(streams.read_stream(spark, f"{inbox}/*"), prof, out, ckpt).awaitTermination()

    got = rows_of_spark(streams.read_batches(spark, f"{out}/matches", streams.MATCH_SCHEMA))
    want = rows_of_spark(search.exact_matches(prof, rq))
    assert first <= len(want)
    assert_same_rows(got, want, rel=0, abs_=0)


def test_exact_search_strategies_agree(inputs):
    prof, rq, _ = inputs
    want = rows_of_spark(search.exact_matches(prof, rq, strategy="broadcast"))
    for strategy, kw in (("tiled", {"node_tiles": 3, "query_tile_rows": 4}), ("sql", {})):
        got = rows_of_spark(search.exact_matches(prof, rq, strategy=strategy, **kw))
        assert_same_rows(got, want, rel=0, abs_=0)


def _split_deliveries(spark, data_root, inbox):
    raw = spark.read.parquet(f"{data_root}/odd/ad_profiles.parquet")
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early = raw.where(F.unix_micros("loaded_at") <= cut)
    late = raw.where(F.unix_micros("loaded_at") > cut)
    early.write.parquet(f"{inbox}/part1")
    return raw, late


def test_profile_upsert_restart_keeps_latest_versions(spark, data_root):
    work = tempfile.mkdtemp(prefix="vecsim-upsert-")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/checkpoint"
    raw, late = _split_deliveries(spark, data_root, inbox)
    streams.upsert_profiles(streams.read_stream(spark, f"{inbox}/*"), out, ckpt).awaitTermination()
    late.write.parquet(f"{inbox}/part2")
    for _ in range(2):
        streams.upsert_profiles(streams.read_stream(spark, f"{inbox}/*"), out, ckpt).awaitTermination()
    got = rows_of_spark(streams.current_table(spark, out).select("node_id", "updated_at", "loaded_at"))
    want = rows_of_spark(streams.latest_per_node(raw.select(
        "node_id", F.array(*[F.col(f"feature_{i}") for i in range(1, 51)]).alias("features"),
        "updated_at", "loaded_at")).select("node_id", "updated_at", "loaded_at"))
    assert_same_rows(got, want, rel=0, abs_=0)


def test_profile_assignment_restart_labels_each_version_once(spark, data_root):
    work = tempfile.mkdtemp(prefix="vecsim-assign-")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/checkpoint"
    raw, late = _split_deliveries(spark, data_root, inbox)
    centroids = spark.createDataFrame([(0, [0.0] * 50), (1, [1.0] * 50)], cluster.CENTROID_SCHEMA)
    streams.assign_profiles(streams.read_stream(spark, f"{inbox}/*"), centroids, out, ckpt).awaitTermination()
    late.write.parquet(f"{inbox}/part2")
    for _ in range(2):
        streams.assign_profiles(streams.read_stream(spark, f"{inbox}/*"), centroids, out, ckpt).awaitTermination()
    labels = streams.read_batches(spark, f"{out}/labels", streams.LABEL_SCHEMA)
    keys = labels.select("node_id", "updated_at")
    assert keys.count() == keys.distinct().count()
    feats = F.array(*[F.col(f"feature_{i}") for i in range(1, 51)])
    usable_versions = (raw.where(F.forall(feats, lambda x: x.isNotNull() & ~F.isnan(x)))
                       .select("node_id", "updated_at").distinct())
    assert_same_rows(rows_of_spark(keys), rows_of_spark(usable_versions), rel=0, abs_=0)


def test_chunked_and_bounded_tiled_search_agree(inputs):
    prof, rq, _ = inputs
    want = rows_of_spark(search.exact_matches(prof, rq, strategy="broadcast"))
    chunked = rows_of_spark(search.exact_matches(prof, rq, strategy="chunked", broadcast_max_queries=3))
    assert_same_rows(chunked, want, rel=0, abs_=0)
    auto = rows_of_spark(search.exact_matches(prof, rq, broadcast_max_queries=2))
    assert_same_rows(auto, want, rel=0, abs_=0)


def test_profile_upsert_snapshots_then_newer_batches(spark, data_root):
    work = tempfile.mkdtemp(prefix="vecsim-snapshot-")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/checkpoint"
    raw, late = _split_deliveries(spark, data_root, inbox)
    streams.upsert_profiles(streams.read_stream(spark, f"{inbox}/*"), out, ckpt).awaitTermination()
    first = streams.compact(spark, out).count()
    assert streams.compact(spark, out).count() == first
    late.write.parquet(f"{inbox}/part2")
    streams.upsert_profiles(streams.read_stream(spark, f"{inbox}/*"), out, ckpt).awaitTermination()
    got = rows_of_spark(streams.current_table(spark, out).select("node_id", "updated_at", "loaded_at"))
    again = rows_of_spark(streams.compact(spark, out).select("node_id", "updated_at", "loaded_at"))
    want = rows_of_spark(streams.latest_per_node(raw.select(
        "node_id", F.array(*[F.col(f"feature_{i}") for i in range(1, 51)]).alias("features"),
        "updated_at", "loaded_at")).select("node_id", "updated_at", "loaded_at"))
    assert_same_rows(got, want, rel=0, abs_=0)
    assert_same_rows(again, want, rel=0, abs_=0)


def test_pruned_search_falls_back_to_tiles_beyond_the_probe_bound(inputs, monkeypatch):
    prof, _, q = inputs
    labels, centroids = cluster.repeatable_index(prof)
    tagged = labels.select("node_id", "features", F.col("cluster_id").alias("block_id"))
    probes = cluster.probe_clusters(q, centroids).select("query_id", F.col("cluster_id").alias("block_id"))
    want = rows_of_spark(blocked.blocked_search(tagged, probes, q, strategy="broadcast"))
    monkeypatch.setattr(blocked, "BROADCAST_MAX_PROBES", 0)
    got = rows_of_spark(blocked.blocked_search(tagged, probes, q))
    assert_same_rows(got, want, rel=0, abs_=0)
