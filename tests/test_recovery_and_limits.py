"""Streams after a failed write, numbering in many buckets, clusters of few distinct vectors, other dimensions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, rows_of_spark

from vecsim.operators import cluster, ordered, search
from vecsim.plans import table_queries
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries
from vecsim.streaming import streams


def _streams(spark, data_dir):
    """Each stream's table, schema, source file and a function that drains it into a folder."""
    profiles, standing = usable(spark, data_dir), valid_queries(raw_queries(spark, data_dir))
    centroids = spark.createDataFrame([(0, [0.0] * 50), (1, [1.0] * 50)], cluster.CENTROID_SCHEMA)
    return {
        "validated": (streams.VALIDATION_SCHEMA, "profile_queries", lambda src, *to: streams.validate_queries(src, *to)),
        "matches": (streams.MATCH_SCHEMA, "profile_queries", lambda src, *to: streams.search_queries(src, profiles, *to)),
        "counts": (streams.COUNT_SCHEMA, "profile_queries", lambda src, *to: streams.count_matches(src, profiles, *to)),
        "changes": (streams.CHANGE_SCHEMA, "ad_profiles", lambda src, *to: streams.upsert_profiles(src, *to)),
        "alerts": (streams.ALERT_SCHEMA, "ad_profiles", lambda src, *to: streams.alert_queries(src, standing, *to)),
        "labels": (streams.LABEL_SCHEMA, "ad_profiles", lambda src, *to: streams.assign_profiles(src, centroids, *to)),
    }


@pytest.mark.parametrize("table", ["validated", "matches", "counts", "changes", "labels", "alerts"])
def test_stream_resumes_after_a_half_written_batch(spark, data_root, table):
    data_dir = f"{data_root}/sf0.001"
    schema, source, start = _streams(spark, data_dir)[table]
    work = tempfile.mkdtemp(prefix="vecsim-failed-write-")

    def drained(name):
        for _ in range(2):
            stream = streams.read_stream(spark, data_dir, f"{source}.parquet")
            start(stream, f"{work}/{name}", f"{work}/{name}-checkpoint").awaitTermination()
        return streams.read_batches(spark, f"{work}/{name}/{table}", schema)

    want = drained("clean")
    left = f"{work}/broken/{table}/batch_id=0/attempt=left"
    want.write.parquet(left)
    os.remove(f"{left}/_SUCCESS")
    got = drained("broken")
    assert want.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), rel=0, abs_=0)


def test_quarantine_lists_invalid_queries_with_reasons(spark, data_root):
    data_dir = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="vecsim-quarantine-")
    streams.validate_queries(streams.read_stream(spark, data_dir, "profile_queries.parquet"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    got = streams.read_batches(spark, f"{work}/out/quarantine", "query_id bigint, reason string")
    want = table_queries.invalid_queries(spark, data_dir).select("query_id", "reason")
    assert want.count() > 0
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), rel=0, abs_=0)


def test_numbering_in_thousands_of_buckets(spark):
    ids = spark.range(0, 150_000, 3).withColumnRenamed("id", "key")
    numbered = ordered.dense_index(ids, "key", "position", n_buckets=3_000)
    assert numbered.where("position * 3 <> key").count() == 0 and numbered.count() == 50_000


@pytest.mark.parametrize(("rows", "distinct"), [(30, 4), (6, 6), (0, 0)])
def test_few_distinct_vectors_get_a_cluster_each(spark, rows, distinct):
    data = [(str(i), [float(i % distinct)] * 50) for i in range(rows)]
    profiles = spark.createDataFrame(data, "node_id string, features array<double>")
    centroids = cluster.fit_clusters(profiles)
    assert [r.centroid[0] for r in centroids.orderBy("cluster_id").collect()] == [float(i) for i in range(distinct)]
    assert cluster.assign_clusters(profiles, centroids).where("distance > 0").count() == 0


def test_large_batch_of_queries_named_by_text(spark):
    # Two parts of the batch, each above the rows that one bucket of numbers holds.
    queries = spark.range(120_000).select(F.col("id").cast("string").alias("name"), F.array(F.col("id").cast("double")).alias("center"), F.lit(0.25).alias("radius"))
    profiles = spark.createDataFrame([("a", [7.0]), ("b", [119_999.25]), ("c", [-1.0])], "node_id string, features array<double>")
    found = search.radius_join(profiles, queries, dims=1, weighted=False, query_key="name", broadcast_max_queries=60_000)
    assert {tuple(row) for row in found.collect()} == {("7", "a", 0.0), ("119999", "b", 0.25)}
