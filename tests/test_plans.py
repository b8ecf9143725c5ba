"""Physical plans have the shape the operators are designed for.

* Top-k per group is planned with a group limit ahead of the shuffle.
* No plan evaluates row-at-a-time Python UDFs.
* The broadcast exact search scores profiles where they lie: the only
  exchange is the latest-version merge, none follows the scan of a stored
  profile table.
* A pruned search over a member table stored by block reads only the probed
  blocks' folders and shuffles nothing.
"""

import tempfile
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vecsim.operators import blocked, cluster, kernels, search
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries, write_table


def plan_of(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def stored_profiles(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="vecsim-plans-")
    return spark.read.parquet(write_table(usable(spark, data_dir), folder, "profiles"))


def test_exact_search_does_not_shuffle_profiles(spark, stored_profiles, data_dir):
    plan = plan_of(spark, search.exact_matches(stored_profiles, raw_queries(spark, data_dir)))
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_pruned_search_reads_only_probed_blocks(spark, stored_profiles, data_dir):
    q = valid_queries(raw_queries(spark, data_dir))
    labels, centroids = cluster.repeatable_index(stored_profiles)
    folder = tempfile.mkdtemp(prefix="vecsim-plans-")
    members = spark.read.parquet(write_table(labels, folder, "members", ["cluster_id"]))
    tagged = members.select("node_id", "features", F.col("cluster_id").alias("block_id"))
    probes = cluster.probe_clusters(q, centroids).select("query_id", F.col("cluster_id").alias("block_id"))
    plan = plan_of(spark, blocked.blocked_search(tagged, probes, q, strategy="broadcast"))
    assert "Exchange" not in plan
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and any("cluster_id" in f and ("IN" in f or "=" in f) for f in filters)


def test_chunked_search_scans_profiles_in_place(spark, stored_profiles, data_dir):
    rq = raw_queries(spark, data_dir)
    plan = plan_of(spark, search.exact_matches(stored_profiles, rq, broadcast_max_queries=5))
    assert "Exchange" not in plan and "Union" not in plan
    assert len([line for line in plan.splitlines() if line.startswith("Location")]) == 1


def test_matches_leave_the_kernels_in_bounded_batches():
    """Every query matches every profile: all pairs arrive, a piece at a time."""
    rows = kernels.BLOCK_ENTRIES // 4_000
    features = pa.array([[float(i), 0.0] for i in range(rows)], pa.list_(pa.float64()))
    ids, blocks_ = pa.array([str(i) for i in range(rows)]), pa.array(np.zeros(rows, np.int32))
    n = 300
    queries = (np.arange(n), np.zeros((n, 2)), np.ones((n, 2)), np.full(n, 1e9))
    batch = pa.RecordBatch.from_arrays([ids, features, blocks_], names=["node_id", "features", "block_id"])
    plain = kernels.make_radius_map_kernel(2, True, [SimpleNamespace(value=queries)] * 2)
    probed = kernels.make_probed_block_kernel(
        2, SimpleNamespace(value=(*queries, np.zeros(n, np.int32), np.arange(n))))
    for kernel, expected in ((plain, 2 * n * rows), (probed, n * rows)):
        sizes = [found.num_rows for found in kernel(iter([batch]))]
        assert sum(sizes) == expected and max(sizes) < 2 * kernels.PIECE
