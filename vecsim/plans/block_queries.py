"""Box-index queries: per-block bounds, block probing and the lossless pruned search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.operators import blocks, box_tree
from vecsim.plans.cluster_queries import REPEATABLE_INDEX_CTES, deterministic_index
from vecsim.plans.common import EXACT_MATCH_CTE, PROFILE_CTES, QUERY_CTES, raw_queries, usable
from vecsim.sources import valid_queries
from vecsim.sources.sinks import stored


def _tagged(spark: SparkSession, data_dir: str):
    _, members, _ = deterministic_index(spark, data_dir)
    return members.select("node_id", "features", F.col("cluster_id").alias("block_id"))


def block_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension bounds of each block, blocks being the deterministic index's clusters."""
    return blocks.block_bounds(_tagged(spark, data_dir))


BLOCK_BOUNDS_SQL = f"""WITH {REPEATABLE_INDEX_CTES},
dims AS (
  SELECT l.cluster_id AS block_id, t.i, min(l.f[t.i]) AS lo, max(l.f[t.i]) AS hi
  FROM labels l, range(1, 51) t(i) GROUP BY l.cluster_id, t.i
),
sizes AS (SELECT cluster_id AS block_id, count(*) AS n_members FROM labels GROUP BY cluster_id)
SELECT d.block_id, list(d.lo ORDER BY d.i) AS lo, list(d.hi ORDER BY d.i) AS hi, any_value(s.n_members) AS n_members
FROM dims d JOIN sizes s USING (block_id) GROUP BY d.block_id"""


def probe_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of valid queries and blocks whose box can hold a match, with the bound."""
    bounds = blocks.block_bounds(_tagged(spark, data_dir))
    return blocks.probe_blocks(valid_queries(raw_queries(spark, data_dir)), bounds)


PROBE_BLOCKS_SQL = f"""WITH {REPEATABLE_INDEX_CTES}, {QUERY_CTES},
dims AS (
  SELECT l.cluster_id AS block_id, t.i, min(l.f[t.i]) AS lo, max(l.f[t.i]) AS hi
  FROM labels l, range(1, 51) t(i) GROUP BY l.cluster_id, t.i
),
boxes AS (SELECT block_id, list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi FROM dims GROUP BY block_id)
SELECT query_id, block_id, bound FROM (
  SELECT v.query_id, v.D, b.block_id,
         sqrt(list_sum(list_transform(range(1, 51),
              lambda i: w[i] * (greatest(lo[i] - a[i], a[i] - hi[i], 0) * greatest(lo[i] - a[i], a[i] - hi[i], 0))))) AS bound
  FROM valid v, boxes b
) WHERE bound <= D"""


def indexed_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weighted search through a tree of boxes, skipping profiles whose box is out of a query's reach."""
    profiles = stored(usable(spark, data_dir), "indexed_radius_search", "profiles")
    return box_tree.tree_search(box_tree.grow(profiles), valid_queries(raw_queries(spark, data_dir)))


INDEXED_RADIUS_SEARCH_SQL = f"""WITH {PROFILE_CTES}, {QUERY_CTES}, {EXACT_MATCH_CTE}
SELECT query_id, node_id, distance FROM exact"""
