"""Streaming queries run to completion over the delivered tables.

Each function streams ``profile_queries.parquet`` or ``ad_profiles.parquet``
from ``data_dir`` with an ``availableNow`` trigger into a fresh run folder
(checkpoint included), waits for the stream to drain, and returns the stored
result.  Run against a folder that keeps receiving files, the same streams
pick up where their checkpoint left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.plans.cluster_queries import REPEATABLE_INDEX_CTES, deterministic_index
from vecsim.plans.common import EXACT_MATCH_CTE, FEATURE_LIST, PROFILE_CTES, QUERY_CTES, WEIGHTED_DISTANCE_SQL, raw_queries, usable
from vecsim.session import run_folder
from vecsim.sources import PROFILES, QUERIES, valid_queries, write_table
from vecsim.streaming import streams


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, folder, name))


def _drain(query) -> None:
    query.awaitTermination()


def streaming_query_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the query batch as a stream: query_id, valid, reason."""
    out = run_folder(spark, "streaming_query_validation")
    src = streams.read_table_stream(spark, data_dir, QUERIES)
    _drain(streams.validate_queries(src, out, f"{out}/_checkpoint"))
    return streams.read_batches(spark, f"{out}/validated", streams.VALIDATION_SCHEMA)


STREAMING_QUERY_VALIDATION_SQL = f"WITH {QUERY_CTES} SELECT query_id, reason IS NULL AS valid, reason FROM checked"


def streaming_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search arriving queries against the stored current profiles."""
    out = run_folder(spark, "streaming_query_search")
    profiles = _stored(usable(spark, data_dir), out, "profiles")
    src = streams.read_table_stream(spark, data_dir, QUERIES)
    _drain(streams.search_queries(src, profiles, out, f"{out}/_checkpoint"))
    return streams.read_batches(spark, f"{out}/matches", streams.MATCH_SCHEMA)


STREAMING_QUERY_SEARCH_SQL = f"""WITH {PROFILE_CTES}, {QUERY_CTES}, {EXACT_MATCH_CTE}
SELECT query_id, node_id, distance FROM exact"""


def streaming_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received query, its number of exact matches."""
    out = run_folder(spark, "streaming_match_counts")
    profiles = _stored(usable(spark, data_dir), out, "profiles")
    src = streams.read_table_stream(spark, data_dir, QUERIES)
    _drain(streams.count_matches(src, profiles, out, f"{out}/_checkpoint"))
    return streams.read_batches(spark, f"{out}/counts", streams.COUNT_SCHEMA)


STREAMING_MATCH_COUNTS_SQL = f"""WITH {PROFILE_CTES}, {QUERY_CTES}, {EXACT_MATCH_CTE},
n AS (SELECT query_id, count(*) AS n FROM exact GROUP BY query_id)
SELECT q.query_id, coalesce(n.n, 0) AS n_found FROM profile_queries q LEFT JOIN n USING (query_id)"""


def streaming_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed deliveries into the current table keyed by node_id."""
    out = run_folder(spark, "streaming_profile_upsert")
    src = streams.read_table_stream(spark, data_dir, PROFILES)
    _drain(streams.upsert_profiles(src, out, f"{out}/_checkpoint"))
    return streams.compact(spark, out)


STREAMING_PROFILE_UPSERT_SQL = f"""
SELECT node_id, [{FEATURE_LIST}]::DOUBLE[] AS features, updated_at, loaded_at FROM ad_profiles
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY updated_at DESC) = 1"""


def streaming_profile_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streamed usable deliveries with the deterministic index's nearest centroid."""
    out = run_folder(spark, "streaming_profile_assignment")
    _, _, centroids = deterministic_index(spark, data_dir)
    fixed = _stored(centroids, out, "centroids")
    src = streams.read_table_stream(spark, data_dir, PROFILES)
    _drain(streams.assign_profiles(src, fixed, out, f"{out}/_checkpoint"))
    return streams.read_batches(spark, f"{out}/labels", streams.LABEL_SCHEMA).select(
        "node_id", "updated_at", F.col("cluster_id").cast("int").alias("cluster_id"))


STREAMING_PROFILE_ASSIGNMENT_SQL = f"""WITH {REPEATABLE_INDEX_CTES},
delivered AS (
  SELECT DISTINCT node_id, updated_at, [{FEATURE_LIST}]::DOUBLE[] AS f FROM ad_profiles
),
ok AS (
  SELECT * FROM delivered WHERE list_bool_and(list_transform(f, lambda x: x IS NOT NULL AND NOT isnan(x)))
)
SELECT node_id, updated_at, cluster_id FROM (
  SELECT o.node_id, o.updated_at, k.cluster_id,
         sqrt(list_sum(list_transform(range(1, 51), lambda i: (f[i] - c[i]) * (f[i] - c[i])))) AS distance
  FROM ok o, (SELECT cluster_id, centroid AS c FROM centroids) k
) QUALIFY row_number() OVER (PARTITION BY node_id, updated_at ORDER BY distance, cluster_id) = 1"""


def streaming_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of streamed profile versions and the standing queries, each version reported once."""
    out = run_folder(spark, "streaming_profile_alerts")
    standing = _stored(valid_queries(raw_queries(spark, data_dir)), out, "standing_queries")
    src = streams.read_table_stream(spark, data_dir, PROFILES)
    _drain(streams.alert_queries(src, standing, out, f"{out}/_checkpoint"))
    return streams.read_batches(spark, f"{out}/alerts", streams.ALERT_SCHEMA)


STREAMING_PROFILE_ALERTS_SQL = f"""WITH {QUERY_CTES},
delivered AS (SELECT DISTINCT node_id, updated_at, [{FEATURE_LIST}]::DOUBLE[] AS f FROM ad_profiles)
SELECT query_id, node_id, updated_at, distance FROM (
  SELECT v.query_id, v.D, d.node_id, d.updated_at, {WEIGHTED_DISTANCE_SQL} AS distance FROM valid v, delivered d
  WHERE list_bool_and(list_transform(f, lambda x: x IS NOT NULL AND NOT isnan(x)))
) WHERE distance <= D"""
