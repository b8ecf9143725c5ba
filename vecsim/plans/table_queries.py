"""Reading, parsing and data-quality queries over the profile and query tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the SQL
constant beside it restates the same result in DuckDB over views named after
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsim.operators import quality
from vecsim.plans.common import FEATURE_LIST, PROFILE_CTES, QUERY_CTES, current, raw_profiles, raw_queries
from vecsim.sources import (
    assemble_features as assemble,
    index_queries as number_queries,
    invalid_queries as refused_queries,
    parse_queries as parse,
    select_nodes,
    select_raw_queries,
)


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered profile row, features bound by name and cast to double."""
    return select_nodes(raw_profiles(spark, data_dir))


READ_NODES_SQL = f"SELECT node_id, {FEATURE_LIST} FROM ad_profiles"


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw query batch with vectors kept as stored text."""
    return select_raw_queries(raw_queries(spark, data_dir))


READ_QUERIES_SQL = "SELECT query_id, point_A, A_vector, Y_vector, D FROM profile_queries"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles with their features packed into one array in numeric order."""
    return assemble(raw_profiles(spark, data_dir))


ASSEMBLE_FEATURES_SQL = f"WITH {PROFILE_CTES} SELECT node_id, f AS features FROM profiles"


def parse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed centre, weights and radius per query, with a validity flag."""
    return parse(raw_queries(spark, data_dir))


PARSE_QUERIES_SQL = f"""WITH {QUERY_CTES}
SELECT c.query_id, c.point_A AS query, v.a AS center, v.w AS weights, v.D AS radius,
       c.reason IS NULL AS valid
FROM checked c LEFT JOIN valid v USING (query_id)"""


def index_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch position of every query (0-based, ascending query_id)."""
    return number_queries(raw_queries(spark, data_dir).select("query_id"))


INDEX_QUERIES_SQL = "SELECT query_id, row_number() OVER (ORDER BY query_id) - 1 AS query_idx FROM profile_queries"


def invalid_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries the search refuses, with the first failing check."""
    return refused_queries(raw_queries(spark, data_dir))


INVALID_QUERIES_SQL = f"WITH {QUERY_CTES} SELECT query_id, reason FROM checked WHERE reason IS NOT NULL"


def invalid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles that cannot be searched: counts of null and NaN features."""
    return quality.invalid_profiles(raw_profiles(spark, data_dir))


INVALID_PROFILES_SQL = f"""WITH {PROFILE_CTES}
SELECT node_id,
       len(list_filter(f, lambda x: x IS NULL))::INT AS n_null,
       len(list_filter(f, lambda x: x IS NOT NULL AND isnan(x)))::INT AS n_nan
FROM profiles
WHERE NOT list_bool_and(list_transform(f, lambda x: x IS NOT NULL AND NOT isnan(x)))"""


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per profile id with its version and row counts."""
    return quality.latest_profiles(raw_profiles(spark, data_dir))


LATEST_PROFILES_SQL = f"""WITH {PROFILE_CTES},
counts AS (
  SELECT node_id, count(DISTINCT updated_at)::INT AS n_versions, count(*)::INT AS n_rows
  FROM ad_profiles GROUP BY node_id
)
SELECT p.node_id, p.updated_at, p.loaded_at, c.n_versions, c.n_rows
FROM profiles p JOIN counts c USING (node_id)"""


def duplicate_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, separating exact repeats from changed versions."""
    return quality.duplicate_profile_ids(raw_profiles(spark, data_dir))


DUPLICATE_PROFILE_IDS_SQL = f"""
SELECT node_id, count(*)::INT AS n_rows,
       count(DISTINCT ad_profiles)::INT AS n_distinct,
       count(DISTINCT [{FEATURE_LIST}]::DOUBLE[]) > 1 AS changed
FROM ad_profiles GROUP BY node_id HAVING count(*) > 1"""


def late_profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile versions loaded more than a day after they were computed."""
    return quality.late_profile_deliveries(raw_profiles(spark, data_dir))


LATE_PROFILE_DELIVERIES_SQL = """
SELECT node_id, updated_at, epoch_us(max(loaded_at)) - epoch_us(updated_at) AS delay_us
FROM ad_profiles GROUP BY node_id, updated_at
HAVING epoch_us(max(loaded_at)) - epoch_us(updated_at) > 86400000000"""


def late_query_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries a time-ordered stream would see late, and by how much."""
    return quality.late_query_arrivals(raw_queries(spark, data_dir))


LATE_QUERY_ARRIVALS_SQL = """
SELECT query_id, submitted_at, epoch_us(prev) - epoch_us(submitted_at) AS lateness_us FROM (
  SELECT query_id, submitted_at,
         max(submitted_at) OVER (ORDER BY query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM profile_queries
) WHERE submitted_at < prev"""


def repeated_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resubmitted queries that ask exactly the same thing, grouped."""
    return quality.repeated_queries(raw_queries(spark, data_dir))


REPEATED_QUERIES_SQL = f"""WITH {QUERY_CTES}
SELECT min(query_id) AS first_query_id, count(*) AS n_queries, list(query_id ORDER BY query_id) AS query_ids
FROM valid GROUP BY a, w, D HAVING count(*) >= 2"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick look: the five smallest current profile ids and query ids."""
    return quality.preview(current(spark, data_dir), raw_queries(spark, data_dir), 5)


PREVIEW_SQL = f"""WITH {PROFILE_CTES}
(SELECT 'profile' AS kind, node_id AS id FROM profiles ORDER BY node_id LIMIT 5)
UNION ALL
(SELECT 'query' AS kind, CAST(query_id AS VARCHAR) AS id FROM profile_queries ORDER BY query_id LIMIT 5)"""
