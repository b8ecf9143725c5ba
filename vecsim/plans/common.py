"""Inputs shared by the table-level queries, and the SQL fragments that restate them.

Each query in :mod:`vecsim.plans` takes ``(spark, data_dir)``, where
``data_dir`` holds ``ad_profiles.parquet``, ``profile_queries.parquet`` and
``small_profiles.parquet``.  The SQL constants are plain DuckDB statements over
views of the same names; the tests run them as independent restatements of
what each query returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecsim import DIMS
from vecsim.functions.vectors import feature_columns
from vecsim.sources import (
    PROFILES,
    QUERIES,
    SMALL_PROFILES,
    current_profiles,
    read_table,
    usable_distinct_nodes,
    usable_profiles,
)


def raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES)


def raw_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUERIES)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per profile: node_id, features, updated_at, loaded_at, usable."""
    return current_profiles(raw_profiles(spark, data_dir))


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current usable profiles: node_id, features."""
    return usable_profiles(raw_profiles(spark, data_dir))


def small_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable profiles of the small node file: node_id (text), features."""
    return usable_distinct_nodes(read_table(spark, data_dir, SMALL_PROFILES))


FEATURE_LIST = ", ".join(feature_columns(DIMS))

# Number token in a query vector, matched against the whole trimmed token.
NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# CTEs: latest version per node_id, its feature list, and the usable ones.
PROFILE_CTES = f"""
latest AS (
  SELECT * FROM ad_profiles
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY updated_at DESC) = 1
),
profiles AS (
  SELECT node_id, [{FEATURE_LIST}]::DOUBLE[] AS f, updated_at, loaded_at FROM latest
),
usable AS (
  SELECT node_id, f FROM profiles
  WHERE list_bool_and(list_transform(f, lambda x: x IS NOT NULL AND NOT isnan(x)))
)"""

# CTEs: the distinct rows of the small node file and the usable ones.
SMALL_PROFILE_CTES = f"""
small AS (
  SELECT DISTINCT CAST(node_id AS VARCHAR) AS node_id, [{FEATURE_LIST}]::DOUBLE[] AS f FROM small_profiles
),
small_usable AS (
  SELECT node_id, f FROM small
  WHERE list_bool_and(list_transform(f, lambda x: x IS NOT NULL AND NOT isnan(x)))
)"""

# CTEs: trimmed tokens, the first failing validation reason, parsed valid queries.
QUERY_CTES = rf"""
tokens AS (
  SELECT query_id, point_A, A_vector, Y_vector, D,
         list_transform(string_split(A_vector, ';'), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS a_tok,
         list_transform(string_split(Y_vector, ';'), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS y_tok
  FROM profile_queries
),
checked AS (
  SELECT *,
    CASE
      WHEN A_vector IS NULL OR Y_vector IS NULL THEN 'null_vector'
      WHEN NOT list_bool_and(list_transform(a_tok, lambda t: regexp_full_match(t, '{NUMBER_REGEX}')))
        OR NOT list_bool_and(list_transform(y_tok, lambda t: regexp_full_match(t, '{NUMBER_REGEX}')))
        THEN 'bad_token'
      WHEN len(a_tok) <> {DIMS} OR len(y_tok) <> {DIMS} THEN 'wrong_length'
      WHEN list_bool_or(list_transform(y_tok, lambda t: TRY_CAST(t AS DOUBLE) < 0)) THEN 'negative_weight'
      WHEN D IS NULL OR isnan(D) THEN 'bad_radius'
    END AS reason
  FROM tokens
),
valid AS (
  SELECT query_id, point_A, D,
         list_transform(a_tok, lambda t: TRY_CAST(t AS DOUBLE)) AS a,
         list_transform(y_tok, lambda t: TRY_CAST(t AS DOUBLE)) AS w
  FROM checked WHERE reason IS NULL
)"""

# Weighted distance between list ``f`` and centre ``a`` with weights ``w``.
WEIGHTED_DISTANCE_SQL = (
    f"sqrt(list_sum(list_transform(range(1, {DIMS + 1}), "
    "lambda i: w[i] * ((f[i] - a[i]) * (f[i] - a[i])))))"
)

# Plain Euclidean distance between lists ``f`` and ``a``.
EUCLIDEAN_DISTANCE_SQL = (
    f"sqrt(list_sum(list_transform(range(1, {DIMS + 1}), "
    "lambda i: (f[i] - a[i]) * (f[i] - a[i]))))"
)

# Exact weighted matches of valid queries and usable profiles.
EXACT_MATCH_CTE = f"""
exact AS (
  SELECT query_id, point_A, D, node_id, dist AS distance FROM (
    SELECT v.query_id, v.point_A, v.D, u.node_id, {WEIGHTED_DISTANCE_SQL} AS dist
    FROM usable u, valid v
  ) WHERE dist <= D
)"""
