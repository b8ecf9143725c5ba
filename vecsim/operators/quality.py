"""Data-quality operators over delivered profiles and submitted queries.

Profiles arrive as versions (repeated ids, late loads, null/NaN features);
queries arrive as text (bad tokens, wrong lengths, resubmissions, late
submissions).  These operators report such rows so the searches can exclude
them and data owners can see them.  All are aggregations or key-ordered
windows that Spark partitions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import count_nans, count_nulls, features_array
from vecsim.operators.ordered import previous_max
from vecsim.sources.profiles import current_profiles
from vecsim.sources.queries import valid_queries

DAY_MICROS = 86_400_000_000


def invalid_profiles(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Current profiles with a null or NaN feature: node_id, n_null, n_nan.

    Sentinel-looking values such as 9999.0 are numbers and are not listed.
    """
    cur = current_profiles(raw, dims).where(~F.col("usable"))
    return cur.select("node_id", count_nulls(F.col("features")).alias("n_null"),
                      count_nans(F.col("features")).alias("n_nan"))


def latest_profiles(raw: DataFrame) -> DataFrame:
    """Batch upsert by node_id: the latest delivery plus version and row counts.

    Columns: node_id, updated_at, loaded_at, n_versions, n_rows.
    """
    return raw.groupBy("node_id").agg(
        F.max(F.struct("updated_at", "loaded_at")).alias("latest"),
        F.countDistinct("updated_at").cast("int").alias("n_versions"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
    ).select("node_id", "latest.updated_at", "latest.loaded_at", "n_versions", "n_rows")


def duplicate_profile_ids(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Ids delivered more than once: node_id, n_rows, n_distinct, changed.

    ``n_distinct`` counts distinct whole rows (grouping treats NaN as equal to
    NaN and null as equal to null); ``changed`` is true when the feature vectors
    of the id's rows are not all equal.
    """
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.groupBy("node_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.countDistinct(whole).cast("int").alias("n_distinct"),
            (F.countDistinct(features_array(dims)) > 1).alias("changed"),
        )
        .where(F.col("n_rows") > 1)
    )


def late_profile_deliveries(raw: DataFrame, threshold_us: int = DAY_MICROS) -> DataFrame:
    """Profile versions loaded more than ``threshold_us`` after they were computed.

    One row per distinct (node_id, updated_at): delay_us in whole microseconds.
    """
    versions = raw.groupBy("node_id", "updated_at").agg(F.max("loaded_at").alias("loaded_at"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("updated_at")
    return versions.select("node_id", "updated_at", delay.alias("delay_us")).where(
        F.col("delay_us") > F.lit(threshold_us))


def late_query_arrivals(raw_queries: DataFrame) -> DataFrame:
    """Queries submitted earlier than a query listed before them.

    lateness_us = (largest submitted_at among smaller query_ids) − own submitted_at.
    """
    q = raw_queries.select("query_id", "submitted_at")
    with_prev = previous_max(q, "query_id", "submitted_at", "_prev")
    late = F.unix_micros("_prev") - F.unix_micros("submitted_at")
    return with_prev.where(F.col("submitted_at") < F.col("_prev")).select(
        "query_id", "submitted_at", late.alias("lateness_us"))


def repeated_queries(raw_queries: DataFrame, dims: int = DIMS) -> DataFrame:
    """Groups of valid queries asking exactly the same thing.

    Same parsed centre, weights and radius, number by number.  One row per
    group of two or more: first_query_id, n_queries, query_ids (ascending).
    """
    v = valid_queries(raw_queries, dims)
    return (
        v.groupBy("center", "weights", "radius")
        .agg(F.min("query_id").alias("first_query_id"),
             F.count(F.lit(1)).alias("n_queries"),
             F.array_sort(F.collect_list("query_id")).alias("query_ids"))
        .where(F.col("n_queries") >= 2)
        .select("first_query_id", "n_queries", "query_ids")
    )


def preview(profiles: DataFrame, raw_queries: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest profile ids and query ids: kind, id.

    ``orderBy().limit()`` is planned as a distributed top-n.
    """
    p = profiles.select(F.lit("profile").alias("kind"), F.col("node_id").alias("id")).orderBy("id").limit(n)
    q = (raw_queries.select("query_id").orderBy("query_id").limit(n)
         .select(F.lit("query").alias("kind"), F.col("query_id").cast("string").alias("id")))
    return p.unionByName(q)
