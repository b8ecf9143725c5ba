"""Profiles over time: when each delivered version was the current one, and who matched it then.

A version counts from its first delivery until a newer one is delivered.  A version that
arrives after a newer one never counts.  Matching all versions once therefore answers for
every moment, instead of one search for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import all_finite_present, features_array
from vecsim.operators.search import query_side, radius_join
from vecsim.sources.sinks import stored


def utc_day(name: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(name) / 86_400_000_000).cast("int"))


def version_periods(deliveries: DataFrame, dims: int = DIMS) -> DataFrame:
    """Every version that was ever current: node_id, updated_at, features, since, until (null while current), usable.

    Copies of a version are merged before the versions of a profile meet.
    """
    versions = deliveries.groupBy("node_id", "updated_at").agg(
        F.min("loaded_at").alias("since"), F.max(F.struct(features_array(dims).alias("features"))).alias("m"))
    newer = Window.partitionBy("node_id").orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    return (versions.withColumn("until", F.min("since").over(newer)).where(F.col("until").isNull() | (F.col("since") < F.col("until")))
            .select("node_id", "updated_at", "m.features", "since", "until", all_finite_present("m.features").alias("usable")))


def matches_of_versions(deliveries: DataFrame, queries: DataFrame, dims: int = DIMS) -> DataFrame:
    """Exact matches of valid queries and all versions ever current: query_id, node_id, updated_at, since, until, distance."""
    periods = version_periods(deliveries, dims).where("usable")
    versions = stored(periods.select(F.struct("node_id", "updated_at", "since", "until").alias("version"), "features"), "history", "versions")
    return radius_join(versions, queries, dims=dims, node_key="version").select("query_id", "version.*", "distance")


def matches_when_submitted(deliveries: DataFrame, queries: DataFrame, submissions: DataFrame, dims: int = DIMS) -> DataFrame:
    """Matches among the profiles as they stood at each query's ``submitted_at``: query_id, node_id, updated_at, distance."""
    found = matches_of_versions(deliveries, queries, dims).join(query_side(submissions.select("query_id", "submitted_at")), "query_id")
    current = (F.col("since") <= F.col("submitted_at")) & (F.col("until").isNull() | (F.col("submitted_at") < F.col("until")))
    return found.where(current).select("query_id", "node_id", "updated_at", "distance")


def audience_history(deliveries: DataFrame, queries: DataFrame, dims: int = DIMS) -> DataFrame:
    """Per query and day with deliveries: query_id, day, n_found at its end, and n_gained and n_lost since the day before.

    A profile enters an audience when a matching version comes and leaves when it is
    replaced.  Both on one day cancel out, so a profile that still matches after an update stays.
    """
    events = matches_of_versions(deliveries, queries, dims).select("query_id", "node_id", F.explode(F.array(
        F.struct(utc_day("since").alias("day"), F.lit(1).alias("step")), F.struct(utc_day("until").alias("day"), F.lit(-1).alias("step")))).alias("e"))
    changes = events.select("query_id", "node_id", "e.*").where("day is not null").groupBy("query_id", "node_id", "day").agg(F.sum("step").alias("step"))
    counts = changes.groupBy("query_id", "day").agg(F.count_if(F.col("step") > 0).alias("n_gained"), F.count_if(F.col("step") < 0).alias("n_lost"))
    # One row for every day that deliveries span: a small table.
    days = deliveries.select(utc_day("loaded_at").alias("day")).distinct()
    grid = queries.select("query_id").join(F.broadcast(days)).join(counts, ["query_id", "day"], "left").fillna(0, ["n_gained", "n_lost"])
    so_far = Window.partitionBy("query_id").orderBy("day")
    return grid.select("query_id", "day", F.sum(F.col("n_gained") - F.col("n_lost")).over(so_far).alias("n_found"), "n_gained", "n_lost")
