"""Profile versions: latest-version merge and usability.

A profile may be delivered several times.  The current profile is the row with
the greatest ``updated_at`` for its ``node_id``; rows sharing both are copies.
The merge is an aggregation of ``max(struct(updated_at, …))``, which Spark
combines map-side before the shuffle, so a node id delivered a billion times
still costs one partial row per map task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import all_finite_present, features_array


def current_profiles(raw: DataFrame, dims: int = DIMS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest version per node: node_id, features, updated_at, loaded_at, usable, and the columns of ``keep``."""
    latest = F.max(
        F.struct(
            F.col("updated_at").alias("updated_at"),
            F.col("loaded_at").alias("loaded_at"),
            features_array(dims).alias("features"),
            *keep,
        )
    )
    return (
        raw.groupBy("node_id")
        .agg(latest.alias("m"))
        .select(
            "node_id",
            F.col("m.features").alias("features"),
            F.col("m.updated_at").alias("updated_at"),
            F.col("m.loaded_at").alias("loaded_at"),
            *[F.col(f"m.{name}").alias(name) for name in keep],
        )
        .withColumn("usable", all_finite_present("features"))
    )


def usable_profiles(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Current profiles with no null or NaN feature: node_id, features."""
    return current_profiles(raw, dims).where("usable").select("node_id", "features")


def distinct_nodes(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """For node files without versions: one row per id (repeats are copies)."""
    return (
        raw.groupBy(F.col("node_id").cast("string").alias("node_id"))
        .agg(F.max(F.struct(features_array(dims).alias("features"))).alias("m"))
        .select("node_id", F.col("m.features").alias("features"))
        .withColumn("usable", all_finite_present("features"))
    )


def usable_distinct_nodes(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    return distinct_nodes(raw, dims).where("usable").select("node_id", "features")


def assemble_features(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """One row per current profile, unusable ones included: node_id, features.

    Element ``i`` of ``features`` is ``feature_(i+1)``; nulls and NaN stay.
    """
    return current_profiles(raw, dims).select("node_id", "features")
