"""Queries learned from the profiles of an audience segment.

The centre is the median of each feature, and a feature weighs the more the less the
segment's profiles spread in it, so single wrong values do no harm.  Of all radii, the one is
taken that best tells the segment's profiles from the others (the highest F1 score).  The
query is written as text, as users submit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import split_tokens, tokens_to_doubles, weighted_distance
from vecsim.operators.search import query_side, radius_join
from vecsim.sources.sinks import stored

#: The radius is looked for up to the one that covers this share of the segment's profiles, in so many steps.
COVERED = 0.95
STEPS = 1_000
#: Spread that a feature is taken to have at least, so that a constant one gets no boundless weight.
LEAST_SPREAD = 1e-3


def _text(values: Column) -> Column:
    return F.array_join(F.transform(values, lambda x: x.cast("string")), ";")


def learned_queries(training: DataFrame, least: int = 10, dims: int = DIMS) -> DataFrame:
    """A query for each segment with at least ``least`` profiles: segment, A_vector, Y_vector, D.

    ``training`` has node_id, segment and features; profiles without a segment belong to none.
    """
    known = training.where("segment <> ''")
    spread = [F.percentile_approx(F.col("features")[i], [0.16, 0.5, 0.84], 1_000) for i in range(dims)]
    learned = known.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.array(*spread).alias("points")).where(F.col("n") >= least)
    width = F.transform("points", lambda p: F.greatest((p[2] - p[0]) / 2, F.lit(LEAST_SPREAD)))
    learned = stored(learned.select("segment", "n", _text(F.transform("points", lambda p: p[1])).alias("A_vector"),
                                    _text(F.transform(width, lambda w: 1 / (w * w))).alias("Y_vector")), "segments", "queries")
    distance = weighted_distance(F.col("features"), *(tokens_to_doubles(split_tokens(F.col(c))) for c in ("A_vector", "Y_vector")))
    reach = known.join(learned, "segment").groupBy("segment").agg(F.percentile_approx(distance, COVERED, 10_000).alias("reach"))
    learned = stored(learned.join(reach, "segment"), "segments", "reaches")

    step = F.when(F.col("reach") > 0, F.least(F.floor(STEPS * F.col("distance") / F.col("reach")), F.lit(STEPS - 1))).otherwise(0)
    counts = (_found(training, learned.withColumn("D", F.col("reach")), dims).join(query_side(learned.select("segment", "n", "reach")), "segment")
              .groupBy("segment", "n", "reach", step.alias("step")).agg(F.count(F.lit(1)).alias("found"), F.count_if("own").alias("hit")))
    within = Window.partitionBy("segment").orderBy("step")
    score = 2 * F.sum("hit").over(within) / (F.sum("found").over(within) + F.col("n"))
    best = counts.withColumn("score", score).groupBy("segment", "reach").agg(F.max_by("step", "score").alias("step"))
    radii = best.select("segment", ((F.col("step") + 1) * F.col("reach") / STEPS).alias("D"))
    return stored(learned.join(radii, "segment").select("segment", "A_vector", "Y_vector", "D"), "segments", "learned")


def _found(profiles: DataFrame, queries: DataFrame, dims: int) -> DataFrame:
    """Profiles within each segment's query: segment, distance, and whether the profile is the segment's ``own``."""
    parsed = queries.select(F.col("segment").alias("query"), tokens_to_doubles(split_tokens(F.col("A_vector"))).alias("center"),
                            tokens_to_doubles(split_tokens(F.col("Y_vector"))).alias("weights"), F.col("D").alias("radius"))
    rows = profiles.select(F.coalesce("segment", F.lit("")).alias("of"), "features")
    return radius_join(rows, parsed, dims=dims, node_key="of", query_key="query").select(
        F.col("query").alias("segment"), "distance", (F.col("of") == F.col("query")).alias("own"))


def tested_queries(queries: DataFrame, held_out: DataFrame, dims: int = DIMS) -> DataFrame:
    """``queries`` with three counts of ``held_out`` profiles: n_segment (the segment's), n_found (matching) and n_hit (both)."""
    own = held_out.groupBy("segment").agg(F.count(F.lit(1)).alias("n_segment"))
    found = _found(held_out, queries, dims).groupBy("segment").agg(F.count(F.lit(1)).alias("n_found"), F.count_if("own").alias("n_hit"))
    counts = ["n_segment", "n_found", "n_hit"]
    return query_side(queries).join(own, "segment", "left").join(found, "segment", "left").fillna(0, counts).select(
        "segment", "A_vector", "Y_vector", "D", *counts)
