"""The radius at which a query reaches a wanted number of profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.operators.search import radius_join
from vecsim.sources.sinks import stored

#: Profiles in the first sample, about, and how many times larger each next one is.
FIRST_ROWS = 20_000
GROWTH = 16


def radii_for_sizes(profiles: DataFrame, queries: DataFrame, sizes: list[int], dims: int = DIMS) -> DataFrame:
    """Smallest radius within which ``size`` profiles lie: query_id, size, radius (null if there are fewer profiles).

    ``queries`` need query_id, center and weights.  The result is exact.  Samples of growing
    size only narrow the search: what is the largest wanted distance within a sample is an
    upper limit for the next one, so that a query never collects much more than it needs.
    """
    largest, rounds = max(sizes), max(0, math.ceil(math.log(max(profiles.count(), 1) / FIRST_ROWS, GROWTH)))
    asked = stored(queries.select("query_id", "center", "weights"), "sizing", "queries")
    limits = asked.withColumn("radius", F.lit(math.inf))
    for step in range(rounds, -1, -1):
        part = profiles.where(F.pmod(F.xxhash64("node_id"), F.lit(GROWTH**step)) == 0)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance"))
        nearest = stored(radius_join(part, limits, dims=dims).select("query_id", "distance").withColumn("size", rank)
                         .where(F.col("size") <= largest), "sizing", "nearest")
        farthest = nearest.where(F.col("size") == largest).select("query_id", F.col("distance").alias("radius"))
        limits = asked.join(farthest, "query_id", "left").fillna(math.inf, ["radius"])
    wanted = asked.select("query_id", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    return wanted.join(nearest, ["query_id", "size"], "left").select("query_id", "size", F.col("distance").alias("radius"))
