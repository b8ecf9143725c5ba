"""Order-dependent numbering without a single-partition window.

``row_number()`` or a running aggregate over the whole table (a window with no
``partitionBy``) runs in one task.  Here the key range is cut at approximate
quantiles into balanced, ordered buckets; each bucket is processed by its own
window in parallel, and a prefix over the per-bucket summaries (one row per
bucket) carries the result across buckets.  Results are exact; only the bucket
balance depends on the quantile estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one bucket's window sorts, about.
BUCKET_ROWS = 50_000


def _position(key: Column, cuts: list, low: int, high: int) -> Column:
    """Number of ``cuts`` below ``key``, known to lie between ``low`` and ``high``, by halving."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key > F.lit(cuts[middle]), _position(key, cuts, middle + 1, high)).otherwise(_position(key, cuts, low, middle))


def range_buckets(df: DataFrame, key: str, n_buckets: int | None = None) -> DataFrame:
    """Tag rows with ``_bucket``: ordered, contiguous key ranges of similar size.

    By default there are as many buckets as the number of rows calls for, and at
    most one per shuffle partition.
    """
    if n_buckets is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
        n_buckets = max(1, min(partitions, -(-df.count() // BUCKET_ROWS)))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, 0.001))) if probs else []
    return df.withColumn("_bucket", _position(F.col(key), cuts, 0, len(cuts)))


def _before(col: str) -> Window:
    return Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)


def dense_index(df: DataFrame, key: str, name: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``key`` order."""
    tagged = range_buckets(df, key, n_buckets)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(_before("_n")), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_bucket").orderBy(key)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_off")
    )


def previous_max(df: DataFrame, key: str, value: str, name: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a smaller ``key`` (null if none)."""
    tagged = range_buckets(df, key, n_buckets)
    tops = tagged.groupBy("_bucket").agg(F.max(value).alias("_top"))
    carried = tops.select("_bucket", F.max("_top").over(_before("_top")).alias("_carry"))
    within = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(carried), "_bucket", "left")
        .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(within)))
        .drop("_bucket", "_carry")
    )
