"""Query parsing, validation and batch numbering.

A raw query carries its centre ``A_vector`` and weights ``Y_vector`` as
``;``-joined text and its radius ``D``.  A query is valid when both vectors
split into exactly ``dims`` number tokens (white space and exponents allowed;
an empty token or a trailing ``;`` is not), every weight is at least 0 and
``D`` is neither null nor NaN.  Invalid queries match nothing, and each one
gets the first failing reason, checked in this order:

``null_vector``, ``bad_token``, ``wrong_length``, ``negative_weight``,
``bad_radius``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import has_bad_token, split_tokens, tokens_to_doubles

REASONS = ("null_vector", "bad_token", "wrong_length", "negative_weight", "bad_radius")


def with_validation(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Add ``reason`` (null when valid), ``valid`` and the parsed vectors."""
    a_tok = split_tokens(F.col("A_vector"))
    y_tok = split_tokens(F.col("Y_vector"))
    parsed = raw.withColumn("_a_tok", a_tok).withColumn("_y_tok", y_tok)
    a_num = tokens_to_doubles(F.col("_a_tok"))
    y_num = tokens_to_doubles(F.col("_y_tok"))
    reason = (
        F.when(F.col("A_vector").isNull() | F.col("Y_vector").isNull(), F.lit("null_vector"))
        .when(has_bad_token(F.col("_a_tok")) | has_bad_token(F.col("_y_tok")), F.lit("bad_token"))
        .when((F.size("_a_tok") != dims) | (F.size("_y_tok") != dims), F.lit("wrong_length"))
        .when(F.exists(y_num, lambda w: w < 0), F.lit("negative_weight"))
        .when(F.col("D").isNull() | F.isnan("D"), F.lit("bad_radius"))
    )
    valid = reason.isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("center", F.when(valid, a_num))
        .withColumn("weights", F.when(valid, y_num))
        .drop("_a_tok", "_y_tok")
    )


def parse_queries(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """One row per raw query: query_id, query, center, weights, radius, valid.

    For invalid rows the centre, weights and radius are null.
    """
    v = with_validation(raw, dims)
    return v.select(
        "query_id",
        F.col("point_A").alias("query"),
        "center",
        "weights",
        F.when(F.col("valid"), F.col("D")).alias("radius"),
        "valid",
    )


def valid_queries(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Valid queries only: query_id, query, center, weights, radius."""
    return parse_queries(raw, dims).where("valid").drop("valid")


def invalid_queries(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """The queries the search must refuse, with the first failing reason."""
    return with_validation(raw, dims).where(~F.col("valid")).select("query_id", "reason")


def centre_only_queries(raw: DataFrame, dims: int = DIMS) -> DataFrame:
    """Queries whose centre parses to ``dims`` numbers; weights are not read.

    Used by unweighted searches and projections.  Columns: query_id, center, radius
    (``D``, null when null or NaN).
    """
    tok = split_tokens(F.col("A_vector"))
    ok = F.col("A_vector").isNotNull() & ~has_bad_token(tok) & (F.size(tok) == dims)
    return raw.select(
        "query_id",
        F.when(ok, tokens_to_doubles(tok)).alias("center"),
        F.when(~F.isnan("D"), F.col("D")).alias("radius"),
    ).where(F.col("center").isNotNull())


def index_queries(raw: DataFrame, key: str = "query_id", n_buckets: int | None = None) -> DataFrame:
    """Number rows 0..n-1 by ascending ``key`` (batch order): adds ``query_idx``.

    Numbered in parallel over balanced key ranges (see :mod:`vecsim.operators.ordered`)
    rather than by one global window.
    """
    from vecsim.operators.ordered import dense_index

    return dense_index(raw, key, "query_idx", n_buckets)


def number_rows_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Number rows of a file-backed frame 0..n-1 in file order (for inputs without ids).

    Order is file path, then block start, then position.  Each split (a file
    block) is read by one task in order, so ``monotonically_increasing_id``
    taken at the scan is consecutive within a split.  Rows are counted per
    split, each split's offset is a running sum over the split summaries (one
    row per split), and each row adds its position within its split: every
    row is numbered in parallel, with no window over the rows themselves.
    """
    keyed = df.select(
        "*",
        F.col("_metadata.file_path").alias("_fp"),
        F.col("_metadata.file_block_start").alias("_fb"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = keyed.groupBy("_fp", "_fb").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_fp", "_fb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_fp", "_fb", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (keyed.join(offsets, ["_fp", "_fb"])
            .withColumn(name, (F.col("_off") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_fp", "_fb", "_mono", "_first", "_off"))
