"""Reading the node (profile) and query tables.

Feature columns are bound by **name**, never by position: exporters write them
in text order (``feature_1, feature_10, …``) and CSV headers can be shuffled.
CSV input is read as text and cast per column, because an explicit CSV schema
would bind by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import feature_columns

PROFILES = "ad_profiles"
QUERIES = "profile_queries"
SMALL_PROFILES = "small_profiles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def _has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of a CSV file holds a line break, which leaves a line with an odd number of quotes.

    Such a file has to be read whole by one task; any other can be read in parts.
    """
    return not spark.read.text(path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Text as stored: keep surrounding white space in ids and vector texts.  Quotes are doubled, as most tools do.
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", _has_broken_lines(spark, path))
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


def select_nodes(df: DataFrame, dims: int = DIMS, more: list[Column] | None = None) -> DataFrame:
    """``node_id`` as text plus ``feature_1..dims`` as doubles, bound by name, and the columns of ``more``.

    Other columns are dropped; nulls and NaN are kept; every row is kept.
    """
    cols = [F.col("node_id").cast("string").alias("node_id")]
    cols += [F.col(c).try_cast("double").alias(c) for c in feature_columns(dims)]
    return df.select(*cols, *(more or []))


def read_nodes(spark: SparkSession, path: str, fmt: str = "parquet", dims: int = DIMS) -> DataFrame:
    """Read a node file (Parquet or CSV with a header) into the node layout."""
    return select_nodes(_load(spark, path, fmt), dims)


def read_profile_versions(spark: SparkSession, path: str, fmt: str = "parquet", dims: int = DIMS) -> DataFrame:
    """Read a node file that holds several versions of a profile: also ``updated_at`` and ``loaded_at``."""
    times = [F.col(name).try_cast("timestamp").alias(name) for name in ("updated_at", "loaded_at")]
    return select_nodes(_load(spark, path, fmt), dims, times)


def select_raw_queries(df: DataFrame) -> DataFrame:
    """The raw query batch: vectors stay text exactly as stored, ``D`` as double."""
    return df.select(
        F.col("query_id").cast("bigint").alias("query_id"),
        F.col("point_A").cast("string").alias("point_A"),
        F.col("A_vector").cast("string").alias("A_vector"),
        F.col("Y_vector").cast("string").alias("Y_vector"),
        F.col("D").try_cast("double").alias("D"),
    )


def read_queries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a query file; a file without ``query_id`` gets one from its row order."""
    df = _load(spark, path, fmt)
    if "query_id" not in df.columns:
        from vecsim.sources.queries import number_rows_in_file_order

        df = number_rows_in_file_order(df, "query_id")
    return select_raw_queries(df)
