"""Table sinks for job outputs.

Outputs are Parquet folders below a run folder (see :func:`vecsim.session.run_folder`).
Writes use ``errorifexists`` so a job never replaces data it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vecsim.session import run_folder


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", row_group_bytes: int | None = None) -> str:
    """Write ``df`` to ``<folder>/<name>`` and return the path.

    Small row groups let readers of a sorted table fetch single parts of a file.
    """
    path = f"{folder.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_back(df_like: DataFrame, path: str) -> DataFrame:
    """Re-read a written table; later stages then start from storage, not lineage."""
    return df_like.sparkSession.read.parquet(path)


def stored(df: DataFrame, job: str, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back with its own schema, so that an empty table stays readable."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, run_folder(df.sparkSession, job), name, row_group_bytes=row_group_bytes))
