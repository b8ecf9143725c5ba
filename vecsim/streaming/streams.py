"""Structured Streaming jobs over arriving queries and profile deliveries.

Every stream reads Parquet files as they land in a folder and writes through
``foreachBatch``.  Each attempt at a micro-batch writes to a folder of its
own, ``batch_id=<n>/attempt=<id>``, and counts once it holds ``_SUCCESS``.  The
checkpoint records which files each batch read, so a batch replayed after a
restart sees the same input.  A replay of a batch that has a finished attempt is
skipped; one that a failed write left unfinished is written anew.  Readers see
one finished attempt per batch, so a restart neither loses nor repeats rows,
and nothing is overwritten or deleted.

* :func:`validate_queries` — typed valid queries and a quarantine with the
  first failing reason.
* :func:`search_queries` — each arriving query searched against a stored
  profile table; invalid ones quarantined.
* :func:`count_matches` — per-query match counts (0 when invalid or
  unmatched).  Counts are final per query, so nothing is added across batches
  and a replay cannot double count.
* :func:`upsert_profiles` — deliveries appended to a change log; the current
  table is the latest version per node_id over the newest snapshot and the
  batches after it (:func:`current_table`, :func:`compact`), whatever the
  arrival order.
* :func:`alert_queries` — usable deliveries searched against standing queries,
  each version reported once.
* :func:`assign_profiles` — usable deliveries labelled with the nearest
  centroid of a fixed index; exact repeats are dropped by the stream's
  state store, keyed by (node_id, updated_at).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vecsim import DIMS
from vecsim.functions.vectors import all_finite_present, features_array
from vecsim.operators import cluster, results, search
from vecsim.sources.queries import with_validation
from vecsim.sources.tables import read_table


def read_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Stream the Parquet files in ``folder`` whose names match ``pattern``.

    Without ``schema`` it is taken from the files present when the stream
    starts; pass it to start on a folder that is still empty.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet``, whether it is one file or a folder of files."""
    # Written as a pattern, the path may lead to a file; a plain one must be a folder.
    return read_stream(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}", "*", schema=read_table(spark, data_dir, name).schema)


def write_batch(df: DataFrame, folder: str, batch_id: int, key: str = "batch_id") -> None:
    """Write one micro-batch's rows as a new attempt below ``<folder>/<key>=<n>``, unless an attempt has finished."""
    if not finished_attempts(df.sparkSession, folder, key, str(batch_id)):
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{key}={batch_id}/attempt={uuid.uuid4().hex}")


def finished_attempts(spark: SparkSession, folder: str, key: str = "batch_id", number: str = "*") -> dict[int, str]:
    """The path of one finished attempt for every ``<key>=<n>`` below ``folder`` that has any, by ``n``; with ``number``, for that one alone."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{key}={number}/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    paths = sorted((status.getPath().getParent().toString() for status in found), reverse=True)
    return {int(path.rsplit("/", 2)[1].split("=", 1)[1]): path for path in paths}


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of every finished micro-batch under ``folder`` (empty with ``schema`` when none)."""
    paths = finished_attempts(spark, folder).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


VALIDATION_SCHEMA = "query_id bigint, valid boolean, reason string"


def validate_queries(queries: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True,
                     dims: int = DIMS) -> StreamingQuery:
    """Validate a stream of raw queries.

    Writes ``validated`` (query_id, valid, reason), ``queries`` (typed valid
    queries) and ``quarantine`` (invalid raw rows with their reason).
    """
    raw_cols = queries.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_validation(batch, dims).persist()
        write_batch(checked.select("query_id", "valid", "reason"), f"{out_dir}/validated", batch_id)
        write_batch(checked.where("valid").select(
            "query_id", F.col("point_A").alias("query"), "center", "weights", F.col("D").alias("radius")),
            f"{out_dir}/queries", batch_id)
        write_batch(checked.where(~F.col("valid")).select(*raw_cols, "reason"), f"{out_dir}/quarantine", batch_id)
        checked.unpersist()

    return _start(queries, handle, checkpoint, available_now)


MATCH_SCHEMA = "query_id bigint, node_id string, distance double"
COUNT_SCHEMA = "query_id bigint, n_found bigint"


def search_queries(queries: DataFrame, profiles: DataFrame, out_dir: str, checkpoint: str, *,
                   available_now: bool = True, dims: int = DIMS) -> StreamingQuery:
    """Search each micro-batch of raw queries against stored usable profiles.

    ``profiles(node_id, features)`` should be a stored table, read once per
    batch.  Writes ``matches`` and ``quarantine``.
    """
    raw_cols = queries.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_validation(batch, dims).persist()
        write_batch(checked.where(~F.col("valid")).select(*raw_cols, "reason"), f"{out_dir}/quarantine", batch_id)
        valid = checked.where("valid").select("query_id", "center", "weights", F.col("D").alias("radius"))
        write_batch(search.radius_join(profiles, valid, dims=dims), f"{out_dir}/matches", batch_id)
        checked.unpersist()

    return _start(queries, handle, checkpoint, available_now)


def count_matches(queries: DataFrame, profiles: DataFrame, out_dir: str, checkpoint: str, *,
                  available_now: bool = True, dims: int = DIMS) -> StreamingQuery:
    """Per received query, its number of exact matches; writes ``counts``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_validation(batch, dims).persist()
        valid = checked.where("valid").select("query_id", "center", "weights", F.col("D").alias("radius"))
        found = results.counts_per_query(search.radius_join(profiles, valid, dims=dims), "n_found")
        counts = checked.select("query_id").join(found, "query_id", "left").select(
            "query_id", F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"))
        write_batch(counts, f"{out_dir}/counts", batch_id)
        checked.unpersist()

    return _start(queries, handle, checkpoint, available_now)


CHANGE_SCHEMA = "node_id string, features array<double>, updated_at timestamp, loaded_at timestamp"


def upsert_profiles(deliveries: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True,
                    dims: int = DIMS) -> StreamingQuery:
    """Append each batch's latest version per node_id to the ``changes`` log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("node_id", features_array(dims).alias("features"), "updated_at", "loaded_at")
        write_batch(latest_per_node(rows), f"{out_dir}/changes", batch_id)

    return _start(deliveries, handle, checkpoint, available_now)


def latest_per_node(rows: DataFrame) -> DataFrame:
    """The row with the greatest updated_at per node_id (one aggregation)."""
    m = F.max(F.struct("updated_at", "loaded_at", "features")).alias("m")
    return rows.groupBy("node_id").agg(m).select(
        "node_id", F.col("m.features").alias("features"), F.col("m.updated_at").alias("updated_at"),
        F.col("m.loaded_at").alias("loaded_at"))


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current profile table: latest version per node_id.

    Reads the newest snapshot written by :func:`compact` plus only the change
    batches after it, so the cost follows the changes since the last
    compaction, not the whole history.
    """
    snapshots = finished_attempts(spark, f"{out_dir}/snapshots", "upto")
    last = max(snapshots, default=None)
    paths = [path for n, path in finished_attempts(spark, f"{out_dir}/changes").items() if last is None or n > last]
    if last is not None:
        paths.append(snapshots[last])
    rows = spark.read.schema(CHANGE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CHANGE_SCHEMA)
    return latest_per_node(rows)


def compact(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write a snapshot of the current table and return it read back.

    The snapshot covers every finished change batch so far and is numbered by
    the last of them; earlier snapshots and batches are kept (nothing is
    deleted).  With no new batch since the last snapshot, that one is returned.
    """
    upto = max(finished_attempts(spark, f"{out_dir}/changes"), default=-1)
    # A batch that finishes meanwhile may be included too; taking the latest
    # version is idempotent, so reading it again later is harmless.
    write_batch(current_table(spark, out_dir), f"{out_dir}/snapshots", upto, "upto")
    return spark.read.schema(CHANGE_SCHEMA).parquet(finished_attempts(spark, f"{out_dir}/snapshots", "upto")[upto])


def _usable_versions(deliveries: DataFrame, dims: int) -> DataFrame:
    """Each usable version once: node_id, updated_at, features."""
    return (deliveries.select("node_id", "updated_at", features_array(dims).alias("features"))
            .where(all_finite_present("features"))
            .dropDuplicates(["node_id", "updated_at"]))


LABEL_SCHEMA = "node_id string, updated_at timestamp, cluster_id int"


def assign_profiles(deliveries: DataFrame, centroids: DataFrame, out_dir: str, checkpoint: str, *,
                    available_now: bool = True, dims: int = DIMS) -> StreamingQuery:
    """Label usable deliveries with their nearest centroid; writes ``labels``.

    ``centroids(cluster_id, centroid)`` is a fixed index.  Repeated
    (node_id, updated_at) rows are identical copies and are dropped by a
    stateful de-duplication, so each version is labelled once across batches
    and restarts.
    """
    rows = _usable_versions(deliveries, dims)
    fixed = centroids.select("cluster_id", "centroid")

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = cluster.assign_clusters(batch.select(
            F.struct("node_id", "updated_at").alias("key"), "features")
            .withColumnRenamed("key", "node_id"), fixed, dims)
        out = labelled.select(F.col("node_id.node_id").alias("node_id"),
                              F.col("node_id.updated_at").alias("updated_at"), "cluster_id")
        write_batch(out, f"{out_dir}/labels", batch_id)

    return _start(rows, handle, checkpoint, available_now)


ALERT_SCHEMA = "query_id bigint, node_id string, updated_at timestamp, distance double"


def alert_queries(deliveries: DataFrame, queries: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True,
                  dims: int = DIMS) -> StreamingQuery:
    """Report each usable version that matches a standing query as it arrives; writes ``alerts``.

    ``queries`` are parsed valid queries in a stored table.  Copies of a version are
    dropped by the stream's state, across batches and restarts; older versions that
    arrive late are reported too.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(F.struct("node_id", "updated_at").alias("version"), "features")
        found = search.radius_join(versions, queries, dims=dims, node_key="version")
        write_batch(found.select("query_id", "version.*", "distance"), f"{out_dir}/alerts", batch_id)

    return _start(_usable_versions(deliveries, dims), handle, checkpoint, available_now)
