"""Spark session helpers and the shared output folder.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so nothing written
earlier is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "vecsim",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for.

    AQE stays on (runtime coalescing and skew-join splitting); Arrow is used
    for the vectorised kernels; timestamps are pinned to UTC.  Streaming
    state (the de-duplication of profile versions) lives in RocksDB, on
    local disk with checkpointed snapshots, so it can outgrow executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a cluster must name a shared folder, and a
    machine-local default would lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; only when it is unset, use ``fallback``.

    The setting is fixed once the session runs, so the fallback goes through
    ``SparkContext.setCheckpointDir``, which :func:`checkpoint_root` also reads.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/vecsim/{job}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of tiles to cut a large side into: the configured shuffle width."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return spark.sparkContext.defaultParallelism
