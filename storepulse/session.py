"""Session helpers: a tuned SparkSession for local runs and the shared work folder for outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew handling and
# runtime broadcast conversion (broadcasts are decided from measured sizes, not hints).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "storepulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that every executor can reach them
    and a lost executor never loses a materialised result. When the session names no
    checkpoint folder, one is set below the session's warehouse folder (shared storage on a
    cluster), so that ``DataFrame.checkpoint`` and model checkpointing work as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_storepulse_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for a job's tables."""
    return os.path.join(checkpoint_dir(spark), "storepulse", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a frame reading it.

    Used where several branches of one job read the same intermediate, or where row
    placement must be fixed data; it also cuts the lineage, so recovery after a lost executor
    restarts from the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
