"""Session settings for wattgrid jobs.

Jobs take a SparkSession from the caller.  ``build_session`` is a convenience
for scripts and tests; on a cluster the platform's session is used as is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every wattgrid job relies on: UTC session time (all report times
# are wall-clock values without zone), adaptive execution for shuffle sizing
# and skew, and Arrow for the few vectorised Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "wattgrid", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the wattgrid defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  Jobs that must cut lineage or keep restartable
    state write below it; it must be visible to every executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set("spark.checkpoint.dir", fallback)
        value = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder for wattgrid's tables, on storage that all executors share.

    It lies under ``spark.checkpoint.dir``; a session without that setting uses
    its warehouse folder, which executors share as well.
    """
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/wattgrid"


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables of one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
