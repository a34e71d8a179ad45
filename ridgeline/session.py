"""Session helpers: a local session for tests and shared working folders for job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "ridgeline") -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    All job output, stream checkpoints and lineage cuts live below it, so that they
    survive the loss of any executor. Raises when the session names none.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Use ``folder`` for checkpoints only where the session names no folder of its own."""
    if spark.sparkContext.getCheckpointDir():
        return
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(named or folder)


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh output folder for one run of ``job``, below the shared root unless given."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
