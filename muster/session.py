"""Spark session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps are UTC end to end; AQE is on so
# shuffles coalesce and skewed join partitions split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of rounds no longer referenced (PageRank) are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "muster", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``), if any.

    Read from the configuration, not from the running context, whose
    checkpoint folder carries a per-application suffix.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables that jobs write between steps.

    It lies under the session's checkpoint folder.  A local session without
    one uses the SQL warehouse folder; on a cluster that would be a folder of
    one machine, so there the setting is required.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), "muster", *parts])


def folder_key(base_dir: str) -> str:
    """A short name for a data folder, to keep the outputs of different folders apart."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return work_dir(spark, job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, pointing Spark at it for ``checkpoint()``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = checkpoint_dir(spark) or work_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


__all__ = [
    "DEFAULT_CONF", "build_session", "checkpoint_dir", "work_dir", "new_run_dir",
    "ensure_checkpoint_dir", "folder_key", "path_exists",
]
