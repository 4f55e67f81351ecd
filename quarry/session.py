"""Session helpers: shared working folders and a default local session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach.  Only a local session without one gets a fresh
    temporary folder, so tests and single-machine runs work unconfigured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir() or conf_root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write intermediate tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoint-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quarry")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark
