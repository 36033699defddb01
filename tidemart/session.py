"""Session helpers: a local session for command-line runs and tests, and the shared folder.

Library code never decides where a cluster keeps its scratch data. The shared folder is the one
the session names in ``spark.checkpoint.dir``; only when a session has none (a laptop run or a
test) is a fresh private folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidemart") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder (``spark.checkpoint.dir``), set privately only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = configured or tempfile.mkdtemp(prefix="tidemart-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/tidemart/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and keeps it in the shared folder, where it outlives any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
