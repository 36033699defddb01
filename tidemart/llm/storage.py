"""Tables and files that executors share while a corpus job runs.

Everything goes under the session's ``spark.checkpoint.dir``. Spark writes tables there itself;
tasks that write their own file formats open the same folder through Arrow's file systems, which
cover local mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import scratch_path

#: Largest number of rows that a job broadcasts; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: it is computed once, and the copy
    outlives any executor. Rows of several MB need a small ``rows_per_file`` (0: no limit), as Parquet
    writes and reads at least a hundred rows of a file at once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Marks a stored table for broadcasting if its row count allows that."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that tasks open themselves; local files are
    memory-mapped when read."""
    if re.match("file:/|/", uri):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
