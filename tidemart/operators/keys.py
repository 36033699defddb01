"""Dense surrogate keys: the integers 1..N, each used once, numbered in natural-key order.

A global ``row_number()`` would move every row to one task. Instead the rows are range-
partitioned on the natural key and sorted inside each partition, then checkpointed to the shared
folder so the partitions are fixed. Each row's key is its partition's offset (the row count of
all earlier partitions, from a one-row-per-partition table) plus its position in the partition.
The only broadcast is that offsets table, whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemart.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_dense_key(df: DataFrame, natural_key: Sequence[str], key_name: str, key_type: str = "int") -> DataFrame:
    """Adds ``key_name`` = 1..N in ascending order of the unique ``natural_key`` as the first column."""
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(*natural_key).sortWithinPartitions(*natural_key).checkpoint(eager=True)
    positioned = (
        ordered.withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _POSITION_BITS))
        .withColumn("_pos", F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    keyed = positioned.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.col("_offset") + F.col("_pos") + 1).cast(key_type)
    )
    return keyed.select(key_name, *df.columns)
