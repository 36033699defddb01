"""De-duplication operators.

Both operators group on the table key with one shuffle and pre-aggregate before it, so a key that
holds a large share of the rows (many exact copies, or many versions) is reduced on the map side
instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemart.operators.guards import guard


def distinct_unique(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Exact repeats count once; two different rows for one key fail the job.

    One aggregation keyed on ``key`` keeps the smallest and largest row of every key (map-side
    partial aggregation collapses copies before the shuffle). A key whose smallest and largest
    rows differ, NULLs comparing equal, holds conflicting versions: reading the result then
    raises an error naming the table and key.
    """
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates()
    row = F.struct(*[F.col(c) for c in rest])
    grouped = df.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    message = F.concat(
        F.lit(f"{table}: conflicting rows for key "),
        F.concat_ws("|", *[F.col(k).cast("string") for k in key]),
    )
    checked = guard(grouped, conflict, message)
    return checked.select(*[F.col(k) for k in key], *[F.col(f"_lo.{c}").alias(c) for c in rest]).select(*df.columns)


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps exactly one row per key: the first under ``order`` (a complete, deterministic ordering).

    Planned as ``row_number() = 1`` over the key, which Spark turns into a per-partition group
    limit before the shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
