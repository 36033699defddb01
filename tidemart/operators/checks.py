"""Constraint checks that run before a table is published.

Each check returns a small DataFrame of violations (or counts) instead of failing, so a pipeline
can list every offending key or column in its error. All of them are single aggregations over
the candidate rows; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import key_text


def repeated_keys(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, key_text, row_count) for every key value held by two or more rows."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text(*key).alias("key_text"), "row_count")
    )


def has_repeated_keys(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether two or more rows share a key. Hashes are counted first, and keys only compared if a hash repeats."""
    hashes = df.groupBy(F.xxhash64(*key).alias("hash")).count().where("count > 1")
    return not hashes.isEmpty() and not repeated_keys(df, key, "").isEmpty()


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for each column, zero counts included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def over_length_counts(df: DataFrame, max_lengths: dict[str, int], table_name: str) -> DataFrame:
    """(table_name, column_name, max_length, too_long): values longer than declared, in code points."""
    names = [c for c in max_lengths if c in df.columns]
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > max_lengths[c]).alias(c) for c in names])
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(max_lengths[c]).cast("int").alias("max_length"),
                F.col(c).alias("too_long"),
            )
            for c in names
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def missing_references(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """(dimension, missing_rows): fact rows whose ``fact_key`` has no row in ``dim``.

    A left anti join; NULL keys count as missing.
    """
    left = fact.select(F.col(fact_key).alias("_k"))
    right = dim.select(F.col(dim_key).alias("_k"))
    missing = left.join(right, "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("missing_rows")).select(
        F.lit(label).alias("dimension"), "missing_rows"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name of frames with one schema."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
