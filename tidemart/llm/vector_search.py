"""Exact top-k search over vectors by inner product, with a uniform threshold in three phases.

The dimensions are cut into parts. Each part ranks all rows by its share of the inner product, which
gives a query one list of scores for each part:

1. Every task gathers the rows that lead its lists and adds up their shares. The k-th best of these sums
   over all tasks is a safe cutoff: no row below it is among the k best.
2. The cutoff goes back to all tasks. A row whose sum reaches it has a share of at least cutoff / parts in
   some list, so the entries down to there are sufficient.
3. Only for these rows the shares are added up. The best k sums are the result.

Rows with equal vectors are scored as one, so a vector that many rows hold costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.vectors import best, by_length, held, merged, number_type, stored_rows, whole_vectors
from tidemart.session import scratch_path

PARTS = 2
#: Rows that a list gives for the cutoff. More of them raise it, and a higher cutoff leaves fewer entries.
LEADERS = 64
#: Queries and rows scored at a time.
QUERIES, TILE = 128, 1 << 14


def _tiles(batches: Iterator[pa.RecordBatch], folder: str, kind: str) -> Iterator[tuple[pa.Table, pa.Table, list[np.ndarray]]]:
    """Queries, rows, and for each part of the dimensions the scores of all of these rows for all of these queries."""
    for table in held(batches):
        for rows, vectors in by_length(table, kind):
            for asked in stored_rows(folder, QUERIES):
                for queries, wanted in by_length(asked, kind):
                    if wanted.shape[1] != vectors.shape[1]:
                        continue
                    cuts = np.array_split(np.arange(vectors.shape[1]), PARTS)
                    for a in range(0, len(vectors), TILE):
                        tile = vectors[a : a + TILE]
                        yield queries, rows.slice(a, TILE), [wanted[:, c] @ tile[:, c].T for c in cuts]


def _leading_sums(shares: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, sum) for the ``k`` best sums of each query among the rows that lead its lists."""
    n = shares[0].shape[1]
    lead = min(n, max(k, LEADERS))
    rows = np.hstack([np.argpartition(s, n - lead, axis=1)[:, n - lead :] for s in shares])
    rows.sort(axis=1)
    query, place = np.nonzero(np.diff(rows, axis=1, prepend=-1))  # a row that leads several lists counts once
    row = rows[query, place]
    sums = sum(s[query, row] for s in shares)
    first = best([query], sums, row, k)
    return query[first], sums[first]


def top_matches(rows: DataFrame, queries: DataFrame, k: int, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and ``vector``; other columns aren't read. Ties go to the smaller vec_id. A query
    never finds rows with its own vec_id, and gets fewer than ``k`` rows only if there are no more. Only
    vectors of equal length are compared. ``whole_vectors`` says which rows take part.
    """
    spark, wide = rows.sparkSession, k + 1  # the query itself may be among them
    groups = merged(whole_vectors(rows, vector), wide)
    asked = whole_vectors(queries, vector)
    kind = number_type(groups.select("vector").unionByName(asked.select("vector")))
    plain, limited = scratch_path(spark, "queries"), scratch_path(spark, "queries-with-cutoff")
    asked.write.parquet(plain)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, _, shares in _tiles(batches, plain, kind):
            query, sums = _leading_sums(shares, wide)
            yield pa.RecordBatch.from_arrays([queries["vec_id"].combine_chunks().take(pa.array(query)), pa.array(sums.astype(np.int64))], ["query_id", "score"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, rows, shares in _tiles(batches, limited, kind):
            lowest = queries["cutoff"].to_numpy()
            # compared as score * parts >= cutoff, which stays exact
            enough = np.logical_or.reduce([s * PARTS >= lowest[:, None] for s in shares])
            query, row = np.nonzero(enough)
            sums = sum(s[query, row] for s in shares).astype(np.int64)
            reached = sums >= lowest[query]
            query, row, sums = query[reached], row[reached], sums[reached]
            first = best([query], sums, rows["vec_id"].to_numpy()[row], wide)
            ids = rows["ids"].combine_chunks().take(pa.array(row[first]))
            yield pa.RecordBatch.from_arrays([queries["vec_id"].combine_chunks().take(pa.array(query[first])), ids, pa.array(sums[first])], ["query_id", "ids", "score"])

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    leaders = groups.select("vec_id", "vector").mapInArrow(gather, "query_id long, score long")
    cutoffs = leaders.withColumn("place", place).where(F.col("place") == wide).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    none = F.lit(-(2**62))  # fewer rows than wanted: all are sufficient
    spark.read.parquet(plain).join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", none)).write.parquet(limited)

    found = groups.mapInArrow(collect, "query_id long, ids array<long>, score long")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings for every 50th of them, by vec_id."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_matches(rows, rows.where("vec_id % 50 = 0"), 5)
