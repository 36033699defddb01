"""Vectors as integers, scored against each other in blocks.

Each component x becomes floor(256 * x), so inner products are whole numbers and ties are exact. A set
of queries is scored against all rows: a task holds some thousand rows and reads the queries, stored
in the shared folder, block by block. Rows with equal vectors score alike, so they are scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import shared_files, stored

SCALE = 256
#: Rows that a task holds at a time.
ROWS = 1 << 17


def whole_vectors(rows: DataFrame, vector: str, *others: str) -> DataFrame:
    """(vec_id, vector, others) with whole-number components, one row for each vec_id.

    Rows take no part if their vec_id, their vector, one of its components or one of ``others`` is NULL,
    or if a component is infinite or not a number. Of rows that share a vec_id the smallest vector counts.
    """
    x = F.col(vector)
    finite = ~F.exists(x, lambda v: F.coalesce(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(True)))
    known = F.col("vec_id").isNotNull() & finite
    for name in others:
        known &= F.col(name).isNotNull()
    numbers = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector")
    one = rows.where(known).select("vec_id", F.struct(numbers, *others).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return one.select("vec_id", "row.*")


def merged(vectors: DataFrame, keep: int, *others: str) -> DataFrame:
    """(vec_id, vector, others, ids): one row for all rows that are equal but for their vec_id, with the ``keep``
    smallest of these in ``ids`` and the smallest as ``vec_id``; stored, and dealt out evenly for scoring."""
    alike = ["vector", *others]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("vec_id"))
    first = vectors.withColumn("place", place).where(F.col("place") <= keep)
    groups = first.groupBy(*alike).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    named = groups.select(F.col("ids")[0].alias("vec_id"), *alike, "ids")
    return stored(named.repartition(tasks, "vec_id"), "vectors")


def number_type(vectors: DataFrame) -> str:
    """The fastest type in which all inner products of ``vectors`` are exact."""
    size = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    largest = vectors.agg(F.max(size)).first()[0] or 0.0  # no sum of products is above the larger vector's own
    if largest >= 2**63:
        raise ValueError("vectors whose inner products don't fit 64 bits")
    return "float32" if largest < 2**24 else "float64" if largest < 2**53 else "int64"


def by_length(table: pa.Table, kind: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of ``table`` with their vectors as a matrix, one for each length that vectors have."""
    if not table.num_rows:
        return
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    for n in np.unique(lengths):
        chosen = np.flatnonzero(lengths == n)
        part = vectors if len(chosen) == len(lengths) else vectors.take(pa.array(chosen))
        yield table.take(pa.array(chosen)), part.flatten().to_numpy().reshape(len(chosen), n).astype(kind)


def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's rows in as few tables as ``ROWS`` allows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= ROWS:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def stored_rows(folder: str, size: int) -> Iterator[pa.Table]:
    """The rows of a table in the shared folder, ``size`` at a time."""
    files, path = shared_files(folder)
    for file in files.get_file_info(fs.FileSelector(path)):
        if file.base_name.endswith(".parquet"):
            with files.open_input_file(file.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(size):
                    yield pa.Table.from_batches([batch])


def best(keys: Sequence[np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores for each combination of ``keys``, ties to the smaller id."""
    order = np.lexsort((ids, -scores, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[place < k]
