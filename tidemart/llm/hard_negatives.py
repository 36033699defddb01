"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products. A task holds its rows by dimension, one column for each, and scans them for one
anchor at a time, the anchor's largest components first. After some columns a row has a score so far, and the
columns' smallest and largest values bound what the others can still add. Rows that can't get into the wanted
window any more leave the candidates, so the scan touches ever fewer of them. Those left at the end have
exact scores.

The first scan finds each anchor's positives, the best rows of its own label. Their scores give the windows
for the second scan, over the rows of all other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored
from tidemart.llm.vectors import best, by_length, held, merged, number_type, stored_rows, whole_vectors
from tidemart.session import scratch_path

#: Columns scanned between two looks at the bounds.
COLUMNS = 8
#: Anchors read at a time.
ANCHORS = 1024

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
    """The rows that ``keep`` lets through to the end, and their exact scores.

    ``columns`` holds one row for each dimension, ``low`` and ``high`` its least and greatest value. ``keep`` gets
    the least and the greatest score that each candidate can still reach.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * low, anchor * high])[:, order]
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))  # of the columns from here on
    scores = np.zeros(len(rows), columns.dtype)
    for k in range(0, len(order), COLUMNS):
        part = order[k : k + COLUMNS]
        scores = scores + anchor[part] @ (columns[part][:, rows] if len(rows) < columns.shape[1] else columns[part])
        rest = min(k + COLUMNS, len(order))
        alive = keep(scores + least[rest], scores + most[rest])
        if not alive.all():
            rows, scores = rows[alive], scores[alive]
    return rows, scores


def _scans(batches: Iterator[pa.RecordBatch], folder: str, kind: str) -> Iterator[tuple[pa.Table, dict, np.ndarray, tuple]]:
    """Rows, an anchor with its columns, its vector, and the rows' vectors by dimension with their bounds."""
    for table in held(batches):
        for rows, vectors in by_length(table, kind):
            columns = np.ascontiguousarray(vectors.T)
            bounds = (columns, columns.min(1), columns.max(1))
            for asked in stored_rows(folder, ANCHORS):
                for anchors, wanted in by_length(asked, kind):
                    if wanted.shape[1] == vectors.shape[1]:
                        for anchor, vector in zip(anchors.drop(["vector"]).to_pylist(), wanted, strict=True):
                            yield rows, anchor, vector, bounds


def _found(anchor: int, rows: pa.Table, places: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    ids = rows["ids"].combine_chunks().take(pa.array(places))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), anchor)), ids, pa.array(scores.astype(np.int64))], ["anchor_id", "ids", "score"])


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """The best ``negatives`` of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    A row's score is its inner product with the anchor; higher ones come first, ties by smaller vec_id. The
    positives are the first ``positives`` other rows with the anchor's label. Negatives have another label and
    a score from ``least`` to ``most`` percent of the positive's, both included. ``anchors`` are rows of ``rows``.
    Rows with a NULL label, or that ``whole_vectors`` leaves out, take no part. A pair without negatives has no row.
    """
    spark = rows.sparkSession
    numbers = whole_vectors(rows.withColumn("label", F.col(label)), vector, "label")
    groups = merged(numbers, max(positives + 1, negatives), "label")  # the anchor may be among its own label's
    kind = number_type(groups)
    asked, windows = scratch_path(spark, "anchors"), scratch_path(spark, "windows")
    numbers.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").write.parquet(asked)

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = (None, None)
        for rows, anchor, vector, bounds in _scans(batches, asked, kind):
            if labels[0] is not rows:
                labels = rows, rows["label"].to_numpy()
            alike = np.flatnonzero(labels[1] == anchor["label"])

            def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                k = positives + 1
                return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

            places, scores = scan(vector, *bounds, alike, keep)
            first = best([], scores, rows["vec_id"].to_numpy()[places], positives + 1)
            yield _found(anchor["vec_id"], rows, places[first], scores[first])

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = (None, None)
        for rows, anchor, vector, bounds in _scans(batches, windows, kind):
            if labels[0] is not rows:
                labels = rows, rows["label"].to_numpy()
            tops = np.array(anchor["scores"])
            floor, ceiling = -(-least * tops // 100), most * tops // 100  # whole scores within the window
            others = np.flatnonzero(labels[1] != anchor["label"])
            places, scores = scan(vector, *bounds, others, lambda low, high: (high >= floor.min()) & (low <= ceiling.max()))
            ids, chosen = rows["vec_id"].to_numpy()[places], []
            for a, b in zip(floor, ceiling, strict=True):
                inside = np.flatnonzero((scores >= a) & (scores <= b))
                chosen.append(inside[best([], scores[inside], ids[inside], negatives)])
            first = np.unique(np.concatenate(chosen))
            yield _found(anchor["vec_id"], rows, places[first], scores[first])

    shape = "anchor_id long, ids array<long>, score long"
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    near = groups.mapInArrow(find_positives, shape).select("anchor_id", F.explode("ids").alias("id"), "score").where("id != anchor_id")
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    pairs = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    spark.read.parquet(asked).join(tops, "vec_id").write.parquet(windows)

    far = groups.mapInArrow(find_negatives, shape).select("anchor_id", F.explode("ids").alias("negative_id"), F.col("score").alias("negative_score"))
    inside = (F.col("negative_score") * 100).between(F.col("positive_score") * least, F.col("positive_score") * most)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    mined = pairs.join(far, "anchor_id").where(inside).withColumn("rank", place).where(F.col("rank") <= negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
