"""Packing documents into training sequences of a fixed length with no padding to speak of.

Documents longer than a sequence first fill whole sequences; what is left of each is its tail.
Tails are packed as in the cutting-stock problem, where rolls are cut by patterns, each a list of
lengths that fill one sequence:

1. Tails are counted by length. The counts are all that the planning needs, whatever the corpus size.
2. A linear program over patterns covers the counts at the least padded length. New patterns come
   from a knapsack over the program's prices (column generation) until none would gain.
3. Each pattern that leaves no padding is used as often as its rounded-down amount says. The
   tails of each length are ranked, and rank r takes the r-th place that the patterns have for it.
4. Tails left over form one stream that is cut at every full sequence; its end is cut at powers of
   two, which need no padding. So only these few tails are cut.

The texts are encoded once, in place, and the ids are written to the shared folder; only counts
are shuffled. NULL and empty texts are documents of just the end id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.encoding import encoder, slices
from tidemart.llm.storage import documents, small, stored

#: Column generation ends once no pattern would save more than this share of its sequence, or after
#: so many knapsacks. Ending early only means that a few more tails are cut.
TOLERANCE = 0.005
ROUNDS = 40


def padded(length: int, capacity: int) -> int:
    """The stored length of a sequence: powers of two stay as they are, others are padded."""
    return length if length & (length - 1) == 0 else capacity


def _best_patterns(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the highest total price of lengths that sum to exactly s, for each s up to
    ``capacity``, and the last length taken for it."""
    value, last = np.full(capacity + 1, -np.inf), np.zeros(capacity + 1, int)
    value[0] = 0.0
    for s in range(1, capacity + 1):
        taken = prices[1 : s + 1] + value[s - 1 :: -1][:s]
        last[s] = 1 + np.argmax(taken)
        value[s] = taken[last[s] - 1]
    return value, last


def _first_patterns(counts: dict[int, int], capacity: int) -> tuple[list[dict[int, int]], np.ndarray]:
    """A first solution: fill a sequence with the longest lengths that fit, use that pattern until
    one of its lengths runs out, and go on without it. So each length has a pattern of its own."""
    left, basis, amounts = dict(sorted(counts.items(), reverse=True)), [], []
    while left:
        pattern, room = {}, capacity
        for k, n in left.items():
            if k <= room and n >= 1:
                pattern[k] = min(room // k, int(n))
                room -= k * pattern[k]
        pattern = pattern or {next(iter(left)): 1}
        amount, out = min((left[k] / n, k) for k, n in pattern.items())
        for k, n in pattern.items():
            left[k] -= n * amount
        del left[out]
        basis.append(pattern)
        amounts.append(amount)
    return basis, np.array(amounts)


def cutting_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Patterns {length: times} and how often to use each so that all counted lengths are covered at
    the least padded length: the linear program's solution, by the revised simplex method."""
    lengths = sorted(k for k, n in counts.items() if n)
    row = {k: i for i, k in enumerate(lengths)}
    basis, amount = _first_patterns({k: counts[k] for k in lengths}, capacity)
    cost = np.array([padded(sum(k * n for k, n in p.items()), capacity) for p in basis], float)
    matrix = np.zeros((len(lengths), len(lengths)))
    for column, pattern in enumerate(basis):
        for k, n in pattern.items():
            matrix[row[k], column] = n
    inverse = np.linalg.inv(matrix)
    target = np.array([padded(s, capacity) if s else 0 for s in range(capacity + 1)], float)
    for _ in range(ROUNDS):
        prices = np.full(capacity + 1, -np.inf)
        dual = cost @ inverse
        prices[lengths] = dual
        value, last = _best_patterns(prices, capacity)
        gains = value - target
        if not lengths or gains.max() <= TOLERANCE * capacity:
            break
        for s in np.argsort(-gains)[:16]:  # one knapsack prices many patterns; each is priced again
            pattern: dict[int, int] = {}
            while s > 0:
                pattern[int(last[s])] = pattern.get(int(last[s]), 0) + 1
                s -= last[s]
            rows, times = [row[k] for k in pattern], np.array(list(pattern.values()), float)
            price = padded(sum(k * n for k, n in pattern.items()), capacity)
            if not rows or (cost @ inverse[:, rows]) @ times - price <= TOLERANCE * capacity:
                continue
            change = inverse[:, rows] @ times
            ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
            out = int(np.argmin(ratio))
            step = ratio[out]
            inverse[out] /= change[out]
            change[out] = 0.0
            rows, columns = np.flatnonzero(change), np.flatnonzero(inverse[out])
            inverse[np.ix_(rows, columns)] -= np.outer(change[rows], inverse[out, columns])
            amount = np.maximum(amount - step * change, 0)
            amount[out], cost[out], basis[out] = step, price, pattern
    return list(zip(basis, amount.tolist(), strict=True))


@dataclass(frozen=True)
class PackingPlan:
    """Where the tail with a given length and rank goes. ``places`` has a row for each run of places
    of one length in one pattern: length, first rank, times in the pattern, first sequence, offset."""

    capacity: int
    places: np.ndarray
    taken: np.ndarray  # by length: tails that go to patterns; those of higher rank go to the stream
    stream: np.ndarray  # by length: where in the stream the first of the others lies
    stream_length: int
    stream_sequence: int
    sequences: int

    @classmethod
    def of(cls, counts: dict[int, int], capacity: int) -> PackingPlan:
        taken, places, sequences = np.zeros(capacity, np.int64), [], 0
        for pattern, amount in cutting_patterns(counts, capacity):
            total, offset = sum(k * n for k, n in pattern.items()), 0
            if (uses := int(amount + 1e-6)) and padded(total, capacity) == total:
                uses = min(uses, *((counts[k] - int(taken[k])) // n for k, n in pattern.items()))
                for k, n in pattern.items():
                    places.append((k, int(taken[k]), n, sequences, offset))
                    taken[k] += uses * n
                    offset += k * n
                sequences += uses
        left = np.array([counts.get(k, 0) - taken[k] for k in range(capacity)]) * np.arange(capacity)
        table = np.array(sorted(places), np.int64).reshape(-1, 5)
        full = int(left.sum()) // capacity
        last = (int(left.sum()) % capacity).bit_count()
        return cls(capacity, table, taken, np.cumsum(left) - left, int(left.sum()), sequences, sequences + full + last)

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of a tail; one piece unless it is cut."""
        if rank < self.taken[length]:
            key = (length << 40) + rank
            at = np.searchsorted((self.places[:, 0] << 40) + self.places[:, 1], key, side="right") - 1
            _, first, times, sequence, offset = self.places[at].tolist()
            use, copy = divmod(rank - first, times)
            return [(length, sequence + use, offset + copy * length)]
        at, found = int(self.stream[length]) + (rank - int(self.taken[length])) * length, []
        while length:
            sequence, offset, room = self._stream_place(at)
            piece = min(length, room)
            found.append((piece, sequence, offset))
            at, length = at + piece, length - piece
        return found

    def _stream_place(self, at: int) -> tuple[int, int, int]:
        """Sequence, offset and room behind a position of the stream."""
        full, rest = divmod(self.stream_length, self.capacity)
        sequence, offset = divmod(at, self.capacity)
        size = self.capacity
        if sequence == full:  # the end: sequences of falling powers of two
            size = 1 << (rest.bit_length() - 1)
            while offset >= size:
                offset, rest, sequence = offset - size, rest - size, sequence + 1
                size = 1 << (rest.bit_length() - 1)
        return self.stream_sequence + sequence, offset, size - offset


def encode_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, the length of its tail, the task that encoded it, the tail's rank among that
    task's tails of equal length, and the full sequences that the task's earlier documents fill."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, full, ranks = TaskContext.get().partitionId(), 0, np.zeros(capacity, np.int64)
        for batch in slices(batches, "text"):
            ids, ends = encoder(tokenizer).batch(batch.column("text"), end_id)
            starts = np.concatenate(([0], ends[:-1]))
            rows = []
            for n in (ends - starts).tolist():
                rows.append((n % capacity, ranks[n % capacity], full))
                ranks[n % capacity] += 1
                full += n // capacity
            tail, rank, before = np.array(rows, np.int64).T
            cuts = pa.py_buffer(np.append(starts * 4, ends[-1] * 4).astype("<i4").tobytes())
            data = pa.Array.from_buffers(pa.binary(), len(ends), [None, cuts, pa.py_buffer(ids.tobytes())])
            columns = [batch.column("doc_id"), pa.array(np.full(len(ends), part)), *map(pa.array, (tail, rank, before)), data]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "tail", "rank", "full_before", "ids"])

    schema = "doc_id long, part long, tail long, rank long, full_before long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs (doc_id, text) into sequences of at most ``capacity`` ids (a power of two).

    One row for each piece: doc_id, start (its document's ids before it), length, ids (binary,
    little-endian 32-bit), doc_tokens, sequence_id and offset in that sequence. Repeated document
    ids stay separate documents. Other columns are not read.
    """
    encoded = stored(encode_documents(docs, tokenizer, capacity, end_id), "packing-ids")
    counted = encoded.groupBy("part", "tail").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("full_before") + F.expr(f"octet_length(ids) div {4 * capacity}")).alias("full")
    )
    counted = stored(counted, "packing-counts")  # a row for each task and tail length
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("part").agg(F.max("full").alias("full"))
    parts = parts.select("part", F.coalesce(F.sum("full").over(before), F.lit(0)).alias("full_base"))
    bases = counted.select("part", "tail", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank_base")).join(parts, "part")
    counts = {r["tail"]: r["n"] for r in counted.groupBy("tail").agg(F.sum("n").alias("n")).collect()}  # one for each length
    plan = PackingPlan.of({k: n for k, n in counts.items() if k}, capacity)
    placed = encoded.join(small(stored(bases, "packing-bases")), ["part", "tail"]).select(
        "doc_id", "tail", (F.col("rank") + F.col("rank_base")).alias("rank"), (F.col("full_before") + F.col("full_base")).alias("full"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            sizes = (pc.binary_length(batch.column("ids")).to_numpy() // 4).tolist()
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "tail", "rank", "full", "ids"))
            rows = []
            for size, doc_id, tail, rank, full, ids in zip(sizes, *columns, strict=True):
                pieces = [(capacity, plan.sequences + full + i, 0) for i in range(size // capacity)]
                start = 0
                for length, sequence, offset in pieces + (plan.pieces(tail, rank) if tail else []):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], size, sequence, offset))
                    start += length
            if rows:
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                arrays = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 ids and lists each piece with a checksum of its ids."""
    pieces = pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
