"""Removal of passages that repeat across a corpus, by sorting suffixes with a difference cover.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a document with a smaller doc_id, or
further forward in the same one. Suffixes need sorting by their first 100 bytes only, so the recursion has a fixed
depth. The steps:

1. Documents are stored in parts of a few MB, each of which later tasks read as a whole.
2. Equal strings have equal smallest hashes of their 32-byte pieces. Strings whose smallest hash occurs once in the
   corpus can't repeat and go no further. Tasks exchange distinct hashes only.
3. Each part sorts its remaining suffixes and settles repeats of its own, so a passage that a third of all documents
   share leaves each part once.
4. What is left is dealt out by smallest hash and sorted again, now across parts.
5. Each part deletes the bytes found.

NULL text counts as empty. Documents without a doc_id count as one document after all others; so do rows that repeat
a doc_id at their own place. An equal start in an equal doc_id isn't earlier, so repeated rows don't delete each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import documents, stored

LENGTH = 100
#: Bytes of a hashed piece.
PIECE = 32
#: Bytes of text in a part, unless one document has more.
PART_BYTES = 2 << 20
#: Parts in a file, all of which a task may hold in memory at once.
FILE_PARTS = 8
#: Bytes of text for each group of hashes.
GROUP_BYTES = 4 << 20
#: Largest reply to all parts that is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Stands for a missing doc_id.
LAST = int(np.iinfo(np.int64).max)

PARTS = "part long, doc_ids binary, known binary, sizes binary, text binary"
HASHES = "part long, bucket long, hashes binary, often binary"
REPLY = "part long, found binary"
PASSAGES = "part long, bucket long, places binary, doc_ids binary, starts binary, sizes binary, text binary"


def dense(names: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks of ``names`` without gaps, and their number."""
    values, ranks = np.unique(names, return_inverse=True)
    return ranks.reshape(names.shape).astype(np.uint64), len(values)


def ahead(names: np.ndarray, steps: int) -> np.ndarray:
    out = np.zeros_like(names)
    out[:, : names.shape[1] - steps] = names[:, steps:]
    return out


def joined(names: np.ndarray, count: int, steps: list[int]) -> tuple[np.ndarray, int]:
    """Names for each name followed by those ``steps`` further on, in the same order as the strings they stand for."""
    if count ** (len(steps) + 1) >= 1 << 64:
        names, count = dense(names)
    out, total = names, count
    for step in steps:
        if total * count >= 1 << 64:
            out, total = dense(out)
        out, total = out * np.uint64(count) + ahead(names, step), total * count
    return out, total


def repeats(text: np.ndarray, at: np.ndarray, age: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the strings of ``length`` bytes that start ``at`` these places of ``text`` equal one of a smaller ``age``.

    Places 1 and 2 modulo 3 are the sample. Its triples are named in sorted order, then triples of names, until names
    cover all but a few bytes. Any two places reach the sample together within two steps, which merges in the rest.
    """
    found = np.zeros(len(at), bool)
    if len(at) < 2:
        return found
    columns = len(text) // 3 + length
    padded = np.zeros(3 * columns + 4, np.uint8)
    padded[: len(text)] = text
    used = np.bincount(padded, minlength=256) > 0
    letters, count = (np.cumsum(used) - 1).astype(np.uint64)[padded], int(used.sum())
    triples = (letters[:-2] * np.uint64(count) + letters[1:-1]) * np.uint64(count) + letters[2:]
    names = np.stack([triples[1::3][:columns], triples[2::3][:columns]])
    count, span = count**3, 3
    while 3 * span <= length - 2:
        names, count = joined(names, count, [span // 3, 2 * span // 3])
        span *= 3
    rest = (length - 2 - span) // 3
    if rest:
        names, count = joined(names, count, [span // 3, rest] if rest > span // 3 else [rest])
    names, _ = dense(names)
    covered = span + 3 * rest

    for left, lead in ((2, 1), (1, 2), (0, 0)):  # all places but those that are ``left`` modulo 3
        chosen = np.flatnonzero(at % 3 != left)
        if len(chosen) < 2:
            continue
        place = at[chosen]
        key = np.zeros(len(place), np.uint64)
        for i in range(lead):
            key = key << np.uint64(8) | padded[place + i]
        sampled = place + lead
        key = key << np.uint64(32) | names[sampled % 3 - 1, sampled // 3]
        for i in range(lead + covered, length):
            key = key << np.uint64(8) | padded[place + i]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))  # neighbours that differ
        ages = age[chosen][order]
        oldest = np.repeat(np.minimum.reduceat(ages, first), np.diff(np.append(first, len(key))))
        found[chosen[order[ages > oldest]]] = True
    return found


def extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - width + done], values[width - done :]) if width > done else values


def smallest_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of 100 bytes the smallest hash of its pieces; and the hashes of all places that are smallest somewhere."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes, done = text.astype(np.uint64) + np.uint64(1), 1
    while done < PIECE:
        hashes = (hashes[:-done] * np.uint64(0xBF58476D1CE4E5B9) + hashes[done:]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        done *= 2
    width = LENGTH - PIECE + 1
    smallest = extremes(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return smallest, hashes[extremes(np.concatenate([edge, smallest, edge]), width, np.maximum) == hashes]


def as_parts(batches: Iterator[pd.DataFrame], part_bytes: int) -> Iterator[pd.DataFrame]:
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0

    def part() -> pd.DataFrame:
        ids, known, texts = zip(*rows)
        columns = {"doc_ids": np.array(ids, np.int64), "known": np.array(known, bool), "sizes": np.array([len(t) for t in texts], np.int64)}
        return pd.DataFrame([{"part": number} | {name: values.tobytes() for name, values in columns.items()} | {"text": b"".join(texts)}])

    for batch in batches:
        for row in zip(batch["doc_id"], batch["known"], batch["text"]):
            if rows and size + len(row[2]) > part_bytes:
                yield part()
                number, rows, size = number + 1, [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield part()


def dealt(values: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and the places of its ``values``."""
    bucket = (values >> np.uint64(7)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(places):
            yield int(bucket[places[0]]), places


def find_passages(row: pd.Series, buckets: int) -> Iterator[tuple]:
    """The passages of one part that may repeat elsewhere, by bucket. What repeats within
    the part itself is settled: its runs are in a bucket of their own, below zero."""
    text, sizes = np.frombuffer(row["text"], np.uint8), np.frombuffer(row["sizes"], np.int64)
    smallest, _ = smallest_hashes(text)
    known = np.sort(answers(row, np.uint64))
    if not len(known) or not len(smallest):
        return
    ends = np.cumsum(sizes)
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    at = np.flatnonzero(np.repeat(among(smallest[first], known), np.diff(np.append(first, len(smallest)))))
    doc = np.searchsorted(ends, at, side="right")
    inside = at + LENGTH <= ends[doc]
    at, doc = at[inside], doc[inside]
    if not len(at):
        return
    ids = np.frombuffer(row["doc_ids"], np.int64)
    start = at - (ends - sizes)[doc]
    covered = cover(at, len(text))
    place = np.cumsum(covered) - 1
    again = repeats(text[covered], place[at], ages(ids, 0)[doc] + start)
    yield row["part"], -1 - row["part"], runs(at[again]).tobytes(), b"", b"", b"", b""

    at, doc, start = at[~again], doc[~again], start[~again]
    breaks = np.append(True, (np.diff(at) != 1) | (np.diff(doc) != 0) | (np.diff(smallest[at]) != 0))
    first = np.flatnonzero(breaks) if len(at) else np.empty(0, np.int64)
    lengths = np.diff(np.append(first, len(at))) + LENGTH - 1
    for bucket, chosen in dealt(smallest[at[first]], buckets):
        places, its = at[first[chosen]], lengths[chosen]
        columns = places, ids[doc[first[chosen]]], start[first[chosen]], its, text[spread(places, its)]
        yield row["part"], bucket, *(c.tobytes() for c in columns)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted."""
    return np.append(known, np.uint64(0))[np.searchsorted(known, values)] == values if len(known) else np.zeros(len(values), bool)


def answers(row: pd.Series, kind: type) -> np.ndarray:
    """What the other parts' tasks found for this part."""
    return np.frombuffer(b"".join(row["found"]) if row["found"] is not None else b"", kind)


def ages(ids: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
    """Numbers in the order of doc_id and start."""
    return np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32 | starts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places from each start on, for its length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def cover(at: np.ndarray, size: int) -> np.ndarray:
    """Which bytes lie in a string that starts at one of these places."""
    started = np.zeros(size + LENGTH, np.int32)
    started[at + LENGTH] = 1
    started = np.cumsum(started)
    return started[LENGTH:] > started[:-LENGTH]


def runs(at: np.ndarray) -> np.ndarray:
    """Pairs of the first place and the length of each run of neighbouring places."""
    at = np.sort(at)
    first = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else np.empty(0, np.int64)
    return np.stack([at[first], np.diff(np.append(first, len(at)))], axis=1).astype(np.int64)


def numbers(column: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def shared_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part those of its hashes that occur at several places of the corpus."""
    values, counts = np.unique(np.concatenate([numbers(rows["hashes"], np.uint64), numbers(rows["often"], np.uint64)]), return_counts=True)
    shared = values[counts > 1]
    found = [own[among(own, shared)].tobytes() for own in (np.frombuffer(h, np.uint64) for h in rows["hashes"])]
    return pd.DataFrame({"part": rows["part"], "found": found})


def later_copies(text: np.ndarray, sizes: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which passages equal an older one from end to end; their strings need no sorting."""
    whole, ends, oldest = text.tobytes(), np.cumsum(sizes).tolist(), {}
    again = np.zeros(len(sizes), bool)
    order = np.argsort(age)
    for i, own in zip(order.tolist(), age[order].tolist()):
        again[i] = oldest.setdefault(whole[ends[i] - sizes[i] : ends[i]], own) < own
    return again


def repeated_across_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of places, by part, whose strings start earlier in another part."""
    if rows["bucket"].iloc[0] < 0:
        return pd.DataFrame({"part": rows["part"], "found": rows["places"]})
    sizes, places, starts = (numbers(rows[name]) for name in ("sizes", "places", "starts"))
    part = np.repeat(rows["part"].to_numpy(), [len(p) // 8 for p in rows["places"]])
    text, age, windows = numbers(rows["text"], np.uint8), ages(numbers(rows["doc_ids"]), starts), sizes - LENGTH + 1
    again = later_copies(text, sizes, age)
    left = np.flatnonzero(~again)
    at = spread((np.cumsum(sizes) - sizes)[left], sizes[left])
    found = repeats(text[at], spread(np.cumsum(sizes[left]) - sizes[left], windows[left]), spread(age[left], windows[left]))
    place = np.concatenate([spread(places[again], windows[again]), spread(places[left], windows[left])[found]])
    part = np.concatenate([np.repeat(part[again], windows[again]), np.repeat(part[left], windows[left])[found]])
    order = np.argsort(part, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(part) else []
    return pd.DataFrame({"part": [part[g[0]] for g in groups], "found": [runs(place[g]).tobytes() for g in groups]}).astype({"part": "int64"})


def without_repeats(row: pd.Series) -> pd.DataFrame:
    """The documents of one part with what is left of their texts."""
    text, sizes = np.frombuffer(row["text"], np.uint8), np.frombuffer(row["sizes"], np.int64)
    found = answers(row, np.int64).reshape(-1, 2)
    gone = cover(spread(found[:, 0], found[:, 1]), len(text))
    ids, known = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["known"], bool)
    out, end = [], 0
    for doc_id, has_id, size in zip(ids, known, sizes):
        here, whole = gone[end : end + size], text[end : end + size]
        spans = np.count_nonzero(np.diff(here.astype(np.int8), prepend=0) == 1)
        out.append((doc_id if has_id else None, size, here.sum(), spans, whole[~here].tobytes()))
        end += size
    out = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], dtype=object)
    return out.astype({"doc_id": "Int64", "n_bytes": "int64", "n_removed": "int64", "n_spans": "int64"})


def told(parts: DataFrame, reply: DataFrame) -> DataFrame:
    """``parts`` with what ``reply`` found for each of them."""
    reply = stored(reply, "passages-reply")
    size = reply.agg(F.sum(F.octet_length("found"))).first()[0] or 0
    each = reply.groupBy("part").agg(F.collect_list("found").alias("found"))  # no more than the part's own places
    return parts.join(F.broadcast(each) if size <= BROADCAST_BYTES else each, "part", "left")


def remove_repeated_passages(docs: DataFrame, part_bytes: int = PART_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the remaining bytes."""
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("known"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    parts = stored(texts.mapInPandas(lambda batches: as_parts(batches, part_bytes), PARTS), "passages-parts", FILE_PARTS)
    buckets = 1 + (parts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, text in zip(batch["part"], batch["text"]):
                values, counts = np.unique(smallest_hashes(np.frombuffer(text, np.uint8))[1], return_counts=True)
                often = counts > 1
                rows = [(part, b, values[p].tobytes(), values[p][often[p]].tobytes()) for b, p in dealt(values, buckets)]
                yield pd.DataFrame(rows, columns=["part", "bucket", "hashes", "often"])

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield pd.DataFrame(find_passages(row, buckets), columns=["part", "bucket", "places", "doc_ids", "starts", "sizes", "text"])

    def remaining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield without_repeats(row)

    shared = parts.select("part", "text").mapInPandas(hashes, HASHES).groupBy("bucket").applyInPandas(shared_hashes, REPLY)
    found = told(parts, shared).mapInPandas(passages, PASSAGES).groupBy("bucket").applyInPandas(repeated_across_parts, REPLY)
    return told(parts, found).mapInPandas(remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = remove_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
