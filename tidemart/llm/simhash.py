"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

A bit of a fingerprint is 1 if it is 1 in over half of the hashes of a text's word shingles, so
similar texts get similar fingerprints. Fingerprints within ``radius`` bits of each other link, and
linked documents form a component.

Documents with equal fingerprints are one node, however many they are. To find links, the 64 bits
are cut into bands. Two fingerprints within the radius differ in at most that many bands, so they
agree on all bits of some choice of the others, and meet in the bucket of that choice. A bucket's
fingerprints agree outside ``radius`` bands, which bounds their number. Inside it they are compared bit-sliced: one bit string for each
bit position, over all of the bucket's fingerprints; carry-save counters add up the differing bits
of many fingerprints at once, and a block ends early once all of them are too far away. A bucket returns
a forest that connects the same fingerprints as its links do, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemart.llm.components import connected_components
from tidemart.llm.storage import documents, small, stored

#: Bands of 8 bits: with a radius of 2, a bucket's fingerprints agree on 48 bits.
BANDS = 8
#: Fingerprints compared with a whole bucket at a time.
BLOCK = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of a whole text, 0 if it has no words; A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    pairs = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int, *columns: Column) -> DataFrame:
    """(doc_id, ``columns``, fingerprint) of every row; NULL texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.int64, len(batch))
            yield batch.drop_columns(["text"]).append_column("fingerprint", pa.array(values))

    rows = docs.select("text", F.col("doc_id").cast("long"), *columns)
    return rows.mapInArrow(compute, StructType([*rows.schema[1:], StructField("fingerprint", LongType())]))


def links_within(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A forest over distinct ``values`` (unsigned 64-bit) that connects those within ``radius`` bits."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = bits[:, np.ptp(bits, axis=0) > 0]  # positions where all agree add nothing
    planes = np.packbits(bits, axis=0).T  # one bit string for each position
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    forest = []
    for start in range(0, len(values), BLOCK):
        flips = -bits[start : start + BLOCK].astype(np.uint8)  # 255 where a query's bit is 1
        counters = np.zeros((radius.bit_length() + 1, len(flips), planes.shape[1]), np.uint8)
        far = np.zeros(counters.shape[1:], np.uint8)
        for position, plane in enumerate(planes):
            carry = plane[None, :] ^ flips[:, position, None]
            for digit in counters:
                digit ^= carry
                carry = carry & ~digit
            far |= carry | _above(counters, radius)
            if position % 8 == 7 and far.min() == 255:
                break
        near = np.unpackbits(~far, axis=1, count=len(values))
        for i, j in zip(*np.nonzero(near)):
            a, b = find(start + int(i)), find(int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                forest.append((start + int(i), int(j)))
    return forest


def _above(counters: np.ndarray, radius: int) -> np.ndarray:
    """Bit strings that tell which counters exceed ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], 255)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def _classes(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, component, component_id) of all fingerprints: a component is named by one of its fingerprints, and
    by its smallest doc_id, if any."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-nodes")

    width = 64 // BANDS
    masks = [sum(((1 << width) - 1) << (width * b) for b in kept) for kept in combinations(range(BANDS), BANDS - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)]))
    buckets = nodes.select("fingerprint", choices.alias("bucket")).groupBy("bucket.choice", "bucket.bits")
    buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1").select("members")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for members in frame["members"]:
                found += [(members[i], members[j]) for i, j in links_within(np.array(members, np.int64).view("<u8"), radius)]
            yield pd.DataFrame(found, columns=["a", "b"])

    links = buckets.mapInPandas(compare, "a long, b long")
    # Fingerprints become nodes by value; each component is then named for its smallest document.
    parts = stored(connected_components(links), "simhash-components").withColumnRenamed("node", "fingerprint")
    named = nodes.join(parts, "fingerprint")
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = stored(named.join(names, "component").select("fingerprint", "component", "component_id"), "simhash-linked")
    component = F.coalesce("component", "fingerprint").alias("component")
    classes = nodes.join(linked, "fingerprint", "left").select("fingerprint", component, F.coalesce("component_id", "first").alias("component_id"))
    return small(stored(classes, "simhash-classes"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row for each row of ``docs``: doc_id, fingerprint (long) and component_id, the smallest doc_id
    that links lead to. Texts without words have fingerprint 0 and link like others. Rows without a doc_id
    name no component, but link others."""
    prints = stored(fingerprints(docs, shingle), "simhash")
    return prints.join(_classes(prints, radius), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: that with the smallest doc_id. Rows are told apart
    by doc_id and text, so a repeated or missing doc_id neither saves a copy nor removes another text."""
    digest = F.md5(F.coalesce("text", F.lit("")))
    prints = stored(fingerprints(docs, shingle, digest.alias("digest")), "simhash")
    rows = prints.join(_classes(prints, radius), "fingerprint").groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("times"))
    rows = stored(rows, "simhash-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = rows.groupBy("component").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    others = rows.join(small(stored(first, "simhash-first")), "component").where(order != F.col("first"))

    def same_row(keys: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(keys["_doc_id"]) & (digest_of_docs == keys["_digest"])

    def keys(df: DataFrame, purpose: str) -> DataFrame:
        return small(stored(df.select(F.col("doc_id").alias("_doc_id"), F.col("digest").alias("_digest")).distinct(), purpose))

    digest_of_docs = F.md5(F.coalesce(docs["text"], F.lit("")))
    others = keys(others, "simhash-others")
    kept = docs.join(others, same_row(others), "left_anti")
    repeated = keys(rows.where("times > 1"), "simhash-repeated")
    if repeated.isEmpty():
        return kept
    free = "_" * (1 + max(map(len, docs.columns)))  # a column name that ``docs`` doesn't have
    once = kept.join(repeated, same_row(repeated), "left_semi").withColumn(free, digest).dropDuplicates(["doc_id", free]).drop(free)
    return kept.join(repeated, same_row(repeated), "left_anti").unionByName(once)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
