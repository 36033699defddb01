"""Benchmark decontamination: documents that hold a benchmark item, perhaps with small changes.

A document holds an item if some run of its words is within the edit distance that the similarity allows (words
inserted, deleted or replaced; 0.8 allows a fifth of the item's words). The search has three steps:

1. An item within that distance keeps a number of its short runs of words, which follows from the
   distance. Only windows with that many of them can match, so only these are looked at. A window has the
   size of an item.
2. The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks over a window's words and repeats
   each a random number of times, so texts at a small edit distance become sequences that agree in many
   positions. Each table has a random walk of its own and samples one position of its embedding; items that
   share what it finds there with a window may match it. Longer items may differ by more words, which takes
   more tables to find.
3. Each window and item found this way are aligned exactly.

The benchmark must fit on one machine; its size is checked. Documents of any number and length are searched where they
lie, without a shuffle. Words are runs of letters and digits, in lower case. NULL and empty texts, and items without words,
match nothing.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import documents

WORD = re.compile(r"\w+")
#: Megabytes of benchmark text at most. An index takes some 60 times that in every Python worker.
MOST_BENCHMARK_MB = 10
#: Tables for items of each number of words. With one for each word, they missed 1 in 100 matches at the greatest
#: distance that a similarity of 0.8 allows; with three, 1 in 1,000 (items of 5 to 60 words, all kinds of edits).
TABLES_PER_WORD = 3
LEAST_TABLES = 24
#: Windows embedded at a time.
WINDOWS = 256
#: Characters of text split into words at a time, longer single texts apart. Words take some ten times the memory of their text.
SPLIT_AT_ONCE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[str]) -> np.ndarray:
    """A number for each word, the same in every process. Words that share one only cost time."""
    h = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint64, len(words)) * _MIX
    return h ^ (h >> np.uint64(29))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` words."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total = (total ^ hashes[k : k + len(total)]) * _MIX
        total ^= total >> np.uint64(31)
    return total


def embedded_samples(windows: np.ndarray) -> np.ndarray:
    """What each table samples from the CGK embedding of each window; the windows (rows) have n words each.

    An embedding has 3n positions. At each of them the walk either stays at its word or goes on to the next,
    by a random bit that depends on the table, the position and the word.
    """
    rows, n = windows.shape
    tables = max(LEAST_TABLES, TABLES_PER_WORD * n)
    positions = np.sort(np.random.default_rng(n).integers(0, 3 * n, tables))
    walks = np.arange(tables, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    padded = np.hstack([windows, np.zeros((rows, 1), np.uint64)])
    every, at, samples = np.arange(rows)[:, None], np.zeros((rows, tables), np.int64), np.empty((rows, tables), np.uint64)
    for j in range(positions[-1] + 1):
        first, past = np.searchsorted(positions, [j, j + 1])
        words = padded[every, at[:, first:]]
        samples[:, first:past] = words[:, : past - first]
        coin = (words ^ (walks[first:] + np.uint64(j))) * _MIX
        coin = (coin ^ (coin >> np.uint64(32))) * _MIX
        at[:, first:] = np.minimum(at[:, first:] + (coin >> np.uint64(63)).astype(np.int64), n)
    return samples


def fitting_distance(item: list[str], text: list[str]) -> int:
    """The least edit distance between ``item`` and any run of ``text``'s words."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        diagonal, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (word != other))
    return min(row)


class BenchmarkIndex:
    """The tables over a benchmark's items, built in each Python worker."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.words = [WORD.findall(text.lower()) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.allowed = [math.floor((1 - similarity) * len(w) + 1e-9) for w in self.words]
        runs, by_size, self.least = defaultdict(lambda: defaultdict(list)), defaultdict(list), []
        for k, (words, allowed) in enumerate(zip(self.words, self.allowed)):
            # Each edit changes at most q of an item's n - q + 1 runs of q words; the others stay.
            length = next((q for q in (3, 2, 1) if len(words) - q + 1 - q * allowed > 1), 1)
            self.least.append(max(1, len(words) - length + 1 - length * allowed))
            for offset, run in enumerate(_runs(_hashes(words), length).tolist()):
                runs[length][run].append((k, offset))
            if words:
                by_size[len(words)].append(k)
        self.runs = {}
        for length, places in runs.items():
            marks = np.zeros(1 << 22, bool)  # tells most other runs apart before they are looked up
            marks[np.array([*places], np.uint64) >> np.uint64(42)] = True
            self.runs[length] = marks, dict(places)
        self.samples: dict[int, np.ndarray] = {}  # of each item, one value for each table
        for members in by_size.values():
            for at in range(0, len(members), WINDOWS):
                part = members[at : at + WINDOWS]
                self.samples.update(zip(part, embedded_samples(np.stack([_hashes(self.words[k]) for k in part]))))

    def _windows(self, hashed: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """The windows of a text, by size and start, that hold enough of an item's runs in almost the same places, and
        these items. No other item can match there."""
        windows, shifts = defaultdict(set), defaultdict(list)
        for length, (marks, places) in self.runs.items():
            runs = _runs(hashed, length)
            for at in np.flatnonzero(marks[runs >> np.uint64(42)]).tolist():
                for k, offset in places.get(int(runs[at]), ()):
                    shifts[k].append(at - offset)
        for k, found in shifts.items():
            found.sort()
            least = self.least[k]
            for a, b in zip(found, found[least - 1 :]):
                if b - a <= self.allowed[k]:
                    windows[len(self.words[k]), a].add(k)
        return windows

    def matches(self, texts: list[str | None]) -> list[list[int]]:
        """For each text, the ids of the items that it holds."""
        parts = (np.cumsum([len(t or "") for t in texts], dtype=np.int64) // SPLIT_AT_ONCE).tolist()
        found: list[list[int]] = []
        for _, part in groupby(zip(parts, texts), lambda numbered: numbered[0]):
            found += self._matches([text for _, text in part])
        return found

    def _matches(self, texts: list[str | None]) -> list[list[int]]:
        split, by_size = [WORD.findall((t or "").lower()) for t in texts], defaultdict(list)
        for doc, words in enumerate(split):
            hashed = _hashes(words)
            for (size, start), items in self._windows(hashed).items():
                window = np.zeros(size, np.uint64)
                inside = hashed[max(0, start) : max(0, start + size)]
                window[max(0, -start) : max(0, -start) + len(inside)] = inside
                by_size[size].append((doc, start, items, window))
        found: list[set[int]] = [set() for _ in texts]
        for size, windows in by_size.items():
            pairs, reach = set(), size // 4 + 1
            for at in range(0, len(windows), WINDOWS):
                part = windows[at : at + WINDOWS]
                for (doc, start, items, _), sampled in zip(part, embedded_samples(np.stack([w for *_, w in part]))):
                    pairs |= {(doc, k, start) for k in items if (self.samples[k] == sampled).any()}  # they meet in a table
            for doc, k, start in sorted(pairs):
                near = split[doc][max(0, start - reach) : max(0, start + size + reach)]
                if self.ids[k] not in found[doc] and fitting_distance(self.words[k], near) <= self.allowed[k]:
                    found[doc].add(self.ids[k])
        return [sorted(f) for f in found]


def _shared_items(benchmark: DataFrame) -> Broadcast[list[tuple[int, str]]]:
    """The items of ``benchmark``, sent to all executors."""
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    if size > MOST_BENCHMARK_MB << 20:
        raise ValueError(f"the benchmark has {size >> 20} MB of text; search it in parts of {MOST_BENCHMARK_MB} MB at most")
    return benchmark.sparkSession.sparkContext.broadcast(sorted(map(tuple, benchmark.distinct().collect())))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, items) for each row of ``docs`` that holds items of ``benchmark`` (item_id, text)."""
    items = _shared_items(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items.value, similarity)
        for batch in batches:
            found = pa.array(index.matches(batch["text"].to_pylist()), pa.list_(pa.int64()))
            found = pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "items"])
            yield found.filter(pc.greater(pc.list_value_length(found["items"]), 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, items array<long>")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Each row is judged by its own
    text, whatever its doc_id."""
    items = _shared_items(benchmark)

    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = BenchmarkIndex(items.value, similarity)
        for text in texts:
            yield pd.Series([not found for found in index.matches(text.tolist())], dtype=bool)

    return docs.where(clean("text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return find_benchmark_items(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
