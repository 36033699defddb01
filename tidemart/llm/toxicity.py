"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over terms: whole words, and starts of words, so that inflected forms and compounds count
together. Its score is a vote of the examples with the highest cosine, nearer ones counting more, and the votes are
calibrated on the examples themselves, each judged without its own label. The nearest examples come back as evidence.

All words of the examples are looked at, whatever their length or number. Those count that mostly occur in toxic
examples, and do so more often than chance explains (see ``_telling_terms``), so ordinary prose doesn't drown them.

Examples with equal vectors are one entry that votes for all of them. Entries lie in an inverted
index cut into blocks that store each term's largest weight. A search visits blocks by the score
they could reach at most, and stops when no block can beat the nearest found, so results are exact.

The examples are a bounded sample of the labelled documents; terms come from it. Document
frequencies are counted over all documents. Every vector also has a constant component, so texts
without any such term resemble each other; NULL and empty texts are among them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import exp, lgamma, log

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import documents, stored

WORD = re.compile(r"\w+")
#: A word's terms are its starts of these lengths, and the whole word, marked with a blank.
STARTS = (4, 6, 8)
#: Labelled documents that serve as examples at most.
EXAMPLES = 20_000
#: A term counts if chance explains at most this share of the terms that are as telling.
CHANCE = 0.3
NEIGHBOURS = 25
BLOCK = 64
#: Terms that a task counts before it passes the counts on.
TERMS_IN_MEMORY = 100_000

TermCounts = tuple[tuple[int, int], ...]


class TermFinder:
    """Counts given terms in texts, in one pass over each."""

    def __init__(self, terms: list[str]):
        self.found = ahocorasick.Automaton()
        for term in {t.rstrip(" ") for t in terms}:
            ids = [(k, len(term), t.endswith(" ")) for k, t in enumerate(terms) if t.rstrip(" ") == term]
            self.found.add_word(term, ids)
        self.found.make_automaton()
        self.empty = not terms

    def counts(self, text: str | None) -> TermCounts:
        """((term, times), ...) in order of terms."""
        if self.empty or not text:
            return ()
        text, times = text.lower(), Counter()
        for last, ids in self.found.iter(text):
            for term, length, whole in ids:
                if not _in_word(text, last - length) and not (whole and _in_word(text, last + 1)):
                    times[term] += 1
        return tuple(sorted(times.items()))


def _in_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")


class NearestExamples:
    """The index over examples, and the calibration of its votes."""

    def __init__(self, examples: list[tuple[int, TermCounts, int]], frequencies: np.ndarray, documents: int):
        """``examples``: (doc_id, ((term, times), ...), label); ``frequencies``: documents that hold each term."""
        weights = np.log((documents + 1) / (frequencies + 1)) + 1
        self.weights = np.append(weights, weights.mean() if len(weights) else 1.0)  # the last is the constant component
        groups = defaultdict(list)
        for doc_id, counts, label in examples:
            groups[counts].append((doc_id, label))
        keys = sorted(groups)
        self.first = [min(groups[k])[0] for k in keys]
        self.size = np.array([len(groups[k]) for k in keys], float)
        self.toxic = np.array([sum(label for _, label in groups[k]) for k in keys], float)
        blocks = max(1, -(-len(keys) // BLOCK))
        self.largest = np.zeros((len(self.weights), blocks))
        self.postings: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        lists = defaultdict(list)
        for entry, counts in enumerate(keys):
            for term, weight in zip(*self._vector(counts)):
                lists[term, entry // BLOCK].append((entry % BLOCK, weight))
        for (term, block), rows in lists.items():
            entries, weights = zip(*rows)
            self.postings[term, block] = np.array(entries), np.array(weights)
            self.largest[term, block] = max(weights)
        self.known: dict[tuple, tuple[float, list[int]]] = {}
        self._calibrate(keys)

    def _vector(self, counts: TermCounts) -> tuple[list[int], np.ndarray]:
        terms = [*(t for t, _ in counts), len(self.weights) - 1]
        values = self.weights[terms] * (1 + np.log([*(n for _, n in counts), 1]))
        return terms, values / np.linalg.norm(values)

    def nearest(self, counts: TermCounts) -> list[tuple[float, int]]:
        """(cosine, entry) of the nearest entries that together hold NEIGHBOURS + 1 examples."""
        terms, values = self._vector(counts)
        bounds = values @ self.largest[terms]
        found: list[tuple[float, int]] = []
        for block in np.argsort(-bounds):
            if found and self._enough(found) and bounds[block] <= found[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for term, value in zip(terms, values):
                if (term, block) in self.postings:
                    entries, weights = self.postings[term, block]
                    scores[entries] += value * weights
            rows = range(block * BLOCK, min((block + 1) * BLOCK, len(self.size)))
            found = sorted([*found, *zip(scores.tolist(), rows)], key=lambda x: (-x[0], x[1]))
            total = np.cumsum([self.size[e] for _, e in found])
            found = found[: int(np.searchsorted(total, NEIGHBOURS + 1)) + 1]
        return found

    def _enough(self, found: list[tuple[float, int]]) -> bool:
        return sum(self.size[e] for _, e in found) > NEIGHBOURS

    def _vote(self, found: list[tuple[float, int]], without: tuple[int, int] | None = None) -> float:
        """The weighted share of toxic ones among the nearest examples; ``without`` leaves out one (entry, label). Of an
        entry that stands for more examples than are still wanted, only so many vote, split like all of its examples."""
        votes = toxic = 0.0
        wanted = NEIGHBOURS
        for cosine, entry in found:
            own = without is not None and without[0] == entry
            size = self.size[entry] - own
            if size and wanted:
                voting = min(size, wanted)
                wanted -= voting
                weight = voting / (0.05 + 1 - min(cosine, 1.0))
                votes += weight
                toxic += weight * (self.toxic[entry] - (without[1] if own else 0)) / size
        return toxic / votes if votes else float(self.toxic.sum() / max(1, self.size.sum()))

    def _calibrate(self, keys: list[TermCounts]) -> None:
        """Isotonic regression of the examples' labels on their votes (pool adjacent violators)."""
        rows = []
        for entry, counts in enumerate(keys):
            found = self.nearest(counts)
            for label, n in ((1, self.toxic[entry]), (0, self.size[entry] - self.toxic[entry])):
                if n:
                    rows.append((self._vote(found, (entry, label)), label * n, n))
        pools: list[list[float]] = []
        for vote, toxic, n in sorted(rows):
            pools.append([vote * n, toxic, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        self.votes = [p[0] / p[2] for p in pools] or [0.0]
        self.shares = [p[1] / p[2] for p in pools] or [0.0]

    def score(self, counts: TermCounts) -> tuple[float, list[int]]:
        """The probability that a text is toxic, and the doc_ids of the nearest examples."""
        if counts not in self.known:
            found = self.nearest(counts) if len(self.size) else []
            if len(self.known) > 200_000:
                self.known.clear()
            share = float(np.interp(self._vote(found), self.votes, self.shares))
            self.known[counts] = share, [self.first[e] for _, e in found[:3]]
        return self.known[counts]


def _terms_of(word: str) -> list[str]:
    return [word[:n] for n in STARTS if len(word) >= n] + [word + " "]


def _more_than_chance(cells: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Which kinds of terms are telling. ``cells`` holds (texts, toxic texts, terms): how many terms occur in so many
    texts. Terms are compared with those that occur in equally many texts: if toxic and harmless texts used them alike,
    the number of terms with as many toxic texts would follow the binomial distribution."""
    toxic = sum(k * c for _, k, c in cells) / max(1, sum(n * c for n, _, c in cells))
    by_texts = defaultdict(list)
    for n, k, c in cells:
        by_texts[n].append((k, c))
    telling = []
    for n, counts in by_texts.items():
        terms, as_telling = sum(c for _, c in counts), 0
        for k, c in sorted(counts, reverse=True):
            as_telling += c
            if 2 * k < n:
                break
            chance = sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(toxic) + (n - i) * log(1 - toxic)) for i in range(k, n + 1)) if toxic < 1 else 1
            if terms * chance <= CHANCE * as_telling:
                telling.append((n, k))
    return telling


def _telling_terms(examples: DataFrame) -> list[str]:
    """The terms that mostly occur in toxic examples, more often than by chance. Copies of a text are weaker
    evidence than different texts: 1 counts once, 2 twice, 4 three times, and so on. Where the start of a word tells,
    longer starts and whole words add nothing and are left out."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def counted() -> Iterator[pd.DataFrame]:
            for label, terms in found.items():
                yield pd.DataFrame({"term": pd.Series(list(terms), dtype=object), "toxic": label, "n": list(terms.values())})
                terms.clear()

        for frame in frames:
            for text, label, copies in zip(frame["text"], frame["toxic"], frame["copies"]):
                terms = {t for w in set(WORD.findall((text or "").lower())) for t in _terms_of(w)}
                for _ in range(copies.bit_length()):
                    found[label].update(terms)
                if len(found[0]) + len(found[1]) > TERMS_IN_MEMORY:
                    yield from counted()
        yield from counted()

    texts = examples.groupBy("text", "toxic").agg(F.count(F.lit(1)).alias("copies"))
    by_term = texts.mapInPandas(count, "term string, toxic int, n long").groupBy("term")
    by_term = stored(by_term.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("k")).where("n > 1"), "toxicity-terms")
    cells = [tuple(r) for r in by_term.groupBy("n", "k").count().collect()]  # pairs of counts up to EXAMPLES; few are taken
    telling = examples.sparkSession.createDataFrame(_more_than_chance(cells), "n long, k long")
    chosen = {r["term"] for r in by_term.join(F.broadcast(telling), ["n", "k"]).select("term").collect()}
    return sorted(t for t in chosen if not any(t[:n] in chosen for n in STARTS if n < len(t)))


def _learn(docs: DataFrame, labels: DataFrame) -> Broadcast[tuple[list[str], NearestExamples]]:
    """The terms and the index over the labelled documents, sent to all executors."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(EXAMPLES), "toxicity-labels")
    examples = stored(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    terms = _telling_terms(examples)

    def frequency(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, found, texts = TermFinder(terms), np.zeros(len(terms), np.int64), 0
        for frame in frames:
            texts += len(frame)
            for text in frame["text"]:
                found[[t for t, _ in finder.counts(text)]] += 1
        yield pd.DataFrame({"term": np.arange(-1, len(terms)), "n": [texts, *found]})

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(terms)
        for frame in frames:
            rows = [finder.counts(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "terms": [[t for t, _ in r] for r in rows], "times": [[n for _, n in r] for r in rows]})

    sums = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(frequency, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    learned = examples.mapInPandas(describe, "doc_id long, toxic int, terms array<int>, times array<int>").collect()  # EXAMPLES short rows, or one for each row that repeats a doc_id
    rows = sorted((r["doc_id"], tuple(zip(r["terms"], r["times"])), r["toxic"]) for r in learned)
    frequencies = np.array([sums.get(k, 0) for k in range(len(terms))], float)
    return docs.sparkSession.sparkContext.broadcast((terms, NearestExamples(rows, frequencies, sums.get(-1, 0))))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, score (0 to 1), predicted (1 from 0.5 on) and evidence (doc_ids
    of the nearest examples). Only ``labels`` (doc_id, toxic; NULLs are ignored) are learned from."""
    learned = _learn(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, index = learned.value
        finder = TermFinder(terms)
        for batch in batches:
            found = [index.score(finder.counts(t.as_py())) for t in batch["text"]]
            scores = np.array([s for s, _ in found], float)
            evidence = pa.array([e for _, e in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype("int32")), evidence], ["doc_id", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns. Each row is judged by its
    own text, whatever its doc_id."""
    learned = _learn(docs, labels)

    @F.pandas_udf("boolean")
    def harmless(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, index = learned.value
        finder = TermFinder(terms)
        for text in texts:
            yield pd.Series([index.score(finder.counts(t))[0] < 0.5 for t in text], dtype=bool)

    return docs.where(harmless("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents, learning from four fifths of the labels; the rest can measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    scores = score_toxicity(documents(spark, folder), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
