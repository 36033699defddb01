from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidemart.llm.repeated_passages import LENGTH, remove_repeated_passages, repeats


def expected(rows):
    first = {}
    texts = [(float("inf") if r.doc_id is None else r.doc_id, (r.text or "").encode(), r.doc_id) for r in rows]
    for order, text, _ in texts:
        for i in range(len(text) - LENGTH + 1):
            s = text[i : i + LENGTH]
            first[s] = min(first.get(s, (order, i)), (order, i))
    out = []
    for order, text, doc_id in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i : i + LENGTH]] < (order, i):
                gone[i : i + LENGTH] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def removed(docs, *sizes):
    return sorted(((*r[:4], bytes(r[4])) for r in remove_repeated_passages(docs, *sizes).collect()), key=repr)


@pytest.mark.parametrize("length", [5, 11, 29, 47, 100])
def test_sorted_strings_match_a_dictionary(length):
    draw = np.random.default_rng(length)
    piece = draw.integers(0, 3, 150, np.uint8)
    text = np.concatenate([np.append(draw.integers(0, 256, draw.integers(0, 9), np.uint8), piece[draw.integers(0, 30) :]) for _ in range(30)])
    at = np.flatnonzero(draw.random(len(text) - length + 1) < 0.8)
    age = draw.integers(0, 500, len(at))
    oldest = {}
    for i, a in zip(at, age):
        s = text[i : i + length].tobytes()
        oldest[s] = min(oldest.get(s, a), a)
    want = [oldest[text[i : i + length].tobytes()] < a for i, a in zip(at, age)]
    assert repeats(text, at, age, length).tolist() == want
    assert any(want)


@pytest.mark.parametrize("part_bytes", [700, 1 << 20])
def test_removal_matches_brute_force(spark, part_bytes):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé東", k=draw.randint(2, 9))) for _ in range(400)]
    shared = [" ".join(draw.choices(words, k=40)) for _ in range(5)]
    rows = []
    for i in range(80):
        pieces = [" ".join(draw.choices(words, k=draw.randint(0, 30))) if draw.random() < 0.6 else draw.choice(shared)[draw.randint(0, 40) :] for _ in range(4)]
        rows.append((draw.choice([i, i, i, 3, None]), " ".join(pieces), "x", i))
    rows += [(2**60 + 1, shared[0], None, 1), (500, "x" * 99, None, 1), (501, "x" * 100, None, 1), (502, "x" * 300, None, 1), *rows[:3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, found int")

    assert removed(docs, part_bytes, 4000) == expected(docs.collect())


def test_odd_rows(spark, odd_docs):
    assert removed(odd_docs) == expected(odd_docs.collect())
    assert removed(odd_docs.limit(0)) == []


def test_a_file_holds_few_parts(spark):
    docs = spark.range(50, numPartitions=1).selectExpr("id AS doc_id", "repeat(char(65 + id % 26), 200) AS text")
    files = [f.removeprefix("file://") for f in remove_repeated_passages(docs, 200).inputFiles() if "passages-parts" in f]
    rows = [pq.read_metadata(f).num_rows for f in files]
    assert sum(rows) == 50 and max(rows) <= 8
