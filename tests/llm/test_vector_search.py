from __future__ import annotations

import math
import random

import pytest

from tidemart.llm.vector_search import nearest_vectors, top_matches
from tidemart.llm.vectors import number_type, whole_vectors


def plain_search(rows, queries, k):
    """(query, rank, row, score) by scoring every pair in whole numbers."""
    whole = lambda v: [math.floor(256 * x) for x in v]
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    found = []
    for q, v in queries:
        if q is None or not usable(v):
            continue
        scored = [(-sum(a * b for a, b in zip(whole(v), whole(w))), i) for i, w in rows if i is not None and i != q and usable(w) and len(w) == len(v)]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def vectors(draw, n, size):
    return [(k, [draw.gauss(0, 0.2) for _ in range(size)]) for k in range(n)]


def test_equals_scoring_every_pair(spark):
    draw = random.Random(1)
    rows = vectors(draw, 600, 12)
    common = rows[3][1]
    rows += [(1000 + k, common) for k in range(300)]  # one vector that a third of all rows hold
    rows += [(2000, [0.0] * 12), (2001, [-v for v in common]), (2**60 + 1, common), (2**60 + 3, rows[5][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    rows = [tuple(r) for r in df.collect()]  # as 32-bit numbers
    queries = [r for r in rows if r[0] % 10 == 0 or r[0] > 2**59]
    asked = df.where("vec_id % 10 = 0 or vec_id > 1 << 59")
    assert sorted(map(tuple, top_matches(df, asked, 4).collect())) == plain_search(rows, queries, 4)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 2.0], "x"), (0, [1.0, 2.0], "repeated"), (50, [0.5, None], "x"), (100, None, None), (150, [float("nan"), 1.0], "x"),
        (200, [float("-inf"), 1.0], "x"), (None, [1.0, 1.0], "x"), (1, [3.0, 1.0], None), (2, [3.0, 1.0], "x"), (250, [1.0, 2.0, 3.0], "x"),
        (300, [], "x"), (350, [], "x"), (3, [-1e6, 1e6], "x"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    want = plain_search([r[:2] for r in rows if r[2] != "repeated"], [r[:2] for r in rows if r[2] != "repeated" and r[0] is not None and r[0] % 50 == 0], 5)
    assert sorted(map(tuple, top_matches(df, df.where("vec_id % 50 = 0"), 5).collect())) == want
    assert top_matches(df.limit(0), df, 5).count() == top_matches(df, df.limit(0), 5).count() == 0


def test_large_numbers_stay_exact(spark):
    big = lambda v: whole_vectors(spark.createDataFrame([(1, [v, v])], "vec_id long, embedding array<double>"), "embedding")
    assert [number_type(big(v)) for v in (1.0, 1e4, 1e6)] == ["float32", "float64", "int64"]
    with pytest.raises(ValueError):
        number_type(big(1e10))


def test_job_over_a_folder(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    found = nearest_vectors(spark, f"{data_root}/odd")
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == plain_search(rows, [r for r in rows if r[0] % 50 == 0], 5)
