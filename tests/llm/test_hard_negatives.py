from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm.hard_negatives import mine_hard_negatives, scan


def plain_mining(rows, anchors):
    """The same by scoring every pair in whole numbers: 5 positives, and 5 negatives within 80 to 100 percent."""
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, v, label in (r for r in usable if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, c) for i, w, c in usable if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, i) for n, i, c in scored if c != label and -80 * p <= -100 * n <= -100 * p]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside[:5], 1)]
    return sorted(found)


def test_scan_equals_plain_scores():
    draw = np.random.default_rng(2)
    columns = draw.integers(-90, 90, (30, 400)).astype("float32")
    anchor = draw.integers(-90, 90, 30).astype("float32")
    scores = anchor @ columns
    low, high = np.quantile(scores, [0.9, 0.95])
    bounds = columns.min(1), columns.max(1)
    rows, found = scan(anchor, columns, *bounds, np.arange(0, 400, 2), lambda least, most: (most >= low) & (least <= high))
    assert rows.tolist() == [k for k in range(0, 400, 2) if low <= scores[k] <= high]
    assert found.tolist() == scores[rows].tolist()


def test_equals_scoring_every_pair(spark):
    draw = random.Random(4)
    centre = [[draw.gauss(0, 0.2) for _ in range(16)] for _ in range(3)]
    near = lambda: [x + draw.gauss(0, 0.1) for x in draw.choice(centre)]
    rows = [(k, near(), draw.randrange(4)) for k in range(500)]
    rows += [(1000 + k, centre[0], k % 4) for k in range(250)]  # one vector that a third of all rows hold
    rows += [(2000, None, 1), (2010, [0.1] * 15 + [None], 1), (2020, centre[1], None), (2030, [float("inf")] * 16, 2), (2040, [0.5, 0.5], 1), (2050, [0.0] * 16, 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    rows = [tuple(r) for r in df.collect()]  # as 32-bit numbers
    got = sorted(map(tuple, mine_hard_negatives(df, df.where("vec_id % 10 = 0")).collect()))
    want = plain_mining(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert got == want and len(want) > 500


def test_clashing_columns_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 1.0], "a", 5), (1, [1.0, 1.0], "a", 6), (2, [1.0, 0.9], "a", 5), (3, [0.9, 0.9], "b", None), (None, [1.0, 1.0], "b", 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kind string, score int")
    found = mine_hard_negatives(df.withColumn("label", F.lit(None)), df.where("vec_id = 1"), label="kind")
    assert [tuple(r)[:4] for r in found.collect()] == [(1, 2, 1, 3)]
    df = df.withColumnRenamed("kind", "label")
    assert mine_hard_negatives(df.limit(0), df).count() == mine_hard_negatives(df, df.limit(0)).count() == 0
