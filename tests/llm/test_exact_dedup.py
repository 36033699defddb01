from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemart.llm.exact_dedup import drop_exact_copies, find_exact_copies


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    out = []
    for text, members in groups.items():
        best = max(members, key=lambda r: (len(r.text or ""), r.doc_id is not None, -(r.doc_id or 0))).doc_id
        out += [(r.doc_id, hashlib.sha256(text.encode()).hexdigest(), best, len(members), r.doc_id == best) for r in members]
    return sorted(out, key=repr)


def made_up(spark):
    texts = ["a b", "ab ", "a\tb\n", None, "", "  ", "c d", "cd", "long " * 5000, "a b", "été", "ét é"]
    rows = [(i, t, "x", i) for i, t in enumerate(texts * 3)] + [(None, "a b", None, 1), (None, "zz", None, 2), (5, "  ", "y", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, size int")


@pytest.mark.parametrize("weak", [False, True])
def test_copies_match_a_plain_grouping(spark, weak):
    docs = made_up(spark)
    found = find_exact_copies(docs, lambda t: (F.crc32(t.cast("binary")) % 2).cast("string")) if weak else find_exact_copies(docs)
    got = [tuple(r) for r in found.collect()]
    want = expected(docs.collect())
    if weak:  # a digest that different texts share doesn't join them
        got, want = ([(r[0], *r[2:]) for r in rows] for rows in (got, want))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_row_stays_for_each_text(spark):
    kept = drop_exact_copies(made_up(spark))
    assert kept.columns == ["doc_id", "text", "digest", "size"]
    rows = {(r.doc_id, re.sub(r"[\x20\x09-\x0D]", "", r.text or "")) for r in kept.where("doc_id is not null").collect()}
    assert len({text for _, text in rows}) == len(rows) == 6


def test_a_copy_takes_no_other_row_along(spark):
    rows = [(1, "same"), (None, "sa me"), (None, "other"), (None, "other"), (None, "third"), (7, "same"), (7, "fourth"), (8, "fifth"), (8, "fifth")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, _row int")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("fifth", 8), ("fourth", 7), ("other", None), ("sa me", None), ("third", None)]


def test_no_rows(spark):
    assert find_exact_copies(made_up(spark).limit(0)).count() == 0
