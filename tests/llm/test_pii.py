from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from tidemart.llm.pii import base_spans, candidates, find_personal_data, labeler_reliabilities, luhn, personal_data

# All addresses and numbers here are made up.
TEXT = "été jo.x+1@mail.example.com, 10.0.0.255 and 10.0.0.256; card 4111 1111-1111 1111 or 4111111111111112, +49 (30) 1234-567."


def test_exact_patterns():
    assert [(k, TEXT[a:b]) for k, a, b in base_spans(TEXT)] == [
        ("email", "jo.x+1@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+49 (30) 1234-567"),
    ]
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_reliabilities_recover_the_labelers():
    draw = np.random.default_rng(1)
    truth = draw.random(20000) < 0.4
    right = np.array([0.95, 0.8, 0.7])
    votes = np.where(draw.random((20000, 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random(votes.shape) < 0.2] = -1
    rows, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    personal, rates = labeler_reliabilities(rows, counts.astype(float))
    assert np.allclose(rates[1], right, atol=0.05) and np.allclose(1 - rates[0], right, atol=0.05)
    assert np.mean((personal[which.ravel()] > 0.5) == truth) > 0.9


def test_documents(spark, odd_docs):
    made_up = [(20 + i, TEXT + " Please call 030 1234 5678 or mail jo (at) example.org", None, None) for i in range(30)]
    made_up += [(60 + i, "order 12 34 56 and page 100 200 300", None, None) for i in range(30)]
    docs = odd_docs.union(spark.createDataFrame(made_up, odd_docs.schema))
    found = find_personal_data(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        inside = 20 <= (r.doc_id or 0) < 50
        assert [(s.kind, s.start, s.end) for s in r.spans if s.base] == (base_spans(TEXT) if inside else [])
        assert not r.spans or inside
        assert r.spans == sorted(r.spans, key=lambda s: (["email", "ip", "card", "phone"].index(s.kind), s.start))
    added = {made_up[0][1][s.start : s.end] for r in found for s in r.spans if not s.base}
    assert "030 1234 5678" in added and "jo (at) example.org" in added
    assert find_personal_data(odd_docs.limit(0)).count() == 0


def test_digests(spark, scratch):
    rows = [(1, TEXT), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data(spark, scratch).collect()}
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base_spans(TEXT))
    assert tuple(found[1][1:6]) == (1, 1, 1, 1, hashlib.sha256(listed.encode()).hexdigest())
    assert tuple(found[2][1:]) == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_exact_patterns_match_a_plain_search():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        return kind == "email" or (16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15)

    draw = random.Random(8)
    pieces = ["a", "b_c", "@", "@", ".", ".", "-", "+", " ", "1", "25", "4111 1111-1111 1111", "300", "é", "(", "x@y.z", "+49 30 12345"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(25)))
        assert base_spans(text) == [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if fits(k, m[0])], text


def test_long_runs_take_little_time():
    start = time.monotonic()
    for text in ("a" * 1_000_000 + "(at)", "1" * 1_000_000, "a" * 1_000_000 + "@", "@" * 1_000_000, "1.1." * 250_000, "(at)" * 250_000, "030 1234 5678, " * 20_000):
        candidates(text)
    assert time.monotonic() - start < 20


def test_ids_stay_exact_beside_missing_ones(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    docs = spark.createDataFrame([(i, "a@b.example") for i in ids], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in find_personal_data(docs).collect()} == set(ids)
