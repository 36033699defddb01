from __future__ import annotations

import random

import numpy as np
import xxhash

from tidemart.llm.components import connected_components
from tidemart.llm.simhash import drop_near_duplicates, fingerprint, links_within, near_duplicates, simhash_components


def plain_components(values, radius):
    """Component of each value by comparing all pairs."""
    name = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    return name


def test_fingerprint_by_hand():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a bé c", "bé c d", "c d e")]
    want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 1.5)
    assert fingerprint(" A bé\tC d\n e", 3) % 2**64 == want
    assert fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_bit_sliced_links_equal_all_pairs():
    draw = random.Random(3)
    for radius in (1, 2, 3):
        base = [draw.getrandbits(64) for _ in range(12)]
        values = sorted({b ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) % 2**64 for b in base for _ in range(30)})
        forest = links_within(np.array(values, "<u8"), radius)
        assert all((values[i] ^ values[j]).bit_count() <= radius for i, j in forest)
        name = list(range(len(values)))
        for i, j in forest:
            old, new = max(name[i], name[j]), min(name[i], name[j])
            name = [new if n == old else n for n in name]
        assert name == plain_components(values, radius)


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_match_all_pairs(spark, odd_docs):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [[draw.choice(words) for _ in range(400)] for _ in range(12)]
    rows = []
    for k in range(90):  # near copies: a few changed words
        text = list(texts[k % 12])
        for _ in range(k % 4):
            text[draw.randrange(400)] = "changed"
        rows.append((1000 - k, " ".join(text), None, None))
    docs = odd_docs.where("doc_id is not null").union(spark.createDataFrame(rows, odd_docs.schema))
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    ids = sorted({(r.doc_id, r.fingerprint % 2**64) for r in found})
    name = [ids[n][0] for n in plain_components([f for _, f in ids], 2)]
    assert {r.doc_id: r.component_id for r in found} == dict(zip([i for i, _ in ids], name))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(name))
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_copies_go_row_by_row(spark):
    # Made-up rows: copies without a doc_id, a copy under another text's doc_id, and a row given twice.
    one, two, three = ("one text about the sea", "another one about hills", "a third one on rivers")
    rows = [(None, one)] * 3 + [(1, two), (2, two), (2, three), (3, three), (4, "alone"), (4, "alone"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _digest string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [(None, one), (1, two), (2, three), (4, "alone"), (5, None)]))


def test_ids_stay_exact_beside_missing_ones(spark, scratch):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    spark.createDataFrame([(i, f"text number {i} is its own") for i in ids], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    found = simhash_components(spark, scratch).collect()
    assert {r.doc_id for r in found} == {r.component_id for r in found} == set(ids)
    assert all(r.fingerprint == f"{fingerprint(f'text number {r.doc_id} is its own', 3) % 2**64:016x}" for r in found)
