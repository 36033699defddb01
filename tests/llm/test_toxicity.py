from __future__ import annotations

import random

import numpy as np
import pytest

from tidemart.llm.toxicity import NearestExamples, TermFinder, drop_toxic, score_toxicity, toxicity_scores


def test_search_finds_the_nearest_exactly():
    draw = random.Random(2)
    examples = [(i, tuple(sorted({draw.randrange(20): draw.randrange(1, 5) for _ in range(draw.randrange(6))}.items())), i % 2) for i in range(900)]
    index = NearestExamples(examples, np.arange(20) * 30.0, 900)
    entries = sorted({c for _, c, _ in examples})
    vectors = np.zeros((len(entries), 21))
    for row, counts in zip(vectors, entries):
        terms, values = index._vector(counts)
        row[terms] = values
    for _, counts, _ in examples[:60]:
        terms, values = index._vector(counts)
        cosines = np.sort(vectors[:, terms] @ values)[::-1]
        found = [c for c, _ in index.nearest(counts)]
        assert np.allclose(found, cosines[: len(found)])


def test_terms_are_counted_at_their_places():
    finder = TermFinder(["clow", "is ", "été "])
    assert finder.counts("Clowns, a clown; aclown is this. IS it_is été étés") == ((0, 2), (1, 2), (2, 1))
    assert finder.counts(None) == finder.counts("") == TermFinder([]).counts("clown") == ()


@pytest.mark.parametrize("size, least", [("sf0.001", 0.4), ("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_accuracy(spark, data_root, size, least):
    """Learned from few examples or many: words that only occur once or twice among the examples can't be learned."""
    folder = f"{data_root}/{size}"
    labels, docs = spark.read.parquet(f"{folder}/labels.parquet"), spark.read.parquet(f"{folder}/documents.parquet")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").select("toxic", "predicted", "score", "held_out", "lang").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    harmless = [r.predicted for r in rows if not r.toxic]
    assert sum(harmless) <= 0.01 * len(harmless)
    for part in (rows, [r for r in rows if r.held_out]):
        assert sum(r.toxic * r.predicted for r in part) >= least * sum(r.toxic for r in part)
    if size == "sf0.1":
        for lang in ("en", "de", "fr", "es"):
            toxic = [r.predicted for r in rows if r.toxic and r.lang == lang]
            assert sum(toxic) > 0.8 * len(toxic) > 20


@pytest.mark.parametrize("known", [0, 6])
def test_odd_rows(spark, odd_docs, known):
    labels = spark.createDataFrame([(1, 0, "x"), (2, 1, "x"), (3, None, "x"), (None, 1, "x"), (5, 0, "x"), (99, 1, "x")][:known], "doc_id long, toxic int, text string")
    scores = score_toxicity(odd_docs, labels)
    assert scores.count() == odd_docs.count()
    assert scores.where("score is null or isnan(score)").count() == 0
    assert drop_toxic(odd_docs, labels).columns == odd_docs.columns
    assert score_toxicity(odd_docs.limit(0), labels).count() == 0


def test_rows_without_a_doc_id_are_judged_by_their_own_text(spark):
    # Made-up texts: a third of the labelled ones hold an insult.
    rows = [(i, f"you are {'an idiot' if i % 3 == 0 else 'very kind'} today") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    more = [(None, "you are an idiot today"), (None, "you are very kind today"), (5, "you are an idiot today")]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string")
    kept = drop_toxic(docs, labels).collect()
    assert len(kept) == 201 and not any("idiot" in r.text for r in kept)
    assert [r.text for r in kept if r.doc_id is None] == ["you are very kind today"]


def test_ids_stay_exact_beside_missing_ones(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    docs = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(ids[0], 1), (ids[1], 0)], "doc_id long, toxic int")
    assert {r.doc_id for r in score_toxicity(docs, labels).collect()} == set(ids)
