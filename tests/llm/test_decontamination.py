from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pytest

from tidemart.llm.decontamination import WORD, BenchmarkIndex, drop_contaminated, find_benchmark_items, fitting_distance


def made_up(draw, n):
    return [f"w{draw.randrange(500)}" for _ in range(n)]


def test_finds_what_exact_alignment_finds():
    draw = random.Random(4)
    items = [(100 + k, " ".join(made_up(draw, n))) for k, n in enumerate((1, 3, 5, 9, 20, 20, 35, 60) * 3)]
    index, wanted, got = BenchmarkIndex(items, 0.8), set(), set()
    for doc in range(250):
        item_id, text = items[doc % len(items)]
        words = text.split()
        for _ in range(draw.randrange(len(words) // 4 + 1)):  # some within the distance, some beyond
            at = draw.randrange(len(words) + 1)
            words[at : at + draw.randrange(2)] = made_up(draw, draw.randrange(2))
        text = " ".join([*made_up(draw, draw.randrange(80)), *words, *made_up(draw, draw.randrange(80))])
        got |= {(doc, i) for i in index.matches([text])[0]}
        lowered = WORD.findall(text)
        wanted |= {(doc, index.ids[k]) for k, w in enumerate(index.words) if fitting_distance(w, lowered) <= index.allowed[k]}
    assert got <= wanted and len(got) >= 0.98 * len(wanted) > 100


@pytest.mark.parametrize("kind", ["delete", "insert", "replace", "any"])
def test_recall_at_the_greatest_distance(kind):
    """Items of 5 to 60 words with as many changed words as the similarity allows."""
    draw = random.Random(kind)
    items = [(k, " ".join(f"w{draw.randrange(5000)}" for _ in range(n))) for k, n in enumerate((5, 10, 20, 30, 40, 50, 60) * 4)]
    index, tried, found = BenchmarkIndex(items, 0.8), Counter(), Counter()
    for item_id, text in items * 15:
        words = text.split()
        for _ in range(index.allowed[item_id]):
            at, edit = draw.randrange(len(words)), draw.choice(["delete", "insert", "replace"]) if kind == "any" else kind
            words[at : at + (edit != "insert")] = [] if edit == "delete" else ["changed"]
        size = len(text.split())
        tried[size] += 1
        found[size] += item_id in index.matches([" ".join([*made_up(draw, 30), *words, *made_up(draw, 30)])])[0]
    assert sum(found.values()) >= 0.98 * sum(tried.values()) and all(found[n] >= 0.95 * tried[n] for n in tried), found


def test_memory_does_not_grow_with_the_number_of_texts():
    draw = random.Random(5)
    item = " ".join(made_up(draw, 20))
    texts = [" ".join([*made_up(draw, 2000), item if k % 50 == 0 else ""]) for k in range(1000)]
    index = BenchmarkIndex([(7, item)], 0.8)
    tracemalloc.start()
    found = index.matches(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [[7] if k % 50 == 0 else [] for k in range(1000)]
    assert peak < 3 * sum(map(len, texts)), peak


def test_odd_rows(spark, odd_docs):
    schema = "item_id long, text string, doc_id long"
    benchmark = spark.createDataFrame([(1, "Spam, and eggs spam and", 1), (2, None, 1), (None, "same", 1), (3, "", 1), (3, "été 東京", 1), (1, "Spam, and eggs spam and", 2)], schema)
    found = {r.doc_id: r["items"] for r in find_benchmark_items(odd_docs, benchmark).collect()}
    assert found == {4: [3], 5: [1], 6: [1]}
    kept = drop_contaminated(odd_docs, benchmark)
    assert kept.count() == odd_docs.count() - 3 and kept.columns == odd_docs.columns
    assert find_benchmark_items(odd_docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(odd_docs.limit(0), benchmark).count() == 0


def test_rows_without_a_doc_id_are_judged_by_their_own_text(spark):
    docs = spark.createDataFrame([(None, "one two three four five"), (None, "clean"), (4, "one two three four five"), (4, "clean too")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    assert sorted(r.text for r in drop_contaminated(docs, benchmark).collect()) == ["clean", "clean too"]
