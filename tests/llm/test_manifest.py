from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemart.llm import manifest as module
from tidemart.llm.manifest import FIELDS, folded, leaf_digest, manifest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves, fanout):
    """The root, and each leaf's siblings from the bottom up, by building the levels one after the other."""
    paths, at = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        for k, a in enumerate(at):
            run = leaves[a // fanout * fanout :][:fanout]
            paths[k] += "".join(n for i, n in enumerate(run) if i != a % fanout)
            at[k] = a // fanout
        leaves = [sha("".join(leaves[k : k + fanout])) for k in range(0, len(leaves), fanout)]
    return leaves[0], paths


def plain_manifest(rows, fanout):
    """(leaf, subroot, root, siblings) of every row."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        leaves = [r[1] for r in sorted(((r[0] is not None, r[0] or 0), plain_leaf(r)) for r in rows if r[2] == lang)]
        trees[lang] = leaves, *plain_tree(leaves, fanout)
    root, tops = plain_tree([trees[lang][1] for lang in langs], fanout)
    return sorted((leaf, trees[lang][1], root, path + top) for lang, top in zip(langs, tops) for leaf, path in zip(trees[lang][0], trees[lang][2]))


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 1)])
def test_equals_trees_built_level_by_level(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(module, "LEVELS", levels)  # few levels to a record make many layers of them
    rows = [(k * 7 % 101, f"s{k % 3}", ["en", "de", "Zz", "été"][k % 7 % 4], k, "é" * (k % 5)) for k in range(70)]
    rows += [(None, None, None, None, None), (None, None, None, None, None), (5, "", "only one", 1, ""), (5, "again", "en", None, None), (2**60, "x", "en", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit(1), "path": F.lit("clash"), "digest": F.lit("clash")})
    found = manifest(docs, "tree", "path", fanout=fanout).toDF("tree", "kept", "leaf", "subroot", "root", "steps")
    got = found.select("leaf", "subroot", "root", siblings(F.col("steps")), folded(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows, fanout)
    assert all(r.folded == r.root for r in got)
    assert manifest(docs.limit(0), "doc_id").count() == 0


def test_a_changed_value_shows(spark, odd_docs):
    docs = odd_docs.select("doc_id", F.lit("web").alias("source"), F.col("part").alias("lang"), F.length("text").alias("n_chars"), "text")
    now = docs.withColumn("now", leaf_digest(*[F.col(c) for c in FIELDS[:-1]], F.when(F.col("doc_id") == 4, F.lit("changed")).otherwise(F.col("text"))))
    found = manifest(now, "doc_id", "now").select("doc_id", (folded(F.col("now"), F.col("path")) == F.col("root")).alias("same"))
    assert [r.doc_id for r in found.where("not same").collect()] == [4]
    assert found.count() == docs.count()
