"""Exact de-duplication of whole texts, white space apart, with DataFrame functions only.

Texts are equal when they are the same after ASCII white space is deleted. A SHA-256 digest finds
rows that may be equal: a digest that occurs once has no copy, so its text never leaves its task.
For the others the normalised texts themselves are grouped, so equality never rests on the digest:

1. Each task combines its own equal texts (Spark's partial aggregation).
2. What remains is merged by digest, text and a salt, so a group that holds a third of all rows is
   spread over many tasks.
3. The salts' winners, at most one for each salt and text, are combined into one for each text.

A row gets its text's winner by digest. Only if different texts share a digest are the texts
compared once more in that last join.

Of equal texts the row with the most characters stays, then the one with the smallest doc_id. NULL
counts as an empty text. A NULL doc_id loses to every other. Rows that repeat a doc_id are copies
of each other like any others, but carry the same ``kept`` value unless a column tells them apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import documents, small, stored

WHITE_SPACE = "\t\n\v\f\r "
#: Tasks over which one text's rows are spread.
SALTS = 32


def without_white_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """One row for each row of ``docs``: doc_id, digest (of its normalised text), keep_id (the doc_id that
    stays for this text), group_size and kept."""
    return _copies_by_row(docs, "doc_id", digest).drop("row")


def _copies_by_row(docs: DataFrame, row: str, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """The same, and row: the value of the numeric column ``row``, which tells rows apart."""
    texts = docs.select("doc_id", F.col(row).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = stored(texts.select("doc_id", "row", digest(without_white_space(F.col("text"))).alias("digest")), "exact-digests")
    repeated = stored(keyed.groupBy("digest").count().where("count > 1").select("digest"), "exact-repeated")

    salt = F.pmod(F.xxhash64("row"), F.lit(SALTS))
    content = without_white_space(F.col("text"))
    candidates = texts.select(
        digest(content).alias("digest"), content.alias("content"), salt.alias("salt"), F.length("text").alias("characters"), "doc_id", "row"
    ).join(small(repeated), "digest")
    rank = F.struct(F.col("characters"), F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("order"), (-F.col("row")).alias("row"))
    salted = candidates.groupBy("digest", "content", "salt").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("size"))
    winners = salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("size").alias("size"))
    winners = stored(winners.select("digest", "content", (-F.col("best.order")).alias("keep_id"), (-F.col("best.row")).alias("keep_row"), "size"), "exact-winners")

    shared = winners.groupBy("digest").count().where("count > 1").select("digest")  # texts that differ but share a digest
    if shared.isEmpty():
        found = keyed.join(small(winners.drop("content")), "digest", "left")
    else:
        keyed = texts.select("doc_id", "row", digest(content).alias("digest"), content.alias("content"))
        found = keyed.join(winners, ["digest", "content"], "left")
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    kept = F.col("size").isNull() | F.col("keep_row").eqNullSafe(F.col("row"))
    return found.select("doc_id", "digest", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"), kept.alias("kept"), "row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, exactly one for each text, with all their columns. Rows are numbered in a
    stored copy, so a missing or repeated doc_id takes no other row along."""
    row = "_row"
    while row in map(str.lower, docs.columns):
        row = f"_{row}"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "exact-numbered")
    gone = stored(_copies_by_row(numbered, row).where("not kept").select(F.col("row").alias("_gone")), "exact-gone")
    return numbered.join(small(gone), numbered[row] == gone["_gone"], "left_anti").drop(row)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, white space apart."""
    found = find_exact_copies(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
