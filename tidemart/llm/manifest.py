"""Dataset manifests: a Merkle tree over all documents, with a proof for each of them.

Every document is a leaf. The leaves of one language form a tree in doc_id order, and the roots of these
trees form the tree of the dataset, so one digest stands for every value of every row.

Nodes are stored by content: a record maps the digest of a node to the digests below it. A record holds
several levels at once, down to ``fanout ** LEVELS`` nodes, so even a tree over billions of leaves has few
layers of records. Requests for leaves start at the root. In each record they go down by the digits of their
rank and collect the children that they pass by. At the leaf the path is turned round, so that it leads
from there to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.storage import small, stored
from tidemart.operators.keys import with_dense_key

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree in one record. With two children to a node, that spans 1,024 nodes.
LEVELS = 10


def leaf_digest(*fields: Column) -> Column:
    """The digest of a document's values. Each is written as its length in bytes, a colon and the value, NULL
    as ``-``, so different rows never write the same text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf to the root, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


@dataclass(frozen=True)
class Trees:
    """Trees that were built together: their records in layers, leaves first, and each tree's root."""

    layers: list[DataFrame]  # digest, levels (the nodes under it, lowest level first, itself last)
    roots: DataFrame  # tree, digest
    fanout: int

    @property
    def span(self) -> int:
        return self.fanout**LEVELS


def build_trees(leaves: DataFrame, largest: int, fanout: int) -> Trees:
    """Builds a tree for each value of ``tree`` from its leaves (tree, size, rank, digest). ``size`` counts the
    tree's leaves, ``rank`` numbers them from 0, and ``largest`` is the greatest size."""
    span, layers, nodes = fanout**LEVELS, [], leaves.select("tree", "size", "rank", "digest")

    def climb(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout))
        parents = F.transform(runs, lambda first: F.sha2(F.concat_ws("", *[F.get(nodes, first + k) for k in range(fanout)]), 256))
        done = (F.col("size") <= span) & (F.size(nodes) == 1)  # a tree with more records goes on to the next layer
        return F.when(done, levels).otherwise(F.array_append(levels, parents))

    while True:
        block = F.floor(F.col("rank") / span).alias("rank")
        grouped = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("nodes"))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array("nodes").cast("array<array<string>>"), climb)
        built = grouped.withColumn("levels", levels).withColumn("digest", F.element_at(F.element_at("levels", -1), 1))
        built = stored(built.select("tree", F.ceil(F.col("size") / span).alias("size"), "rank", "digest", "levels"), "manifest")
        layers.append(built.select("digest", "levels").dropDuplicates(["digest"]))
        nodes, largest = built.drop("levels"), -(-largest // span)
        if largest <= 1:
            return Trees(layers, nodes.select("tree", "digest"), fanout)


def descend(trees: Trees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Goes down from the roots to the requested leaves: (tree, rank, row, digest, path, start).

    ``starts`` holds each tree with the digest and path of its root, ``requests`` each leaf once, by tree and
    rank, with any values in ``row``. Paths lead downwards. ``start`` is the digest of the tree's root.
    """
    span, fanout = trees.span, trees.fanout
    found = starts.select("tree", F.lit(0).cast("long").alias("block"), "digest", "path", F.col("digest").alias("start"))
    for depth in reversed(range(len(trees.layers))):
        wanted = requests.select("tree", "rank", "row")
        if depth:
            wanted = requests.select("tree", F.floor(F.col("rank") / span**depth).alias("rank")).distinct().withColumn("row", F.lit(None).cast("string"))
        asked = wanted.groupBy("tree", F.floor(F.col("rank") / span).alias("block")).agg(F.collect_list(F.struct("rank", "row")).alias("asked"))

        def answer(request: Column) -> Column:
            place = F.pmod(request["rank"], F.lit(span))

            def step(level: Column) -> Column:
                nodes, at = F.get("levels", level), F.floor(place / F.pow(F.lit(fanout), level))
                digit = F.pmod(at, F.lit(fanout))
                child = [F.get(nodes, (at - digit + k).cast("int")) for k in range(fanout)]
                return F.struct(
                    F.concat_ws("", *[F.when(digit > k, c) for k, c in enumerate(child)]).alias("before"),
                    F.concat_ws("", *[F.when(digit < k, c) for k, c in enumerate(child)]).alias("after"),
                )

            height = F.size("levels") - 1
            passed = F.when(height > 0, F.transform(F.sequence(height - 1, F.lit(0)), step)).otherwise(F.array().cast(_PATH))
            leaf = F.get(F.get("levels", F.lit(0)), place.cast("int"))
            return F.struct(request["rank"].alias("rank"), request["row"].alias("row"), leaf.alias("digest"), F.concat("path", passed).alias("path"))

        reached = asked.join(found, ["tree", "block"]).join(trees.layers[depth], "digest")
        reached = reached.select("tree", "start", F.inline(F.transform("asked", answer)))
        found = reached.withColumnRenamed("rank", "block")
    return found.withColumnRenamed("block", "rank")


_PATH = "array<struct<before: string, after: string>>"


def manifest(docs: DataFrame, *keep: str, fanout: int = 2) -> DataFrame:
    """Every document with its proof: the columns ``keep``, leaf, subroot (of its language), root and path.

    ``path`` lists the siblings on the way from the leaf to the root. ``folded`` recomputes the root from it and
    from a digest that the reader takes of the document, which shows any change since.

    Languages are ordered bytewise, NULL first, their documents by doc_id, NULL first, then by digest. Repeated
    rows are leaves of their own. NULLs and empty texts have digests like other values. An empty table
    gives no rows. Columns besides ``FIELDS`` and ``keep`` are not read.
    """
    fields = leaf_digest(*[F.col(c) for c in FIELDS])
    rows = docs.select("lang", "doc_id", fields.alias("digest"), F.struct(*keep).alias("row"))
    rows = stored(rows.withColumn("copy", F.monotonically_increasing_id()), "manifest-leaves")
    placed = with_dense_key(rows, ["lang", "doc_id", "digest", "copy"], "place", "long")
    trees = with_dense_key(placed.groupBy("lang").agg(F.min("place").alias("first"), F.count("place").alias("size")), ["first"], "tree", "long")
    trees = stored(trees, "manifest-trees")
    count, largest = trees.agg(F.count("tree"), F.max("size")).first()
    same = placed["lang"].eqNullSafe(trees["lang"])
    leaves = placed.join(small(trees), same).select("tree", "size", (F.col("place") - F.col("first")).alias("rank"), "digest", "row")

    languages = build_trees(leaves, largest or 0, fanout)
    tops = languages.roots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), (F.col("tree") - 1).alias("rank"), "digest")
    top = build_trees(tops, count, fanout)
    start = top.roots.withColumn("path", F.array().cast(_PATH))
    subroots = descend(top, start, tops.withColumn("row", F.lit(None).cast("string")))
    found = descend(languages, subroots.select((F.col("rank") + 1).alias("tree"), "digest", "path"), leaves)
    root = top.roots.first()  # one digest
    return found.select("row.*", F.col("digest").alias("leaf"), F.col("start").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), F.reverse("path").alias("path"))
