"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); a component is named for its smallest node.

    Each round joins every node's larger neighbours, then its smaller ones, to the smallest node it
    knows (the large-star and small-star steps of Kiveris et al., 2014), until nothing changes. Rounds grow with
    the logarithm of the node count. Each round is written to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b").distinct()
        links = stored(small, "links-small")
        was, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if was == state:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(links.select("b", "b").distinct())
