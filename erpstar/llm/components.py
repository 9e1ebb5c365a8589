"""Connected components of a large graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    loops do not matter.  Returns ``node`` and ``root`` (the smallest node of
    its component), a row for each node with a link to another one.

    Every round points the neighbours of each node at their smallest member,
    first the larger ones, then the smaller ones, until nothing changes.  The
    links thereby turn into stars in a number of rounds that grows with the
    logarithm of the node count.  Only minima are aggregated and a node's links
    are never gathered in one place, so a node may have any number of links.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Pairs now run from a node to a smaller one.
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(lowest.select("a", F.col("m").alias("b"))))
        edges = stored(smaller.distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
