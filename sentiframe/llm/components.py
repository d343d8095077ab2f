"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a long, b long) but the smallest of its component.

    In each pass every node first links its larger neighbours, then its smaller
    ones, to the smallest node it sees, until only stars are left.  Passes grow
    with the logarithm of a component's size.  Smallest neighbours are found by
    an aggregate that begins before the shuffle, and dealt anew before they are
    joined back, so that a node with very many links is split over tasks.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).hint("rebalance")
        upward = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        upward = stored(upward, "upward-links")
        lowest = upward.groupBy("a").agg(F.min("b").alias("m")).hint("rebalance")
        downward = upward.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        own = upward.groupBy("a").agg(F.min("b").alias("b"))
        links = stored(downward.unionByName(own).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
