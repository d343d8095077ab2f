"""Groups of rows that are linked by shared keys, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.session import checkpoint_root


def _chosen(edges: DataFrame, order: Column) -> DataFrame:
    """``(node, parent)``: of each node and its neighbours, the one that comes first by ``order`` of ``b``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    itself = both.select("a", F.col("a").alias("b")).distinct()
    first = both.unionByName(itself).groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("first"))
    return first.select(F.col("a").alias("node"), F.col("first.b").alias("parent"))


def linked_groups(keys: DataFrame) -> DataFrame:
    """``(row_id, group_id)`` for each row of ``keys`` (row_id long, key) that shares a key with another row.

    ``group_id`` is the group's smallest row id.  Rows with a null key or id
    are left out, and so are rows that stand alone.

    Each row is linked to the smallest row of each of its keys, so links grow
    with the rows, not with the pairs.  Then every node merges into its first
    neighbour until no link is left.  In the first pass the smallest id comes
    first, which settles groups around a single key at once; afterwards a
    new random order in each pass keeps long chains short.
    """
    checkpoint_root(keys.sparkSession)
    keys = keys.dropna(subset=["row_id", "key"])
    hubs = keys.groupBy("key").agg(F.min("row_id").alias("b"), F.max("row_id").alias("last")).where("b < last").drop("last")
    edges = keys.join(hubs, "key").select(F.col("row_id").alias("a"), "b").where("a != b").distinct().checkpoint()
    names, turn = edges.selectExpr("a as row_id", "a as parent").limit(0), 0
    while not edges.isEmpty():
        parents = _chosen(edges, F.xxhash64("b", F.lit(turn)) if turn else F.col("b")).checkpoint()
        if turn:
            moved = names.join(parents.withColumnRenamed("parent", "_next"), F.col("parent") == F.col("node"), "left")
            names = moved.select("row_id", F.coalesce("_next", "parent").alias("parent")).checkpoint()
        else:
            names = parents.withColumnRenamed("node", "row_id")
        ends = edges.join(parents.selectExpr("node as a", "parent as pa"), "a").join(parents.selectExpr("node as b", "parent as pb"), "b")
        edges = ends.where("pa != pb").select(F.greatest("pa", "pb").alias("a"), F.least("pa", "pb").alias("b")).distinct().checkpoint()
        turn += 1
    smallest = names.groupBy("parent").agg(F.min("row_id").alias("group_id"))
    return names.join(smallest, "parent").select("row_id", "group_id")
