"""Vectors whose inner products approximate a large sparse table.

Rows and columns of the table are solved for in turn, each time for all
vectors at once (orthogonal iteration; Halko, Martinsson and Tropp, 2011).
Every cell of the table counts, and a round costs one multiplication per cell
and dimension.

Vectors are dealt over blocks.  A cell is kept with the block of its row, and
the vectors that the block's rows need are sent there once per block.  Only the
few rows with very many cells are summed up where their columns' vectors are,
so that no task needs the vectors of all columns.
"""

from __future__ import annotations

import pickle
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.session import checkpoint_root, python_tasks

#: Vectors and cells of one block.
VECTORS_PER_BLOCK = 50_000
CELLS_PER_BLOCK = 4_000_000
#: Rows with more cells than this are summed up at their columns.
LONG_ROW = 2_000
#: Products after which the lineage is cut.
CHECKPOINT_EVERY = 10


def _row_sums(rows: np.ndarray, cols: np.ndarray, weights: np.ndarray, vectors: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Adds each cell's weight times its column's vector to its row of ``out``; ``rows`` are sorted.

    Each row is one matrix product, so only the vectors of a single row are copied at a time.
    """
    starts = np.flatnonzero(np.diff(rows, prepend=-1)).tolist()
    for lo, hi in zip(starts, [*starts[1:], len(rows)]):
        out[rows[lo]] += weights[lo:hi] @ vectors[cols[lo:hi]]
    return out


def _packed(cells: pd.DataFrame, blocks: int, home: str) -> pd.DataFrame:
    """The cells of one block, sorted, as one value: ``(ids, rows, cols, weights)``.

    Rows or columns that are at ``home`` in the block are numbered by their
    place there, the others by their place in ``ids``.
    """
    cells = cells.sort_values(["row", "col"])
    ids, away = np.unique(cells["col" if home == "row" else "row"].to_numpy(), return_inverse=True)
    near = cells[home].to_numpy() // blocks
    rows, cols = (near, away) if home == "row" else (away, near)
    arrays = [ids, rows.astype(np.int32), cols.astype(np.int32), cells["weight"].to_numpy(dtype=np.float32)]
    return pd.DataFrame({"block": [int(cells["block"].iloc[0])], "cells": [pickle.dumps(arrays)]})


class _Product:
    """One table, laid out to be multiplied by vectors again and again."""

    def __init__(self, cells: DataFrame, blocks: int):
        self.blocks = blocks
        long_rows = cells.groupBy("row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LONG_ROW).select("row", F.lit(True).alias("_long"))
        # At most one row in LONG_ROW cells.
        marked = cells.join(F.broadcast(long_rows), "row", "left").withColumn("_long", F.col("_long").isNotNull())
        self.near = self._stored(marked.where("not _long"), "row", "near")
        self.far = self._stored(marked.where("_long"), "col", "far")
        # Which vectors a block needs of each other block, told to the block that has them.
        needs = self.near.flatMap(lambda kept: [(int(b), ("wanted", (kept[0], ids))) for b, ids in _by_block(kept[1][1][0], blocks)])
        self.wanted = _kept(needs.partitionBy(blocks, int))

    def _stored(self, cells: DataFrame, home: str, kind: str) -> RDD:
        keyed = cells.select(F.pmod(home, F.lit(self.blocks)).cast("int").alias("block"), "row", "col", "weight")
        blocks = self.blocks
        packed = keyed.groupBy("block").applyInPandas(lambda some: _packed(some, blocks, home), "block int, cells binary")
        return _kept(packed.rdd.map(lambda r: (r.block, (kind, pickle.loads(r.cells)))).partitionBy(self.blocks, int))

    def times(self, vectors: RDD) -> RDD:
        """``(block, vectors)`` of the rows, from those of the columns."""
        blocks = self.blocks

        def sent(items):
            block, own, parts = _sorted_out(items)
            for target, ids in parts["wanted"]:
                yield target, ("vectors", (block, ids, own[ids // blocks]))
            for ids, rows, cols, weights in parts["far"]:
                sums = _row_sums(rows, cols, weights, own, np.zeros((len(ids), own.shape[1]), np.float32))
                for target, some in _by_block(ids, blocks):
                    yield int(target), ("sums", (block, some, sums[np.searchsorted(ids, some)]))

        def received(items):
            block, own, parts = _sorted_out(items)
            out = np.zeros_like(own)
            for _, rows, cols, weights in parts["near"]:
                ids = np.concatenate([ids for _, ids, _ in parts["vectors"]])
                order = np.argsort(ids)
                got = np.concatenate([some for _, _, some in parts["vectors"]])[order]
                _row_sums(rows, cols, weights, got, out)
            for _, ids, sums in sorted(parts["sums"], key=lambda message: message[0]):
                out[ids // blocks] += sums
            yield block, out

        # All parts are dealt by block alike, so that only the messages are shuffled.
        own = vectors.mapValues(lambda values: ("own", values))
        messages = own.union(self.wanted).union(self.far).mapPartitions(sent).partitionBy(blocks, int)
        return own.union(self.near).union(messages).mapPartitions(received, preservesPartitioning=True)

    def release(self) -> None:
        for kept in (self.near, self.far, self.wanted):
            kept.unpersist()


def _kept(dealt: RDD) -> RDD:
    return dealt.mapPartitions(lambda items: items, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)


def _sorted_out(items) -> tuple[int, np.ndarray, dict[str, list]]:
    """The number of a block, its vectors, and what else it holds by kind."""
    parts = defaultdict(list)
    for block, (kind, value) in items:
        parts[kind].append(value)
    return block, parts["own"][0], parts


def _by_block(ids: np.ndarray, blocks: int):
    """``ids``, which are sorted, split by the block that holds them."""
    home = ids % blocks
    return [(b, ids[home == b]) for b in np.unique(home)]


def _gram(vectors: RDD) -> np.ndarray:
    """Inner products of the dimensions: a small square matrix, added up in the order of the blocks."""
    parts = vectors.map(lambda kept: (kept[0], kept[1].astype(np.float64).T @ kept[1])).collect()
    return sum(part for _, part in sorted(parts, key=lambda p: p[0]))


def _power(gram: np.ndarray, exponent: float) -> np.ndarray:
    """A power of a symmetric matrix; directions without extent stay without."""
    values, directions = np.linalg.eigh(gram)
    real = values > max(values[-1], 0.0) * 1e-10
    return (directions[:, real] * values[real] ** exponent) @ directions[:, real].T


def factorise(cells: DataFrame, size: int, dim: int, rounds: int, seed: int = 0) -> DataFrame:
    """``(id, vector)`` of the rows 0 to ``size`` - 1 of a square table ``(row, col, weight)``.

    The vectors follow from the table and ``seed``, not from the cluster.
    """
    spark = cells.sparkSession
    checkpoint_root(spark)
    python_tasks(spark)
    blocks = 8 + max(size // VECTORS_PER_BLOCK, cells.count() // CELLS_PER_BLOCK)
    across = _Product(cells, blocks)
    down = _Product(cells.select(F.col("col").alias("row"), F.col("row").alias("col"), "weight"), blocks)

    def first(block: int) -> np.ndarray:
        return np.random.default_rng([seed, block]).normal(size=(len(range(block, size, blocks)), dim)).astype(np.float32)

    vectors = spark.sparkContext.parallelize([(b, b) for b in range(blocks)], blocks).partitionBy(blocks, int).mapValues(first)
    turn, held = np.eye(dim), None
    for step in range(2 * rounds):
        # Columns first, so that the last product gives the rows.
        product = (across if step % 2 else down).times(_turned(vectors, turn)).persist(StorageLevel.MEMORY_AND_DISK)
        if step % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            product.checkpoint()
        gram = _gram(product)
        if held is not None:
            held.unpersist()
        vectors, held, turn = product, product, _power(gram, -0.5)
    # Half of each direction's weight belongs to the rows, the other half to the columns.
    rows = _turned(vectors, _power(gram, -0.25)).map(lambda kept: (kept[0], bytearray(kept[1].tobytes())))

    def unpacked(batches):
        for batch in batches:
            for block, payload in zip(batch["block"], batch["payload"]):
                values = np.frombuffer(payload, dtype=np.float32).reshape(-1, dim)
                for lo in range(0, len(values), 10_000):
                    part = values[lo:lo + 10_000]
                    yield pd.DataFrame({"id": block + blocks * np.arange(lo, lo + len(part)), "vector": list(part)})

    out = spark.createDataFrame(rows, "block int, payload binary").mapInPandas(unpacked, "id long, vector array<float>").checkpoint()
    vectors.unpersist()
    across.release()
    down.release()
    return out


def _turned(vectors: RDD, turn: np.ndarray) -> RDD:
    turn = turn.astype(np.float32)
    return vectors.mapValues(lambda own: own @ turn)
