"""Nearest neighbours by inner product, over stable projections indexed by a kd-tree.

One more component gives every vector the same length, so that the largest
inner product is the smallest distance.  A Gaussian projection to ``PROJECTED``
dimensions scales a squared distance by a chi-square variable.  The projected
space is cut by a kd-tree, whose upper levels make the cells that tasks share
out and whose lower levels make the leaves that a task searches.  A query takes
leaves by rising projected distance and verifies in full those of their vectors
whose projected distance passes the chi-square test: a vector nearer than the
query's current last hit passes with probability ``CONFIDENCE``.  It stops at
the first leaf that lies wholly beyond that distance.

The tree's upper levels are fitted on a bounded sample; every vector is indexed.
Equal vectors are one entry, with only as many ids as an answer can name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.llm.stored import stored
from sentiframe.llm.tasks import text_tasks

PROJECTED = 8
CONFIDENCE = 0.97
#: Upper 3 % point of the chi-square distribution with 8 degrees of freedom.
_CHI_SQUARE = 17.01
CELL_ROWS, LEAF_ROWS = 16_384, 128
#: Vectors that the upper levels are fitted on, at most; queries that one task holds.
SAMPLE_ROWS, QUERY_ROWS = 50_000, 20_000


def usable(vector: str) -> Column:
    """Whether a vector column has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cuts(points: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """Axis and value of each inner node of a balanced tree with ``cells`` leaves, a power of two, in heap order."""
    groups, cuts = [points], []
    while len(groups) < cells:
        halves = []
        for group in groups:
            axis = int(np.ptp(group, axis=0).argmax()) if len(group) else 0
            value = float(np.median(group[:, axis])) if len(group) else 0.0
            cuts.append((axis, value))
            below = group[:, axis] < value
            halves += [group[below], group[~below]]
        groups = halves
    return cuts


def _cells(points: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """The leaf that each point falls into."""
    node = np.zeros(len(points), np.int64)
    if cuts:
        axes, values = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])
        for _ in range(int(np.log2(len(cuts) + 1))):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] >= values[node])
    return node - len(cuts)


def _box_distances(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each query to each box."""
    total = np.zeros((len(queries), len(low)))
    for axis in range(queries.shape[1]):
        q = queries[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - q, q - high[:, axis]), 0) ** 2
    return total


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def search_cell(
    vectors: np.ndarray, points: np.ndarray, queries: np.ndarray, projected: np.ndarray, bounds: np.ndarray, k: int, longest: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and inner products of up to ``k`` nearest vectors of one cell, query by query.

    ``bounds`` are squared distances that a hit has to stay below to matter.
    """
    leaves = 1 << max(0, int(np.ceil(np.log2(max(1, len(vectors)) / LEAF_ROWS))))
    leaf = _cells(points, _cuts(points, leaves))
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(leaves + 1))
    used = np.flatnonzero(np.diff(starts))
    low = np.array([points[order[starts[i] : starts[i + 1]]].min(axis=0) for i in used])
    high = np.array([points[order[starts[i] : starts[i + 1]]].max(axis=0) for i in used])
    sorted_vectors, sorted_points = vectors[order], points[order]
    away = _box_distances(projected, low, high)
    for query, point, distance, bound in zip(queries, projected, away, bounds):
        length = float(query @ query) + longest
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for i in np.argsort(distance, kind="stable"):
            if distance[i] > _CHI_SQUARE * bound:
                break
            a, b = starts[used[i]], starts[used[i] + 1]
            offset = sorted_points[a:b] - point
            close = a + np.flatnonzero(np.einsum("ij,ij->i", offset, offset) <= _CHI_SQUARE * bound)
            if not len(close):
                continue
            rows = np.concatenate([rows, order[close]])
            scores = np.concatenate([scores, sorted_vectors[close] @ query])
            if len(rows) > k:
                best = np.argpartition(-scores, k - 1)[:k]
                rows, scores = rows[best], scores[best]
            if len(rows) == k:
                bound = min(bound, max(0.0, length - 2 * scores.min()))
        yield rows, scores


def nearest(df: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision, nearest first, equal scores by smaller id.  Rows whose id is
    null, whose vector is not ``usable``, or whose vector has another length
    than most, take no part.  A repeated id is searched and found as often as
    it has different vectors.
    """
    text_tasks(df.sparkSession)
    spark = df.sparkSession
    rows = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable("v"))
    sizes = rows.groupBy(F.size("v").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")
    )
    usual = sizes.orderBy(F.desc("n"), "d").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, longest = usual.d, usual.longest
    rows = rows.filter(F.size("v") == dimensions)
    projection = np.random.Generator(np.random.PCG64(11)).standard_normal((dimensions + 1, PROJECTED))

    @F.arrow_udf("array<double>")
    def project(v: pa.Array) -> pa.Array:
        vectors = _matrix(v).reshape(-1, dimensions)
        rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", vectors, vectors)))
        return pa.array(list(np.column_stack([vectors, rest]) @ projection), pa.list_(pa.float64()))

    @F.arrow_udf("array<double>")
    def project_query(v: pa.Array) -> pa.Array:
        # A query's added component is zero: its distances then fall as inner products rise, whatever the lengths.
        return pa.array(list(_matrix(v).reshape(-1, dimensions) @ projection[:-1]), pa.list_(pa.float64()))

    # An answer never names more than k + 1 ids of one vector, the query itself being one of them.
    ranked = rows.select("id", "v").distinct().withColumn("r", F.row_number().over(Window.partitionBy("v").orderBy("id")))
    entries = ranked.filter(F.col("r") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    entries = stored(entries.select(F.col("ids")[0].alias("entry"), "ids", "v", project("v").alias("p")), "vectors")
    count = entries.count()
    draw = F.xxhash64("entry").cast("double") / 2.0**64 + 0.5
    sample = entries.filter(draw <= 0.9 * SAMPLE_ROWS / count).select("p") if count > SAMPLE_ROWS else entries.select("p")
    cells = 1 << max(0, int(np.ceil(np.log2(count / CELL_ROWS))))
    cuts = _cuts(np.array([r.p for r in sample.collect()]).reshape(-1, PROJECTED), cells)

    @F.arrow_udf("long")
    def cell_of(p: pa.Array) -> pa.Array:
        return pa.array(_cells(_matrix(p).reshape(-1, PROJECTED), cuts))

    index = stored(entries.withColumn("cell", cell_of("p")), "vector-cells")
    asked = stored(
        rows.filter("asks").select(F.col("id").alias("query_id"), "v").distinct().join(index.select("v", "entry"), "v").select("query_id", "entry"),
        "vector-queries",
    )
    asking = index.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "v", project_query("v").alias("p"))
    asking = stored(asking.withColumn("cell", cell_of("p")), "asking-vectors")

    def search(cell: pa.Table, some: pa.Table) -> pa.Table:
        found = {"entry": [], "ids": [], "score": []}
        if len(cell) and len(some):
            ids = cell["ids"].combine_chunks()
            hits = search_cell(
                _matrix(cell["v"]), _matrix(cell["p"]), _matrix(some["v"]), _matrix(some["p"]),
                some["bound"].to_numpy(), k + 1, longest,
            )
            for entry, (at, scores) in zip(some["entry"].to_pylist(), hits):
                found["entry"] += [entry] * len(at)
                found["ids"] += ids.take(pa.array(at)).to_pylist()
                found["score"] += scores.tolist()
        return pa.table(found, pa.schema([("entry", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    def searched(some: DataFrame) -> DataFrame:
        # A cell is copied once per QUERY_ROWS of its own visitors, and not at all without any.
        visits = F.broadcast(some.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("blocks")))  # one row per cell
        keyed = some.join(visits, "cell").withColumn("block", F.pmod(F.xxhash64("entry"), "blocks")).drop("blocks")
        copies = index.join(visits, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        both = copies.groupBy("cell", "block").cogroup(keyed.groupBy("cell", "block"))
        return both.applyInArrow(search, "entry long, ids array<long>, score double")

    # First each query searches its own cell; its last hit there tells which other cells are worth a visit.
    near = stored(searched(asking.withColumn("bound", F.lit(float("inf")))), "near-hits")
    if cells > 1:
        boxes = index.groupBy("cell").agg(
            *[f(F.col("p")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(PROJECTED)]
        ).orderBy("cell").collect()
        numbers = np.array([r.cell for r in boxes])
        low, high = (np.array([[r[f"{n}{i}"] for i in range(PROJECTED)] for r in boxes]) for n in ("low", "high"))

        @F.arrow_udf("array<long>")
        def worth(p: pa.Array, own: pa.Array, bound: pa.Array) -> pa.Array:
            away = _box_distances(_matrix(p), low, high) <= _CHI_SQUARE * bound.to_numpy(zero_copy_only=False)[:, None]
            away &= numbers != own.to_numpy(zero_copy_only=False)[:, None]
            return pa.array([numbers[x] for x in away], pa.list_(pa.int64()))

        length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) + longest
        last = near.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        bound = F.when(F.col("n") > k, F.greatest(F.lit(0.0), length - 2 * F.col("least"))).otherwise(float("inf"))
        bounded = asking.join(last, "entry", "left").withColumn("bound", F.coalesce(bound, F.lit(float("inf"))))
        others = stored(bounded.select("entry", "v", "p", "bound", worth("p", "cell", "bound").alias("cells")), "cells-worth-a-visit")
        near = near.unionByName(searched(others.withColumn("cell", F.explode("cells")).drop("cells")))
    nearest_first = [F.desc("score"), F.col("vec_id")]
    hits = near.select("entry", "score", F.explode("ids").alias("vec_id"))
    top = hits.withColumn("r", F.row_number().over(Window.partitionBy("entry").orderBy(*nearest_first))).filter(F.col("r") <= k + 1)
    answers = asked.join(top.drop("r"), "entry").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "entry").orderBy(*nearest_first))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
