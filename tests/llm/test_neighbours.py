"""Found neighbours are right in order and score, and most of the true ones."""

import os

import numpy as np

from sentiframe.llm import neighbours
from sentiframe.llm.queries import nearest_vectors


def true_neighbours(rows, k=20):
    """Ids by falling inner product for each id divisible by 20, comparing every pair."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        s = x @ x[i]
        order = [j for j in np.lexsort((ids, -s)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(s[j])) for j in order]
    return out


def recall(df, rows):
    want, got = true_neighbours(rows), {}
    for r in df.collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(want)
    scores = {i: dict(v) for i, v in want.items()}
    vectors = {i: np.array(v, dtype=np.float64) for i, v in rows}
    found = 0
    for i, hits in got.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, len(want[i]) + 1))
        assert all((-a[2], a[1]) < (-b[2], b[1]) for a, b in zip(hits, hits[1:]))
        assert all(abs(h[2] - vectors[i] @ vectors[h[1]]) < 1e-9 and h[1] != i for h in hits)
        found += len(scores[i].keys() & {h[1] for h in hits})
    return found / sum(map(len, want.values()))


def test_recall(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert recall(nearest_vectors(spark, folder), rows) >= 0.95
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)  # several cells, and several blocks of queries
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 40)
    assert recall(nearest_vectors(spark, folder), rows) >= 0.9


def test_vectors_of_different_lengths(spark, monkeypatch):
    # Made up for the test: long vectors are the best answers of many queries that lie far from them.
    draw = np.random.default_rng(4)
    x = draw.standard_normal((3000, 16)) * draw.uniform(0.2, 3.0, (3000, 1))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    monkeypatch.setattr(neighbours, "CELL_ROWS", 800)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert recall(neighbours.nearest(df, neighbours.F.col("vec_id") % 20 == 0), rows) >= 0.9


def test_search_of_clusters():
    draw = np.random.default_rng(5)
    x = (draw.standard_normal((40, 1, 32)) * 4 + draw.standard_normal((40, 100, 32)) * 0.3).reshape(-1, 32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    p = x @ draw.standard_normal((32, neighbours.PROJECTED))
    hits = list(neighbours.search_cell(x, p, x[::50], p[::50], np.full(80, np.inf), 20, 1.0))
    exact = np.argsort(-(x[::50] @ x.T), axis=1)[:, :20]
    assert np.mean([len(set(rows) & set(e)) / 20 for (rows, _), e in zip(hits, exact)]) >= 0.95


def test_odd_vectors(spark):
    # Vectors made up for the test: copies of one vector, and rows that take no part.
    good = [(i, [1.0, 0.5]) for i in range(60)] + [(i, [float(i), -1.0]) for i in range(60, 70)]
    bad = [(80, None), (100, [0.0, 0.0]), (120, [float("nan"), 1.0]), (140, [None, 1.0]), (160, [float("inf"), 1.0]), (180, [1.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>").withColumn("score", neighbours.F.lit("x"))
    asks = neighbours.F.col("vec_id") % 20 == 0
    assert recall(neighbours.nearest(df, asks), good) == 1.0
    assert neighbours.nearest(df.filter("vec_id >= 80"), asks).filter("vec_id != 180").count() == 0
    assert neighbours.nearest(df.filter("false"), asks).count() == 0
