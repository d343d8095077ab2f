"""Words used alike get similar vectors, whatever the partitioning."""

import pickle
import random
import tracemalloc

import numpy as np
import pandas as pd

from sentiframe.operators.factorisation import _packed, _row_sums
from sentiframe.operators.word_vectors import associations, train_word_vectors


def test_words_in_the_same_places_are_close(spark):
    # Sentences made up for the test: words of one kind are exchangeable.
    rng = random.Random(4)
    kinds = {"animal": ["cat", "dog", "cow", "fox"], "does": ["eats", "hunts"], "food": ["hay", "mice", "corn", "eggs"],
             "vehicle": ["car", "bus", "tram", "van"], "drives": ["passes", "leaves"], "place": ["town", "port", "farm", "mill"]}
    order = [("animal", "does", "food"), ("vehicle", "drives", "place")]
    rows = [(i, [rng.choice(kinds[k]) for k in order[i % 2]]) for i in range(1200)] + [(5000, ["alone"]), (5001, []), (5002, None)]
    tokens = spark.createDataFrame(rows, "row_id long, tokens array<string>")
    got = {r.token: r for r in train_word_vectors(tokens, dim=12, epochs=25).collect()}
    assert got.keys() == {"alone"}.union(*kinds.values())
    assert got["cat"].n == sum((t or []).count("cat") for _, t in rows)
    unit = {t: np.array(r.vector) / np.linalg.norm(r.vector) for t, r in got.items()}
    assert all(len(r.vector) == 12 and np.isfinite(r.vector).all() and np.any(r.vector) for r in got.values())
    kind = {w: k for k, words in kinds.items() for w in words}
    alike = [unit[a] @ unit[b] for a in kind for b in kind if a < b and kind[a] == kind[b]]
    other = [unit[a] @ unit[b] for a in kind for b in kind if a < b and kind[a] != kind[b]]
    assert np.mean(alike) > np.mean(other) + 0.3
    again = {r.token: r.vector for r in train_word_vectors(tokens.repartition(3), dim=12, epochs=25).collect()}
    assert all(np.allclose(again[t], r.vector, atol=1e-3) for t, r in got.items())


def test_associations_equal_a_direct_count(spark):
    rows = [[1, 2, 3, 1, 2], [2, 2], [4], []]
    n: dict = {}
    for ids in rows:
        for i, a in enumerate(ids):
            for k in (1, 2):
                for b in ids[i + k : i + k + 1]:
                    for pair in ((a, b), (b, a)):
                        n[pair] = n.get(pair, 0) + 3 - k
    sums = {a: sum(v for (x, _), v in n.items() if x == a) for a, _ in n}
    total = sum(s**0.75 for s in sums.values())
    want = {(a, b): np.log(v * total / (sums[a] * sums[b] ** 0.75)) for (a, b), v in n.items()}
    got = {(r.a, r.b): r.weight for r in associations(spark.createDataFrame([(r,) for r in rows], "ids array<long>"), window=2).collect()}
    assert got.keys() == {p for p, w in want.items() if w > 0} and all(abs(got[p] - want[p]) < 1e-9 for p in got)


def test_row_sums_equal_the_dense_product():
    rng = np.random.default_rng(2)
    dense = rng.random((40, 300)).astype(np.float32) * (rng.random((40, 300)) < 0.2)
    dense[7] = 0  # a row without cells
    vectors = rng.normal(size=(300, 6)).astype(np.float32)
    rows, cols = np.nonzero(dense)
    got = _row_sums(rows, cols, dense[rows, cols].astype(np.float32), vectors, np.ones((40, 6), np.float32))
    assert np.allclose(got, 1 + dense @ vectors, atol=1e-4)


def test_row_sums_copy_the_vectors_of_one_row_at_a_time():
    rows, cols = np.repeat(np.arange(500), 100), np.tile(np.arange(100), 500)
    weights, vectors, out = np.ones(50_000, np.float32), np.ones((100, 100), np.float32), np.zeros((500, 100), np.float32)
    tracemalloc.start()
    _row_sums(rows, cols, weights, vectors, out)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (out == 100).all() and peak < 2_000_000  # all cells' vectors at once are 20 MB


def test_packed_cells_are_small_and_name_their_places():
    cells = pd.DataFrame({"row": [7, 1, 4, 4], "col": [900, 20, 900, 5], "weight": [1.0, 2.0, 3.0, 4.0]})
    ids, rows, cols, weights = pickle.loads(_packed(cells.assign(block=1), 3, "row")["cells"][0])
    assert [(3 * r + 1, ids[c], w) for r, c, w in zip(rows, cols, weights)] == [(1, 20, 2), (4, 5, 4), (4, 900, 3), (7, 900, 1)]
    assert rows.itemsize + cols.itemsize + weights.itemsize == 12
    turned = cells.rename(columns={"row": "col", "col": "row"})
    ids, rows, cols, weights = pickle.loads(_packed(turned.assign(block=1), 3, "col")["cells"][0])
    assert [(ids[r], 3 * c + 1, w) for r, c, w in zip(rows, cols, weights)] == [(5, 4, 4), (20, 1, 2), (900, 4, 3), (900, 7, 1)]
