"""Nearest tokens against plain sorting of all similarities."""

import numpy as np

from sentiframe.operators.similarity import nearest_tokens


def test_equals_sorting_every_pair(spark):
    rng = np.random.default_rng(3)
    rows = [(f"w{i}", [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(60)]  # many ties
    rows += [("zero", [0.0] * 4), ("none", None), ("É", [1.0, 0.0, 0.0, 0.0]), ("big", [1e20, 0.0, 0.0, 0.0])]
    used = {t: np.array(v) / np.abs(v).max() for t, v in rows if v is not None and any(v)}

    def cosine(a, b):
        return round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 6) + 0.0

    want = {}
    for t, v in used.items():
        near = sorted((-cosine(v, w), u) for u, w in used.items() if u != t)[:10]
        want[t] = [(u, -s + 0.0) for s, u in near]
    df = spark.createDataFrame(rows, "token string, vector array<double>")
    for block_rows in (4096, 7):
        got = {}
        for r in nearest_tokens(df, block_rows=block_rows).orderBy("token", "rank").collect():
            got.setdefault(r.token, []).append((r.neighbour, r.similarity))
        assert got == want


def test_few_and_no_tokens(spark):
    df = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [-1.0, 0.0])], "token string, vector array<double>")
    assert [tuple(r) for r in nearest_tokens(df).orderBy("token").collect()] == [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)]
    assert nearest_tokens(df.limit(0)).count() == 0
