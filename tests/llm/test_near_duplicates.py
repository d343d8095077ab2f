"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

import os
import random
import re

from sentiframe.llm.components import connected_components
from sentiframe.llm.near_duplicates import near_duplicates


def brute_force(rows, width, percent):
    """(n_shingles, component) by id, comparing every pair of sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(runs)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def compare(df, width, percent):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    want = brute_force(rows, width, percent)
    got = near_duplicates(df, shingle_words=width, percent=percent).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == want[r.doc_id], r
        assert r.kept == (r.doc_id == r.component_id)


def test_documents_match_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    compare(docs, 3, 85)


def test_odd_texts_match_brute_force(spark):
    # Texts made up for the test: short ones, edited copies of each other, odd spaces and letters.
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one  TWO"), (6, "Éa b c d"), (7, "éa b c d"), (8, "a b"), (9, "x y")]
    for base in range(20):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([6, 12, 40, 300]))]
        for copy in range(8):
            edited = list(words)
            for _ in range(copy % 4):
                edited[rng.randrange(len(words))] = f"e{rng.randint(0, 500)}"
            rows.append((1000 - 8 * base - copy, " ".join(edited)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    compare(df, 3, 85)
    compare(df, 5, 80)


def test_near_copies_in_a_crowd_match_brute_force(spark):
    # Texts made up for the test: all share a long template and are about 0.82 alike, so none is linked for that;
    # each has one near copy, about 0.87 alike.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(543)]
    rows = []
    for i in range(300):
        own = [f"w{rng.randrange(10**9)}" for _ in range(57)]
        edited = own[:17] + [f"w{rng.randrange(10**9)}" for _ in range(40)]
        rows += [(i, " ".join(template + own)), (1000 + i, " ".join(template + edited))]
    want = brute_force(rows, 3, 85)
    assert all(want[1000 + i][1] == want[i][1] == i for i in range(300))
    compare(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e", 1), (3, "a b c d e", 2), (3, "a b c d e", 2), (None, "only here", 3), (None, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(df).collect())
    assert got == [("3", "3", True), ("3", "3", True), ("None", "3", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates(df.filter("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}
