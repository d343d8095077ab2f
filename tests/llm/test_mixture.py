"""Targets equal those of a step-by-step resharing, and the words taken meet them."""

import os
import re

import pytest
from pyspark.sql import functions as F

from sentiframe.llm.mixture import draw_key, mixing_plan, with_taken
from sentiframe.llm.queries import mixed_sources


def targets(sizes: dict) -> dict:
    """Share all words by weight, then hand on what exceeds three times a source, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, free, total = {}, set(order), sum(sizes.values())
    while free:
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in over}
        free -= over
    return fixed


def check(rows, source_of, size_of):
    sizes = {}
    for r in rows:
        assert r.size == size_of[r.doc_id]
        sizes[source_of[r.doc_id]] = sizes.get(source_of[r.doc_id], 0) + r.size
    want, taken = targets(sizes), {}
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] = taken.get(source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
        rows = mixed_sources(spark, folder).collect()
        check(rows, {r.doc_id: r.source for r in docs}, size)
        assert sorted(rows) == sorted(mixed_sources(spark, folder).collect())


def test_odd_sources(spark):
    # Sizes made up for the test: a source that dominates, tiny ones, an empty one and one without a name.
    rows = [(i, "a", 10) for i in range(3000)] + [(5000 + i, s, n) for i, (s, n) in enumerate([("b", 7), ("c", 1), (None, 40), ("é", 0), ("z", 9000)])]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("key", draw_key("doc_id", F.lit(1.0)))
    check(with_taken(df, mixing_plan(df)).collect(), {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows})
    none = df.filter("false")
    assert with_taken(none, mixing_plan(none)).count() == 0


def test_repeated_rows_and_better_documents(spark):
    rows = [(None, "a", 5)] * 40 + [(7, "b", 5)] * 7 + [(i, "c", 1) for i in range(10, 3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    df = df.withColumn("key", draw_key("doc_id", F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)))
    taken = with_taken(df, mixing_plan(df)).collect()
    assert all(0 <= r.taken <= 3 * r.size for r in taken)
    even, odd = (sum(r.taken for r in taken if r.source == "c" and r.doc_id % 2 == k) for k in (0, 1))
    assert even >= odd
