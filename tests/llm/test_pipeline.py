"""Every stage of the corpus pipeline takes effect and bears odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    columns, before = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder)
        ids, was = [r.doc_id for r in after.select("doc_id").collect()], [r.doc_id for r in before.select("doc_id").collect()]
        assert set(ids) <= set(was)
        if name != "tokens":
            assert after.columns == columns
        if name == "quality":
            kept = set(ids)
            right = [(i in kept) == (q == 1) for i, q in labels.items()]
            assert sum(right) > 0.97 * len(right)
        if name == "language":
            assert len(ids) > 0.99 * len(was)
        if name == "near duplicates":
            assert 0.8 * len(was) < len(ids) == len(set(ids)) < len(was)
        before = corpus_pipeline.stored(after, "test-stage")
    assert corpus_pipeline.run(spark, folder).count() == before.count()


def test_documents_that_share_an_id_are_told_apart(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("north", "south"))  # made up for the test
    rows = [(5, one), (5, other), (7, other), (5, one), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept if r.text) == [one, other] and len(kept) == 4


def test_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = "the committee met on the first day and agreed that work could begin after the winter"  # made up for the test
    rows = [(None, text, "en", None, 1), (None, text, "en", None, 1), (4, text, None, "a", 1), (4, text, None, "a", 1)]
    rows += [(5, None, None, None, None), (None, None, None, None, None), (6, "", "en", "b", 0), (7, "12 %", "en", "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("size", F.lit("x")).withColumn("key", F.lit(None).cast("int"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert stage(spark, docs.filter("false"), folder).count() == 0
        if name == "near duplicates":
            assert sum(r.text == text for r in out.collect()) == 1
        elif name == "language":
            assert {r.text for r in out.collect()} == {text}
        else:
            assert out.count() <= 3 * len(rows)
