"""The quality classifier separates held-out documents and bears odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from sentiframe.llm.quality import fit_quality, with_quality_scores, with_text_stats
from sentiframe.llm.queries import quality_scores

# Labelled texts made up for the test.
GOOD = "The committee met on the first day and agreed that work could begin after the winter number {}."
JUNK = "BUY!! NOW!! {} ### BUY!! NOW!! $$$ BUY!! NOW!! ###"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_odd_rows(spark):
    rows = [(i, GOOD.format(i), 1) for i in range(30)] + [(i, JUNK.format(i), 0) for i in range(30)]
    rows += [(None, None, 1), (1, "", None), (2, " " * 1000, 7), (3, "word " * 50_000, 0)]
    df = spark.createDataFrame(rows * 2, "score long, text string, quality int")
    df = with_text_stats(df)
    got = with_quality_scores(df, fit_quality(df)).collect()
    assert len(got) == len(rows) * 2
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == (r.quality == 1) for r in got if r.text and ("committee" in r.text or "BUY" in r.text))


def test_no_labelled_rows_scores_even(spark):
    df = with_text_stats(spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, quality int"))
    assert with_quality_scores(df, fit_quality(df)).first().score == 0.5
    assert with_quality_scores(df.filter(F.lit(False)), fit_quality(df)).count() == 0
