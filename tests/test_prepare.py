"""Preparation end to end on the small tables, with a light word-vector preset."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from sentiframe.plans.prepare import prepare
from sentiframe.presets import TASK_A, TASK_B
from sentiframe.sources import tables


@pytest.mark.parametrize("preset", [TASK_A, TASK_B], ids=["A", "B"])
@pytest.mark.parametrize("fit_on", ["all", "train"])
def test_prepare(spark, tmp_path, preset, fit_on):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    light = dataclasses.replace(preset, vector_epochs=1, vector_dim=8)
    src = tables.topic_messages(spark, d) if preset.topic_prefix else tables.messages(spark, d)
    p = prepare(spark, src, light, str(tmp_path / "prep"), fit_on=fit_on)
    t = p.table.collect()
    n = len(t)
    labelled = src.where(F.col("sentiment").isin(*preset.classes)).count()
    assert n == labelled
    sizes = {s: sum(1 for r in t if r.split == s) for s in ("test", "fit", "validation")}
    test = -(-n // 10)
    assert sizes == {"test": test, "fit": (4 * (n - test)) // 5, "validation": n - test - (4 * (n - test)) // 5}
    assert all(len(r.seq) == preset.maxlen and len(r.target) == preset.depth and r.target[r.label] == 1.0 for r in t)
    ids = {r.token_id for r in p.vocab.collect()}
    assert ids == set(range(1, len(ids) + 1))
    assert {i for r in t for i in r.seq if i} <= ids
    rep = p.report.collect()[0]
    assert rep.rows - rep.dropped_unlabelled == n
    if fit_on == "train":
        from sentiframe.functions.text import message_tokens
        from sentiframe.plans.prepare import model_text_of

        test_ids = {r.row_id for r in t if r.split == "test"}
        toks = src.select(F.col("line_no").alias("row_id"), message_tokens(model_text_of(src, light)).alias("tokens"))
        seen = {tok for r in toks.collect() if r.row_id not in test_ids and r.row_id in {x.row_id for x in t} for tok in r.tokens}
        assert {r.token for r in p.vocab.collect()} <= seen


def test_job_folder_follows_the_input(spark, data_root, tmp_path):
    from sentiframe.plans.modeling import job_folder
    from sentiframe.presets import TASK_A, TASK_B

    rows = spark.read.parquet(f"{data_root}/sf0.001/messages.parquet")
    for name in ("messages", "topic_messages"):
        rows.limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    before = job_folder(spark, str(tmp_path), TASK_A)
    assert job_folder(spark, f"{tmp_path}/", TASK_A) == before != job_folder(spark, str(tmp_path), TASK_B)
    rows.limit(3).write.mode("append").parquet(f"{tmp_path}/messages.parquet")
    assert job_folder(spark, str(tmp_path), TASK_A) != before


def test_vocabulary_of_no_rows(spark):
    from sentiframe.operators import vocab

    none = spark.createDataFrame([], "row_id long, tokens array<string>")
    assert [r.id for r in vocab.build_vocab(vocab.token_frequencies(none)).collect() if r.id] == []
