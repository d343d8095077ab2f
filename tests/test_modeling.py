"""The model jobs from raw tables to reports, with models small enough for a test."""

import os
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest

from sentiframe.plans import modeling

SMALL = dict(epochs=3, report_epoch=2, units=6, vector_dim=8, vector_epochs=10)


@pytest.fixture(scope="module")
def tables():
    with pytest.MonkeyPatch.context() as patch:
        for name in ("TASK_A", "TASK_B"):
            patch.setattr(modeling, name, replace(getattr(modeling, name), **SMALL))
        yield os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_training_history_and_scores(spark, tables):
    history = modeling.train_classifier(spark, tables).collect()
    assert {(r.epoch, r.split) for r in history} == {(e, s) for e in (1, 2, 3) for s in ("train", "validation")}
    assert {r.metric for r in history} == {"loss", "accuracy", "auc", "precision", "recall"}
    assert all(r.value >= 0 and (r.metric == "loss" or r.value <= 1) for r in history)
    scores = {r.row_id: r for r in modeling.predict_sentiment(spark, tables).collect()}
    assert scores.keys() == {r.line_no for r in spark.read.parquet(f"{tables}/messages.parquet").select("line_no").collect()}
    for r in scores.values():
        assert len(r.probs) == 3 and abs(sum(r.probs) - 1) < 1e-6 and r.prediction == int(np.argmax(r.probs))
    again = {r.row_id: r.probs for r in modeling.predict_sentiment(spark, tables).collect()}
    assert all(np.allclose(again[k], r.probs, rtol=0, atol=1e-12) for k, r in scores.items())


def test_reported_epoch_is_the_tested_one(spark, tables):
    found = {(r.task, r.epoch): r for r in modeling.reporting_epoch_test(spark, tables).collect()}
    assert found.keys() == {(t, e) for t in "AB" for e in (2, 3)}
    experiments = {r.task: r for r in modeling.run_experiments(spark, tables).collect()}
    for task, preset in (("A", modeling.TASK_A), ("B", modeling.TASK_B)):
        _, job = modeling.trained_model(spark, tables, preset)
        logged = {r.epoch: r.value for r in job.history().where("split = 'validation' and metric = 'accuracy'").collect()}
        rows = modeling.prepared(spark, tables, preset).table.count()
        for epoch in (2, 3):
            r = found[task, epoch]
            assert r.validation == logged[epoch] and r.test_rows == -(-rows // 10)
            assert all(0 <= v <= 1 for v in (r.test, r.precision, r.recall, r.f1))
        assert experiments[task].validation == found[task, 2].validation
        assert experiments[task].test == pytest.approx(found[task, 3].test, abs=1 / found[task, 3].test_rows)


def test_both_tasks_run_side_by_side(spark):
    both_begun = Barrier(2, timeout=60)

    def job(preset):
        both_begun.wait()
        return spark.createDataFrame([(preset.task,)], "task string")

    assert [r.task for r in modeling._both_tasks(spark, job).collect()] == ["A", "B"]
