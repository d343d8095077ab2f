"""Distributed training and scoring of the sequence classifier on a word-order task."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentiframe.operators import evaluation as ev
from sentiframe.operators.classifier import BLOCKS, FAN_IN, UPDATE_SCHEMA, ClassifierConfig, SavedModel, TrainingJob, _groups, save_model, summed


@pytest.fixture(scope="module")
def task(spark):
    # Equal numbers of "good not bad" (1) and "bad not good" (0): the same bag of
    # words, so only the order separates the classes.
    rows = []
    for i in range(96):
        seq, label = ([0, 1, 2, 3], 1) if i % 2 == 0 else ([0, 3, 2, 1], 0)
        split = "validation" if i % 6 == 5 else "fit"
        rows.append((i, split, label, seq))
    prepared = spark.createDataFrame(rows, "row_id long, split string, label int, seq array<bigint>")
    emb = spark.createDataFrame(
        [(0, [0.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 0.0, 1.0])],
        "token_id long, vector array<float>",
    )
    vocab = spark.createDataFrame([("good", 1), ("not", 2), ("bad", 3)], "token string, token_id long")
    return prepared, emb, vocab


def _cfg(**kw):
    base = dict(maxlen=4, classes=2, units=8, dim=3, dropout=0.0, spatial_dropout=0.0, epochs=40,
                batch_size=16, learning_rate=0.02, metrics=("loss", "accuracy", "auc"), partitions=2)
    base.update(kw)
    return ClassifierConfig(**base)


def test_learns_order_and_resumes(spark, task, tmp_path):
    prepared, emb, _ = task
    job = TrainingJob(spark, str(tmp_path / "job"), _cfg())
    first = job.fit(prepared, emb, stop_after=5)
    assert sorted({r.epoch for r in first.collect()}) == [1, 2, 3, 4, 5]
    hist = job.fit(prepared, emb)
    epochs = sorted({r.epoch for r in hist.collect()})
    assert epochs == list(range(1, 41))
    last = {(r.split, r.metric): r.value for r in hist.where(F.col("epoch") == 40).collect()}
    assert last[("validation", "accuracy")] == 1.0
    assert all(v >= 0 for (s, m), v in last.items() if m == "loss")


def test_metrics_of_one_pass_equal_the_separate_ones(spark):
    rng = np.random.default_rng(5)
    probs = np.round(rng.dirichlet([1, 1, 1], 200), 2)  # rounded, so that scores tie and reach 0 and 1
    rows = [("validation" if i % 4 else "train", int(rng.integers(3)), p.tolist()) for i, p in enumerate(probs)]
    s = ev.scored(spark.createDataFrame(rows, "split string, label int, probs array<double>"))
    names = ("loss", "accuracy", "auc", "precision", "recall")
    got = {(r.split, r.metric): r.value for r in ev.training_metrics(s, "split", names).collect()}
    parts = [(ev.cross_entropy, "loss", "loss"), (ev.accuracy, "accuracy", "accuracy"), (ev.squashed_auc, "auc", "auc_logits"),
             (ev.threshold_metrics, "precision", "precision"), (ev.threshold_metrics, "recall", "recall")]
    expected = {(r.split, name): r[column] for f, name, column in parts for r in f(s, ["split"]).collect()}
    assert got == pytest.approx(expected, abs=1e-12)


def test_larger_tables_get_more_groups_not_more_steps():
    cfg = ClassifierConfig(maxlen=64, classes=3, units=128)
    for rows in (100, 2_000, 15_000, 1_000_000, 10**11):
        groups, rounds = cfg.schedule(rows)
        steps = rows / groups / cfg.local_batch
        assert groups >= 3 and steps <= 1.35 * cfg.steps_per_epoch
        assert steps >= 0.7 * min(cfg.steps_per_epoch, rows / cfg.batch_size)
        assert rounds == 1 or 0.5 <= steps / rounds / cfg.steps_per_round <= 1.5


def test_updates_are_summed_in_levels(spark):
    sources = 3 * FAN_IN + 5
    rows = [(b, s, s + 1, 2 * s, np.full(3, s, dtype=float).tobytes()) for s in range(sources) for b in range(BLOCKS)]
    one = summed(spark.createDataFrame(rows, UPDATE_SCHEMA), sources).collect()
    total = sources * (sources - 1) // 2
    assert sorted(r.block for r in one) == list(range(BLOCKS))
    for r in one:
        assert (r.n, r.steps_n) == (total + sources, 2 * total) and np.frombuffer(r.payload).tolist() == [total] * 3


def test_rounds_within_an_epoch_write_no_tables(spark, task, tmp_path, monkeypatch):
    prepared, emb, _ = task
    job = TrainingJob(spark, str(tmp_path / "job"), _cfg(epochs=2, steps_per_round=1))
    assert job.cfg.schedule(prepared.where("split = 'fit'").count())[1] > 1
    loaded, load = [], TrainingJob._load_state
    monkeypatch.setattr(TrainingJob, "_load_state", lambda self, epoch: loaded.append(epoch) or load(self, epoch))
    job.fit(prepared, emb)
    assert loaded == [1, 2]


def test_groups_do_not_depend_on_batches():
    rows = pd.DataFrame({"part": [0, 0, 3, 3, 3, 5], "row_id": range(6)})
    for cuts in ([], [1], [2, 3], [1, 2, 3, 4, 5]):
        groups = _groups(rows.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, 6]))
        assert [g["row_id"].tolist() for g in groups] == [[0, 1], [2, 3, 4], [5]]


def test_saved_model_scores_identically(spark, task, tmp_path):
    prepared, emb, vocab = task
    cfg = _cfg(epochs=3)
    job = TrainingJob(spark, str(tmp_path / "job"), cfg)
    job.fit(prepared, emb)
    path = save_model(spark, str(tmp_path / "model"), cfg, job.weights(), vocab, emb)
    model = SavedModel.load(spark, path)
    assert np.array_equal(model.weights, job.weights())
    one = {r.row_id: list(r.probs) for r in model.predict(prepared.coalesce(1)).collect()}
    many = {r.row_id: list(r.probs) for r in model.predict(prepared.repartition(5)).collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert np.allclose(one[k], many[k], rtol=0, atol=1e-12)
        assert abs(sum(one[k]) - 1) < 1e-9 and min(one[k]) >= 0


def test_vectors_by_join_train_and_score_as_broadcast(spark, task, tmp_path):
    # A zero broadcast limit sends every vector through the join path.
    prepared, emb, vocab = task
    weights, hists = {}, {}
    for name, limit in (("broadcast", 1 << 20), ("join", 0)):
        job = TrainingJob(spark, str(tmp_path / name), _cfg(epochs=3, steps_per_round=4, max_broadcast_bytes=limit))
        hists[name] = {(r.epoch, r.split, r.metric): r.value for r in job.fit(prepared, emb).collect()}
        weights[name] = job.weights()
    assert np.allclose(weights["broadcast"], weights["join"], rtol=1e-9, atol=1e-12)
    assert hists["broadcast"].keys() == hists["join"].keys()
    for k, v in hists["broadcast"].items():
        assert abs(v - hists["join"][k]) < 1e-9, k

    cfg = _cfg(epochs=3)
    path = save_model(spark, str(tmp_path / "model"), cfg, weights["broadcast"], vocab, emb)
    model = SavedModel.load(spark, path)
    joined = replace(model, cfg=replace(model.cfg, max_broadcast_bytes=0))
    # Every row is a copy of one of two sequences; an all-padding row is added.
    rows = prepared.unionByName(spark.createDataFrame([(999, "fit", 0, [0, 0, 0, 0])], prepared.schema))
    a = {r.row_id: (list(r.probs), r.prediction) for r in model.predict(rows).collect()}
    b = {r.row_id: (list(r.probs), r.prediction) for r in joined.predict(rows).collect()}
    assert len(b) == rows.count() == 97 and a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k][0], b[k][0], rtol=0, atol=1e-9) and a[k][1] == b[k][1]


def test_an_epoch_is_measured_on_cores_that_training_leaves_free():
    cfg = ClassifierConfig(maxlen=4, classes=2, units=3)
    assert cfg.measuring_tasks(groups=5, cores=8) == 3
    # One free core would fall behind eleven busy ones.
    assert cfg.measuring_tasks(groups=11, cores=12) == 12
    assert cfg.measuring_tasks(groups=60, cores=12) == 12
