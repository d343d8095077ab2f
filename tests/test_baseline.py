"""The linear classifier on rows made up for the test, and the backtest's independence of later months."""

from datetime import datetime
from threading import Barrier

from pyspark.sql import functions as F

import oracle
from sentiframe.operators.linear import fit_linear, fit_words, predict_linear, side_by_side, word_features
from sentiframe.plans.baseline import linear_baseline, monthly_backtest


def test_learns_words_and_ignores_their_order(spark):
    rows = [(i % 2, ["well", "good" if i % 2 else "bad", f"w{i % 5}"]) for i in range(40)] + [(1, [])]
    df = spark.createDataFrame(rows, "label int, tokens array<string>")
    words = fit_words(df)
    model = fit_linear(words, word_features(words, df))
    new = [(["good", "day"],), (["day", "good"],), (["bad", "unseen"],), ([],)]
    out = predict_linear(model, spark.createDataFrame(new, "tokens array<string>")).collect()
    assert [r.prediction for r in out[:3]] == [1, 1, 0]
    assert out[0].probs == out[1].probs and len(out[3].probs) == 2


def test_later_messages_leave_a_month_as_it_is(spark, tmp_path):
    tables = oracle.data_dir("sf0.001")
    whole = {r.month: r for r in monthly_backtest(spark, tables).collect()}
    kept = spark.read.parquet(f"{tables}/messages.parquet").where(F.col("received_at") < "2026-05-01")
    kept.write.parquet(f"{tmp_path}/messages.parquet")
    part = monthly_backtest(spark, str(tmp_path)).collect()
    assert len(part) == 1 and len(whole) == 3
    for r in part:
        assert (r.train_rows, r.test_rows, r.majority) == tuple(whole[r.month][c] for c in ("train_rows", "test_rows", "majority"))
        assert abs(r.accuracy - whole[r.month].accuracy) < 0.02


def _tables(spark, folder, messages):
    """Message tables made up for the test; topic messages have no rows."""
    schema = "line_no long, msg_id string, sentiment string, text string, received_at timestamp"
    spark.createDataFrame(messages, schema).write.parquet(f"{folder}/messages.parquet")
    spark.createDataFrame([], schema + ", topic string").write.parquet(f"{folder}/topic_messages.parquet")
    return str(folder)


def test_messages_without_a_common_token(spark, tmp_path):
    day = lambda month: datetime(2026, month, 3)
    rows = [(i, str(i), "positive" if i % 3 else "negative", f"w{i}" if i % 4 else None, day(3 + i % 2)) for i in range(40)]
    found = monthly_backtest(spark, _tables(spark, tmp_path, rows)).collect()
    assert [(r.train_rows, r.test_rows) for r in found] == [(20, 20)] and found[0].accuracy == found[0].majority


def test_no_messages(spark, tmp_path):
    found = {r.task: r for r in linear_baseline(spark, _tables(spark, tmp_path, [])).collect()}
    assert found.keys() == {"A", "B"}
    for r in found.values():
        assert (r.fit_rows, r.validation_rows, r.test_rows) == (0, 0, 0)
        assert r.majority is r.validation is r.test is r.recall is None
    assert monthly_backtest(spark, str(tmp_path)).count() == 0


def test_models_are_trained_side_by_side(spark):
    both_begun = Barrier(2, timeout=60)

    def train(item):
        both_begun.wait()
        return spark.range(item).count()

    assert side_by_side(spark, train, [5, 3]) == [5, 3]
