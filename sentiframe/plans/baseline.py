"""Linear classifiers as a mark for the sequence model, and tested month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.functions.text import label_index, message_tokens, utc_date
from sentiframe.operators import splits
from sentiframe.operators.linear import fit_linear, fit_words, predict_linear, side_by_side, word_features
from sentiframe.plans.prepare import model_text_of
from sentiframe.presets import TASK_A, TASK_B, TaskPreset
from sentiframe.session import shared_folder
from sentiframe.sources import tables

#: Strengths of regularisation among which the validation rows choose.
REGULARISATION = (0.005, 0.02, 0.1)


def _labelled(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> DataFrame:
    """``(row_id, label, received_at, tokens)`` of the labelled rows."""
    source = tables.topic_messages(spark, tables_dir) if preset.topic_prefix else tables.messages(spark, tables_dir)
    rows = tables.spread(source, "line_no")
    return rows.select(
        F.col("line_no").alias("row_id"), label_index("sentiment", preset.classes).alias("label"), "received_at",
        message_tokens(model_text_of(rows, preset)).alias("tokens"),
    ).where(F.col("label").isNotNull())


def _majority(labels: DataFrame) -> int:
    """The most common label, the smallest on ties."""
    return labels.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]


def _accuracy(scored: DataFrame) -> float:
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0


def _baseline(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> DataFrame:
    folder = shared_folder(spark, f"linear-{preset.task}")
    rows = _labelled(spark, tables_dir, preset)
    split = splits.validation_split(
        rows.select("row_id", "label"), test_size=preset.test_size, validation_fraction=preset.validation_fraction, seed=preset.seed
    ).select("row_id", "split")
    rows.join(split, "row_id").write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    fit, validation, test = (rows.where(F.col("split") == s) for s in (splits.FIT, splits.VALIDATION, splits.TEST))
    if fit.isEmpty():
        sizes = rows.agg(*[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in (splits.FIT, splits.VALIDATION, splits.TEST)])
        unknown = [F.lit(None).cast("double").alias(c) for c in ("majority", "validation", "test", "recall")]
        return sizes.select(F.lit(preset.task).alias("task"), "fit_rows", "validation_rows", "test_rows", *unknown)
    words = fit_words(fit)
    word_features(words, fit).write.mode("overwrite").parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")

    def attempt(strength: float) -> tuple:
        model = fit_linear(words, features, strength)
        return _accuracy(predict_linear(model, validation)), strength, model

    best, _, model = max(side_by_side(spark, attempt, REGULARISATION), key=lambda t: t[:2])
    model.write().overwrite().save(f"{folder}/model")
    predict_linear(model, test).select("row_id", "label", "probs", "prediction").write.mode("overwrite").parquet(f"{folder}/test_scores")
    scores = spark.read.parquet(f"{folder}/test_scores")
    right = (F.col("prediction") == F.col("label")).cast("double")
    common = _majority(fit)
    result = scores.agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("label") == common).cast("double")).alias("majority"), F.avg(right).alias("test")
    )
    recall = scores.groupBy("label").agg(F.avg(right).alias("r")).agg(F.avg("r")).first()[0]
    return result.select(
        F.lit(preset.task).alias("task"), F.lit(fit.count()).cast("long").alias("fit_rows"),
        F.lit(validation.count()).cast("long").alias("validation_rows"), "test_rows", "majority",
        F.lit(best).alias("validation"), "test", F.lit(recall).cast("double").alias("recall"),
    )


def linear_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, a linear classifier on single tokens: the accuracy that the sequence model has to beat."""
    return _baseline(spark, tables_dir, TASK_A).unionByName(_baseline(spark, tables_dir, TASK_B))


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month but the first, the accuracy of a classifier trained on the messages that landed before it."""
    folder = shared_folder(spark, "monthly-backtest")
    month = F.trunc(utc_date("received_at"), "month").alias("month")
    _labelled(spark, tables_dir, TASK_A).select("label", "tokens", month).write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    months = [r.month for r in rows.select("month").distinct().orderBy("month").collect()]
    for m in months[1:]:
        earlier = rows.where(F.col("month") < m)
        words = fit_words(earlier)
        word_features(words, earlier).write.mode("overwrite").parquet(f"{folder}/features/{m}")
        scored = predict_linear(fit_linear(words, spark.read.parquet(f"{folder}/features/{m}")), rows.where(F.col("month") == m))
        scored.select("month", "label", "prediction", F.lit(_majority(earlier)).alias("common")).write.mode("append").parquet(f"{folder}/scores")
    if len(months) < 2:
        scores = rows.select("month", "label", F.col("label").alias("prediction"), F.col("label").alias("common")).limit(0)
    else:
        scores = spark.read.parquet(f"{folder}/scores")
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    trained = per_month.select("month", F.sum("n").over(before).alias("train_rows"))
    tested = scores.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.col("common")).cast("double")).alias("majority"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    return tested.join(trained, "month").select("month", "train_rows", "test_rows", "majority", "accuracy")
