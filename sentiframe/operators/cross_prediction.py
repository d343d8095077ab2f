"""Predictions of labelled rows by classifiers that never saw the row's group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.operators.linear import fit_linear, fit_words, predict_linear, side_by_side, word_features
from sentiframe.operators.splits import shuffle_rows


def cross_predict(rows: DataFrame, group: str, classes: int, folder: str, folds: int = 5) -> DataFrame:
    """``rows`` with ``probs``: one probability per class, from a classifier trained on other groups only.

    ``rows`` carries ``label``, ``tokens`` and the group's column.  Groups are
    dealt over ``folds`` in a seeded order that ignores labels; each fold is
    predicted by a linear classifier whose tokens and weights come from the
    other folds.  Every weight has a standard normal prior, which the rows
    outweigh as they grow.  Predictions are kept in ``folder``, a new one for each call.
    With fewer than two groups there is nothing to learn from, and ``probs``
    is null.
    """
    spark = rows.sparkSession
    groups = rows.select(group).distinct()
    ranked = shuffle_rows(groups, group).select(group, F.pmod("rank", F.lit(folds)).cast("int").alias("_fold"))
    rows.join(ranked, group).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    used = sorted(r[0] for r in stored.select("_fold").distinct().collect())
    if len(used) < 2:
        return stored.drop("_fold").withColumn("probs", F.lit(None).cast("array<double>"))

    def predict(fold: int) -> None:
        others = stored.where(F.col("_fold") != fold)
        words = fit_words(others)
        word_features(words, others).write.parquet(f"{folder}/features/{fold}")
        model = fit_linear(words, spark.read.parquet(f"{folder}/features/{fold}"), 1 / others.count())
        scored = predict_linear(model, stored.where(F.col("_fold") == fold)).drop("prediction", "_fold")
        # A class that the other folds lack has no place in the model's answer.
        every = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda c: F.coalesce(F.get("probs", c), F.lit(0.0)))
        scored.withColumn("probs", every).write.parquet(f"{folder}/predictions/fold={fold}")

    side_by_side(spark, predict, used)
    return spark.read.parquet(f"{folder}/predictions").drop("fold")
