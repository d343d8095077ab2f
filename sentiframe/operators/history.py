"""Per-epoch training logs: restart resolution, curves and epoch picks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("run_id", "epoch", "split", "metric")
SPLIT_ALIASES = {"train": "train", "validation": "val"}
CURVE_METRICS = ("loss", "accuracy", "auc", "precision", "recall")


def final_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch, split, metric): the latest logged value wins.

    ``max_by`` keeps the value of the latest row even when it is null.
    """
    latest = F.max_by(F.struct("value", "task", "logged_at"), "logged_at")
    agg = history.groupBy(*KEY).agg(latest.alias("_w"), F.count(F.lit(1)).alias("logs"))
    return agg.select(
        *KEY, F.col("_w.task").alias("task"), F.col("_w.value").alias("value"),
        F.col("_w.logged_at").alias("logged_at"), "logs",
    )


def learning_curves(final: DataFrame, metrics: Sequence[str] = CURVE_METRICS) -> DataFrame:
    """One row per (run, epoch) with ``<split>_<metric>`` columns and F1."""
    names = [f"{alias}_{m}" for alias in SPLIT_ALIASES.values() for m in metrics]
    keyed = final.where(F.col("split").isin(*SPLIT_ALIASES)).withColumn(
        "_col",
        F.concat(F.when(F.col("split") == "train", "train").otherwise("val"), F.lit("_"), F.col("metric")),
    )
    wide = keyed.groupBy("run_id", "epoch").pivot("_col", names).agg(F.first("value"))
    task = final.groupBy("run_id").agg(F.first("task").alias("task"))
    out = wide.join(task, "run_id", "left")
    for alias in SPLIT_ALIASES.values():
        p, r = F.col(f"{alias}_precision"), F.col(f"{alias}_recall")
        out = out.withColumn(f"{alias}_f1", F.when((p + r) != 0, 2 * p * r / (p + r)))
    order = ["run_id", "epoch", "task"]
    for m in (*metrics, "f1"):
        order += [f"train_{m}", f"val_{m}"]
    return out.select(*order)


def metrics_at_epoch(final: DataFrame, epochs: Mapping[str, int], metrics: Sequence[str] = ("loss", "accuracy")) -> DataFrame:
    """Loss and accuracy of each run and split at its task's preset epoch."""
    preset = None
    for task, e in epochs.items():
        preset = F.when(F.col("task") == task, e) if preset is None else preset.when(F.col("task") == task, e)
    at = final.where(F.col("epoch") == preset)
    wide = at.groupBy("run_id", "split").pivot("metric", list(metrics)).agg(F.first("value"))
    meta = at.groupBy("run_id").agg(F.first("task").alias("task"), F.first("epoch").alias("epoch"))
    return wide.join(meta, "run_id").select("run_id", "split", "task", F.col("epoch").cast("int"), *metrics)


def best_epoch(final: DataFrame, split: str = "validation", metric: str = "accuracy") -> DataFrame:
    """Per run: the epoch with the best value (earliest on ties), and the gap to the last epoch."""
    vals = final.where((F.col("split") == split) & (F.col("metric") == metric) & F.col("value").isNotNull())
    best = vals.groupBy("run_id").agg(
        F.first("task").alias("task"),
        F.min_by("epoch", F.struct(-F.col("value"), F.col("epoch"))).alias("best_epoch"),
        F.max("value").alias("best_accuracy"),
    )
    last = final.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    at_last = final.where((F.col("split") == split) & (F.col("metric") == metric)).select(
        "run_id", F.col("epoch").alias("last_epoch"), F.col("value").alias("_last_value")
    )
    j = best.join(last, "run_id").join(at_last, ["run_id", "last_epoch"], "left")
    return j.select(
        "run_id", "task", F.col("best_epoch").cast("int"), "best_accuracy", F.col("last_epoch").cast("int"),
        (F.col("best_accuracy") - F.col("_last_value")).alias("gap"),
    )


def rank_desc(df: DataFrame, partition_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """1 + number of rows in the partition with a strictly greater value.

    Values are reduced to distinct ``(partition, value)`` pairs first, so the
    ordered window runs over distinct values, not over every row.
    """
    parts = list(partition_cols)
    distinct = df.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("_c"))
    higher = Window.partitionBy(*parts).orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = distinct.select(*parts, value_col, (1 + F.coalesce(F.sum("_c").over(higher), F.lit(0))).cast("int").alias(rank_col))
    return df.join(ranks, [*parts, value_col])
