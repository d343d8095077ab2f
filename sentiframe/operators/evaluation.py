"""Evaluation aggregates over scored rows ``(label, prediction, probs)``.

All of them are grouped aggregates keyed by run (and split): Spark combines
them map-side, so only a few rows per run and class cross the shuffle.
Divisions that may be 0/0 give 0, as the usual classification report does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.functions.arrays import argmax, element

EPS = 1e-7


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _div0(2 * p * r, p + r)


def scored(df: DataFrame) -> DataFrame:
    """Rows with a label and probabilities, with ``prediction`` = first argmax."""
    return df.where(F.col("label").isNotNull() & F.col("probs").isNotNull()).withColumn("prediction", argmax("probs"))


def accuracy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    return agg.withColumn("accuracy", F.col("correct") / F.col("n"))


def _classes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classes seen as label or as prediction, per key."""
    seen = df.select(*keys, F.explode(F.array("label", "prediction")).alias("c"))
    return seen.groupBy(*keys, "c").agg(F.lit(1).alias("_x")).drop("_x")


def confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per (true, predicted) class over all pairs of the key's classes."""
    counts = df.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cls = _classes(df, keys)
    grid = cls.withColumnRenamed("c", "label").join(cls.withColumnRenamed("c", "prediction"), list(keys))
    return grid.join(counts, [*keys, "label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def per_class(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and class: precision, recall, f1 and support."""
    lab = df.groupBy(*keys, F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("prediction") == F.col("label")).alias("tp")
    )
    pred = df.groupBy(*keys, F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    cls = _classes(df, keys)
    j = cls.join(lab, [*keys, "c"], "left").join(pred, [*keys, "c"], "left")
    tp = F.coalesce("tp", F.lit(0))
    sup = F.coalesce("support", F.lit(0))
    out = j.select(
        *keys, "c",
        _div0(tp, F.coalesce("predicted", F.lit(0))).alias("precision"),
        _div0(tp, sup).alias("recall"),
        sup.cast("long").alias("support"),
    )
    return out.withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def macro_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    pc = per_class(df, keys).groupBy(*keys).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1")
    )
    acc = accuracy(df, keys).select(*keys, "accuracy")
    return acc.join(pc, list(keys)).select(*keys, "accuracy", "precision", "recall", "f1")


def binary_metrics(df: DataFrame, keys: Sequence[str], positive: int = 1) -> DataFrame:
    p, l = F.col("prediction") == positive, F.col("label") == positive
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("_ok"),
        F.count_if(p & l).alias("_tp"),
        F.count_if(p & ~l).alias("_fp"),
        F.count_if(~p & l).alias("_fn"),
    )
    prec = _div0(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = _div0(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return agg.select(
        *keys, (F.col("_ok") / F.col("_n")).alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
    ).withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def classification_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    pc = per_class(df, keys)
    classes = pc.select(*keys, F.col("c").cast("string").alias("name"), "precision", "recall", "f1", "support")
    tot = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("prediction") == F.col("label")).alias("_ok")
    )
    acc = tot.select(
        *keys, F.lit("accuracy").alias("name"),
        *[(F.col("_ok") / F.col("_all")).alias(c) for c in ("precision", "recall", "f1")],
        F.col("_all").alias("support"),
    )
    avgs = pc.groupBy(*keys).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("w_f"),
        F.sum("support").alias("_all"),
    )
    macro = avgs.select(*keys, F.lit("macro avg").alias("name"), F.col("m_p").alias("precision"),
                        F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), F.col("_all").cast("long").alias("support"))
    weighted = avgs.select(*keys, F.lit("weighted avg").alias("name"), F.col("w_p").alias("precision"),
                           F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), F.col("_all").cast("long").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def cross_entropy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    p = F.least(F.greatest(element("probs", F.col("label")), F.lit(EPS)), F.lit(1 - EPS))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(-F.ln(p)).alias("loss"))


def _cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (row, class) cell: ``score`` and whether the class is the label."""
    return df.select(*keys, "label", F.posexplode("probs").alias("c", "score")).select(
        *keys, "score", (F.col("c") == F.col("label")).alias("actual")
    )


def threshold_metrics(df: DataFrame, keys: Sequence[str], threshold: float = 0.5) -> DataFrame:
    cells = _cells(df, keys)
    pred = F.col("score") > threshold
    agg = cells.groupBy(*keys).agg(
        F.count_if(pred & F.col("actual")).alias("_tp"),
        F.count_if(pred & ~F.col("actual")).alias("_fp"),
        F.count_if(~pred & F.col("actual")).alias("_fn"),
    )
    return agg.select(
        *keys,
        _div0(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        _div0(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
    )


def _binned_auc(cells: DataFrame, keys: Sequence[str], score: Column, thresholds: int, out: str) -> DataFrame:
    """Trapezoid ROC area over ``thresholds`` bins of the pooled cells."""
    binned = cells.select(*keys, F.ceil(score * (thresholds - 1)).alias("bin"), "actual")
    per_bin = binned.groupBy(*keys, "bin").agg(
        F.count_if(F.col("actual")).alias("pos"), F.count_if(~F.col("actual")).alias("neg")
    )
    below = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    withcum = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = withcum.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
    )
    return agg.select(
        *keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p") * F.col("_n"))).alias(out)
    )


def squashed_auc(df: DataFrame, keys: Sequence[str], thresholds: int = 200) -> DataFrame:
    """``auc_logits`` alone: the binned area after a sigmoid on each score."""
    return _binned_auc(_cells(df, keys), keys, 1.0 / (1.0 + F.exp(-F.col("score"))), thresholds, "auc_logits")


def roc_auc(df: DataFrame, keys: Sequence[str], thresholds: int = 200) -> DataFrame:
    """``auc`` on the scores as they are and ``auc_logits`` after a sigmoid."""
    cells = _cells(df, keys)
    plain = _binned_auc(cells, keys, F.col("score"), thresholds, "auc")
    squashed = _binned_auc(cells, keys, 1.0 / (1.0 + F.exp(-F.col("score"))), thresholds, "auc_logits")
    return plain.join(squashed, list(keys), "full")


def training_metrics(df: DataFrame, key: str, metrics: Sequence[str], thresholds: int = 200) -> DataFrame:
    """``(key, metric, value)`` for loss, accuracy, auc, precision and recall in one pass over the scored rows.

    They equal ``cross_entropy``, ``accuracy``, ``squashed_auc`` and
    ``threshold_metrics``: a row's cells, one per class, are counted by score
    bin, and everything else is a sum over at most ``thresholds`` bins.
    """
    cells = df.select(key, "label", "prediction", F.posexplode("probs").alias("c", "score"))
    own, over = F.col("c") == F.col("label"), F.col("score") > 0.5
    nll = -F.ln(F.least(F.greatest("score", F.lit(EPS)), F.lit(1 - EPS)))
    squashed = F.ceil((thresholds - 1) / (1.0 + F.exp(-F.col("score"))))
    bins = cells.groupBy(key, squashed.alias("bin")).agg(
        F.count_if(own).alias("pos"), F.count_if(~own).alias("neg"), F.sum(F.when(own, nll)).alias("nll"),
        F.count_if(own & (F.col("prediction") == F.col("label"))).alias("ok"),
        F.count_if(own & over).alias("tp"), F.count_if(~own & over).alias("fp"),
    )
    below = Window.partitionBy(key).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    area = F.col("pos") * (F.coalesce(F.sum("neg").over(below), F.lit(0)) + F.col("neg") / 2.0)
    total = {c: F.sum(c) for c in ("pos", "neg", "nll", "ok", "tp", "fp")}
    values = {
        "loss": total["nll"] / total["pos"],
        "accuracy": total["ok"] / total["pos"],
        "auc": F.try_divide(F.sum("area"), (total["pos"] * total["neg"]).cast("double")),
        "precision": _div0(total["tp"], total["tp"] + total["fp"]),
        "recall": _div0(total["tp"], total["pos"]),
    }
    wide = bins.withColumn("area", area).groupBy(key).agg(*[values[m].alias(m) for m in metrics])
    return wide.unpivot([key], list(metrics), "metric", "value")


def calibration(df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Per key and confidence bin: rows, mean top probability and observed accuracy."""
    top = F.array_max("probs")
    b = df.select(*keys, F.least(F.floor(top * bins), F.lit(bins - 1)).cast("int").alias("bin"), top.alias("_c"),
                  (F.col("prediction") == F.col("label")).cast("double").alias("_ok"))
    return b.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_c").alias("confidence"), F.avg("_ok").alias("accuracy")
    )


def _sign_test(a: Column, b: Column) -> Column:
    """Two-sided exact p-value of ``a`` against ``b`` wins, from logarithms of the binomial terms."""
    n, k = (a + b).cast("double"), F.least(a, b)
    start = F.struct((-n * math.log(2)).alias("term"), F.lit(0.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.when(i == 0, 0.0).otherwise(F.ln((n - i + 1) / i))
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    return F.least(F.lit(1.0), 2 * F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, add, lambda acc: acc["sum"]))


def compare_runs(df: DataFrame) -> DataFrame:
    """Pairs of a task's runs on the messages that both scored, with the sign test on those only one got right.

    A run is right on a message if all its rows for it are.  Pairs are counted before the shuffle.
    """
    verdict = df.groupBy("task", "run_id", "line_no").agg(F.bool_and(F.col("prediction") == F.col("label")).alias("right"))
    a = verdict.select("task", "line_no", F.col("run_id").alias("run_a"), F.col("right").alias("a"))
    b = verdict.select("task", "line_no", F.col("run_id").alias("run_b"), F.col("right").alias("b"))
    pairs = a.join(b, ["task", "line_no"]).where(F.col("run_a") < F.col("run_b"))
    counts = pairs.groupBy("task", "run_a", "run_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if("a").alias("right_a"), F.count_if("b").alias("right_b"),
        F.count_if(F.col("a") & ~F.col("b")).alias("only_a"), F.count_if(F.col("b") & ~F.col("a")).alias("only_b"),
    )
    return counts.withColumn("p_value", _sign_test(F.col("only_a"), F.col("only_b")))


def confident_errors(df: DataFrame, k: int = 50) -> DataFrame:
    """Per run, the ``k`` messages it got wrong with the highest probability, each message once."""
    wrong = df.where(F.col("prediction") != F.col("label")).withColumn("confidence", F.array_max("probs"))
    first = F.min(F.struct((-F.col("confidence")).alias("c"), "prediction", "label")).alias("e")
    errors = wrong.groupBy("task", "run_id", "line_no").agg(first)
    order = Window.partitionBy("task", "run_id").orderBy("e.c", "line_no")
    return errors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "task", "run_id", "rank", "line_no", "e.label", "e.prediction", (-F.col("e.c")).alias("confidence")
    )
