"""Evaluation jobs over the ``scores`` and ``train_history`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.arrays import argmax
from sentiframe.functions.text import topic_key
from sentiframe.operators import evaluation as ev
from sentiframe.operators import history as hist
from sentiframe.presets import PRESETS
from sentiframe.sources import tables

RUN = ["run_id"]
RUN_SPLIT = ["run_id", "split"]


def _scored(spark: SparkSession, tables_dir: str, task: str | None = None, split: str | None = None) -> DataFrame:
    s = tables.scores(spark, tables_dir)
    if task is not None:
        s = s.where(F.col("task") == task)
    if split is not None:
        s = s.where(F.col("split") == split)
    return ev.scored(s)


def argmax_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every scored row, the first index winning ties."""
    s = tables.scores(spark, tables_dir).where(F.col("probs").isNotNull())
    return s.select("run_id", "task", "line_no", "split", "label", argmax("probs").alias("prediction"))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and split, the share of rows predicted correctly."""
    return ev.accuracy(_scored(spark, tables_dir), RUN_SPLIT)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, test rows per true and predicted class, zero cells included."""
    return ev.confusion_matrix(_scored(spark, tables_dir, split="test"), RUN)


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per three-class run: test accuracy and macro precision, recall, F1."""
    return ev.macro_metrics(_scored(spark, tables_dir, task="A", split="test"), RUN)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per two-class run: test accuracy and positive-class precision, recall, F1."""
    return ev.binary_metrics(_scored(spark, tables_dir, task="B", split="test"), RUN)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the per-class report with accuracy, macro and weighted rows."""
    return ev.classification_report(_scored(spark, tables_dir, split="test"), RUN)


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and split: mean negative log probability of the true class."""
    return ev.cross_entropy(_scored(spark, tables_dir), RUN_SPLIT)


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per three-class run and split: pooled precision and recall at 0.5."""
    return ev.threshold_metrics(_scored(spark, tables_dir, task="A"), RUN_SPLIT)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and split: binned pooled ROC area on plain and squashed scores."""
    return ev.roc_auc(_scored(spark, tables_dir), RUN_SPLIT)


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked within each task by test accuracy; equal accuracies share a rank."""
    acc = ev.accuracy(_scored(spark, tables_dir, split="test"), ["task", "run_id"])
    return hist.rank_desc(acc, ["task"], "accuracy").select("task", "run_id", "n", "accuracy", "rank")


def accuracy_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of two-class runs per topic key."""
    s = _scored(spark, tables_dir, task="B", split="test")
    tm = tables.topic_messages(spark, tables_dir).select("line_no", topic_key("topic").alias("topic_key"))
    return ev.accuracy(s.join(tm, "line_no"), ["run_id", "topic_key"])


def final_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarted training logs resolved to the latest value per key."""
    return hist.final_history(tables.train_history(spark, tables_dir))


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation metrics per run and epoch, with F1."""
    return hist.learning_curves(final_history(spark, tables_dir))


def _preset_epochs() -> dict[str, int]:
    return {p.task: p.report_epoch for p in PRESETS.values()}


def metrics_at_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per run and split at the task's preset epoch."""
    return hist.metrics_at_epoch(final_history(spark, tables_dir), _preset_epochs())


def best_epoch_by_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the epoch with the best validation accuracy."""
    return hist.best_epoch(final_history(spark, tables_dir))


def accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: train and validation accuracy at the preset epoch beside test accuracy."""
    fh = final_history(spark, tables_dir)
    runs = fh.groupBy("run_id").agg(F.first("task").alias("task"))
    epochs = _preset_epochs()
    preset = None
    for task, e in epochs.items():
        preset = F.when(F.col("task") == task, e) if preset is None else preset.when(F.col("task") == task, e)
    at = fh.where((F.col("metric") == "accuracy") & (F.col("epoch") == preset))
    wide = at.groupBy("run_id").agg(
        F.first(F.when(F.col("split") == "train", F.col("value")), ignorenulls=True).alias("training"),
        F.first(F.when(F.col("split") == "validation", F.col("value")), ignorenulls=True).alias("validation"),
    )
    test = ev.accuracy(_scored(spark, tables_dir, split="test"), RUN).select("run_id", F.col("accuracy").alias("test"))
    return runs.join(wide, "run_id", "left").join(test, "run_id", "left").select("run_id", "task", "training", "validation", "test")


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and split, scores binned by top probability against observed accuracy."""
    return ev.calibration(_scored(spark, tables_dir), RUN_SPLIT)


def accuracy_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, test accuracy by how the message's kept ids fit the preset length."""
    from sentiframe.plans.corpus import _kept_id_counts, message_token_table, topic_token_table

    wv = tables.word_vectors(spark, tables_dir)
    parts = []
    for preset, toks in ((PRESETS["A"], message_token_table(spark, tables_dir)), (PRESETS["B"], topic_token_table(spark, tables_dir))):
        k = _kept_id_counts(toks, wv)
        m = preset.maxlen
        bucket = (
            F.when(F.col("k") == 0, "empty").when(F.col("k") < m, "padded").when(F.col("k") == m, "exact_fit").otherwise("truncated")
        )
        lengths = k.select(F.col("row_id").alias("line_no"), bucket.alias("length_bucket"))
        s = _scored(spark, tables_dir, task=preset.task, split="test").join(lengths, "line_no")
        parts.append(ev.accuracy(s, ["run_id", "length_bucket"]))
    return parts[0].unionByName(parts[1])


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of a task compared pairwise on the test messages that both scored."""
    return ev.compare_runs(_scored(spark, tables_dir, split="test"))


def confident_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's 50 most confidently wrong test messages with topic and text."""
    errors = ev.confident_errors(_scored(spark, tables_dir, split="test"))
    a = tables.messages(spark, tables_dir).select(F.lit("A").alias("task"), "line_no", F.lit(None).cast("string").alias("topic"), "text")
    b = tables.topic_messages(spark, tables_dir).select(F.lit("B").alias("task"), "line_no", "topic", "text")
    return errors.join(a.unionByName(b), ["task", "line_no"], "left").select(*errors.columns, "topic", "text")
