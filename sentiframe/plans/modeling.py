"""Preparation, training, scoring and experiment jobs over the message tables.

Work for one input folder and task lives in one job folder under the shared
checkpoint folder, named after the input's files and the preset, and within
it a model's folder after its full configuration.  A stage whose output is
already committed there is reused, so scoring jobs reuse a trained model and a
stopped training run resumes from its last epoch; once the input or the
configuration changes, everything is made anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.operators import evaluation as ev
from sentiframe.operators import vocab as vocab_ops
from sentiframe.operators.classifier import ClassifierConfig, SavedModel, TrainingJob, save_model
from sentiframe.plans.prepare import Prepared, model_text_of, prepare
from sentiframe.presets import TASK_A, TASK_B, TaskPreset
from sentiframe.session import checkpoint_root
from sentiframe.functions.text import message_tokens
from sentiframe.sources import tables


def job_folder(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> str:
    """The folder of one state of the input: names, sizes and modification times of its files."""
    table = "topic_messages" if preset.topic_prefix else "messages"
    files = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/{table}.parquet")  # reads no contents
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    key = _key((tuple(state), preset))
    return f"{checkpoint_root(spark).rstrip('/')}/sentiframe-jobs/{key}-task{preset.task}"


def model_folder(job: str, cfg: ClassifierConfig, epoch: int | None = None) -> str:
    """Where a job folder keeps the model of one configuration, with its last weights or those of ``epoch``."""
    return f"{job}/model-{_key(cfg)}" + (f"-epoch{epoch}" if epoch else "")


def _key(value) -> str:
    return hashlib.sha1(repr(value).encode()).hexdigest()[:12]


def _source(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> DataFrame:
    source = tables.topic_messages(spark, tables_dir) if preset.topic_prefix else tables.messages(spark, tables_dir)
    return tables.spread(source, "line_no")


def prepared(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> Prepared:
    return prepare(spark, _source(spark, tables_dir, preset), preset, job_folder(spark, tables_dir, preset) + "/prepare")


def prepare_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-class preparation of ``messages``: split, label, target and sequence of 64 ids."""
    return prepared(spark, tables_dir, TASK_A).table


def prepare_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-class preparation of topic + text: split, label, target and sequence of 100 ids."""
    return prepared(spark, tables_dir, TASK_B).table


def trained_model(
    spark: SparkSession, tables_dir: str, preset: TaskPreset, restore_epoch: bool = False, **overrides
) -> tuple[SavedModel, TrainingJob]:
    """Train (or resume, or reuse) the preset's classifier; returns the saved model and its job.

    The saved model holds the last epoch's weights; with ``restore_epoch`` it
    holds those of the preset's reporting epoch instead.
    """
    folder = job_folder(spark, tables_dir, preset)
    cfg = ClassifierConfig.from_preset(preset, **overrides)
    job = TrainingJob(spark, f"{folder}/train-{_key(cfg)}", cfg)
    model_path = model_folder(folder, cfg, preset.report_epoch if restore_epoch else None)
    try:
        return SavedModel.load(spark, model_path), job
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    prep = prepared(spark, tables_dir, preset)
    emb = prep.embeddings(cfg.dim)
    job.fit(prep.table, emb)
    save_model(spark, model_path, cfg, job.weights(preset.report_epoch if restore_epoch else None), prep.vocab, emb)
    return SavedModel.load(spark, model_path), job


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the three-class classifier; returns its per-epoch history."""
    _, job = trained_model(spark, tables_dir, TASK_A)
    return job.history()


def encode_with_model(model: SavedModel, rows: DataFrame, preset: TaskPreset) -> DataFrame:
    """``(row_id, seq)`` of every row with the model's vocabulary; unknown tokens left out."""
    toks = rows.select(F.col("line_no").alias("row_id"), message_tokens(model_text_of(rows, preset)).alias("tokens"))
    enc = vocab_ops.encode_tokens(toks, model.vocab, model.vocab)
    return vocab_ops.padded_sequences(enc, model.cfg.maxlen).select("row_id", "seq")


def predict_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every message with the saved three-class model; write and return the scores."""
    model, _ = trained_model(spark, tables_dir, TASK_A)
    scored = model.predict(encode_with_model(model, tables.spread(tables.messages(spark, tables_dir), "line_no"), TASK_A))
    out = out_dir or job_folder(spark, tables_dir, TASK_A) + "/scores"
    scored.select("row_id", "probs", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _both_tasks(spark: SparkSession, job: Callable[[TaskPreset], DataFrame]) -> DataFrame:
    """The rows of ``job`` for both presets, which run side by side: the short steps of one leave cores for the other."""
    with ThreadPoolExecutor(2) as pool:
        of_a, of_b = [pool.submit(inheritable_thread_target(spark)(job), preset) for preset in (TASK_A, TASK_B)]
        return of_a.result().unionByName(of_b.result())


def _experiment(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> DataFrame:
    model, job = trained_model(spark, tables_dir, preset)
    prep = prepared(spark, tables_dir, preset)
    folder = job_folder(spark, tables_dir, preset)
    test_rows = prep.table.where(F.col("split") == "test")
    scores = model.predict(test_rows, ("row_id", "label")).withColumn("split", F.lit("test"))
    scores.write.mode("overwrite").parquet(f"{folder}/test_scores")
    s = ev.scored(spark.read.parquet(f"{folder}/test_scores"))
    ev.confusion_matrix(s, ["split"]).write.mode("overwrite").parquet(f"{folder}/confusion_matrix")
    ev.classification_report(s, ["split"]).write.mode("overwrite").parquet(f"{folder}/class_report")
    hist = job.history()
    at = hist.where((F.col("epoch") == preset.report_epoch) & (F.col("metric") == "accuracy"))
    acc = at.agg(
        F.first(F.when(F.col("split") == "train", F.col("value")), ignorenulls=True).alias("training"),
        F.first(F.when(F.col("split") == "validation", F.col("value")), ignorenulls=True).alias("validation"),
    ).withColumn("_k", F.lit(1))
    test = ev.accuracy(s, ["split"]).select(F.col("accuracy").alias("test"), F.lit(1).alias("_k"))
    return acc.join(test, "_k").select(F.lit(preset.task).alias("task"), "training", "validation", "test")


def run_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tasks end to end: training, validation and test accuracy per task."""
    return _both_tasks(spark, lambda preset: _experiment(spark, tables_dir, preset))


def _tested_epochs(spark: SparkSession, tables_dir: str, preset: TaskPreset) -> DataFrame:
    last, _ = trained_model(spark, tables_dir, preset)
    reported, _ = trained_model(spark, tables_dir, preset, restore_epoch=True)
    rows = prepared(spark, tables_dir, preset).table.where(F.col("split").isin("validation", "test"))
    out = job_folder(spark, tables_dir, preset) + "/epoch_scores"
    for epoch, model in ((preset.report_epoch, reported), (preset.epochs, last)):
        # In the precision in which training measured the epoch, so that both accuracies are the same.
        model = replace(model, weights=model.weights.astype(np.float32))
        model.predict(rows, ("split", "label")).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
    scores = ev.scored(spark.read.parquet(out))
    test = scores.where("split = 'test'")
    metrics = (ev.binary_metrics if preset.topic_prefix else ev.macro_metrics)(test, ["epoch"]).withColumnRenamed("accuracy", "test")
    validation = ev.accuracy(scores.where("split = 'validation'"), ["epoch"]).select("epoch", F.col("accuracy").alias("validation"))
    size = test.groupBy("epoch").agg(F.count(F.lit(1)).alias("test_rows"))
    return metrics.join(size, "epoch").join(validation, "epoch", "left").select(
        F.lit(preset.task).alias("task"), "epoch", "test_rows", "validation", "test", "precision", "recall", "f1"
    )


def reporting_epoch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test results of both tasks' models as they stood at the epoch that is reported, beside those of the last epoch.

    The model of the reporting epoch is saved too, so that what is reported can also be put to use.
    """
    return _both_tasks(spark, lambda preset: _tested_epochs(spark, tables_dir, preset))
