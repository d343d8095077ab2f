"""Seeded shuffles, exact-size splits and targets of the labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.arrays import one_hot
from sentiframe.functions.text import message_tokens
from sentiframe.operators import splits
from sentiframe.operators.linked_groups import linked_groups
from sentiframe.plans.profiles import labelled_messages, labelled_topic_messages
from sentiframe.presets import TASK_A, TASK_B, TaskPreset
from sentiframe.session import shared_folder
from sentiframe.sources import tables


def _labelled_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull()).select(F.col("line_no").alias("row_id"), "label")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """One reproducible permutation of the labelled messages."""
    rows = _labelled_rows(labelled_messages(spark, tables_dir))
    return splits.shuffle_rows(rows, seed=seed).select("row_id", "h", "rank")


def train_test_split(spark: SparkSession, tables_dir: str, preset: TaskPreset = TASK_A) -> DataFrame:
    """Exactly ``ceil(0.1 N)`` test rows, by the seeded order."""
    rows = _labelled_rows(labelled_messages(spark, tables_dir))
    return splits.train_test_split(rows, test_size=preset.test_size, seed=preset.seed).select("row_id", "label", "rank", "split")


def validation_split(spark: SparkSession, tables_dir: str, preset: TaskPreset = TASK_A) -> DataFrame:
    """Test rows, then fitted rows and a fixed 20% validation tail."""
    rows = _labelled_rows(labelled_messages(spark, tables_dir))
    out = splits.validation_split(rows, test_size=preset.test_size, validation_fraction=preset.validation_fraction, seed=preset.seed)
    return out.select("row_id", "rank", "split")


def split_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class in each split for both tasks, zero counts included."""
    parts = []
    for preset, df in ((TASK_A, labelled_messages(spark, tables_dir)), (TASK_B, labelled_topic_messages(spark, tables_dir))):
        s = splits.validation_split(_labelled_rows(df), test_size=preset.test_size, validation_fraction=preset.validation_fraction, seed=preset.seed)
        dist = splits.split_distribution(s, range(preset.depth))
        parts.append(dist.select(F.lit(preset.task).alias("task"), "split", "label", "n"))
    return parts[0].unionByName(parts[1])


def one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator targets of the labelled rows of both tasks."""
    parts = []
    for preset, df in ((TASK_A, labelled_messages(spark, tables_dir)), (TASK_B, labelled_topic_messages(spark, tables_dir))):
        rows = _labelled_rows(df)
        parts.append(rows.select(F.lit(preset.task).alias("task"), "row_id", "label", one_hot("label", preset.depth).alias("target")))
    return parts[0].unionByName(parts[1])


def messages_in_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_id, label, tokens, group_id)`` of the labelled messages, stored; copies of a message share a group.

    Two messages are copies if they have the same id or the same tokens; so are
    copies of copies.  A message without id and tokens is a group of its own.
    """
    folder = shared_folder(spark, "message-groups")
    labelled = tables.spread(labelled_messages(spark, tables_dir), "line_no").where(F.col("label").isNotNull())
    labelled.select(F.col("line_no").alias("row_id"), "label", "msg_id", message_tokens("text").alias("tokens")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    by_tokens = F.when(F.size("tokens") > 0, F.concat(F.lit("tokens:"), F.sha2(F.array_join("tokens", " "), 256)))
    keys = rows.select("row_id", F.explode(F.array(F.concat(F.lit("id:"), "msg_id"), by_tokens)).alias("key"))
    grouped = rows.drop("msg_id").join(linked_groups(keys), "row_id", "left")
    grouped.withColumn("group_id", F.coalesce("group_id", "row_id")).write.parquet(f"{folder}/grouped")
    return spark.read.parquet(f"{folder}/grouped")


def leak_free_split(spark: SparkSession, tables_dir: str, preset: TaskPreset = TASK_A) -> DataFrame:
    """Test, fitted and validation rows such that copies of a message are never in two of them."""
    rows = messages_in_groups(spark, tables_dir).select("row_id", "group_id")
    sizes = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
    out = splits.group_split(sizes, test_size=preset.test_size, validation_fraction=preset.validation_fraction, seed=preset.seed)
    return rows.join(out, "group_id").select("row_id", "group_id", "split")
