"""Readers for the workload's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "messages",
    "topic_messages",
    "tsv_lines",
    "scores",
    "train_history",
    "word_stats",
    "word_vectors",
    "emoticon_map",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tsv_lines")


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scores")


def train_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_history")


def word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_stats")


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_vectors")


def emoticon_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emoticon_map")


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key`` over the cluster's cores, if its scan has fewer splits.

    Text expressions (regular expressions, tokenising, Python batches) are
    bound by CPU, and a small table stored as one file is read as one split,
    which would run them on a single core.  Inputs with at least as many
    splits as cores pass through unchanged, so large scans gain no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
