"""Preparation of labelled messages for the classifier, for both task presets.

Labels, tokens, vocabulary, word vectors, padded sequences, one-hot targets
and the seeded fit / validation / test split, each written as a table in the
job folder so later stages read materialised data instead of recomputing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.arrays import one_hot
from sentiframe.functions.text import label_index, message_tokens, model_text
from sentiframe.operators import embeddings, profiles, splits, vocab
from sentiframe.operators.word_vectors import train_word_vectors
from sentiframe.presets import TaskPreset
from sentiframe.sources.vector_text import vector_lines, write_vector_text


@dataclass
class Prepared:
    table: DataFrame
    vocab: DataFrame
    vectors: DataFrame
    report: DataFrame
    folder: str

    def embeddings(self, dim: int) -> DataFrame:
        return embeddings.embedding_table(self.vocab, self.vectors, dim)


def model_text_of(df: DataFrame, preset: TaskPreset):
    return model_text("topic", "text") if preset.topic_prefix else F.col("text")


def prepare(spark: SparkSession, rows: DataFrame, preset: TaskPreset, folder: str, fit_on: str = "all") -> Prepared:
    """Prepare ``rows`` (``line_no``, ``sentiment``, text columns) under ``folder``.

    With ``fit_on="all"`` the vocabulary and word vectors are learned from
    every labelled row, test rows included; ``fit_on="train"`` learns them
    from the fit and validation rows only, so test rows cannot leak into
    them (their unseen tokens are left out of their sequences).  A folder
    that already holds a committed preparation is reused as it is.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    folder = folder.rstrip("/")
    try:
        spark.read.parquet(f"{folder}/_committed")
        return _read(spark, folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    labelled = rows.select(
        F.col("line_no").alias("row_id"), "sentiment", label_index("sentiment", preset.classes).alias("label"),
        model_text_of(rows, preset).alias("_text"), *(["topic"] if preset.topic_prefix else []),
    )
    report = labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label").isNull()).alias("dropped_unlabelled"),
        *([F.count_distinct("topic").alias("topics")] if preset.topic_prefix else []),
    )
    report.write.mode("overwrite").parquet(f"{folder}/report")
    profiles.label_distribution(labelled).write.mode("overwrite").parquet(f"{folder}/label_distribution")
    kept = labelled.where(F.col("label").isNotNull())
    kept.select("row_id", message_tokens("_text").alias("tokens")).write.mode("overwrite").parquet(f"{folder}/tokens")
    toks = spark.read.parquet(f"{folder}/tokens")
    split = splits.validation_split(
        kept.select("row_id", "label"), test_size=preset.test_size, validation_fraction=preset.validation_fraction, seed=preset.seed
    )
    split.write.mode("overwrite").parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    learn_from = toks if fit_on == "all" else toks.join(split.where(F.col("split") != "test").select("row_id"), "row_id")
    v = vocab.build_vocab(vocab.token_frequencies(learn_from))
    v.write.mode("overwrite").parquet(f"{folder}/vocab")
    v = spark.read.parquet(f"{folder}/vocab")
    vectors = train_word_vectors(
        learn_from, preset.vector_dim, preset.vector_window, preset.vector_min_count, preset.vector_epochs, preset.seed
    )
    vectors.write.mode("overwrite").parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    write_vector_text(vector_lines(vectors, preset.vector_dim), f"{folder}/vectors_text")
    padded = vocab.padded_sequences(vocab.encode_tokens(toks, v, vectors), preset.maxlen)
    table = split.join(padded, "row_id").select(
        "row_id", "split", "label", one_hot("label", preset.depth).alias("target"), "seq"
    )
    table.write.mode("overwrite").parquet(f"{folder}/prepared")
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/_committed")
    return _read(spark, folder)


def _read(spark: SparkSession, folder: str) -> Prepared:
    return Prepared(
        spark.read.parquet(f"{folder}/prepared"), spark.read.parquet(f"{folder}/vocab"),
        spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/report"), folder,
    )
