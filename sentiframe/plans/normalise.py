"""Normalisation jobs over message text: one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions import normalise
from sentiframe.operators import preprocess, segment
from sentiframe.sources import tables


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(tables.messages(spark, tables_dir).select(F.col("line_no").alias("row_id"), "text"), "row_id")


def mask_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs, e-mails, percents, money, phones, mentions, times, dates and numbers as tags."""
    m = _messages(spark, tables_dir)
    return m.select("row_id", normalise.mask_entities("text").alias("text"))


def annotate_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Censored, emphasised, all-caps and elongated words and repeated punctuation tagged."""
    m = _messages(spark, tables_dir)
    return m.select("row_id", normalise.annotate_style("text").alias("text"))


def expand_contractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English contractions expanded, such as can't to can not."""
    m = _messages(spark, tables_dir)
    return m.select("row_id", normalise.expand_contractions("text").alias("text"))


def segment_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags unpacked into words with corpus word statistics, inside hashtag tags."""
    return segment.segment_hashtags(_messages(spark, tables_dir), "row_id", "text", tables.word_stats(spark, tables_dir))


def social_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social tokens: tags, emoticons, censored words and punctuation kept whole, lower-cased."""
    m = _messages(spark, tables_dir)
    toks = normalise.social_tokens("text")
    return m.select("row_id", F.array_join(toks, " ").alias("tokens"), F.size(toks).cast("int").alias("n_tokens"))


def preprocess_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw message text to model tokens through the whole normalisation chain."""
    out = preprocess.preprocess(
        _messages(spark, tables_dir), "row_id", "text",
        tables.word_stats(spark, tables_dir), tables.emoticon_map(spark, tables_dir),
    )
    return out.select("row_id", F.array_join("tokens", " ").alias("tokens"), F.size("tokens").cast("int").alias("n_tokens"))
