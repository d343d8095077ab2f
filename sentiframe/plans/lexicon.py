"""Lexical jobs: HTML references, hashtags, mentions, emoticons, and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.html import decode_html
from sentiframe.functions.text import label_index, message_tokens, whitespace_tokens
from sentiframe.operators import lexicon, sketches
from sentiframe.plans.corpus import message_token_table, topic_token_table
from sentiframe.presets import POLARITY_CLASSES
from sentiframe.sources import tables


def fix_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text with HTML character references decoded once."""
    m = tables.spread(tables.messages(spark, tables_dir), "line_no")
    fixed = decode_html("text")
    return m.select(F.col("line_no").alias("row_id"), fixed.alias("text"), (~fixed.eqNullSafe(F.col("text"))).alias("changed"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags over both message tables, lower-cased, with uses and messages."""
    rows = tables.spread(tables.messages(spark, tables_dir), "line_no").select("text").unionByName(
        tables.spread(tables.topic_messages(spark, tables_dir), "line_no").select("text")
    )
    tags = rows.select(lexicon.hashtags("text").alias("t"))
    per_row = tags.select(F.explode(F.array_distinct("t")).alias("tag"), F.col("t"))
    per_row = per_row.select("tag", F.size(F.filter("t", lambda x: x == F.col("tag"))).alias("k"))
    return per_row.groupBy("tag").agg(F.sum("k").cast("long").alias("uses"), F.count(F.lit(1)).alias("messages"))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User mentions per lower-cased handle and class (null class kept)."""
    m = tables.spread(tables.messages(spark, tables_dir), "line_no")
    ex = m.select(label_index("sentiment", POLARITY_CLASSES).alias("label"), F.explode(lexicon.mentions("text")).alias("handle"))
    return ex.groupBy("handle", "label").agg(F.count(F.lit(1)).alias("uses"))


def emoticon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emoticon tags per class: uses and messages using the tag."""
    m = tables.spread(tables.messages(spark, tables_dir), "line_no").select("line_no", "text", label_index("sentiment", POLARITY_CLASSES).alias("label"))
    hits = lexicon.emoticon_tags(m.where(F.col("label").isNotNull()), "text", tables.emoticon_map(spark, tables_dir))
    per_row = hits.groupBy("line_no", "tag", "label").agg(F.count(F.lit(1)).alias("k"))
    return per_row.groupBy("tag", "label").agg(
        F.sum("k").cast("long").alias("uses"), F.count(F.lit(1)).alias("messages")
    )


def replace_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-token emoticons replaced by their tags; other tokens unchanged."""
    m = tables.spread(tables.messages(spark, tables_dir), "line_no").select(F.col("line_no").alias("row_id"), "text")
    toks = m.withColumn("_toks", whitespace_tokens("text"))
    out = lexicon.replace_tokens(toks, "row_id", "_toks", tables.emoticon_map(spark, tables_dir), "emoticon", "tag")
    return out.select(
        "row_id",
        F.when(F.col("text").isNotNull(), F.array_join("replaced_tokens", " ")).alias("text"),
        F.coalesce("replaced", F.lit(0)).alias("replaced"),
    )


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++) and exact occurrences per task."""
    parts = []
    for task, toks in (("A", message_token_table(spark, tables_dir)), ("B", topic_token_table(spark, tables_dir))):
        occ = toks.select(F.explode("tokens").alias("token"))
        parts.append(sketches.approx_distinct(occ).select(F.lit(task).alias("task"), "distinct_tokens", "tokens"))
    return parts[0].unionByName(parts[1])


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter tokens of the message corpus with estimated counts."""
    occ = message_token_table(spark, tables_dir).select(F.explode("tokens").alias("token"))
    return sketches.heavy_hitters(occ, support=0.001, error=0.0005)


def sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: positive and negative messages that contain it, and the log ratio of their smoothed shares."""
    m = tables.messages(spark, tables_dir).where(F.col("sentiment").isin("positive", "negative"))
    is_positive = F.col("sentiment") == "positive"
    total = m.agg(F.count_if(is_positive).alias("positive"), F.count_if(~is_positive).alias("negative")).first()
    words = tables.spread(m.select("line_no", "sentiment", "text"), "line_no").select(
        "sentiment", F.explode(F.array_distinct(message_tokens("text"))).alias("token")
    )
    counts = words.groupBy("token").agg(F.count_if(is_positive).alias("positive"), F.count_if(~is_positive).alias("negative"))
    share = {c: (F.col(c) + 0.5) / (total[c] + 1) for c in ("positive", "negative")}
    return counts.withColumn("score", F.ln(share["positive"] / share["negative"]))
