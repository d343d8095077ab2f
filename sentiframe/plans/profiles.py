"""Profiles of the message tables: labels, topics, lengths, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.text import code_points, label_index, model_text, topic_key, utc_date
from sentiframe.operators import profiles
from sentiframe.presets import POLARITY_CLASSES, TASK_A, TASK_B, TOPIC_CLASSES
from sentiframe.sources import tables


def labelled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.with_label(tables.messages(spark, tables_dir), POLARITY_CLASSES)


def labelled_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.with_label(tables.topic_messages(spark, tables_dir), TOPIC_CLASSES)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment name to three-class index, null when not an exact class name."""
    m = tables.messages(spark, tables_dir)
    return m.select(F.col("line_no").alias("row_id"), "sentiment", label_index("sentiment", POLARITY_CLASSES).alias("label"))


def encode_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment name to two-class index; 'neutral' and everything else are null."""
    m = tables.topic_messages(spark, tables_dir)
    return m.select(F.col("line_no").alias("row_id"), "sentiment", label_index("sentiment", TOPIC_CLASSES).alias("label"))


def prefix_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model text of each topic message: topic, a space, then the text."""
    m = tables.topic_messages(spark, tables_dir)
    return m.select(F.col("line_no").alias("row_id"), model_text("topic", "text").alias("model_text"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per raw sentiment and class index, largest first."""
    return profiles.label_distribution(labelled_messages(spark, tables_dir))


def topic_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages per raw sentiment and two-class index, largest first."""
    return profiles.label_distribution(labelled_topic_messages(spark, tables_dir))


def topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw topics and distinct normalised topic keys."""
    return profiles.topic_count(tables.topic_messages(spark, tables_dir))


def topic_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic key: positive and negative counts and the positive share."""
    return profiles.topic_sentiment_summary(labelled_topic_messages(spark, tables_dir))


def daily_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts by posting day with a seven-day moving positive share."""
    return profiles.daily_trend(labelled_messages(spark, tables_dir), POLARITY_CLASSES, positive=2)


def text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length per task and class, in code points."""
    a = profiles.text_length_profile(labelled_messages(spark, tables_dir), TASK_A.task)
    b = profiles.text_length_profile(labelled_topic_messages(spark, tables_dir), TASK_B.task)
    return a.unionByName(b)


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile text length per task.

    ``percentile_approx`` merges per-partition sketches; with ``accuracy``
    10000 the rank error is at most n / 10000, and every value returned is a
    length that occurs.
    """
    qs = [0.5, 0.9, 0.99]
    parts = []
    for task, df in (("A", tables.messages(spark, tables_dir)), ("B", tables.topic_messages(spark, tables_dir))):
        agg = df.where(F.col("text").isNotNull()).agg(
            F.percentile_approx(code_points("text"), qs, accuracy).alias("v")
        )
        parts.append(
            agg.select(F.lit(task).alias("task"), F.posexplode("v").alias("i", "chars")).select(
                "task", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("chars").cast("int")
            )
        )
    return parts[0].unionByName(parts[1])


def unknown_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sentiment values that map to no class, per task, with rows dropped."""
    a = profiles.unknown_sentiments(tables.messages(spark, tables_dir), POLARITY_CLASSES, "A")
    b = profiles.unknown_sentiments(tables.topic_messages(spark, tables_dir), TOPIC_CLASSES, "B")
    return a.unionByName(b)


def message_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids on several rows, flagged when sentiments or texts disagree."""
    return profiles.id_conflicts(tables.messages(spark, tables_dir))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and landing day: out-of-order rows, stale rows and the longest delay."""
    a = profiles.late_landing(tables.messages(spark, tables_dir), "messages")
    b = profiles.late_landing(tables.topic_messages(spark, tables_dir), "topic_messages")
    return a.unionByName(b)


def label_agreement_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message id on several rows: rows per label, and whether all labelled rows agree (null below two)."""
    m = tables.messages(spark, tables_dir).where(F.col("msg_id").isNotNull())
    per_label = [F.count_if(F.col("sentiment") == c).alias(c) for c in POLARITY_CLASSES]
    ids = m.groupBy("msg_id").agg(F.count(F.lit(1)).alias("rows"), *per_label).where(F.col("rows") > 1)
    labelled = sum((F.col(c) for c in POLARITY_CLASSES[1:]), F.col(POLARITY_CLASSES[0]))
    agree = F.when(labelled >= 2, F.greatest(*POLARITY_CLASSES) == labelled)
    return ids.select("msg_id", "rows", labelled.alias("labelled"), *POLARITY_CLASSES, agree.alias("agree"))


def topic_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the day on which opinion changed most, with the counts before it and from it on."""
    m = labelled_topic_messages(spark, tables_dir).where("label is not null and topic is not null and posted_at is not null")
    return profiles.turning_points(m.select(topic_key("topic").alias("topic_key"), utc_date("posted_at").alias("day"), (F.col("label") == 1).alias("positive")))
