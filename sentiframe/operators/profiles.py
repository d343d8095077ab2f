"""Label, topic and text profiles of the message tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.functions.text import code_points, label_index, topic_key, utc_date
from sentiframe.operators.ranking import exclusive_prefix_max


def with_label(df: DataFrame, classes: Sequence[str], sentiment_col: str = "sentiment") -> DataFrame:
    return df.withColumn("label", label_index(sentiment_col, classes))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per ``(sentiment, label)``, largest first, unmapped labels left out."""
    return (
        labelled.where(F.col("label").isNotNull())
        .groupBy("sentiment", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "label")
    )


def topic_count(df: DataFrame) -> DataFrame:
    """Distinct raw topics, distinct topic keys and rows with a null topic."""
    return df.agg(
        F.count_distinct("topic").alias("topics"),
        F.count_distinct(topic_key("topic")).alias("topic_keys"),
        F.count_if(F.col("topic").isNull()).alias("null_topics"),
    )


def topic_sentiment_summary(labelled: DataFrame) -> DataFrame:
    """Per topic key: messages, positives, negatives, positive share, first landing."""
    kept = labelled.where(F.col("label").isin(0, 1) & F.col("topic").isNotNull())
    agg = kept.groupBy(topic_key("topic").alias("topic_key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative"),
        F.min("received_at").alias("first_seen"),
    )
    return agg.select(
        "topic_key", "messages", "positive", "negative",
        (F.col("positive") / F.col("messages")).alias("positive_share"), "first_seen",
    )


def daily_trend(labelled: DataFrame, classes: Sequence[str], positive: int, days: int = 7) -> DataFrame:
    """Daily class counts by posting day, zero-filled, with a moving positive share.

    The day table has one row per calendar day, so its window is bounded by
    the time span, not by the number of messages.
    """
    kept = labelled.where(F.col("posted_at").isNotNull() & F.col("label").isNotNull())
    per_day = kept.groupBy(utc_date("posted_at").alias("day")).agg(
        *[F.count_if(F.col("label") == i).alias(name) for i, name in enumerate(classes)]
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    filled = calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in classes]
    )
    total = sum((F.col(n) for n in classes), F.lit(0))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    pos_7 = F.sum(F.col(classes[positive])).over(w)
    all_7 = F.sum(total).over(w)
    return filled.select(
        "day", *classes, F.when(all_7 > 0, pos_7 / all_7).alias(f"{classes[positive]}_share_{days}d")
    )


def text_length_profile(labelled: DataFrame, task: str) -> DataFrame:
    kept = labelled.where(F.col("label").isNotNull())
    n = code_points("text")
    return kept.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).alias("mean_chars"),
    ).select(F.lit(task).alias("task"), "*")


def unknown_sentiments(df: DataFrame, classes: Sequence[str], task: str) -> DataFrame:
    unknown = df.where(F.col("sentiment").isNull() | ~F.col("sentiment").isin(*classes))
    return unknown.groupBy(F.col("sentiment").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line_no")
    ).select(F.lit(task).alias("task"), "value", "rows", "first_line_no")


def id_conflicts(df: DataFrame) -> DataFrame:
    """Message ids seen on several rows, with how many sentiments and texts they carry.

    Texts are compared by their SHA-256 digest, so long texts do not travel
    through the distinct counts.
    """
    agg = df.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sentiment").alias("sentiments"),
        F.count_distinct(F.sha2("text", 256)).alias("texts"),
    )
    return agg.where(F.col("rows") > 1).withColumn(
        "conflict", (F.col("sentiments") > 1) | (F.col("texts") > 1)
    )


def late_landing(df: DataFrame, source: str, stale_after_s: int = 24 * 3600) -> DataFrame:
    """Per landing day: rows, rows landed out of order, stale rows, longest delay."""
    prev = exclusive_prefix_max(df.select("line_no", "received_at", "posted_at"), "line_no", "received_at", "_prev")
    delay_us = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return prev.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_prev") > F.col("received_at")).alias("out_of_order"),
        F.count_if(F.col("posted_at").isNotNull() & (delay_us > stale_after_s * 1_000_000)).alias("stale"),
        (F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_s"),
    ).select(F.lit(source).alias("source"), "*")


def turning_points(opinions: DataFrame) -> DataFrame:
    """Per topic, the day that best divides its opinions into an earlier and a later share of positive ones.

    ``opinions`` is ``(topic_key, day, positive)``, the last one a boolean.
    ``gain`` is how much the log likelihood rises when both sides have a share
    of their own, rounded to six decimals; the earliest day wins a tie.
    Topics with opinions on a single day are left out.  Only daily counts are
    ordered, so a topic takes one row per day, however many opinions it has.
    """
    daily = opinions.groupBy("topic_key", "day").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"))
    before = Window.partitionBy("topic_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.partitionBy("topic_key").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sides = daily.select(
        "topic_key", "day", *[F.sum(c).over(w).alias(f"{side}_{name}") for side, w in (("before", before), ("after", onwards))
                              for c, name in (("p", "positive"), ("n", "negative"))],
    ).where(F.col("before_positive").isNotNull())

    def likelihood(p: Column, n: Column) -> Column:
        return sum((F.when(c > 0, c * F.ln(c / (p + n))).otherwise(0.0) for c in (p, n)), F.lit(0.0))

    earlier, later = ([F.col(f"{side}_{name}") for name in ("positive", "negative")] for side in ("before", "after"))
    gain = likelihood(*earlier) + likelihood(*later) - likelihood(earlier[0] + later[0], earlier[1] + later[1])
    found = sides.withColumn("gain", F.round(F.greatest(gain, F.lit(0.0)), 6))
    best = F.max_by(F.struct(*[c for c in found.columns if c != "topic_key"]), F.struct("gain", -F.unix_date("day"))).alias("best")
    return found.groupBy("topic_key").agg(best).select("topic_key", "best.*")
