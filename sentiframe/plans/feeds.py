"""Ingestion jobs for the landed feed lines, and merges of messages by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.text import label_index, message_tokens, topic_key, utc_date
from sentiframe.operators import upsert
from sentiframe.operators.growing_data import GrowingData
from sentiframe.operators.standings import TopicStandings
from sentiframe.presets import POLARITY_CLASSES, TOPIC_CLASSES
from sentiframe.session import shared_folder
from sentiframe.sources import feeds, tables


def _ingest(spark: SparkSession, tables_dir: str, kind: feeds.FeedKind, out_dir: str | None) -> DataFrame:
    result = feeds.ingest(tables.tsv_lines(spark, tables_dir), kind)
    out = out_dir or shared_folder(spark, f"ingest-{kind.name}")
    paths = feeds.write_ingest(result, out)
    return spark.read.parquet(paths["rows"])


def ingest_polarity_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the landed polarity files; write rows, quarantine and counts; return the rows."""
    return _ingest(spark, tables_dir, feeds.POLARITY, out_dir)


def ingest_topic_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the landed topic files; write rows, quarantine and counts; return the rows."""
    return _ingest(spark, tables_dir, feeds.TOPIC, out_dir)


def feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: blank, valid, malformed, unknown-label and CRLF line counts."""
    return feeds.file_report(tables.tsv_lines(spark, tables_dir))


def upsert_messages_by_id(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all messages into a table keyed by ``msg_id``; the latest line wins."""
    m = tables.messages(spark, tables_dir).where(F.col("msg_id").isNotNull())
    batch = m.select("msg_id", "line_no", "sentiment", label_index("sentiment", POLARITY_CLASSES).alias("label"), "text", "received_at")
    table = upsert.VersionedTable(spark, target or shared_folder(spark, "messages-by-id"))
    table.merge(batch, keys=["msg_id"], order_col="line_no")
    return table.read().select("msg_id", "line_no", "sentiment", "label", "text", "received_at", "versions")


def upsert_topic_messages_by_id(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all topic messages into a table keyed by ``(msg_id, topic_key)``."""
    m = tables.topic_messages(spark, tables_dir).where(F.col("msg_id").isNotNull())
    batch = m.select(
        "msg_id", topic_key("topic").alias("topic_key"), "line_no", "topic", "sentiment",
        label_index("sentiment", TOPIC_CLASSES).alias("label"), "text",
    )
    table = upsert.VersionedTable(spark, target or shared_folder(spark, "topic-messages-by-id"))
    table.merge(batch, keys=["msg_id", "topic_key"], order_col="line_no")
    return table.read().select("msg_id", "topic_key", "line_no", "topic", "sentiment", "label", "text", "versions")


def _months(rows: DataFrame) -> list[DataFrame]:
    """``rows`` in steps of a month, by their ``day``."""
    month = F.trunc("day", "month")
    return [rows.where(month == F.lit(first)) for (first,) in rows.select(month).distinct().orderBy(month).collect()]


def topic_standings_by_day(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per day and topic with landed rows, the topic's messages and opinions up to that day.

    Months are added one after another, each to what the months before left in ``folder``.
    """
    rows = tables.topic_messages(spark, tables_dir).where("msg_id is not null and topic is not null").select(
        utc_date("received_at").alias("day"), "msg_id", topic_key("topic").alias("topic_key"), "line_no", "sentiment"
    )
    standings = TopicStandings(spark, folder or shared_folder(spark, "topic-standings"))
    for rows_of_month in _months(rows):
        standings.advance(rows_of_month)
    return standings.read()


def grow_training_data(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encoded training messages, kept up to date under token ids that models saved earlier can still read.

    Months are added one after another, each to what the months before left in ``folder``.
    """
    rows = tables.messages(spark, tables_dir).where(F.col("msg_id").isNotNull()).select(
        utc_date("received_at").alias("day"), "msg_id", "line_no",
        label_index("sentiment", POLARITY_CLASSES).alias("label"), message_tokens("text").alias("tokens"),
    )
    data = GrowingData(spark, folder or shared_folder(spark, "growing-data"))
    for rows_of_month in _months(rows):
        data.advance(rows_of_month)
    return data.read()
