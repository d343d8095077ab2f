"""Read landed tab-separated files directly, numbering lines in file order.

Lines are read with ``\\n`` as the only separator, so a carriage return stays
on its line and validation removes exactly one.  Line order comes from each
line's file, the start of its file block and its position in the block;
blocks are ranked in a small table and lines are numbered within their block,
so no single task numbers the whole input.  The lines then go through the
same validation and quarantine as the landed-lines table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.operators.ranking import rank_within_buckets
from sentiframe.sources import feeds


def read_lines(spark: SparkSession, path: str, kind: feeds.FeedKind) -> DataFrame:
    """``(line_id, file_name, line_in_file, line)`` for every line under ``path``.

    ``file_name`` is ``<kind>/<base name>`` so the lines validate as that kind.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.select("_path", "_block").distinct()
    ordered = blocks.withColumn("_bucket", F.row_number().over(Window.orderBy("_path", "_block")).cast("long"))
    tagged = raw.join(ordered, ["_path", "_block"])
    ranked = rank_within_buckets(tagged, ["_path", "_block", "_pos"], "line_id")
    first = ranked.groupBy("_path").agg(F.min("line_id").alias("_first"))
    base = F.regexp_extract("_path", r"([^/]+)$", 1)
    return ranked.join(first, "_path").select(
        "line_id",
        F.concat(F.lit(kind.name + "/"), base).alias("file_name"),
        (F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_in_file"),
        "line",
    )


def read_feed(spark: SparkSession, path: str, kind: feeds.FeedKind) -> feeds.IngestResult:
    """Validated rows, quarantine and counts of the landed files under ``path``."""
    return feeds.ingest(read_lines(spark, path, kind), kind)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Polarity files ``id, sentiment, text[, filler]`` to validated message rows."""
    return read_feed(spark, path, feeds.POLARITY).rows


def read_topic_messages(spark: SparkSession, path: str) -> DataFrame:
    """Topic files ``id, topic, sentiment, text[, filler]`` to validated topic-message rows."""
    return read_feed(spark, path, feeds.TOPIC).rows
