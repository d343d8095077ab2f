"""Structured Streaming jobs over landed files of message tables.

Each job reads a folder of landed Parquet files as a stream, keeps its
progress and state in a checkpoint folder, and can be stopped and started
again: a restart resumes from the checkpoint without losing or repeating
rows.  ``run_*`` processes what has landed and returns; ``read_*`` returns
the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.text import label_index, topic_key, utc_date
from sentiframe.operators.ranking import exclusive_prefix_max
from sentiframe.presets import TOPIC_CLASSES
from sentiframe.sources import feeds
from sentiframe.streaming.sinks import read_batches, run_available, write_batch


def _source(spark: SparkSession, landing_dir: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing_dir)


# ---------------------------------------------------------------- hourly counts


def run_label_counts_hourly(
    spark: SparkSession, landing_dir: str, schema, out_dir: str, max_files: int = 1, lateness: str = "7 days"
) -> None:
    """Count landed messages per landing hour and raw sentiment.

    State is kept per (hour, sentiment) and dropped once the watermark,
    ``lateness`` behind the latest landing time, passes the hour; the
    allowance must exceed the latest a row can land.  Updated counts are
    written per batch; the newest count of each key is the answer.
    """
    rows = _source(spark, landing_dir, schema, max_files)
    counts = (
        rows.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 hour").alias("w"), "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "sentiment", "n")
    )
    table = f"{out_dir}/counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/_checkpoint")


def read_label_counts_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, f"{out_dir}/counts", "window_start timestamp, sentiment string, n long")
    latest = b.groupBy("window_start", "sentiment").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("window_start", "sentiment", F.col("n").cast("long"))


# ------------------------------------------------------------- feed ingestion


def run_polarity_feed(spark: SparkSession, landing_dir: str, schema, out_dir: str, max_files: int = 1) -> None:
    """Validate landed polarity lines batch by batch into rows and quarantine tables."""
    lines = _source(spark, landing_dir, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        res = feeds.ingest(batch, feeds.POLARITY, persist=True)
        try:
            write_batch(res.rows, f"{out_dir}/rows", batch_id)
            write_batch(res.quarantine, f"{out_dir}/quarantine", batch_id)
            write_batch(res.counts, f"{out_dir}/counts", batch_id)
        finally:
            res.release()

    run_available(lines.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")


def read_polarity_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "row_id long, file_name string, id string, sentiment string, text string, label int"
    return read_batches(spark, f"{out_dir}/rows", schema).drop("batch_id")


def read_polarity_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "line_id long, file_name string, line_in_file int, line string, fields int, reason string"
    return read_batches(spark, f"{out_dir}/quarantine", schema).drop("batch_id")


# --------------------------------------------------------- daily topic counts


def run_topic_counts_daily(
    spark: SparkSession, landing_dir: str, schema, out_dir: str, max_files: int = 1, allowed_hours: int = 48
) -> None:
    """Daily positive and negative counts per topic key, dropping late rows.

    The watermark is the latest landing time among all earlier rows (in
    ``line_no`` order) minus ``allowed_hours``; a row below it is late.  The
    latest landing time so far is carried from batch to batch in a small
    table, and within a batch it is a bucketed prefix maximum, so the answer
    does not depend on where batches are cut.
    """
    rows = _source(spark, landing_dir, schema, max_files)
    marks = f"{out_dir}/marks"

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = read_batches(spark, marks, "max_received_us long")
        carried = prev.where(F.col("batch_id") < batch_id).agg(F.max("max_received_us").alias("m")).collect()[0].m
        # The batch feeds the prefix-maximum sketch, two outputs and the mark; it is read once.
        staged = batch.select("line_no", "topic", "sentiment", "received_at").persist()
        try:
            flagged = flag_late(staged, allowed_hours, carried)
            kept = flagged.where(F.col("label").isNotNull() & F.col("topic").isNotNull()).persist()
            write_batch(daily_topic_counts(kept.where(~F.col("_late"))), f"{out_dir}/counts", batch_id)
            write_batch(kept.agg(F.count_if("_late").alias("late_dropped")), f"{out_dir}/late", batch_id)
            kept.unpersist()
            m = F.unix_micros(F.max("received_at"))
            mark = staged.agg((F.greatest(m, F.lit(carried)) if carried is not None else m).alias("max_received_us"))
            write_batch(mark, marks, batch_id)
        finally:
            staged.unpersist()

    run_available(rows.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")


def flag_late(rows: DataFrame, allowed_hours: int = 48, carried_us: int | None = None) -> DataFrame:
    """Adds ``label`` and ``_late``: received below the latest earlier landing minus the allowance."""
    b = rows.select("line_no", "topic", "sentiment", "received_at")
    within = exclusive_prefix_max(b.withColumn("_us", F.unix_micros("received_at")), "line_no", "_us", "_prev")
    seen = F.greatest(F.col("_prev"), F.lit(carried_us)) if carried_us is not None else F.col("_prev")
    late = seen.isNotNull() & (F.col("_us") < seen - F.lit(allowed_hours * 3600 * 1_000_000))
    return within.withColumn("_late", F.coalesce(late, F.lit(False))).withColumn(
        "label", label_index("sentiment", TOPIC_CLASSES)
    ).drop("_us", "_prev")


def daily_topic_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy(utc_date("received_at").alias("day"), topic_key("topic").alias("topic_key")).agg(
        F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative")
    )


def topic_counts_daily_at_rest(rows: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """The same answer as the stream, computed over the table at rest."""
    flagged = flag_late(rows, allowed_hours)
    kept = flagged.where(F.col("label").isNotNull() & F.col("topic").isNotNull() & ~F.col("_late"))
    return daily_topic_counts(kept)


def read_topic_counts_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, f"{out_dir}/counts", "day date, topic_key string, positive long, negative long")
    return b.groupBy("day", "topic_key").agg(
        F.sum("positive").cast("long").alias("positive"), F.sum("negative").cast("long").alias("negative")
    )


def read_late_dropped(spark: SparkSession, out_dir: str) -> int:
    b = read_batches(spark, f"{out_dir}/late", "late_dropped long")
    return int(b.agg(F.coalesce(F.sum("late_dropped"), F.lit(0))).collect()[0][0])


# ------------------------------------------------------------ scoring stream


def run_score_messages(spark: SparkSession, landing_dir: str, schema, out_dir: str, model_path: str, max_files: int = 1) -> None:
    """Encode and score landed messages with one saved model, each row once."""
    from sentiframe.operators.classifier import SavedModel
    from sentiframe.plans.modeling import encode_with_model
    from sentiframe.presets import TASK_A

    model = SavedModel.load(spark, model_path)
    rows = _source(spark, landing_dir, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = model.predict(encode_with_model(model, batch, TASK_A))
        write_batch(scored.select("row_id", "probs", "prediction"), f"{out_dir}/scores", batch_id)

    run_available(rows.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "row_id long, probs array<double>, prediction int"
    return read_batches(spark, f"{out_dir}/scores", schema).drop("batch_id")
