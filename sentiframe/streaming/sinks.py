"""Exactly-once batch output for ``foreachBatch`` sinks.

Each micro-batch writes its output to ``<table>/batch_id=<n>`` with
overwrite.  When Spark replays a batch after a failure it hands over the
same rows with the same id, so the replay replaces the earlier attempt
instead of adding to it.  Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id:012d}")


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All committed batch outputs, with ``batch_id`` as a column."""
    try:
        return spark.read.parquet(table_dir)
    except Exception as exc:
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema + ", batch_id long")
        raise


def run_available(writer, checkpoint_dir: str, timeout_s: int | None = None) -> None:
    """Process everything available now, then stop (a restartable run)."""
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
