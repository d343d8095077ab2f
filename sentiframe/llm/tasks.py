"""Session set-up for Python tasks that work on whole documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sentiframe.session import python_tasks

#: Make a worker hand memory back after each batch; idle workers otherwise keep their peak.
_WORKER_MEMORY = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_ARENA_MAX": "1",
    "MALLOC_MMAP_THRESHOLD_": "131072",
    "MALLOC_TRIM_THRESHOLD_": "131072",
}
#: Limits of an Arrow batch in rows and bytes: the setting, Spark's default, and the value for whole texts.
_BATCHES = (
    ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"),
    ("spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8m"),
)


def text_tasks(spark: SparkSession) -> None:
    """Let this package be imported by the tasks, and send them documents in smaller batches.

    Spark's default batch of 10,000 rows suits narrow rows; of whole texts it
    takes a large share of an executor's memory, in the JVM and in Python.  A
    session that has set other limits keeps them.
    """
    python_tasks(spark)
    for name, value in _WORKER_MEMORY.items():
        spark.sparkContext.environment.setdefault(name, value)
    for name, default, smaller in _BATCHES:
        if spark.conf.get(name) == default:
            spark.conf.set(name, smaller)
