"""Counts of opinions per topic, carried from day to day.

A message counts for a topic with its latest row.  When a later row corrects it,
the old opinion is taken back.  What is needed for that is kept between runs: the
row that counts for every message, and where every topic stands.  Both are merge
targets, of which a day rewrites only the buckets that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.operators.upsert import VersionedTable

COUNTS = ("messages", "positive", "negative")
_MESSAGE = ("topic_key", "msg_id")


class TopicStandings:
    """Daily standings in a folder.  A step commits days, labels and standings together, or nothing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._labels = VersionedTable(spark, f"{self.folder}/labels")
        self._standings = VersionedTable(spark, f"{self.folder}/standings")

    def _committed(self):
        """The last step with its last day and the versions of both tables; None before the first."""
        try:
            steps = self.spark.read.schema("through date, labels int, standings int, step int").parquet(f"{self.folder}/steps")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise
        return steps.orderBy(F.desc("step")).first()

    def read(self) -> DataFrame:
        """``(day, topic_key, messages, positive, negative)`` for each topic and day on which rows of it landed."""
        last = self._committed()
        schema = "day date, topic_key string, messages long, positive long, negative long, step int"
        if last is None:
            return self.spark.createDataFrame([], schema).drop("step")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/days").where(F.col("step") <= last.step).drop("step")

    def advance(self, rows: DataFrame) -> None:
        """Add one day or several: ``(day, msg_id, topic_key, line_no, sentiment)``.

        Of a message's rows the one with the greatest ``line_no`` counts.  Days
        up to the last one committed are closed: their rows are left out, so
        running a day again changes nothing.
        """
        last = self._committed()
        rows = rows.select("day", *_MESSAGE, "line_no", "sentiment")
        if last is not None:
            rows = rows.where(F.col("day") > F.lit(last.through))
        through = rows.agg(F.max("day")).first()[0]
        if through is None:
            return
        latest = F.struct("line_no", "sentiment").alias("latest")
        landed = rows.groupBy(*_MESSAGE, "day").agg(F.max(latest).alias("latest"))
        if last is not None:
            known = self._labels.read(last.labels).join(landed.select(*_MESSAGE).distinct(), list(_MESSAGE), "left_semi")
            landed = landed.unionByName(known.select(*_MESSAGE, F.lit(None).cast("date").alias("day"), latest))
        before = Window.partitionBy(*_MESSAGE).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
        is_now = lambda row, name: F.coalesce(row["sentiment"] == name, F.lit(False)).cast("long")
        was, now = F.col("was"), F.greatest("latest", "was")
        changes = landed.withColumn("was", F.max("latest").over(before)).where(F.col("day").isNotNull()).select(
            "day", "topic_key", was.isNull().cast("long").alias("messages"),
            *[(is_now(now, name) - is_now(was, name)).alias(name) for name in COUNTS[1:]],
        )
        daily = changes.groupBy("topic_key", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
        so_far = Window.partitionBy("topic_key").orderBy("day")
        totals = {c: F.sum(c).over(so_far) for c in COUNTS}
        if last is not None:
            carried = self._standings.read(last.standings).select("topic_key", *[F.col(c).alias(f"_{c}") for c in COUNTS])
            daily = daily.join(carried, "topic_key", "left")
            totals = {c: total + F.coalesce(f"_{c}", F.lit(0)) for c, total in totals.items()}
        step = 0 if last is None else last.step + 1
        days = f"{self.folder}/days/step={step}"
        daily.select("day", "topic_key", *[total.alias(c) for c, total in totals.items()]).write.mode("overwrite").parquet(days)
        labels = self._labels.merge(rows.drop("day"), _MESSAGE, "line_no", onto=last.labels if last else -1)
        standings = self._standings.merge(self.spark.read.parquet(days), ["topic_key"], "day", onto=last.standings if last else -1)
        commit = self.spark.createDataFrame([(through, labels, standings)], "through date, labels int, standings int").coalesce(1)
        commit.write.mode("overwrite").parquet(f"{self.folder}/steps/step={step}")
