"""Streaming jobs over hand-landed files: restarts, replays and late rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sentiframe.streaming import jobs

SCHEMA = "line_no long, msg_id string, topic string, sentiment string, text string, label string, posted_at timestamp, received_at timestamp"


def _rows():
    t = datetime(2026, 3, 10, 12, 0, 0)
    h = timedelta(hours=1)
    return [
        (1, "a", "City Rovers", "positive", "x", None, None, t),
        (2, "b", " city rovers", "negative", "x", None, None, t + 60 * h),
        (3, "c", "city rovers", "positive", "x", None, None, t + 11 * h),   # 49 hours behind row 2: late
        (4, "d", "other", "neutral", "x", None, None, t + 100 * h),         # not kept, but moves the watermark
        (5, "e", "other", "positive", "x", None, None, t + 53 * h),         # 47 hours behind row 4: kept
        (6, "f", None, "positive", "x", None, None, t + 101 * h),
    ]


def test_topic_counts_restart_matches_rest(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    df.where("line_no <= 2").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_topic_counts_daily(spark, landing, df.schema, out)
    df.where("line_no between 3 and 4").coalesce(1).write.mode("append").parquet(landing)
    df.where("line_no >= 5").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_topic_counts_daily(spark, landing, df.schema, out)
    jobs.run_topic_counts_daily(spark, landing, df.schema, out)
    got = sorted(tuple(r) for r in jobs.read_topic_counts_daily(spark, out).collect())
    want = sorted(tuple(r) for r in jobs.topic_counts_daily_at_rest(df).select("day", "topic_key", "positive", "negative").collect())
    assert got == want
    by_key = {(str(r[0]), r[1]): (r[2], r[3]) for r in got}
    assert by_key == {("2026-03-10", "city rovers"): (1, 0), ("2026-03-13", "city rovers"): (0, 1), ("2026-03-12", "other"): (1, 0)}
    assert jobs.read_late_dropped(spark, out) == 1


def test_hourly_counts_survive_restart(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    df.where("line_no <= 3").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_label_counts_hourly(spark, landing, df.schema, out)
    df.where("line_no > 3").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_label_counts_hourly(spark, landing, df.schema, out)
    got = sorted((str(r.window_start), r.sentiment, r.n) for r in jobs.read_label_counts_hourly(spark, out).collect())
    want = sorted(
        (str(r.w), r.sentiment, r.n)
        for r in df.groupBy(F.window("received_at", "1 hour").start.alias("w"), "sentiment").count().withColumnRenamed("count", "n").collect()
    )
    assert got == want
