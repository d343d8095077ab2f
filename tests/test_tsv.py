"""Landed files read directly equal the same lines validated from the lines table."""

import os

from sentiframe.sources import feeds, tsv


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)


def test_polarity_files_round_trip(spark, tmp_path):
    # Made-up landed lines, including a byte-order mark, quotes, NA and a bad field count.
    a = ["﻿101\tpositive\tgood game\t", '102\tnegative\t"open quote\t', "102\tneutral\tNA", "", "106\tneutral\ta\tb\tc"]
    b = ["201\tPositive\twrong case\t\r", "202\tneutral\t\t"]
    folder = str(tmp_path / "landed")
    _write(folder, "batch-0000001.tsv", a)
    _write(folder, "batch-0000002.tsv", b)
    lines = tsv.read_lines(spark, folder, feeds.POLARITY)
    got = [(r.line_id, r.file_name, r.line_in_file, r.line) for r in lines.orderBy("line_id").collect()]
    # The reader drops a byte-order mark at the start of a file.
    want = [(i, f"polarity/batch-000000{1 if i < 5 else 2}.tsv", (i % 5) + 1 if i < 5 else i - 4, line.lstrip("\ufeff"))
            for i, line in enumerate(a + b)]
    assert got == want
    res = tsv.read_feed(spark, folder, feeds.POLARITY)
    rows = {r.row_id: (r.id, r.sentiment, r.text, r.label) for r in res.rows.collect()}
    assert rows == {0: ("101", "positive", "good game", 2), 1: ("102", "negative", '"open quote', 0),
                    2: ("102", "neutral", "NA", 1), 5: ("201", "Positive", "wrong case", None), 6: ("202", "neutral", None, 1)}
    assert [q.line_in_file for q in res.quarantine.collect()] == [5]


def test_many_partitions_keep_file_order(spark, tmp_path):
    folder = str(tmp_path / "big")
    lines = [f"{i}\tpositive\ttext {i}" for i in range(20000)]
    _write(folder, "batch-0000009.tsv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = tsv.read_lines(spark, folder, feeds.POLARITY).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in got] == lines
    assert [r.line_in_file for r in got] == list(range(1, 20001))
