"""Archives round-trip: payload chunks, running digests, and revisits of equal payloads."""

import base64
import gzip
import hashlib
import os

from sentiframe.llm.queries import page_archives
from sentiframe.llm.warc import read_archives, record_number, with_originals, write_archives


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        first = {}
        for i, body in pages:
            if i is not None:
                first[body] = min(i, first.get(body, i))
        want = sorted(
            (str(i), len(b), sha1(b), "response" if first.get(b) == i else "revisit", str(None if first.get(b) == i else first.get(b)))
            for i, b in pages
        )
        got = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in page_archives(spark, folder).collect())
        assert got == want


def test_chunks_restore_long_and_odd_payloads(spark):
    # Pages made up for the test.
    bodies = ["x", None, "", "é\r\n\r\nWARC/1.1\r\n" * 500, "line\n" * 30_000, "x", "x"]
    rows = [(i, None if i == 1 else f"http://e.example/ {i}\n", b, "kept") for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = write_archives(with_originals(df, "page_id", "html", least_bytes=1), "page_id", "url", "html")
    chunks = read_archives(archives, chunk_bytes=1000).withColumn("id", record_number("record_id")).collect()
    for i, body in enumerate(bodies):
        own = sorted((c for c in chunks if c.id == i), key=lambda c: c.chunk)
        data = (body or "").encode()
        if i in (5, 6):
            assert [(c.record_type, c.refers_to, c.data, c.payload_bytes) for c in own] == [("revisit", "<urn:page:0>", None, 1)]
            continue
        assert b"".join(bytes(c.data) for c in own) == data
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        done = 0
        for c in own:
            done += len(c.data)
            assert (c.payload_bytes, c.payload_digest) == (done, sha1(data[:done]))
    path = archives.first().path.removeprefix("file://")
    assert gzip.open(path).readline() == b"WARC/1.1\r\n"


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(with_originals(df, "page_id", "html"), "page_id", "url", "html")).count() == 0
