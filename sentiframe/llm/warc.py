"""WARC archives: written side by side by the tasks, and read back as a table of payload chunks.

A payload is never held whole while reading.  It arrives as rows of record id
and chunk number, each with the size and SHA-1 digest of the payload up to its
end, so that the last chunk's row has those of the full payload.

Archives lie in a shared folder, which the tasks open through ``pyarrow.fs``.
Only archives that a finished task reported count: what a lost or repeated task
left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.stored import few_or_shuffled, stored
from sentiframe.llm.tasks import text_tasks
from sentiframe.session import shared_folder

CHUNK_BYTES = 1 << 20
#: An archive is closed once it holds so many payload bytes.
ARCHIVE_BYTES = 1 << 30
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 5000, 16 << 20

CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def with_originals(df: DataFrame, record: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``df`` with the payload's hexadecimal ``digest`` and, for a copy, the smallest ``record`` with an equal payload in ``refers_to``.

    Payloads below ``least_bytes``, and rows that bear the smallest id
    themselves, have none.  A null payload equals the empty one.
    """
    hashed = df.withColumn("digest", F.sha1(F.coalesce(F.col(payload), F.lit(""))))
    long_enough = F.coalesce(F.octet_length(payload), F.lit(0)) >= least_bytes
    several = (
        hashed.filter(long_enough)
        .groupBy("digest")
        .agg(F.min(record).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    joined = hashed.join(few_or_shuffled(stored(several, "repeated-payloads")), "digest", "left")
    copy = long_enough & ~F.col(record).eqNullSafe(F.col("_first"))
    return joined.withColumn("refers_to", F.when(copy, F.col("_first"))).drop("_first")


def _uri(record: int | None) -> str:
    return f"<urn:page:{record}>" if record is not None else f"<urn:uuid:{uuid.uuid4()}>"


def record_number(uri: str) -> Column:
    """The id that a record URI column was made of; null for a record without one."""
    return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _write_record(out: BinaryIO, record: int | None, url: str | None, body: bytes, digest: str, refers_to: int | None) -> None:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(record),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": "".join((url or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": _uri(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else len(body))),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:  # one member per record
        member.write(head.encode("utf-8") + http)
        for start in range(0, 0 if revisit else len(body), CHUNK_BYTES):
            member.write(memoryview(body)[start : start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(df: DataFrame, record: str, url: str, payload: str) -> DataFrame:
    """Write one record per row of ``df``, as ``with_originals`` returns it, and return the archives' paths.

    Copies become revisit records without a body.  A null payload is written
    empty, a null URL is left out.
    """
    text_tasks(df.sparkSession)
    folder = shared_folder(df.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name, out, size = None, None, 0
        for batch in batches:
            for number, address, body, digest, refers_to in zip(*batch.columns):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                data = (body.as_py() or "").encode("utf-8", "replace")
                _write_record(out, number.as_py(), address.as_py(), data, digest.as_py(), refers_to.as_py())
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    rows = df.select(F.col(record).cast("long"), url, payload, "digest", F.col("refers_to").cast("long"))
    names = stored(rows.mapInArrow(write, "name string"), "archives")
    return names.select(F.concat(F.lit(folder + "/"), "name").alias("path"))


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` of one archive's response and revisit records, given its decompressed stream."""
    while first := stream.readline():
        if not first.strip():
            continue
        record = _fields(stream)
        kind, left = record["warc-type"], int(record["content-length"])
        if kind not in ("response", "revisit"):
            while left > 0 and (skipped := stream.read(min(left, chunk_bytes))):
                left -= len(skipped)
            continue
        size = len(stream.readline())
        http = {}
        while line := stream.readline():
            size += len(line)
            if not line.strip():
                break
            name, _, value = line.decode("latin-1").partition(":")
            http[name.lower()] = value.strip()
        left -= size
        named = record["warc-record-id"], kind, record.get("warc-refers-to")
        if kind == "revisit":
            yield *named, 0, None, int(http["content-length"]), record["warc-payload-digest"].removeprefix("sha1:"), True
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"{named[0]} ends {left} bytes early")
            left -= len(data)
            done += len(data)
            digest.update(data)
            yield *named, chunk, data, done, base64.b32encode(digest.digest()).decode(), not left
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of every record in the archives at ``path``, with the columns of ``CHUNKS``.

    A revisit is one row with no data and the size and digest of the payload
    it repeats; an empty payload is one empty chunk.  Without ``with_data`` the
    chunks are read and hashed but their bytes are not returned.
    """
    text_tasks(archives.sparkSession)
    schema = pa.schema(
        [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int64()),
         ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row if with_data else (*row[:4], None, *row[5:]))
                        held += len(rows[-1][4] or b"")
                        if len(rows) >= _ROWS_AT_ONCE or held >= _BYTES_AT_ONCE:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)
