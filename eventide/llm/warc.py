"""Write pages as gzipped WARC records and read WARC archives back in parallel."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 18

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


# ---------------------------------------------------------------- writing


def record_plan(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int) -> DataFrame:
    """(id, url, payload, digest, refers_to) per page; ``refers_to`` is the id of the page whose payload it repeats.

    Only ids and digests meet at a repeated payload, so a page that is stored a
    million times puts no million payloads into one task.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    hashed = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    long = hashed.filter(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    responses = long.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = long.join(responses, "digest").filter("id < refers_to").distinct()
    return hashed.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per page, each a gzip member of its own, to a new folder of archive files.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is written in full; the others become revisit records
    that name it and carry only its HTTP header.  A null payload is empty, a
    null URL is left out, and a page without an id is written in full.  An empty
    table gives an archive without records; other columns, whatever their names, play no part.

    Spark's own file writer commits the files, so a lost task or executor
    leaves no half-written archive and any storage that Spark can write works.
    That writer ends every row with a separator; a zero byte serves, because a
    gzip member ends in its length and thus in a zero byte (an empty member
    follows records of 16 MB or more, whose length may end otherwise).
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                member = _gzip(_record(*page, date))
                if member[-1]:
                    member += _gzip(b"")
                out.append(member[:-1])
                size += len(member)
                if size > 32 * _STEP:
                    yield pa.record_batch([pa.array(out, pa.binary())], ["value"])
                    out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["value"])

    records = record_plan(pages, id_col, url_col, payload_col, min_revisit_bytes).mapInArrow(members, "value binary")
    records.select(F.col("value").cast("string")).write.option("lineSep", "\x00").text(path)


# ---------------------------------------------------------------- reading


def _open(path: str):
    """A random-access file for a path as Spark lists it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def _member(file, at: int, first: bytes) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``at`` and the position after it; None if no WARC record starts there.

    Decoding stops at the first bytes unless they open a WARC header.
    """
    unpacker, parts, position = zlib.decompressobj(31), [], at
    data, seen = first, b""
    try:
        while not unpacker.eof:
            if not data:
                return None
            position += len(data)
            parts.append(unpacker.decompress(data))
            if len(seen) < 5:
                seen += parts[-1][:5]
                if not b"WARC/".startswith(seen[:5]):
                    return None
            if not unpacker.eof:
                file.seek(position)
                data = file.read(_STEP)
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, position - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def _records(path: str, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts at a byte from ``start`` to before ``end``."""
    with _open(path) as file:
        at = start
        window, base = b"", start
        while at < end:
            if at - base > len(window) - len(MAGIC):
                file.seek(at)
                window, base = file.read(_STEP), at
                if len(window) < len(MAGIC):
                    return
            found = window.find(MAGIC, at - base)
            if found < 0:
                at = base + len(window) - len(MAGIC) + 1
                continue
            at = base + found
            if at >= end:
                return
            member = _member(file, at, window[found:])
            if member is None:
                at += 1
                continue
            record, at = member
            yield record
            if at - base > len(window):
                window, base = b"", at


def _urn(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[: int(fields.get("content-length", len(rest)))]
    size, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None if revisit else hashlib.sha1(payload).hexdigest()
    return (
        _urn(fields.get("warc-record-id")), fields.get("warc-type"), fields.get("warc-target-uri"),
        _urn(fields.get("warc-refers-to")), digest, size if revisit else len(payload), None if revisit else payload,
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20, payload: bool = True) -> DataFrame:
    """The records of every archive file in a folder, read by byte ranges (columns: ``RECORD_SCHEMA``).

    Archives are cut into ranges of ``split_bytes``.  A task scans its range for
    gzip magic, tells real members from chance matches by decoding their first
    bytes as a WARC header, and owns the records that start inside, reading past
    its end to finish the last one.  One huge archive is thus read by many tasks.

    A response's digest is computed from the payload as read; a revisit has the
    digest and length it was stored with and no payload.  With ``payload`` false
    the payloads stay in the reading task and the column is null.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size = [], 0
                for record in _records(file, start, end):
                    row = _parse(record)
                    rows.append(row if payload else (*row[:-1], None))
                    size += len(record) if payload else 500
                    if size > 32 * _STEP:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint")))
    ranges = files.select("path", starts.alias("start")).withColumn("end", F.col("start") + split_bytes)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD_SCHEMA)
