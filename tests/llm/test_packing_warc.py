"""Packing against its own rules and a bound; archives by exact round trips."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import jobs, packing, tokens, warc


def brute_force_best_fit(lengths, size):
    """The number of sequences that piece-by-piece best-fit decreasing opens."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else size
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def check_places(rows, size):
    """Every sequence is filled from 0 without gaps or overlaps."""
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(places)


@pytest.mark.parametrize("seed", range(4))
def test_plan_equals_piecewise_best_fit(seed):
    rng = random.Random(seed)
    lengths = [min(64, int(rng.expovariate(1 / 15)) + 1) for _ in range(500)] + [33] * 200
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.best_fit_plan(counts, 64)
    used = 0
    for i, (length, rank, per, first, _) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        used = max(used, first + -(-(end - rank) // per))
    assert used == brute_force_best_fit(lengths, 64)


def test_packed_documents(spark, sf001, table_docs):
    from tokenizers import Tokenizer

    size = jobs.SEQUENCE_TOKENS
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    rows = jobs.packed_sequences(spark, sf001).collect()
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    expected = {}
    for r in table_docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = np.array(ids[at : at + size], dtype="<u4")
            expected[(r["doc_id"], piece)] = (at, len(part), zlib.crc32(part.tobytes()))
    assert found == expected and len(rows) == len(expected)
    used = check_places(rows, size)
    assert used == brute_force_best_fit([r["length"] for r in rows], size)


def test_tokens_of_odd_texts(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    pieces = tokens.token_pieces(odd_docs, jobs.tokenizer_file(), size=1000, with_ids=True)
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += r["ids"]
    for r in odd_docs.collect():
        assert ids[r["doc_id"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], r["doc_id"]
    check_places(packing.pack(pieces.drop("ids"), 1000).collect(), 1000)
    assert packing.pack(tokens.token_pieces(no_docs, jobs.tokenizer_file()), 2048).count() == 0


def test_equal_pieces_all_get_places(spark):
    same = spark.range(5000).select(F.lit(1).alias("doc_id"), F.lit(0).alias("piece"), F.lit(9).alias("ids_crc32"), F.lit(700).alias("length"))
    assert check_places(packing.pack(same, 2048).collect(), 2048) == 2500


def test_lengths_that_fit_no_sequence(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.sql("SELECT 1 doc_id, 0 piece, 0 ids_crc32, 3000 length"), 2048)


@pytest.fixture(scope="module")
def odd_pages(spark):
    """Made-up pages: null and empty ones, ties, repeats, a payload that looks like a record, and one over 16 MB."""
    noise = random.Random(1).randbytes(9 << 20).hex()
    nested = "".join(f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {i}\r\n\r\n" for i in range(50))
    rows = [
        (1, None, None), (2, "", ""), (3, "http://a b\n", "short"), (4, "u", "short"), (5, "u", "é" * 500), (6, "u", "é" * 500),
        (7, "u", "é" * 500), (8, "u", nested), (9, "u", nested), (10, "u", noise), (None, "u", "é" * 500), (11, "u", "\r\n\r\n" * 300),
    ]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return pages.withColumns({"_id": F.lit(1), "id": F.lit(2), "payload": F.lit("p"), "Digest": F.lit("d")})


@pytest.mark.parametrize("split_bytes", [1000, 1 << 20])
def test_archives_round_trip(spark, odd_pages, scratch_dir, split_bytes):
    path = os.path.join(scratch_dir, "archive")
    warc.write_warc(odd_pages.coalesce(2), path)
    if split_bytes == 1000:
        odd = warc.read_warc(spark, path, 1 << 30)
        assert odd.count() == 12
        return
    records = {r["record_id"]: r for r in warc.read_warc(spark, path, split_bytes).collect()}
    assert len(records) == 12
    for row in odd_pages.collect():
        r = records[f"urn:page:{'' if row['page_id'] is None else row['page_id']}"]
        payload = (row["html"] or "").encode()
        assert r["payload_bytes"] == len(payload)
        if row["page_id"] in (5, 6, 8):
            assert (r["record_type"], r["refers_to"]) == ("revisit", f"urn:page:{9 if row['page_id'] == 8 else 7}")
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, payload)


def test_every_split_size_finds_every_record_once(spark, scratch_dir):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), int(id)) AS html")
    path = os.path.join(scratch_dir, "archive")
    warc.write_warc(pages.coalesce(1), path)
    for split_bytes in (7, 100, 1001, 1 << 20):
        found = [r["record_id"] for r in warc.read_warc(spark, path, split_bytes, payload=False).collect()]
        assert sorted(found) == sorted(f"urn:page:{i}" for i in range(40))


def test_archives_are_plain_gzip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    warc.write_warc(spark.sql("SELECT 1 page_id, 'http://a' url, 'hello' html"), path)
    data = b"".join(gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\nhello\r\n\r\n")


def test_archived_pages(spark, sf001):
    import hashlib

    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    last = {}
    for i, payload in pages.items():
        last[payload] = max(i, last.get(payload, i))
    rows = jobs.archived_pages(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r["page_id"]]
        of = last[payload] if len(payload) >= 1000 and last[payload] != r["page_id"] else None
        expected = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if of is None else "revisit", of)
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == expected
