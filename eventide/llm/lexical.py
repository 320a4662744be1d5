"""Rank documents for a set of short texts by the words they share.

The search is turned round: the items are few and the documents many, so an
inverted index of the items' terms is broadcast and every document is looked up in it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved
from eventide.llm.ranking import BestRows, best_of_all

_MATRIX = 2_000_000  # scores held at once
_LAST_ID = (1 << 63) - 1
# Lower-cases A-Z and turns every ASCII character but letters and digits into a blank; other bytes stay.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split() if text else []


class TermIndex:
    """The terms of some items, numbered, each with the items that hold it and how often."""

    def __init__(self, texts: list[bytes | None]):
        self.numbers: dict[bytes, int] = {}
        postings: list[tuple[int, int, int]] = []
        for item, text in enumerate(texts):
            postings += [(self.numbers.setdefault(term, len(self.numbers)), item, n) for term, n in Counter(terms(text)).items()]
        table = np.array(sorted(postings), np.int64).reshape(-1, 3)
        self.items, self.times = table[:, 1], table[:, 2]
        self.sizes = np.bincount(table[:, 0], minlength=len(self.numbers))
        self.starts = np.cumsum(self.sizes) - self.sizes


def _document_terms(docs: DataFrame, index, id_col: str, text_col: str) -> DataFrame:
    """(id, length, terms, times): each document's number of terms, and those that the items hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = index.value[0].numbers
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(filter(None.__ne__, map(numbers.get, words)))
                lengths.append(len(words))
                found.append(list(held))
                times.append(list(held.values()))
            lists = pa.list_(pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, lists), pa.array(times, lists)], ["id", "length", "terms", "times"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST_ID)), F.col(text_col).cast("string").cast("binary"))
    return texts.mapInArrow(count, "id bigint, length bigint, terms array<int>, times array<int>").filter("length > 0")


def _rank_block(docs: DataFrame, items: list, item_type: str, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    index = TermIndex([text for _, text in items])
    counted = saved(_document_terms(docs, spark.sparkContext.broadcast((index,)), id_col, text_col), "document_terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = np.zeros(len(index.numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    known = spark.sparkContext.broadcast((index, weights, [item for item, _ in items]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, names = known.value
        best, step = BestRows(len(names), k), max(1, _MATRIX // max(1, len(names)))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                ids, lengths = batch.column("id").to_numpy(), batch.column("length").to_pylist()
                damping = 8 * np.array([25 + 75 * n * n_docs // n_terms for n in lengths], np.int64)
                owner = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                term = batch.column("terms").flatten().to_numpy()
                times = batch.column("times").flatten().to_numpy().astype(np.int64)
                worth = weights[term] * (1_000_000_000 * times // (1000 * times + damping[owner]))
                # Every term's worth goes to each item that holds it.
                scores = np.zeros(len(ids) * len(names), np.int64)
                for some in range(0, len(term), 50_000):
                    t, size = term[some : some + 50_000], index.sizes[term[some : some + 50_000]]
                    posting = np.repeat(index.starts[t] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    place = np.repeat(owner[some : some + 50_000] * len(names), size) + index.items[posting]
                    np.add.at(scores, place, np.repeat(worth[some : some + 50_000], size) * index.times[posting])
                scores = scores.reshape(len(ids), len(names))
                floor = best.floor
                if len(ids) > k:
                    floor = np.maximum(floor, np.partition(scores, len(ids) - k, axis=0)[len(ids) - k])
                row, item = np.nonzero(scores >= floor)
                best.add(item, scores[row, item], ids[row])
        yield pa.record_batch({"number": pa.array(best.key), "id": pa.array(best.id), "score": pa.array(best.score)})

    found = best_of_all(counted.mapInArrow(rank, "number bigint, id bigint, score bigint"), "number", k)
    named = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"number bigint, item_id {item_type}")
    return found.join(F.broadcast(named), "number").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("id", F.lit(_LAST_ID)).alias("doc_id"), "score"
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 32_000_000,
) -> DataFrame:
    """Every item's ``k`` documents that share most with it: (item_id, rank, doc_id, score).

    Terms are runs of letters and digits, where A-Z is lower-cased and every
    character beyond ASCII counts as a letter.  A rare term weighs more, further
    occurrences in a document add less and less, and long documents are damped:
    an Okapi score in whole numbers, so that it is the same on every machine.
    The term statistics cover all documents.  Equal scores rank by document id.

    Documents without terms are left out of the statistics and never found; an item
    without terms, or that shares none, gives no rows.  An item repeated with the
    same text counts once, and one with several texts is ranked for each.  Repeated
    documents each take a rank; those without an id come last among equals.  Either
    table may be empty, and other columns aren't read.  Document ids are integers.

    Items are taken in blocks of about ``block_bytes`` of text, each broadcast by itself.
    """
    texts = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").cast("binary").alias("text")).distinct()
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    item_type = items.schema[item_id_col].dataType.simpleString()
    parts = ([(row[0], row[1] and bytes(row[1])) for row in texts.filter(block == b).collect()] for b in range(blocks))
    return reduce(DataFrame.unionAll, [_rank_block(docs, part, item_type, k, id_col, text_col) for part in parts])
