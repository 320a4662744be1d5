"""Remove passages that occur in several documents, keeping the earliest occurrence of each."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.llm.common import free_name, heavy_keys, saved
from eventide.llm.lines import text_version

# A sentence ends at a line feed, at a mark before white space, and after a mark of a script without spaces.
_END = re.compile(r"[.!?](?=\s)|[\u3002\uff01\uff1f\uff61]|\n")
# Thai to Tibetan, Burmese, Khmer, kana and Han: scripts that don't put spaces between words.
_UNSPACED = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def sentences_of(text: str) -> Iterator[tuple[int, int, str, int]]:
    """The sentences of every line: (start, end, normal form, number of words).

    The normal form are the lower-cased words joined by single spaces.  Every
    character of a script without spaces counts as a word.  Offsets are code
    points of the text as it is, without surrounding white space.
    """
    unspaced = not text.isascii() and _UNSPACED.search(text) is not None
    start = 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        sentence = text[start:end]
        words = sentence.split()
        if words:
            first = start + len(sentence) - len(sentence.lstrip())
            n_words = len(words) + (len(_UNSPACED.findall(sentence)) if unspaced else 0)
            yield first, start + len(sentence.rstrip()), " ".join(words).lower(), n_words
        start = end


def shortest_runs(words: list[int], chars: list[int], min_words: int, min_chars: int) -> Iterator[tuple[int, int]]:
    """Runs of sentences (first, last) with enough words and characters that get too short without their last or their first one.

    Any longer run is covered by the shortest runs inside it, wherever it stands.
    """
    word_sums, char_sums = [0, *accumulate(words)], [0, *accumulate(n + 1 for n in chars)]
    latest = -1  # the last sentence from which a run up to here is long enough
    for last in range(len(words)):
        before = latest
        while (
            latest < last
            and word_sums[last + 1] - word_sums[latest + 1] >= min_words
            and char_sums[last + 1] - char_sums[latest + 1] > min_chars
        ):
            latest += 1
        if latest >= 0:
            for first in range(min(before + 1, latest), latest + 1):
                yield first, last


def text_units(docs: DataFrame, id_col: str, text_col: str, min_words: int, min_chars: int) -> DataFrame:
    """Every unit of every document: (doc_id, version, start, end, h1, h2).

    A unit is a sentence, or a short one with as many neighbours as it takes to
    reach the minimum.  ``h1`` and ``h2`` are the halves of its hash.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, digests = [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                sentences = list(sentences_of(text or ""))
                runs = shortest_runs([s[3] for s in sentences], [len(s[2]) for s in sentences], min_words, min_chars)
                for first, last in runs:
                    rows.append(row)
                    starts.append(sentences[first][0])
                    ends.append(sentences[last][1])
                    normal = sentences[first][2] if first == last else " ".join([s[2] for s in sentences[first : last + 1]])
                    digests.append(xxhash.xxh3_128_digest(normal.encode("utf-8", "surrogatepass")))
            at = pa.array(rows, pa.int32())
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            columns += [pa.array(np.ascontiguousarray(halves[:, k])) for k in (0, 1)]
            yield pa.record_batch(columns, ["doc_id", "version", "start", "end", "h1", "h2"])

    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col), text_version(F.col(text_col)), F.col(text_col).cast("string")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, version bigint, start int, end int, h1 bigint, h2 bigint")


def _apart(spans: Column) -> Column:
    """Sorted spans without what the one before covers; no unit lies strictly inside another, so ends are sorted too."""

    def rest(span: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        return F.struct(F.greatest(span["start"], before).alias("start"), span["end"].alias("end"), span["kept_in"].alias("kept_in"))

    return F.filter(F.transform(spans, rest), lambda span: span["start"] < span["end"])


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5, min_chars: int = 25
) -> DataFrame:
    """Later occurrences of repeated passages, by document: (doc_id, version, removed).

    Texts are cut into lines and these into sentences, so that a passage pasted
    into the middle of a line is found too.  A passage is any run of sentences,
    also over several lines, with at least ``min_words`` words and ``min_chars``
    characters; passages are equal if they differ only in case and white space.
    The first occurrence by document and place is kept; ``removed`` lists the
    others by their place in the original text, with the first document that
    holds the passage: array<struct<start, end, kept_in>>.  Passages can overlap,
    so a short sentence may be cut there too, as part of a passage that a still
    earlier document holds.

    Rows are sorted by hash and place, so the first row of a hash is the one that
    stays.  Passages frequent enough to overload a partition are settled by
    totals from map-side aggregation instead.

    Null and empty texts have no sentences; documents without an id are left out.
    """
    units = saved(text_units(docs, id_col, text_col, min_words, min_chars), "text_units")
    heavy = saved(heavy_keys(units, "h1"), "heavy_units")
    place = ["doc_id", "version", "start", "end"]
    in_order = Window.partitionBy("h1", "h2").orderBy(*place)
    rest = units.join(F.broadcast(heavy), "h1", "left_anti").withColumn("first", F.first(F.struct("doc_id", "version", "end")).over(in_order))
    frequent = units.join(F.broadcast(heavy), "h1", "left_semi")
    totals = frequent.groupBy("h1", "h2").agg(F.min(F.struct(*place)).alias("_first"))
    frequent = frequent.join(F.broadcast(totals), ["h1", "h2"]).withColumn("first", F.struct("_first.doc_id", "_first.version", "_first.end"))
    columns = [*place, "first"]
    # What overlaps the first occurrence, as in a word said over and over, is needed to keep that one whole.
    later = rest.select(columns).unionByName(frequent.select(columns)).filter(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version")) | (F.col("start") >= F.col("first.end"))
    )
    span = F.struct("start", "end", F.col("first.doc_id").alias("kept_in"))
    spans = later.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    return spans.select("doc_id", "version", _apart(F.col("spans")).alias("removed"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The text without the given spans (sorted and apart); blanks left at both sides of a cut stay."""

    def cut(t: str | None, starts, ends) -> str | None:
        if t is None or starts is None:
            return t
        return "".join(t[a:b] for a, b in zip([0, *ends], [*starts, len(t)]))

    return pd.Series([cut(*row) for row in zip(text, starts, ends)], dtype=object)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "removed", **limits) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and the list of what was cut (null: nothing)."""
    found = repeated_passages(docs, id_col, text_col, **limits).select(
        F.col("doc_id").alias("_of"), F.col("version").alias("_version"), F.col("removed").alias("_removed")
    )
    removed = free_name(docs, removed_col)
    same = (docs[id_col] == found["_of"]) & (text_version(docs[text_col]) == found["_version"])
    joined = docs.join(found, same, "left").select(*[docs[c] for c in docs.columns], found["_removed"].alias(removed))
    spans = F.col(removed)
    return joined.withColumn(text_col, _without(F.col(text_col).cast("string"), spans["start"], spans["end"]))
