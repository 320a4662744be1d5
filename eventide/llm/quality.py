"""Quality rules: text statistics of each document, and lines that a host repeats across documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.common import saved
from eventide.llm.line_dedup import with_bitmaps
from eventide.llm.lines import BLANKS, folded, keep_bitmaps, kept_text, text_lines, text_version, trimmed

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    w = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    pairs = np.unique(w[:-2] * len(numbers) + w[1:-1], return_inverse=True)[1]
    windows, counts = np.unique(pairs * len(numbers) + w[2:], return_inverse=True, return_counts=True)[1:]
    again = counts[windows] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def _statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(text: pd.Series) -> pd.DataFrame:
    """Counts over one whole text; a null text counts as empty.

    Words are runs without ASCII white space; word_chars are their code points;
    n_dup_lines are lines holding a word that equal an earlier line;
    n_repeat_words are the words inside repeated three-word windows.
    """
    return pd.DataFrame([_statistics(t) for t in text], columns=STATISTICS, dtype="int64")


# Spark may otherwise count every text anew for each filter on the result, in a Python process of its own.
text_statistics = text_statistics.asNondeterministic()


def host_lines(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Every line with a word: (host, doc_id, version, pos, line, words, chars).

    ``line`` hashes the trimmed line with A-Z lower-cased; ``chars`` are those of its words.
    """
    text = F.col(text_col)
    lines = F.transform(
        F.transform(text_lines(text), trimmed),
        lambda x: F.struct(
            F.xxhash64(folded(x)).alias("line"), F.size(F.split(x, r"[\x20\x09-\x0D]+")).alias("words"),
            F.char_length(F.translate(x, BLANKS, "")).alias("chars"),
        ),
    )
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(host_col).alias("host"), F.col(id_col).alias("doc_id"), text_version(text).alias("version"),
        F.posexplode(lines).alias("pos", "_row"),
    )
    return rows.select("host", "doc_id", "version", "pos", "_row.*").filter("chars > 0")


def boilerplate_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_docs: int = 5, min_share: float = 0.1,
) -> DataFrame:
    """Keep bitmaps without boilerplate lines: (doc_id, version, dropped_words, dropped_chars, n_dropped, keep_bitmap).

    A line is boilerplate on a host if at least ``min_share`` of its documents
    hold it; ``min_docs`` only keeps chance out of very small hosts.  Documents
    with equal texts count as one, so a text isn't boilerplate for having been
    copied.  Documents without an id don't count.
    """
    lines = saved(host_lines(docs, id_col, text_col, host_col), "host_lines")
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(host_col).alias("_host"), text_version(F.col(text_col)).alias("_version"))
    hosts = texts.distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_docs"))
    frequent = (
        lines.select("host", "line", "version").distinct()
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_docs)
    )
    frequent = frequent.join(hosts, frequent["host"].eqNullSafe(hosts["_host"])).filter(F.col("n") >= min_share * F.col("_docs"))
    frequent = saved(frequent.select(F.col("host").alias("_host"), F.col("line").alias("_line")), "boilerplate_lines")
    found = lines.join(frequent, (lines["line"] == frequent["_line"]) & lines["host"].eqNullSafe(frequent["_host"]), "left_semi")
    dropped = found.groupBy("doc_id", "version").agg(F.sum("words").alias("dropped_words"), F.sum("chars").alias("dropped_chars"))
    return dropped.join(keep_bitmaps(found.select("doc_id", "version", "pos"), ["doc_id", "version"]), ["doc_id", "version"])


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_words: int = 50, max_repeated: float = 0.5, max_boilerplate: float = 0.8, bitmaps: DataFrame | None = None, **limits,
) -> DataFrame:
    """One row per document: its text statistics, base_failed, boilerplate_chars and kept.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeated`` of them inside repeated three-word windows.  It is
    depleted, and rejected as well, if its host's boilerplate lines hold more than
    ``max_boilerplate`` of the characters of its words, or if fewer than
    ``min_words`` are left without them (see ``boilerplate_bitmaps``).

    Null and empty texts have no words and fail.  A null host is a host of its
    own.  Documents without an id are judged by the base rules alone.
    """
    bitmaps = boilerplate_bitmaps(docs, id_col, text_col, host_col, **limits) if bitmaps is None else bitmaps
    found = bitmaps.select(F.col("doc_id").alias("_of"), F.col("version").alias("_of_version"), "dropped_words", "dropped_chars")
    text = F.col(text_col)
    judged = docs.select(
        F.col(id_col).alias("doc_id"), text_version(text).alias("_version"),
        text_statistics(text.cast("string")).alias("_s"),
    )
    judged = judged.join(found, (judged["doc_id"] == found["_of"]) & (judged["_version"] == found["_of_version"]), "left")
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    words, chars = (F.coalesce(name, F.lit(0)).cast("bigint") for name in ("dropped_words", "dropped_chars"))
    depleted = (F.col("boilerplate_chars") > max_boilerplate * F.col("word_chars")) | (F.col("n_words") - F.col("_words") < min_words)
    return (
        judged.select("doc_id", "_s.*", "_version", words.alias("_words"), chars.alias("boilerplate_chars"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .select(
            "doc_id", *STATISTICS, "base_failed", "kept", "boilerplate_chars", F.col("_version").alias("version")
        )
    )


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_docs: int = 5, min_share: float = 0.1, **limits,
) -> DataFrame:
    """The documents that pass, without their host's boilerplate lines; same columns as ``docs``.

    Documents without an id can't be told apart and are left out.
    """
    bitmaps = saved(boilerplate_bitmaps(docs, id_col, text_col, host_col, min_docs, min_share), "boilerplate_bitmaps")
    verdicts = quality_verdicts(docs, id_col, text_col, host_col, bitmaps=bitmaps, **limits).filter("kept")
    passed = verdicts.select(F.col("doc_id").alias("_passed"), F.col("version").alias("_passed_version")).distinct()
    same = (docs[id_col] == passed["_passed"]) & (text_version(docs[text_col]) == passed["_passed_version"])
    joined, bitmap, _ = with_bitmaps(docs.join(passed, same, "left_semi"), bitmaps, id_col, text_col)
    return joined.withColumn(text_col, kept_text(F.col(text_col), F.col(bitmap))).select(docs.columns)
