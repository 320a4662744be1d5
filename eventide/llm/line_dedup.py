"""Remove lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import free_name, heavy_keys, saved, shuffle_partitions
from eventide.llm.lines import folded, keep_bitmaps, kept_text, text_lines, text_version, trimmed


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: (doc_id, version, n_dropped, keep_bitmap).

    Lines are compared trimmed and with A-Z lower-cased.  A line of at least
    ``min_chars`` code points found in at least ``min_docs`` documents stays
    only in the document with the largest id, with all its occurrences there.

    Line hashes are range-partitioned and sorted by document (latest first) and
    position, so the first run of a hash is the one that stays and the rest is
    marked while the rows stream by.  Lines frequent enough to overload a
    partition are settled by totals from map-side aggregation instead.

    Null and empty texts have one empty line, which never counts.  Documents
    without an id don't count and lose nothing.  Rows with the same id and text
    get the same bitmap; ``version`` tells rows with the same id but another
    text apart.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.col(text_col)
    hashes = saved(
        docs.filter(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).alias("doc_id"),
            text_version(text).alias("version"),
            F.posexplode(text_lines(text)).alias("pos", "line"),
        )
        .filter(F.char_length(trimmed(F.col("line"))) >= min_chars)
        .withColumn("line", folded(F.col("line")))
        .select("doc_id", "version", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")),
        "line_hashes",
    )
    heavy = saved(heavy_keys(hashes, "h1"), "heavy_lines")

    runs = Window.partitionBy("h1", "h2")
    rest = (
        hashes.join(F.broadcast(heavy), "h1", "left_anti")
        .repartitionByRange(shuffle_partitions(docs), "h1", "h2")
        .withColumn("nth", F.dense_rank().over(runs.orderBy(F.desc("doc_id"))))
        .withColumn("n_docs", F.max("nth").over(runs))
        .filter((F.col("n_docs") >= min_docs) & (F.col("nth") > 1))
    )

    frequent = hashes.join(F.broadcast(heavy), "h1", "left_semi")
    totals = (
        frequent.groupBy("h1", "h2")
        .agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )
    frequent = frequent.join(F.broadcast(totals), ["h1", "h2"]).filter(F.col("doc_id") != F.col("keeper"))

    columns = ["doc_id", "version", "pos"]
    return keep_bitmaps(rest.select(columns).unionByName(frequent.select(columns)), ["doc_id", "version"])


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str, str]:
    """Every row of ``docs`` with its bitmap and dropped count; returns the names of both new columns."""
    bitmap, n_dropped = free_name(docs, "keep_bitmap"), free_name(docs, "n_dropped")
    b = bitmaps.select(
        F.col("doc_id").alias("_of"), F.col("version").alias("_version"),
        F.col("keep_bitmap").alias("_bitmap"), F.col("n_dropped").alias("_dropped"),
    )
    same = (docs[id_col] == b["_of"]) & (text_version(docs[text_col]) == b["_version"])
    joined = docs.join(b, same, "left").select(
        *[docs[c] for c in docs.columns], b["_bitmap"].alias(bitmap), F.coalesce(b["_dropped"], F.lit(0)).alias(n_dropped)
    )
    return joined, bitmap, n_dropped


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with the repeated lines taken out of the text; columns and rows stay as they are."""
    joined, bitmap, _ = with_bitmaps(docs, repeated_line_bitmaps(docs, id_col, text_col, **limits), id_col, text_col)
    return joined.withColumn(text_col, kept_text(F.col(text_col), F.col(bitmap))).select(docs.columns)
