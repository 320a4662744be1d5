"""The corpus operators applied to the standard tables; each job takes (spark, data_dir).

Every job reads the whole table and whole texts and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    alignment, embeddings, lexical, line_dedup, minhash, mixing, packing, passages, personal, quality, secrets, tokens, vector_search, warc,
)
from eventide.llm.common import saved
from eventide.llm.lines import kept_text, text_lines
from eventide.session import read_table, run_path

SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per known form, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def number(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secrets.span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("known", "random"))).alias("spans"),
        F.size("random").cast("bigint").alias("n_random"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the strict finds' places, and all places."""
    found = personal.find_personal(read_table(spark, data_dir, "documents"))

    def number(kind: str):
        return F.size(F.filter("known", lambda s: s["kind"] == personal.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        names = F.array(*[F.lit(k) for k in personal.KINDS])
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[number(k) for k in personal.KINDS], F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("known", "tagged")).alias("spans"), F.size("tagged").cast("bigint").alias("n_tagged"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order, with each copy's number."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), copy_col="copy")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    pieces = saved(tokens.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS), "token_pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back: payload size and digest, record type and what a revisit refers to."""
    path = run_path(spark, "page_archive", data_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    records = warc.read_warc(spark, path, payload=False)

    def page(uri: str):
        return F.substring_index(uri, ":", -1).cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents")).drop("version")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and lines dropped per document, and a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined, bitmap, n_dropped = line_dedup.with_bitmaps(docs, line_dedup.repeated_line_bitmaps(docs), "doc_id", "text")
    kept = F.coalesce(kept_text(F.col("text"), F.col(bitmap)), F.lit(""))
    return joined.select(
        "doc_id",
        F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.col(n_dropped).cast("bigint").alias("n_dropped"),
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, with what was cut and where it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = passages.drop_repeated_passages(docs)
    return cut.select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.array_distinct("removed.kept_in").alias("kept_in"), "removed", "text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label, its group, and whether to keep it."""
    return embeddings.linked_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner products, in whole numbers."""
    return vector_search.largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens line up in every document, and how usual its links are."""
    return alignment.align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that share most with it by their words."""
    return lexical.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
