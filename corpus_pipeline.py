"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns they got.  An empty table gives an empty result, rows
without text count as empty texts, and columns of any other name are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import line_dedup, minhash, mixing, packing, quality, tokens
from eventide.llm.common import saved
from eventide.llm.jobs import SEQUENCE_TOKENS, tokenizer_file
from eventide.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return quality.apply_quality_rules(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a later document holds too."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document, in pieces, with their places in training sequences."""
    pieces = saved(tokens.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS, with_ids=True), "token_pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
