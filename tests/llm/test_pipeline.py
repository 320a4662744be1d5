"""The stages one after another over the documents table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.common import saved


def test_stages(spark, sf001, table_docs):
    docs, before = table_docs, table_docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sf001), "pipeline_test")
        assert docs.schema.simpleString() == table_docs.schema.simpleString(), name
        after = docs.count()
        assert 0 < after <= 1.2 * before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, sf001):
    ids = {r["doc_id"] for r in odd_docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, sf001)
        assert kept.columns == odd_docs.columns
        assert {r["doc_id"] for r in kept.collect()} <= ids
        assert stage(spark, no_docs, sf001).count() == 0
    packing = corpus_pipeline.STAGES[-1][1]
    assert {r["doc_id"] for r in packing(spark, odd_docs, sf001).collect()} == ids
    assert packing(spark, no_docs, sf001).count() == 0


def test_run_returns_the_packed_corpus(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0
    assert packed.filter(F.size("ids") == F.col("length")).count() == packed.count()  # the tokens themselves come along
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
