"""Exact vector search and ranked lexical search against plain versions, and token alignment against whole-text tokenizing."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import alignment, jobs, lexical, vector_search

# ---------------------------------------------------------------- vectors


def plain_products(rows, asked, k, scale=256):
    """(query_id, rank, vec_id, score) by scoring every pair in Python's integers."""
    valid = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, a in {(i, tuple(v)) for i, v in valid if asked(i)}:
        scores = [(sum(x * y for x, y in zip(a, b)), other) for other, b in valid if other != query]
        scores = sorted((-max(min(s, 2**63 - 1), 1 - 2**63), other) for s, other in scores)  # they end at the limits of 64 bits
        out += [(query, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_products_equal_plain_search(spark):
    """Lengths from tiny to large, close neighbours that allow pruning, ties, and a third of all rows equal."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        v = rng.normal(size=12) * rng.choice([0.01, 1, 1, 5])
        if i % 4 == 1:
            v = np.array(rows[i - 1][1]) * (1 + rng.random() / 20) + rng.normal(size=12) / 100
        rows.append((i, (np.ones(12) if i % 3 == 2 else v).tolist()))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    got = vector_search.largest_products(df, F.col("vec_id") % 10 == 0)
    assert found(got) == plain_products(rows, lambda i: i % 10 == 0, 5)
    blocks = vector_search.largest_products(df, F.col("vec_id") % 10 == 0, block_rows=20)
    assert found(blocks) == found(got)


def test_products_of_odd_vectors(spark):
    rows = [
        (0, [1.0, 2.0], 1.0), (50, [1e30, -1e30], 1.0), (100, [0.0, 0.0], None), (1, None, 1.0), (2, [], 2.0), (3, [None, 1.0], 2.0), (4, [float("nan"), 1.0], 2.0),
        (5, [float("inf"), 1.0], 0.0), (None, [1.0, 1.0], 0.0), (6, [1.0], 0.0), (7, [1.0, 2.0, 3.0], 0.0), (8, [-0.001, -5.0], 0.0),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, square double")
    got = found(vector_search.largest_products(df, F.col("vec_id") % 50 == 0, k=3))
    assert got == plain_products(rows, lambda i: i % 50 == 0, 3)
    assert found(vector_search.largest_products(df.limit(0), F.lit(True))) == []
    assert found(vector_search.largest_products(df.filter("vec_id = 0"), F.lit(True))) == []


def test_products_on_tables(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        if not os.path.isdir(folder):
            continue
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        assert found(jobs.nearest_embeddings(spark, folder)) == plain_products(rows, lambda i: i % 50 == 0, 5)


# ---------------------------------------------------------------- words


def plain_ranking(docs, items, k=10):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(words(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in words(text) if c[t]
            )
            if score > 0:
                scored.append((-score, i if i is not None else 1 << 63))
        out += [(item, rank, i if i < 1 << 63 else None, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_of_odd_texts(spark, odd_docs):
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()] + [(None, "one shared LINE"), (99, "one shared LINE"), (99, "one shared LINE")]
    items = [
        (1, "This shared line, one"), (1, "This shared line, one"), (2, None), (3, ""), (4, "École ÉCOLE 漢字"), (5, "w1 w4 w9 w9 own"),
        (6, "nowhere-to-be-found"), (None, "equal text"), (7, "equal text"), (7, "another text"),
    ]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("terms", F.lit(1)).repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = lexical.rank_documents(table, asked, k=4)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 4)
    blocks = lexical.rank_documents(table, asked, k=4, block_bytes=40)
    assert sorted(map(tuple, blocks.collect()), key=str) == plain_ranking(docs, items, 4)
    assert lexical.rank_documents(table.limit(0), asked).count() == 0
    assert lexical.rank_documents(table, asked.limit(0)).count() == 0


def test_ranking_on_table(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.documents_for_items(spark, sf001).collect()), key=str) == plain_ranking(docs, items)


# ---------------------------------------------------------------- tokens


@pytest.fixture(scope="module")
def whole_texts():
    """Groups of a text's tokens, from tokenizing it as a whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level_tokens(definition), alignment.piece_tokens(second)

    def groups(text):
        if not text:
            return []
        sides = [(first.encode(" " + text, add_special_tokens=False).ids, a_bytes), (second.encode(text), b_bytes)]
        if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in sides):
            return []
        ends = []
        for ids, table in sides:
            total, places = 0, {}
            for at, i in enumerate(ids, 1):
                total += len(table[i])
                places[total] = at
            ends.append(places)
        out, before = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            now = ends[0][end], ends[1][end]
            out.append((sides[0][0][before[0] : now[0]], sides[1][0][before[1] : now[1]]))
            before = now
        return out

    return groups


def plain_alignment(docs, groups):
    each = [(i, groups(text)) for i, text in docs]
    counts = Counter((a[-1], b[-1]) for _, found in each for a, b in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for i, found in each:
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        out.append((
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if written else "",
        ))
    return sorted(out, key=str)


ODD_SPACING = [
    " starts blank", "ends blank ", "tab\t then \t\n blanks", "a  b   c\n\n\n d\r\ne", "\n", " ", "   ", "\t", "it's <|endoftext|> or <s> </s>", "▁ in▁text", "½ ﬁ ％ １",
    "é combining", "nbsp here 　wide　  em", "x\x00y \x1c z\x85w", "​ zero‍ width", "日本語 の テキスト", "👩‍👩‍👧 family", "don't  we'll  ",
]


def test_alignment_of_odd_texts(spark, odd_docs, whole_texts):
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()] + list(enumerate(ODD_SPACING, 100)) + [(None, "one"), (100, "one")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("row", F.lit(1)).repartition(3)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    expected = plain_alignment(docs, whole_texts)
    assert sorted(map(tuple, alignment.align_tokens(table, *files).collect()), key=str) == expected
    assert sorted(map(tuple, alignment.align_tokens(table, *files, max_broadcast_pairs=0).collect()), key=str) == expected
    assert alignment.align_tokens(table.limit(0), *files).count() == 0


def test_alignment_on_table(spark, sf001, whole_texts):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.aligned_tokens(spark, sf001).collect()), key=str) == plain_alignment(docs, whole_texts)
