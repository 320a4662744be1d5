"""Near-duplicate groups of texts and vectors against all-pairs versions."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from eventide.llm import embeddings, minhash
from eventide.llm.components import connected_components
from eventide.llm.jobs import near_duplicate_documents, near_duplicate_embeddings

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_documents(texts):
    """{id: text} to {id: (size, component)}; only pairs that share a shingle can be similar."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    common = defaultdict(int)
    for ids in holders.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1 :]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    found = components_of(texts, links)
    return {i: (len(sets[i]), found[i]) for i in texts}


def result(rows):
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_documents_table(spark, sf001, table_docs):
    texts = {r["doc_id"]: r["text"] for r in table_docs.collect()}
    assert result(near_duplicate_documents(spark, sf001).collect()) == brute_force_documents(texts)


def test_odd_documents(odd_docs, no_docs):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert result(minhash.near_duplicates(odd_docs).collect()) == brute_force_documents(texts)
    assert minhash.near_duplicates(no_docs).count() == 0
    assert minhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("n_words, n_texts", [(150, 400), (3000, 60)])
def test_group_of_uneven_copies(spark, n_words, n_texts):
    """Made-up copies of one text with few to many changed words: links run near the threshold."""
    rng = random.Random(3)
    base = [f"word{i}" for i in range(n_words)]
    texts = {0: "unrelated text " * 9}
    for i in range(1, n_texts):
        words = list(base)
        for _ in range(rng.randrange(n_words * 12 // 150)):
            words[rng.randrange(n_words)] = f"other{rng.random()}"
        texts[i * 3] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert result(minhash.near_duplicates(docs).collect()) == brute_force_documents(texts)


def test_a_pair_that_was_verified_is_not_compared_again(spark, monkeypatch):
    """Made-up texts in pairs that share some bands but fall short of the similarity."""
    texts = {}
    for i in range(30):
        words = [f"w{i}x{k}" for k in range(200)]
        texts[2 * i], texts[2 * i + 1] = " ".join(words), " ".join(words[:160] + [f"v{i}x{k}" for k in range(40)])
    compared = []
    compare = minhash._remaining_links
    monkeypatch.setattr(minhash, "_remaining_links", lambda buckets, share: compared.append(buckets.count()) or compare(buckets, share))
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert result(minhash.near_duplicates(docs).collect()) == brute_force_documents(texts)
    assert compared == [0]


def test_only_links_that_join_components_leave_a_block():
    """Ten equal sets, ten that lie just below the similarity of each other, and two long ones."""
    rng = np.random.default_rng(2)
    new = lambda n: rng.integers(0, 2**63, size=n, dtype=np.uint64)
    shared, long = new(80), new(5000)
    sets = [np.unique(shared)] * 10 + [np.unique(np.concatenate([shared, new(15)])) for _ in range(10)] + [np.unique(long)[: minhash.SAMPLE]] * 2
    pairs = np.array([(i, j) for i in range(22) for j in range(i + 1, 22) if not (i < 10 <= j)])
    links = list(minhash._joining_links(np.arange(22), np.arange(22), sets, pairs, 0.75))
    assert [sure for *_, sure in links] == [True] * 9 + [False]
    assert components_of(range(10), [(a, b) for a, b, sure in links if sure]) == dict.fromkeys(range(10), 0)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 3, 40, 600, 5000):
        pool = rng.integers(0, 2**63, size=2 * size, dtype=np.uint64)
        a, b = pool[: size + size // 2], pool[size // 2 :]
        expected = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((minhash.sketch(a) == minhash.sketch(b)).mean() - expected) < 0.13
        assert (minhash.sketch(a) == minhash.sketch(a[::-1])).all()


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)] + [(500, i) for i in range(501, 560)]
    expected = components_of({n for pair in links if pair[0] != pair[1] for n in pair}, links)
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r["id"]: r["component"] for r in found} == expected and len(found) == len(expected)


def brute_force_vectors(rows, cosine=0.93):
    links, counts = [], defaultdict(int)
    good = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for label in {g[2] for g in good}:
        own = [g for g in good if g[2] == label]
        x = np.array([v / np.linalg.norm(v) for _, v, _ in own])
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= cosine, 1))):
            links.append((own[a][0], own[b][0]))
            counts[own[a][0]] += 1
            counts[own[b][0]] += 1
    found = components_of([r[0] for r in rows], links)
    return {r[0]: (counts[r[0]], found[r[0]]) for r in rows}


def test_embeddings_table(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected = brute_force_vectors(rows)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_embeddings(spark, sf001).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in found.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert sum(found[i] == e for i, e in expected.items()) >= 0.97 * len(expected)


def test_odd_vectors(spark):
    """Made-up vectors: null, zero, broken, repeated, opposite ones, and one label with a large group of near copies."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=16)
    rows = [(1, None, 1), (2, [0.0] * 16, 1), (3, [None] + [1.0] * 15, 1), (4, [float("nan")] * 16, 1), (5, [float("inf")] * 16, 1), (6, [], 1)]
    rows += [(i, base.tolist(), 1) for i in range(10, 40)] + [(i, base.tolist(), None) for i in range(40, 50)] + [(50, (-base).tolist(), 1), (51, (base * 3).tolist(), 1)]
    rows += [(i, (base + rng.normal(size=16) * 0.05).tolist(), 2) for i in range(100, 1500)]
    docs = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.linked_vectors(docs).collect()}
    expected = brute_force_vectors(rows)
    assert {i: found[i] for i in expected if i < 100} == {i: e for i, e in expected.items() if i < 100}
    assert sum(n for n, _ in found.values()) >= 0.95 * sum(n for n, _ in expected.values())
    assert embeddings.linked_vectors(docs.limit(0)).count() == 0


def test_very_large_and_very_small_vectors_keep_their_links(spark):
    base = np.random.default_rng(5).normal(size=16)
    rows = [(i, (base * scale).tolist(), 1) for i, scale in enumerate([1.0, 1e200, -1e200, 1e-200, 1e300])]
    docs = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.linked_vectors(docs).collect()}
    assert found == {0: (3, 0), 1: (3, 0), 2: (0, 2), 3: (3, 0), 4: (3, 0)}
