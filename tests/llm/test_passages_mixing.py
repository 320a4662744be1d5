"""Passage dedup against a brute-force version; source mixing by its laws."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.llm import mixing, passages


def brute_force_sentences(text):
    """Sentences of every line by splitting: (start, end, normal form)."""
    at = 0
    for line in (text or "").split("\n"):
        begin = 0
        for end in [m.end() for m in re.finditer(r"[.!?]+(?=\s)|[。！？]", line)] + [len(line)]:
            unit = line[begin:end]
            if unit.strip():
                start = at + begin + len(unit) - len(unit.lstrip())
                yield start, at + begin + len(unit.rstrip()), " ".join(unit.split()).lower()
            begin = end
        at += len(line) + 1


def brute_force_passages(text):
    """The shortest long enough run from every sentence on, and up to every sentence: (normal form, sentences)."""
    sentences = list(brute_force_sentences(text))

    def enough(run):
        normal = " ".join(s[2] for s in run)
        return len(normal) >= 25 and len(normal.split()) + len(re.findall("[぀-ヿ一-鿿]", normal)) >= 5

    found = set()
    for i in range(len(sentences)):
        onwards = (sentences[i:j] for j in range(i + 1, len(sentences) + 1))
        backwards = (sentences[j : i + 1] for j in range(i, -1, -1))
        found |= {tuple(run) for run in (next(filter(enough, onwards), None), next(filter(enough, backwards), None)) if run}
    return [(" ".join(s[2] for s in run), run) for run in found]


def brute_force_removed(texts):
    holders = defaultdict(list)
    for i, text in texts.items():
        for normal, run in brute_force_passages(text):
            holders[normal].append((i, run[0][0], run[-1][1]))
    removed = defaultdict(set)
    for places in holders.values():
        first = min(places)
        for i, start, end in places:
            if i != first[0] or start >= first[2]:
                removed[i].add((start, end, first[0]))
    apart = {}
    for i, spans in removed.items():
        done, apart[i] = 0, []
        for start, end, kept_in in sorted(spans):
            if end > done:
                apart[i].append((max(start, done), end, kept_in))
                done = end
    return apart


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    expected = brute_force_removed(texts)
    for r in passages.drop_repeated_passages(docs.select("doc_id", "text")).collect():
        cut = sorted(expected.get(r["doc_id"], ()))
        assert [tuple(x) for x in r["removed"] or ()] == cut, r["doc_id"]
        text = texts[r["doc_id"]]
        for start, end, _ in reversed(cut):
            text = text[:start] + text[end:]
        assert r["text"] == text
    return expected


def test_passages(table_docs, odd_docs, no_docs):
    assert check(table_docs)
    check(odd_docs)
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_passage_pasted_into_other_lines(spark):
    """A made-up passage that begins and ends in the middle of lines."""
    passage = "and so on. The first whole sentence has enough words here. Another sentence follows it right away, with more.\nA third one closes the passage at last. The"
    docs = spark.createDataFrame([(1, f"Own words {passage} end"), (2, f"Something else {passage} finish"), (3, "Nothing here is shared with anybody at all.")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    assert found[1]["removed"] is None and found[3]["removed"] is None
    assert len(found[2]["removed"]) == 3 and {x["kept_in"] for x in found[2]["removed"]} == {1}


def test_passages_of_short_sentences_and_without_spaces(spark):
    """Made-up texts that share a dialogue, a list of short lines, and a Chinese paragraph."""
    talk = "Who is it? It is me. Come in! No. Why not? I am late. Go then."
    things = "red paint\ntwo brushes\na ladder\nold paper\nwhite tape\na bucket"
    chinese = "春天来了，花园里的树都开满了白色的花。孩子们在河边放风筝，老人坐在长椅上晒太阳。"
    docs = spark.createDataFrame(
        [(1, f"Own start. {talk} Own end."), (2, f"Another start.\n{talk}\nAnother end."), (3, f"To buy\n{things}\nfor Monday"),
         (4, f"Still missing\n{things}\nand that is all"), (5, chinese), (6, f"昨天。{chinese}"), (7, "No. Why not?"), (8, "Ha! " * 100)],
        "doc_id int, text string",
    )
    found = {r["doc_id"]: (r["text"].split(), {x["kept_in"] for x in r["removed"] or ()}) for r in passages.drop_repeated_passages(docs).collect()}
    before = {r["doc_id"]: r["text"].split() for r in docs.collect()}
    assert all(found[i] == (before[i], set()) for i in (1, 3, 5, 7))
    assert found[2] == ("Another start. Another end.".split(), {1})
    assert found[4] == ("Still missing and that is all".split(), {3})
    assert found[6] == (["昨天。"], {5})
    assert 25 <= len(" ".join(found[8][0])) < 30
    check(docs)


def test_mix_reaches_the_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"), F.repeat(F.lit("x"), 10).alias("text")
    )
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), (None, 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, copy_col="copy")
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert None not in shares
    assert all(abs(n - 15_000) < 5 * math.sqrt(15_000 * 5) for n in shares.values())
    copies = Counter(r["n"] for r in mixed.filter("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    for n in (3, 5, 8):  # Poisson with mean 5
        expected = 3000 * math.exp(-5) * 5**n / math.factorial(n)
        assert abs(copies[n] - expected) < 5 * math.sqrt(expected)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), weights, copy_col="copy").collect())
    order = [r["doc_id"] for r in mixed.collect()]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs, epochs=800.0)
    assert mixed.columns == odd_docs.columns
    assert mixed.select("source").distinct().count() == 3
    assert mixing.mix_sources(no_docs).count() == 0
