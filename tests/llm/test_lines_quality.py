"""Line dedup and quality rules against brute-force versions."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.llm import line_dedup, quality
from eventide.llm.jobs import deduplicated_lines, document_quality

BLANK = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_lines(docs, min_chars=20, min_docs=3):
    """(id, text) rows to {(id, text): kept text}."""
    holders = defaultdict(set)

    def key(line):
        return line.strip(BLANK).translate(ASCII_LOWER)

    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    return {
        (i, text): "\n".join(x for x in (text or "").split("\n") if gone.get(key(x), i) == i) for i, text in docs
    }


def test_lines_of_the_documents_table(spark, sf001, table_docs):
    rows = [tuple(r) for r in table_docs.select("doc_id", "text").collect()]
    expected = {
        i: (len((t or "").split("\n")), hashlib.sha256(kept.encode()).hexdigest())
        for (i, t), kept in brute_force_lines(rows).items()
    }
    found = deduplicated_lines(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_lines"], r["kept_sha256"]) for r in found} == expected
    assert len(found) == len(rows)
    assert sum(r["n_dropped"] for r in found) > 0


def test_lines_of_odd_rows(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    kept = line_dedup.drop_repeated_lines(odd_docs)
    assert kept.columns == odd_docs.columns
    expected = brute_force_lines(rows)
    for r in kept.collect():
        before = rows[r["doc_id"]][1]
        assert r["text"] == (None if before is None else expected[(r["doc_id"], before)]), r["doc_id"]
        assert r["removed"] == [r["doc_id"]]


def test_lines_that_fill_many_partitions(spark):
    """A line in every document takes the path for frequent lines, with the same outcome."""
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("every document holds this line\nown line of document "), "id").alias("text")
    )
    found = line_dedup.repeated_line_bitmaps(docs).collect()
    assert {r["doc_id"] for r in found} == set(range(2999))
    assert {(r["n_dropped"], tuple(r["keep_bitmap"])) for r in found} == {(1, (-2,))}


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    docs = spark.createDataFrame(
        [(1, "a line that is in many documents"), (2, "a line that is in many documents"), (3, "a line that is in many documents"),
         (1, "another text under the same id"), (None, "a line that is in many documents")],
        "doc_id int, text string",
    )
    kept = Counter((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert kept == Counter([
        (1, ""), (2, ""), (3, "a line that is in many documents"), (1, "another text under the same id"), (None, "a line that is in many documents"),
    ])


def test_no_rows(no_docs):
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert quality.quality_verdicts(no_docs).count() == 0
    assert quality.apply_quality_rules(no_docs).count() == 0


def brute_force_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def brute_force_boilerplate(rows, min_docs=5, min_share=0.1):
    """(id, host, text) rows to {id: (words, their characters) in lines that the host repeats}."""
    texts, holders = defaultdict(set), defaultdict(set)

    def lines(text):
        return [x for x in (line.strip(BLANK) for line in (text or "").split("\n")) if x]

    for _, host, text in rows:
        texts[host].add(text or "")
        for line in lines(text):
            holders[host, line.translate(ASCII_LOWER)].add(text)
    frequent = {k for k, v in holders.items() if len(v) >= max(min_docs, min_share * len(texts[k[0]]))}
    found = {i: re.findall(r"[^\x20\x09-\x0D]+", " ".join(x for x in lines(text) if (host, x.translate(ASCII_LOWER)) in frequent)) for i, host, text in rows}
    return {i: (len(words), sum(map(len, words))) for i, words in found.items()}


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_statistics(spark, sf001, table_docs, odd_docs):
    texts = {r["doc_id"]: r["text"] for r in table_docs.select("doc_id", "text").collect()}
    found = document_quality(spark, sf001).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found} == {i: brute_force_statistics(t) for i, t in texts.items()}
    hosts = {r["doc_id"]: r["source"] for r in table_docs.select("doc_id", "source").collect()}
    boilerplate = brute_force_boilerplate([(i, hosts[i], t) for i, t in texts.items()])
    assert any(words for words, _ in boilerplate.values())
    assert {r["doc_id"]: r["boilerplate_chars"] for r in found} == {i: chars for i, (_, chars) in boilerplate.items()}
    for r in found:
        words, chars = boilerplate[r["doc_id"]]
        assert r["kept"] == (not r["base_failed"] and chars <= 0.8 * r["word_chars"] and r["n_words"] - words >= 50)
    odd = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    found = quality.quality_verdicts(odd_docs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in found} == {i: brute_force_statistics(t) for i, t in odd.items()}


def test_boilerplate_goes_and_depleted_documents_with_it(spark):
    """Made-up hosts: one repeats a menu in every page, the other holds copies of one text."""
    menu = " ".join(f"Menu{i}" for i in range(80))

    def own(i, n):
        return " ".join(f"word{i}x{j}" for j in range(n))

    rows = [(i, "shop", f"{own(i, 60)}\n{menu}\n{own(1000 + i, 60)}") for i in range(60)]
    rows += [(100 + i, "shop", f"w{i}\n{menu}\nx{i}") for i in range(60)]
    copy = "\n".join(own(7 + k, 30) for k in range(5))
    rows += [(200 + i, "mirror", copy) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    kept = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(docs, min_words=10, min_docs=200).collect()}
    assert kept.keys() == {*range(60), *range(100, 160), *range(200, 280)}
    kept = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(docs, min_words=10, min_docs=50).collect()}
    assert kept.keys() == {*range(60), *range(200, 280)}
    assert all(menu not in text for text in kept.values()) and kept[200] == copy
    bitmaps = quality.boilerplate_bitmaps(docs, min_docs=50)
    verdicts = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(docs, min_words=10, max_repeated=1, bitmaps=bitmaps).collect()}
    assert {i for i, ok in verdicts.items() if not ok} == set(range(100, 160))


def test_boilerplate_counts_documents_whatever_surrounds_the_line(spark):
    """Made-up hosts: small, with a fixed footer; and one document that repeats a line among changing neighbours."""

    def own(i, n):
        return " ".join(f"word{i}x{j}" for j in range(n))

    footer = "\n\n" + "\n".join(own(f"footer{k}", 30) for k in range(3)) + "\n"
    rows = [(i, "small", own(i, 60 if i < 20 else 5) + footer) for i in range(30)]
    chorus = own("chorus", 20)
    rows += [(100, "songs", "\n".join(f"{own(k, 9)}\n{chorus}" for k in range(40)))]
    rows += [(101 + i, "songs", own(200 + i, 60)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    kept = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(docs, max_repeated=1).collect()}
    assert kept.keys() == {*range(20), *range(100, 121)}
    assert all(kept[i].strip() == own(i, 60) for i in range(20))
    assert kept[100] == rows[30][2]


def test_documents_of_nothing_but_boilerplate_are_rejected(spark):
    """Made-up pages of short indented lines that all pages of the host share, but for one word; and pages with text of their own."""
    menu = "\n".join(f"        item {k}" for k in range(60))
    rows = [(i, "indented", f"{menu}\n    own{i}") for i in range(20)]
    rows += [(100 + i, "indented", menu + "\n" + " ".join(f"w{i}x{j}" for j in range(300))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    kept = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(docs, max_repeated=1).collect()}
    assert kept.keys() == set(range(100, 120))
    assert all("item" not in text for text in kept.values())
