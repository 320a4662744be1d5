"""The secret scan against Python's regular expressions and held-out labelled strings."""

from __future__ import annotations

import base64
import hashlib
import re
import time

from pyspark.sql import functions as F

from eventide.llm import secrets
from eventide.llm.jobs import secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute_force(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_known_forms_in_the_documents_table(spark, sf001, table_docs):
    texts = {r["doc_id"]: r["text"] for r in table_docs.collect()}
    rows = secret_scan(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = brute_force(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k in s for s in known) for k in ("assign", "access", "hex")]
        assert set(known) <= set(filter(None, r["spans"].split(",")))


def test_odd_texts(spark, odd_docs, no_docs):
    """Made-up credentials in awkward places."""
    key = "AKIA" + "Z7" * 8
    texts = [r["text"] for r in odd_docs.collect()] + [
        "token: secret = abcdefghijklmnop", "TOKEN='é' 🙂 api_key = \"abc.def-ghi_jkl\" " + key, key * 3, "0123456789abcdef" * 3 + "g", "password" + " " * 5000 + "x",
        "passwd:short token=12345678901 token=123456789012", f"secret={key}\n{key}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    ratios = [0.0] * 128 * 128
    for r in secrets.find_secrets(docs, ratios=ratios).select("doc_id", secrets.span_list(F.col("known")).alias("s"), "random").collect():
        assert r["s"] == ",".join(brute_force(texts[r["doc_id"]])), texts[r["doc_id"]][:80]
        assert r["random"] == []
    assert secrets.find_secrets(no_docs).count() == 0


def test_models_tell_random_strings_from_names(spark, table_docs):
    """Held-out strings of both kinds, made up here; at least 95 in 100 are told right."""
    ratios = secrets.train_ratio(secrets.labelled_tokens(table_docs))
    random = [base64.b64encode(hashlib.sha512(b"held out %d" % i).digest())[:32].decode().replace("+", "x") for i in range(300)]
    words = sorted({w for r in table_docs.filter("lang = 'en'").limit(200).collect() for w in re.findall("[a-z]{4,}", r["text"])})
    names = [f"{a}_{b}_{c}" for a, b, c in zip(words[::3], words[1::3], words[2::3])][:300]
    rows = spark.createDataFrame([(t, True) for t in random] + [(t, False) for t in names], "token string, random boolean")
    told = rows.select((secrets.ratio_of(F.col("token"), ratios) > 0.7).alias("told"), "random").collect()
    assert sum(r["told"] == r["random"] for r in told) >= 0.95 * len(told)


def test_long_lists_of_checksums_take_linear_time(spark):
    """A made-up list of 10,000 checksums and as many other random strings in one text."""
    lines = [hashlib.sha256(b"%d" % i).hexdigest() + "  " + base64.b64encode(hashlib.md5(b"%d" % i).digest()).decode().strip("=") for i in range(10_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    ratios = [1.0] * 128 * 128
    began = time.monotonic()
    row = secrets.find_secrets(docs, ratios=ratios).select(secrets.span_list(F.col("known")).alias("known"), F.size("random").alias("n")).first()
    assert time.monotonic() - began < 60
    assert row["known"] == ",".join(brute_force(text))
    tokens = [m.span() for m in re.finditer(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", text)]
    held = {tuple(map(int, k.split(":")[1:])) for k in row["known"].split(",")}
    assert row["n"] == len([t for t in tokens if t not in held and not re.search("[0-9a-f]{16}|AKIA[A-Z0-9]{14}", text[slice(*t)])])
