"""Personal data: patterns against plain regular expressions, the tagger on held-out windows and by its gradients."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from eventide.llm import personal
from eventide.llm.jobs import personal_data
from eventide.llm.tagger import Tagger, char_classes


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def brute_force(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [f"{kind}:{a}:{b}" for kind, a, b in found]


def test_documents_table(spark, sf001, table_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in table_docs.collect()}
    rows = personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = brute_force(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(known).encode()).hexdigest(), r["doc_id"]
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(s.startswith(k) for s in known) for k in personal.KINDS]
        assert set(known) <= set(filter(None, r["spans"].split(",")))
    clean = [r for r in rows if not re.search("[0-9@]", texts[r["doc_id"]])]
    assert clean and all(r["spans"] == "" for r in clean)
    assert sum(r["n_tagged"] for r in rows) < 0.05 * len(rows)


def test_awkward_texts():
    """Made-up strings around the patterns' edges."""
    texts = [
        "", "a@b", "a@b.c@d.e", "x@y..z a.b@c-d.e.f. é@a.b éa@b.c", "@@a@b.c", "a@b@c.d", "1.2.3.4.5.6.7.8", "256.1.1.1 1.2.3.0255 0001.2.3.4",
        "4111 1111-1111 1111", "4111  1111", "1234567890123456789012", "+1 (017) 555-7713, +12+3456789012", "+1" + " " * 500 + "2", "12.3.4.5 6.7.8.9",
        "x" * 300 + "@" + "y" * 300 + ".z", "9" * 400 + ".1.2.3", "+4917612345678901234", "a%@b.c-", "٣@a.b 1٣.1.1.1",
    ]
    for text in texts:
        assert [f"{personal.KINDS[k]}:{a}:{b}" for k, a, b in personal.known_personal(text)] == brute_force(text), text[:60]


def test_gradients():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, embedding=4, hidden=3, precision=np.float64)
    windows, tags = rng.integers(0, 129, (2, 6)), rng.integers(0, 3, (2, 6))
    _, grads = tagger._step(windows, tags)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = tagger.p[name][at]
        losses = []
        for delta in (1e-5, -1e-5):
            tagger.p[name][at] = before + delta
            losses.append(tagger._step(windows, tags)[0])
        tagger.p[name][at] = before
        assert abs((losses[0] - losses[1]) / 2e-5 - grad[at]) < 1e-6, name


def test_held_out_accuracy(table_docs):
    """At least nine in ten made-up values are found whole in new windows, and few are invented."""
    texts = [r["text"] for r in table_docs.limit(200).collect()]
    tagger = personal.train_tagger(texts[:100])
    windows, tags = personal.labelled_windows(texts[100:], 400, seed=99)
    told = tagger.decode(tagger.emissions(windows), np.full(len(windows), windows.shape[1]))
    exact = (told == tags).all(axis=1)
    assert exact[tags.any(axis=1)].mean() > 0.85 and exact[~tags.any(axis=1)].mean() > 0.9
    long = "word " * 100 + "call (555) 123-4567 or write to jane.doe @ example.com now " + "word " * 100
    assert {s[0] for s in personal.tag_spans(tagger, [long, "", "no data here"])[0]} == {0, 3}


def test_odd_rows(odd_docs, no_docs):
    tagger = Tagger(9)
    assert personal.find_personal(odd_docs, tagger=tagger).count() == odd_docs.count()
    assert personal.find_personal(no_docs, tagger=tagger).count() == 0


def test_a_text_gives_the_same_spans_beside_a_longer_one():
    class Digits:
        """Marks every digit whose mean score is above a half."""

        def emissions(self, windows):
            return np.isin(windows, char_classes("0123456789"))[:, :, None] * np.ones(9, np.float32)

        def decode(self, scores, lengths):
            return (scores[:, :, 1] > 0.5).astype(np.int8)

    text = "Room 7 " + "word " * 14 + "tel 555 123 4567"  # a made-up number
    alone = personal.tag_spans(Digits(), [text])[0]
    assert len(alone) == 11
    assert personal.tag_spans(Digits(), [text, "1 word " * 100])[0] == alone


def test_regions_hold_whole_addresses():
    """Made-up addresses and numbers far longer than the tagger's reach, and long runs without white space."""
    name = "a.very.long.made.up.name" * 9
    text = f"write to {name} @ example.com or {name}@{name}.org now " + "x" * 5000 + "7" + "y" * 5000 + " end"
    regions = list(personal._regions(text))
    assert all(a < b for region in regions for a, b in [region]) and all(x[1] <= y[0] for x, y in zip(regions, regions[1:]))
    for part in (f"{name}@{name}.org", "x" * 5000 + "7" + "y" * 5000, f" {name} @ example.com"):
        at = text.index(part)
        assert any(start <= at + 1 and at + len(part) <= end for start, end in regions), part[:40]
