"""Find personal data in texts: strict patterns, and a trained character tagger for looser spellings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import hashed_sample
from eventide.llm.tagger import Tagger, char_classes

KINDS = ["email", "ip", "card", "phone"]
WINDOW, OVERLAP, REACH = 96, 48, 40
_STRETCH = 5000  # characters of a training text

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from every @ outwards, which takes linear time on any text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] < "\x80" and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def known_personal(text: str) -> list[Span]:
    """Spans of strictly written addresses and numbers, by kind and start.

    Email addresses; IPv4 addresses with parts up to 255; card numbers of 13 to
    19 digits with a right check digit; international phone numbers of 9 to 15 digits.
    """
    spans = list(_emails(text))
    if not any(d in text for d in "0123456789"):
        return spans
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


# ---------------------------------------------------------------- training


def _made_up(rng: np.random.Generator, kind: int) -> str:
    """A made-up address or number, written strictly or as people do."""
    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def word() -> str:
        return "".join(rng.choice(list("aeioubcdfghklmnprst"), rng.integers(3, 9)))

    loose = rng.random() < 0.4
    if kind == 0:
        at = " @ " if loose else "@"
        return f"{word()}{rng.choice(['.', '_', '', '-'])}{word() if rng.random() < 0.5 else digits(2)}{at}{word()}{rng.choice(['', digits(1)])}.{rng.choice(['com', 'org', 'net', 'example.com'])}"
    if kind == 1:
        return ("." if not loose else " . ").join(str(n) for n in rng.integers(1, 255, 4))
    if kind == 2:
        number = digits(15)
        number += next(d for d in "0123456789" if _luhn(number + d))
        return number if not loose else rng.choice([" ", "-", "."]).join(number[i : i + 4] for i in range(0, 16, 4))
    area, first, last = digits(3), digits(3), digits(4)
    return f"({area}) {first}-{last}" if loose else f"+{rng.integers(1, 99)} ({area}) {first}-{last}"


def _harmless(rng: np.random.Generator) -> str:
    """Made-up numbers and signs that are nobody's data."""
    n = [str(x) for x in rng.integers(0, 3000, 4)]
    return str(rng.choice([n[0], f"{n[0]}-{n[1][:2]}-{n[2][:2]}", f"{n[0]}.{n[1]}", f"{n[0]},{n[1]} %", f"v{n[0][:1]}.{n[1][:1]}.{n[2][:2]}", f"@{n[0]}", f"{n[0][:2]}:{n[1][:2]}", f"#{n[0]}{n[1]}", f"{n[0]} {n[1]} {n[2]}"]))


def labelled_windows(texts: list[str], n: int, seed: int = 21) -> tuple[np.ndarray, np.ndarray]:
    """``n`` windows of text with made-up personal data in known places: (character classes, tags).

    Tag 0 is other text; kind ``k`` begins with tag ``2k + 1`` and goes on with ``2k + 2``.
    """
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t] or ["some plain words without any data in them "]
    windows, tags = np.empty((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for i in range(n):
        text = str(texts[rng.integers(len(texts))])
        at = int(rng.integers(max(1, len(text) - WINDOW)))
        base = re.sub("[0-9@]", "n", text[at : at + WINDOW]).ljust(WINDOW)
        start = int(rng.integers(0, WINDOW - 10))
        kind = int(rng.integers(0, 6))
        value = _made_up(rng, kind) if kind < 4 else _harmless(rng)
        before, after = str(rng.choice([" ", " ", " ", "\n", ": ", "(", "| "])), str(rng.choice([" ", " ", ", ", ". ", "\n", ")", "!!", "%%%"]))
        line = (base[:start] + before + value + after + base[start:])[: WINDOW]
        windows[i] = char_classes(line)
        if kind < 4:
            first = start + len(before)
            tags[i, first : first + len(value)] = 2 * kind + 2
            tags[i, first : first + 1] = 2 * kind + 1
    return windows, tags


def train_tagger(texts: list[str], windows: int = 2000, epochs: int = 8) -> Tagger:
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(*labelled_windows(texts, windows), epochs=epochs)
    return tagger


# ---------------------------------------------------------------- tagging


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and @: nothing else can hold any of the kinds.

    A stretch reaches ``REACH`` characters to each side and then to the next white
    space, so that it holds every address and number whole, however long it is.
    """
    start, end = None, 0
    for m in _TRIGGER.finditer(text):
        if start is not None and m.end() + REACH <= end:
            continue
        first, last = max(end, m.start() - REACH), min(m.end() + REACH, len(text))
        while first > end and not text[first - 1].isspace():
            first -= 1
        while last < len(text) and not text[last].isspace():
            last += 1
        if start is None or first > end:
            if start is not None:
                yield start, end
            start = first
        end = last
    if start is not None:
        yield start, end


def tag_spans(tagger: Tagger, texts: list[str], batch: int = 512) -> list[list[Span]]:
    """The tagger's spans in every text.

    Each region is read in overlapping windows.  A character's scores are the
    mean over its windows, weighted towards their middles, and one best path is
    then decoded over the whole region, so windows can't contradict each other.
    """
    found: list[list[Span]] = [[] for _ in texts]
    regions = sorted(((end - start, row, start, end) for row, text in enumerate(texts) for start, end in _regions(text)), reverse=True)
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    at = 0
    while at < len(regions):
        longest = regions[at][0]
        group = regions[at : at + max(1, batch * 2 * WINDOW // (longest + WINDOW))]
        at += len(group)
        width = longest + WINDOW
        chars = np.full((len(group), width), ord(" "), np.int64)
        for i, (_, row, start, end) in enumerate(group):
            chars[i, : end - start] = char_classes(texts[row][start:end])
        lengths = np.array([g[0] for g in group])
        scores, weights = np.zeros((len(group), width, 2 * len(KINDS) + 1), np.float32), np.full((len(group), width, 1), 1e-9, np.float32)
        places = [(i, first) for i, size in enumerate(lengths) for first in range(0, max(1, size - OVERLAP), OVERLAP)]
        for some in range(0, len(places), batch):
            windows = np.stack([chars[i, first : first + WINDOW] for i, first in places[some : some + batch]])
            for (i, first), part in zip(places[some : some + batch], tagger.emissions(windows)):
                scores[i, first : first + WINDOW] += part * weight[:, None]
                weights[i, first : first + WINDOW, 0] += weight
        tags = tagger.decode((scores / weights)[:, :longest], lengths)
        for i, (size, row, start, _) in enumerate(group):
            begins = np.flatnonzero(tags[i, :size] % 2 == 1)
            for b in begins:
                end = b + 1
                while end < size and tags[i, end] == tags[i, b] + 1:
                    end += 1
                found[row].append((int(tags[i, b]) // 2, start + int(b), start + int(end)))
    return found


_LOOSE = [
    re.compile(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@.]+"), re.compile(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}"),
    re.compile(r"[0-9]+(?:[ .-][0-9]+)*"), re.compile(r"[+(]?[0-9][ ().0-9-]*[0-9]"),
]


def _plausible(text: str, span: Span) -> bool:
    """Whether what the tagger marks could be real: right characters, numbers in range, a right check digit."""
    kind, value = span[0], text[span[1] : span[2]]
    if not _LOOSE[kind].fullmatch(value):
        return False
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    return kind == 0 or (9 <= len(digits) <= 15 if kind == 3 else 13 <= len(digits) <= 19 and _luhn(digits))


def find_personal(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_training: int = 300, tagger: Tagger | None = None
) -> DataFrame:
    """One row per document: (doc_id, known, tagged), two lists of spans (kind, start, end) in code points.

    ``known`` are strictly written addresses and numbers (see ``known_personal``);
    ``tagged`` are what the tagger finds beside them.  Without a ``tagger`` one is
    trained on made-up data set into text from at most ``max_training`` documents.
    Null and empty texts hold nothing; repeated rows give repeated results, and an
    empty table none.  Other columns aren't read, whatever their names.
    """
    if tagger is None:
        # Of each text one stretch, from a place that its hash chooses.
        texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text != ''")
        size = F.greatest(F.char_length("text") - _STRETCH, F.lit(0)) + 1
        place = F.pmod(F.xxhash64("text"), size).cast("int") + 1
        sample = hashed_sample(texts, max_training, "text").select(F.substring("text", place, F.lit(_STRETCH)).alias("text"))
        tagger = train_tagger([row["text"] for row in sample.collect()])
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

        def column(rows: list[list[Span]]) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], spans)

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [known_personal(t) for t in texts]
            tagged = [
                [s for s in new if _plausible(t, s) and not any(s[1] < k[2] and k[1] < s[2] for k in old)]
                for t, new, old in zip(texts, tag_spans(model.value, texts), known)
            ]
            yield pa.record_batch([batch.column(0), column(known), column(tagged)], ["doc_id", "known", "tagged"])

    spans = "array<struct<kind:int,start:int,end:int>>"
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"doc_id {id_type}, known {spans}, tagged {spans}")
