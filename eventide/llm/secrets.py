"""Find credentials in texts: known patterns, and strings too random to be identifiers."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import hashed_sample, saved

# Known forms of secrets: a named value, an access key id, a hexadecimal key.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Every text with a long enough named value matches this, and it is much faster to look for.
ASSIGN_HINT = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"

KINDS = ["assign", "access", "hex", "random"]
_BLOCK = 256
_CHARS = 128  # ASCII: tokens hold nothing else
SPAN = "array<struct<start:int,kind:int,end:int>>"


# ---------------------------------------------------------------- spans


def match_spans(text: Column, pattern: str, kind: str, group: int = 0, min_chars: int = 0) -> Column:
    """All leftmost, non-overlapping matches as structs (start, kind, end) in code points.

    Spark's functions return what matches but not where; the pieces between
    the matches give the places.  Matches whose ``group`` is shorter than
    ``min_chars`` are left out after matching.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.char_length(x))
    groups = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.char_length(x))
    rows = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), groups.alias("group"))

    def step(done: Column, row: Column) -> Column:
        start = done["at"] + row["gap"]
        end = start + row["match"]
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return F.struct(
            F.coalesce(end, done["at"]).alias("at"),
            F.when(row["group"] >= min_chars, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    # An array is copied when it grows, so places are summed up in blocks first and the blocks are then moved into place.
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    blocks = F.transform(in_blocks(rows), lambda block: F.aggregate(block, nothing, step))

    def follow(done: Column, block: Column) -> Column:
        placed = F.struct(done["at"].alias("at"), block["spans"].alias("spans"))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(placed)).alias("blocks"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,spans:{SPAN}>>").alias("blocks"))
    return F.flatten(F.transform(
        F.aggregate(blocks, start, follow, lambda done: done["blocks"]),
        lambda block: F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + block["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + block["at"]).alias("end"))),
    ))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; inside a function over an array it would be computed for each item."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``_BLOCK`` items."""
    def cut(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * _BLOCK + 1, F.lit(_BLOCK)))
        return F.when(F.size(items) > 0, blocks).otherwise(F.array())

    return once(items, cut)


def apart_from(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of ``known``; both are sorted.

    Each block of spans is compared with the known ones in its stretch of text only.
    """
    def alone(block: Column, known: Column) -> Column:
        near = F.filter(known, lambda k: (k["end"] > F.get(block, 0)["start"]) & (k["start"] < F.element_at(block, -1)["end"]))
        return once(near, lambda near: F.filter(block, lambda s: ~F.exists(near, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))))

    return once(known, lambda known: F.flatten(F.transform(in_blocks(spans), lambda block: alone(block, known))))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms of secrets, sorted by start and kind; a null text has none."""
    none = F.array().cast(SPAN)
    return F.array_sort(F.concat(
        F.when(text.rlike(ASSIGN_HINT), match_spans(text, ASSIGN, "assign", 2, 12)).otherwise(none),
        F.when(text.contains("AKIA"), match_spans(text, ACCESS, "access")).otherwise(none),
        F.when(text.rlike(HEX), match_spans(text, HEX, "hex")).otherwise(none),
    ))


# ---------------------------------------------------------------- character models


def _transitions(token: Column) -> Column:
    """The numbers of a token's successive character pairs."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    following = F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0)))
    return F.zip_with(F.slice(codes, F.lit(1), F.size(following)), following, lambda a, b: a * _CHARS + b)


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs from labelled tokens (token, random).

    Two first-order Markov models, one of random strings and one of ordinary
    identifiers, with one extra count per pair.  Counting runs in Spark; at most
    one row per character pair comes back.  Tokens that aren't ASCII don't count.
    """
    pairs = samples.filter(F.octet_length("token") == F.char_length("token")).select("random", F.explode(_transitions(F.col("token"))).alias("pair"))
    counts = [[1.0] * _CHARS * _CHARS for _ in range(2)]
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[bool(row["random"])][row["pair"]] += row["count"]
    ordinary, random = (
        [math.log(n / total) for first in range(_CHARS) for row in [model[first * _CHARS : (first + 1) * _CHARS]] for total in [sum(row)] for n in row]
        for model in counts
    )
    return [r - o for r, o in zip(random, ordinary)]


def ratio_of(token: Column, ratios: list[float]) -> Column:
    """How much likelier, per character pair and in nats, a token is as a random string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    pairs = _transitions(token)
    total = F.aggregate(pairs, F.lit(0.0), lambda done, pair: done + F.get(table, pair))
    return total / F.greatest(F.size(pairs), F.lit(1))


def labelled_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 2000) -> DataFrame:
    """Training tokens (token, random) from at most ``max_docs`` documents and as many random digests.

    Ordinary identifiers are the documents' words, alone and joined in pairs the
    way names of code and files are.  Random strings are digests written in the
    usual alphabets, and the documents' own known secrets.
    """
    sample = saved(hashed_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), max_docs, "id", "text"), "secret_samples")
    plain = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    words = sample.select(F.regexp_extract_all(plain, F.lit("[A-Za-z]{3,}"), F.lit(0)).alias("w"))
    joined = F.zip_with(
        "w", F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1))),
        lambda a, b: F.when(F.length(a) % 3 == 0, F.concat(F.initcap(a), F.initcap(b))).otherwise(F.concat_ws("_", a, F.coalesce(b, a))),
    )
    ordinary = words.select(F.explode(F.concat("w", joined)).alias("token")).withColumn("random", F.lit(False))
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    forms = F.array(digest, encoded, F.regexp_replace(encoded, "[+/=]", ""), F.upper(F.regexp_replace(encoded, "[+/=]", "")))
    random = docs.sparkSession.range(max_docs).select(F.explode(forms).alias("token"))
    known = sample.select(F.explode(F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(f"({ACCESS})"), F.lit(1))
    )).alias("token")).filter(F.length("token") >= 12)
    return ordinary.filter("token IS NOT NULL").unionByName(random.unionByName(known).withColumn("random", F.lit(True)))


# ---------------------------------------------------------------- the scan


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7, ratios: list[float] | None = None
) -> DataFrame:
    """One row per document: (doc_id, known, random), two arrays of spans (start, kind, end).

    ``known`` are matches of the known forms.  ``random`` are other strings of 16
    and more characters whose mean log-likelihood ratio between the two character
    models exceeds ``threshold``.  Without ``ratios`` the models are trained on a
    bounded sample of ``docs`` (see ``labelled_tokens``).

    Null and empty texts hold nothing; repeated rows give repeated results, and an
    empty table none.  Other columns aren't read, whatever their names.
    """
    ratios = train_ratio(labelled_tokens(docs, id_col, text_col)) if ratios is None else ratios
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    scanned = docs.select(F.col(id_col).alias("doc_id"), known_secrets(text).alias("known"), text.alias("_text"))

    tokens = F.regexp_extract_all("_text", F.lit(TOKEN), F.lit(0))
    suspicious = F.exists(tokens, lambda token: ratio_of(token, ratios) > threshold)
    scored = F.zip_with(match_spans(F.col("_text"), TOKEN, "random"), tokens, lambda span, token: F.when(ratio_of(token, ratios) > threshold, span))
    spans = apart_from(F.filter(scored, lambda s: s.isNotNull()), F.col("known"))
    found = F.when(F.col("_text").rlike(TOKEN) & suspicious, spans).otherwise(F.array().cast(SPAN))
    return scanned.select("doc_id", "known", found.alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
