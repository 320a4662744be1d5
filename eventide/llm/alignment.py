"""Align the tokens of two tokenizers over the same texts, and count which of their ids go together.

Both tokenizers cut a text in places of their own.  Where a token of each ends at
the same byte, the two are linked, and the places where both end cut the tokens
into groups.  Most groups hold one token of each with the same bytes.  Those need
no id pairs: a vector indexed by the first tokenizer's ids counts them.  Only the
links of other groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved

ID_BITS = 20  # both vocabularies hold fewer than 2**20 ids
_UNITS_PER_BATCH = 300_000
_CACHED_CHARACTERS = 32_000_000  # each unit counts 50 more
# A word with the white space before it.  Neither tokenizer joins a word to white space after it,
# so both have a token's end before every blank or line feed that follows a word.
_UNIT = re.compile(r"[ \n]\s*+\S*+(?:[^\S \n]\s*+\S*+)*+")
# How byte-level tokenizers split texts before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer, from its JSON definition."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(c in byte for c in token):
            tokens[number] = bytes(byte[c] for c in token)
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of every id of a piece tokenizer with byte fallback; none for its control ids."""
    def spelled(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return b"" if pieces.is_control(number) or pieces.is_unknown(number) else piece.replace("▁", " ").encode("utf-8")

    return [spelled(number) for number in range(pieces.get_piece_size())]


def byte_level_encoding(definition: str, tokens: list[bytes]):
    """A fast encoder of a byte-level tokenizer whose merges are numbered in the order in which they apply."""
    from tiktoken import Encoding

    ranks = {token: number for number, token in enumerate(tokens) if token}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in json.loads(definition)["model"]["merges"]]
    vocabulary = json.loads(definition)["model"]["vocab"]
    order = [vocabulary[pair.replace(" ", "", 1)] for pair in merges]
    if order != sorted(order):
        raise ValueError("the byte-level tokenizer's merges aren't numbered in their order")
    special = {token["id"] for token in json.loads(definition).get("added_tokens", [])}
    return Encoding("bytes", pat_str=_WORDS, mergeable_ranks={t: n for t, n in ranks.items() if n not in special}, special_tokens={})


class Aligner(dict):
    """Maps a unit (a word with the white space before it) to its number, once ``learn`` has aligned it.

    Texts repeat their words, so most units are known.  By number, ``texts`` has a
    unit's groups in writing (None if a tokenizer doesn't reproduce its bytes),
    ``sizes`` its numbers of first tokens, second tokens and groups, and ``links``,
    in the order of the numbers, the linked ids of every group.
    """

    _loaded: dict[str, Aligner] = {}

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.second = SentencePieceProcessor(model_proto=model)
        self.bytes = byte_level_tokens(definition), piece_tokens(self.second)
        self.first = byte_level_encoding(definition, self.bytes[0])
        if max(map(len, self.bytes)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary holds more than {1 << ID_BITS} ids")
        if any(re.search(rb"[^ ][ \n]|\n.| \n", token, re.DOTALL) for token in self.bytes[1]):
            raise ValueError("the piece tokenizer joins words, so texts can't be aligned word by word")
        # Ids of the second tokenizer with the bytes of each id of the first; whole pieces go before single bytes.
        known = {token: number for number, token in sorted(enumerate(self.bytes[1]), key=lambda x: not self.second.is_byte(x[0]))}
        self.same = np.array([known.get(token, -1) if token else -1 for token in self.bytes[0]], np.int64)
        self.lengths = [np.array([len(token) for token in side]) for side in self.bytes]
        # Every id in writing: inside a group, and at the end of its side.
        self.written = [
            np.array([[f"{i}{mark}" for i in range(len(side))] for mark in marks], object) for side, marks in zip(self.bytes, (",|", ",;"))
        ]
        self.forget()

    @classmethod
    def of(cls, definition: str, model: bytes) -> Aligner:
        """One instance per pair of tokenizers and worker process."""
        key = hashlib.sha1(definition.encode("utf-8") + model).hexdigest()
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition, model)
        return cls._loaded[key]

    def forget(self) -> None:
        self.clear()
        self.texts: list[str | None] = []
        self.sizes, self.links, self.characters = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), 0

    def learn(self, units: list[str]) -> None:
        """Align units that aren't known yet."""
        new = list({unit for unit in units if unit not in self})
        # White space at the end of a text would join the next unit, so such units are tokenized alone.
        parts = [[unit] for unit in new if unit[-1].isspace()]
        parts.append([unit for unit in new if not unit[-1].isspace()])
        sizes, links = [self.sizes], [self.links]
        while parts:
            part = parts.pop()
            if not part:
                continue
            aligned = self._align(part)
            if aligned is None and len(part) > 1:  # some unit isn't reproduced: the halves tell which
                parts += [part[: len(part) // 2], part[len(part) // 2 :]]
                continue
            texts, size, link = aligned or ([None], np.zeros((1, 3), np.int64), np.zeros(0, np.int64))
            self.update(zip(part, range(len(self.texts), len(self.texts) + len(part))))
            self.texts += texts
            sizes.append(size)
            links.append(link)
        self.sizes, self.links = np.concatenate(sizes), np.concatenate(links)
        self.characters += sum(map(len, new)) + 50 * len(new)

    def _align(self, units: list[str]) -> tuple[list[str], np.ndarray, np.ndarray] | None:
        """Groups in writing and sizes of every unit, and all linked ids; None if a tokenizer changes the text."""
        text = "".join(units)
        # The piece tokenizer puts a blank before a text, and a line feed never joins its neighbours: these two tokens go.
        ids = [self.first.encode_ordinary(text), self.second.encode("\n" + text)[2:]]
        if any(b"".join(map(side.__getitem__, i)) != text.encode("utf-8") for side, i in zip(self.bytes, ids)):
            return None
        ids = [np.array(i, np.int64) for i in ids]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        group_ends, a_last, b_last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        # Groups follow each other in writing, the first tokenizer's ids before the second's.
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, last, before in ((0, a_last, np.concatenate([[0], b_last[:-1] + 1])), (1, b_last, a_last + 1)):
            ending = np.zeros(len(ids[side]), np.int64)
            ending[last] = 1
            group = np.cumsum(ending) - ending
            written[np.arange(len(group)) + before[group]] = self.written[side][ending, ids[side]]
        unit_ends = np.cumsum([len(unit.encode("utf-8")) for unit in units])
        until = np.stack([np.searchsorted(e, unit_ends, side="right") for e in (*ends, group_ends)], axis=1)
        tokens, places = written.tolist(), [0, *(until[:, 0] + until[:, 1]).tolist()]
        texts = ["".join(tokens[i:j]) for i, j in zip(places, places[1:])]
        return texts, np.diff(until, axis=0, prepend=0), ids[0][a_last] << ID_BITS | ids[1][b_last]


_TOKENS = "row bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"
_COUNTS = "same array<int>, same_n array<int>, pairs array<bigint>, pairs_n array<int>, id_counts array<bigint>"


def _lists(owner: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """Values, sorted by the row that owns them, as one list for each row."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _aligned_batch(aligner: Aligner, rows: np.ndarray, ids: pa.Array, found: list[list[str]], counted: np.ndarray) -> pa.RecordBatch:
    """Counts and distinct links of documents, given in units; adds those of one-to-one groups to ``counted``."""
    aligner.learn([unit for text in found for unit in text])
    n, units, hashes = len(found), [], []
    for text in found:
        numbers = list(map(aligner.__getitem__, text))
        groups = list(map(aligner.texts.__getitem__, numbers))
        if None in groups:
            numbers, groups = [], []
        units.append(np.array(numbers, np.int64))
        hashes.append(hashlib.sha256("".join(groups)[:-1].encode("ascii")).hexdigest() if groups else "")
    sizes = aligner.sizes
    owner, unit = np.repeat(np.arange(n), [len(u) for u in units]), np.concatenate([*units, np.zeros(0, np.int64)])
    totals = [np.bincount(owner, sizes[unit, k], n).astype(np.int64) for k in range(3)]
    links, starts = aligner.links, np.cumsum(sizes[:, 2]) - sizes[:, 2]
    each = sizes[unit, 2]
    at = np.repeat(starts[unit] - np.cumsum(each) + each, each) + np.arange(each.sum())
    distinct, times = np.unique(np.repeat(owner, each) << (2 * ID_BITS) | links[at], return_counts=True)
    owner, link = distinct >> (2 * ID_BITS), distinct & ((1 << 2 * ID_BITS) - 1)
    a, b = link >> ID_BITS, link & ((1 << ID_BITS) - 1)
    same = aligner.same[a] == b
    np.add.at(counted, a[same], times[same])
    return pa.record_batch({
        "id": ids, "row": pa.array(rows, pa.int64()), **{name: pa.array(t) for name, t in zip(("n_a", "n_b", "n_groups"), totals)},
        "groups_sha256": pa.array(hashes, pa.string()),
        "same": _lists(owner[same], a[same], n, pa.int32()), "same_n": _lists(owner[same], times[same], n, pa.int32()),
        "pairs": _lists(owner[~same], link[~same], n, pa.int64()), "pairs_n": _lists(owner[~same], times[~same], n, pa.int32()),
        "id_counts": pa.nulls(n, pa.list_(pa.int64())),
    })


def align_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
    max_broadcast_pairs: int = 2_000_000,
) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its links are in all documents.

    ``byte_tokenizer`` is the JSON file of a byte-level tokenizer and ``piece_model``
    the file of a piece tokenizer; the text is read with a blank before it.  One row
    per document: its id; ``n_a`` and ``n_b``, tokens of the first and the second;
    ``n_groups``, groups between places where tokens of both end; ``n_links``, pairs
    of tokens that end together (the last two of each group); ``n_best``, links whose
    id pair is linked at least as often, over all documents, as any other pair with
    its second id; ``count_sum``, the sum over links of their pair's number of links;
    and ``groups_sha256``, a digest of all groups, written ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer doesn't reproduce byte by byte,
    has no tokens: zeros and an empty digest.  Repeated rows count as often as they
    occur.  An empty table gives no rows, and other columns aren't read.  Pair counts
    are broadcast up to ``max_broadcast_pairs`` distinct pairs and joined by a shuffle beyond.
    """
    spark = docs.sparkSession
    with open(os.fspath(byte_tokenizer), encoding="utf-8") as file, open(os.fspath(piece_model), "rb") as model:
        files = spark.sparkContext.broadcast((file.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(*files.value)
        counted = np.zeros(len(aligner.same), np.int64)
        row = TaskContext.get().partitionId() << 36
        id_type = None
        for batch in batches:
            id_type, first, found, waiting = batch.column(0).type, 0, [], 0
            for at in range(batch.num_rows):
                text = batch.column(1)[at].as_py()
                found.append(_UNIT.findall(" " + text) if text else [])
                waiting += len(found[-1])
                if waiting > _UNITS_PER_BATCH or at == batch.num_rows - 1:
                    if aligner.characters > _CACHED_CHARACTERS:
                        aligner.forget()
                    ids, rows = batch.column(0).slice(first, len(found)), row + np.arange(len(found))
                    yield _aligned_batch(aligner, rows, ids, found, counted)
                    first, row, found, waiting = at + 1, row + len(found), [], 0
        if id_type is not None:
            last = _aligned_batch(aligner, np.array([row]), pa.nulls(1, id_type), [[]], counted)
            yield last.set_column(last.num_columns - 1, "id_counts", pa.array([counted], pa.list_(pa.int64())))

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    aligned = saved(texts.mapInArrow(align, f"id {id_type}, {_TOKENS}, {_COUNTS}"), "aligned_tokens")

    # Totals of one-to-one groups: at most one row for each id of the first vocabulary.
    same_map = Aligner.of(*files.value).same
    summed = aligned.filter("id_counts IS NOT NULL").select(F.posexplode("id_counts").alias("a", "n")).filter("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    same_counts = np.zeros(len(same_map), np.int64)
    for a, n in summed.collect():
        same_counts[a] = n
    # Totals of all other links.
    rows = aligned.filter("id_counts IS NULL")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.pairs_n").alias("times"))
    pairs = saved(links.groupBy("pair").agg(F.sum("times").alias("n")), "linked_ids")
    # The greatest total of each id of the second vocabulary.
    best = np.zeros(1 << ID_BITS, np.int64)
    for b, n in pairs.groupBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b")).agg(F.max("n")).collect():
        best[b] = n
    np.maximum.at(best, same_map[same_map >= 0], same_counts[same_map >= 0])
    is_best = same_counts >= best[same_map]
    totals = spark.sparkContext.broadcast((same_counts, is_best, best))

    def sum_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, usual, _ = totals.value
        for batch in batches:
            lists = batch.column("same")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            a, times = lists.flatten().to_numpy(), batch.column("same_n").flatten().to_numpy()
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], owner, counts[a] * times)
            np.add.at(sums[1], owner, usual[a] * times.astype(np.int64))
            yield pa.record_batch([*batch.columns[:-2], pa.array(sums[0]), pa.array(sums[1])], [*batch.schema.names[:-2], "same_sum", "same_best"])

    def mark_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column("pair").to_numpy() & ((1 << ID_BITS) - 1)
            yield batch.append_column("best", pa.array(batch.column("n").to_numpy() >= totals.value[2][b]))

    summed = rows.select("id", *[c.split()[0] for c in _TOKENS.split(", ")], "same", "same_n").mapInArrow(
        sum_same, f"id {id_type}, {_TOKENS}, same_sum bigint, same_best bigint"
    )
    marked = pairs.mapInArrow(mark_best, "pair bigint, n bigint, best boolean")
    if pairs.count() <= max_broadcast_pairs:
        marked = F.broadcast(marked)
    others = links.join(marked, "pair").groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("pair_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("pair_best")
    )
    return summed.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("same_best") + F.coalesce("pair_best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("pair_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
