"""Token ids of documents, cut into pieces of bounded length."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that str.split() takes for white space and tokenizers don't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_MAX_WORDS = 2_000_000


class WordTokens:
    """Token ids by word, for tokenizers that drop white space and never join words.

    Most words of a text have been seen before, so looking their ids up is far
    cheaper than tokenizing them again.  New words are tokenized together in one
    string and told apart by their offsets.
    """

    _loaded: dict[str, WordTokens] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        """One instance per tokenizer and worker process, so later tasks know the words of earlier ones."""
        key = hashlib.sha1(definition.encode("utf-8")).hexdigest()
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def learn(self, words: set[str]) -> None:
        if len(self.words) + len(words) > _MAX_WORDS:
            self.words.clear()
        ordered = list(words)
        encoding = self.tokenizer.encode(" ".join(ordered), add_special_tokens=False)
        ids, offsets = encoding.ids, encoding.offsets
        at, end = 0, 0
        for word in ordered:
            end += len(word) + 1
            first = at
            while at < len(ids) and offsets[at][0] < end:
                at += 1
            self.words[word] = b"".join(i.to_bytes(4, "little") for i in ids[first:at])

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            if any(c in text for c in _SEPARATORS):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield b"".join(i.to_bytes(4, "little") for i in ids)
                continue
            words = text.split()
            try:
                yield b"".join(map(self.words.__getitem__, words))
            except KeyError:
                distinct = set(words)
                self.learn({w for w in distinct if w not in self.words})
                if any(w not in self.words for w in distinct):  # the table was cleared to make room
                    self.learn(distinct)
                yield b"".join(map(self.words.__getitem__, words))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Every document's token ids and a final ``end_id``, cut into pieces of at most ``size``.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers) and, on request, ids.
    The tokenizer must drop white space and never join words across it.  A null
    or empty text is a single ``end_id``.  The file is read once, here.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(definition.value)
        for batch in batches:
            ids = batch.column(0)
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows, piece, start, length, crc, data = [], [], [], [], [], []
            for row, encoded in enumerate(tokens.encode_batch(texts)):
                encoded += end
                for at in range(0, len(encoded), 4 * size):
                    part = encoded[at : at + 4 * size]
                    rows.append(row)
                    piece.append(at // (4 * size))
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        data.append(part)
            columns = {
                "doc_id": ids.take(pa.array(rows, pa.int32())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                ends = pa.array([0, *length]).cast(pa.int64())
                flat = pa.Array.from_buffers(pa.int32(), sum(length), [None, pa.py_buffer(b"".join(data))])
                columns["ids"] = pa.ListArray.from_arrays(pa.compute.cumulative_sum(ends).cast(pa.int32()), flat)
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = f"doc_id {id_type.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return texts.mapInArrow(cut, schema + ", ids array<int>" * with_ids)
