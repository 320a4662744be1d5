"""Lines of documents as hashes, and keep bitmaps that say which lines stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def folded(line: Column) -> Column:
    """The trimmed line with A-Z, and no other letter, in lower case, for hashing only.

    Read as Latin-1, the UTF-8 bytes of other letters never turn into another
    valid sequence when lower-cased, so different lines stay different, and
    this is much faster than ``translate``.
    """
    return F.lower(F.decode(trimmed(line).cast("binary"), "ISO-8859-1"))


def text_version(text: Column) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(dropped: DataFrame, keys: list[str]) -> DataFrame:
    """One keep bitmap per document from rows of (keys, ``pos``), the line numbers to drop.

    Bit ``i % 64`` of word ``i // 64`` is 1 while line ``i`` stays.  Words after
    the last dropped line are left out, and documents that keep every line have
    no row.  Repeated rows count once.
    """
    words = (
        dropped.repartition(*keys)
        .groupBy(*keys, F.floor(F.col("pos") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy(*keys)
        .agg(
            F.sum(F.bit_count("bits")).alias("n_dropped"),
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
            F.max("word").alias("last"),
        )
    )
    bitmap = F.transform(
        F.sequence(F.lit(0), F.col("last")),
        lambda word: F.bitwise_not(F.coalesce(F.try_element_at(F.col("words"), word), F.lit(0).cast("bigint"))),
    )
    return words.select(*keys, F.col("n_dropped").cast("bigint").alias("n_dropped"), bitmap.alias("keep_bitmap"))


def kept_text(text: Column, bitmap: Column) -> Column:
    """The text's kept lines joined by line feeds; the text itself where there is no bitmap."""

    def stays(_: Column, i: Column) -> Column:
        word = F.get(bitmap, F.floor(i / 64).cast("int"))
        return word.isNull() | (F.getbit(word, i % 64) == 1)

    return F.when(bitmap.isNull(), text).otherwise(F.array_join(F.filter(text_lines(text), stays), "\n"))
