"""Find near-duplicate documents with fast similarity sketches and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from eventide.llm.blocks import paired_blocks
from eventide.llm.common import saved
from eventide.llm.components import connected_components

COORDINATES = 512
QUICK = 256  # coordinates that a first look at a pair takes
SAMPLE = 2048  # smallest elements of a set by which members of a block are compared
BANDS, ROWS = 32, 4
_EMPTY = np.uint64(2**64 - 1)
_SALTS = np.random.default_rng(5).integers(1, 2**63, size=2 * COORDINATES, dtype=np.uint64)
_FACTORS = np.random.default_rng(6).integers(1, 2**63, size=5, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word runs of length ``size``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and blanks matter
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        total = _mix(total + hashes[i : i + n] * _FACTORS[i % len(_FACTORS)])
    return np.unique(total)


def sketch(elements: np.ndarray) -> np.ndarray:
    """A similarity sketch of a non-empty set: 16-bit coordinates, equal with the sets' Jaccard similarity.

    In every round each element is hashed to one coordinate, which keeps the
    smallest value of the earliest round that reached it.  After as many rounds
    as there are coordinates, round ``COORDINATES + i`` sends all elements to
    coordinate ``i``, so none stays empty.  Large sets are done after a few rounds.
    """
    values = np.full(COORDINATES, _EMPTY)
    done = 0
    while done < 2 * COORDINATES and (values == _EMPTY).any():
        n = min(2 * COORDINATES - done, 1 + int(1.5 * COORDINATES * math.log(COORDINATES) / len(elements)))
        rounds = np.arange(done, done + n, dtype=np.uint64)[:, None]
        hashed = _mix(elements[None, :] ^ _SALTS[done : done + n, None])
        free = rounds < COORDINATES
        bins = np.where(free, hashed % np.uint64(COORDINATES), rounds - np.where(free, rounds, np.uint64(COORDINATES)))
        np.minimum.at(values, bins.ravel().astype(np.int64), ((rounds << np.uint64(48)) | (hashed >> np.uint64(16))).ravel())
        done += n
    return (values & np.uint64(0xFFFF)).astype(np.uint16)


def text_sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch) per row; the last two are null without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, sketches = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, size)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "sketch"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"doc_id {id_type}, n_shingles bigint, digest binary, sketch binary")


def _shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """(node, elements) from (node, text): the full shingle set as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, size).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["node", "elements"])

    return texts.mapInArrow(run, f"node {texts.schema['node'].dataType.simpleString()}, elements binary")


def _set_sketches(sets: DataFrame) -> DataFrame:
    """(node, sketch, smallest) from (node, elements): the sketch, and the smallest elements, of every set that isn't empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            sketches = [sketch(np.frombuffer(elements, np.uint64)).tobytes() for elements in found]
            columns = [batch.column(0), pa.array(sketches, pa.binary()), pa.array([elements[: 8 * SAMPLE] for elements in found], pa.binary())]
            yield pa.record_batch(columns, ["node", "sketch", "smallest"])

    schema = f"node {sets.schema['node'].dataType.simpleString()}, sketch binary, smallest binary"
    return sets.filter(F.length("elements") > 0).mapInArrow(run, schema)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    @F.pandas_udf(BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def reaches(x: bytes, y: bytes) -> bool:
            common = (len(x) + len(y)) // 8
            if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
                return False
            union = len(np.union1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
            return 100 * (common - union) >= percent * union

        return pd.Series([reaches(x, y) for x, y in zip(a, b)], dtype=bool)

    first = sets.select(F.col("node").alias("a"), F.col("elements").alias("_a"))
    second = sets.select(F.col("node").alias("b"), F.col("elements").alias("_b"))
    return pairs.join(first, "a").join(second, "b").filter(similar("_a", "_b")).select("a", "b")


def _least(share: float, coordinates: int) -> float:
    """The number of equal coordinates that a pair of this similarity has but for 3 cases in a million."""
    return coordinates * share - 4.5 * math.sqrt(coordinates * share * (1 - share))


def _resemblance(x: np.ndarray, y: np.ndarray) -> float:
    """The Jaccard similarity of two sets by their ``SAMPLE`` smallest elements; exact for sets with fewer."""
    union = np.union1d(x, y)
    common = np.intersect1d(x, y, assume_unique=True)
    if max(len(x), len(y)) == SAMPLE:
        union = union[:SAMPLE]
        common = common[common <= union[-1]]
    return len(common) / len(union)


def _joining_links(nodes: np.ndarray, components: np.ndarray, sets: list[np.ndarray], pairs: np.ndarray, share: float) -> Iterator[tuple]:
    """(a, b, sure) for the pairs that are similar, leaving out those whose components sure links join already."""
    parent = np.unique(components, return_inverse=True)[1].tolist()  # a member's entry names its component's entry in ``up``
    up = list(range(len(nodes)))

    def root(i: int) -> int:
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    unsure = _least(share, SAMPLE) / SAMPLE
    for i, j in pairs.tolist():
        a, b = root(parent[i]), root(parent[j])
        if a == b:
            continue
        sure = max(len(sets[i]), len(sets[j])) < SAMPLE
        if _resemblance(sets[i], sets[j]) >= (share if sure else unsure):
            yield min(nodes[i], nodes[j]), max(nodes[i], nodes[j]), sure
            if sure:
                up[a] = b


def _remaining_links(buckets: DataFrame, share: float) -> DataFrame:
    """Links (a, b, sure) that join the components of a bucket; those that aren't sure may fall short of the similarity.

    Members are compared in blocks, first by sketch, then by their sets' smallest
    elements.  Only links leave a block, at most one per member if they are sure,
    so a group of texts just below the similarity writes no pairs.
    """
    node_type = buckets.schema["node"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
        sets = [np.frombuffer(s, np.uint64) for s in table["smallest"].to_pylist()]
        row, column, band = (table[c][0].as_py() for c in ("_row", "_column", "band"))
        asking = np.flatnonzero(table["_ask_part"].fill_null(-1).to_numpy() == row)
        others = np.flatnonzero(table["_part"].to_numpy() == column)
        equal = np.zeros((len(asking), len(others)), np.uint16)
        for k in range(QUICK):
            equal += sketches[asking, k][:, None] == sketches[others, k][None, :]
        i, j = np.nonzero((equal >= _least(share, QUICK)) & (components[asking][:, None] != components[others][None, :]))
        pairs = np.stack([asking[i], others[j]], axis=1)
        found = []
        for some in np.array_split(pairs, 1 + len(pairs) // 10_000):
            a, b = sketches[some[:, 0]], sketches[some[:, 1]]
            shared = (a[:, : BANDS * ROWS] == b[:, : BANDS * ROWS]).reshape(-1, BANDS, ROWS).all(2)
            close = (a == b).sum(axis=1) >= _least(share, COORDINATES)
            found.append(some[close & (shared.argmax(1) == band)])  # each pair is looked at in the first band that it shares
        links = list(_joining_links(nodes, components, sets, np.concatenate(found), share))
        columns = list(zip(*links)) or [[], [], []]
        return pa.table({"a": pa.array(columns[0], table["node"].type), "b": pa.array(columns[1], table["node"].type), "sure": pa.array(columns[2], pa.bool_())})

    groups = paired_blocks(buckets, ["key"], "node", askers="asks")
    return groups.groupBy("key", "_row", "_column").applyInArrow(compare, f"a {node_type}, b {node_type}, sure boolean").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the sets of their ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100, verified on the full sets.
    ``component_id`` is the smallest id reachable over links; ``kept`` marks the
    document that bears it.

    1. Documents with equal sets form a class, and only classes are compared.
    2. Classes whose sketches agree in a band share a bucket.  Each is checked
       against its bucket's hub, the class that shares most buckets with others:
       a group of any size needs about one check per member.
    3. Where a bucket's members besides the hub are still in several components,
       those outside the hub's are compared with all others but the hub, in
       blocks, by sketch and then by their sets
       (those of very long texts by a sample, and afterwards in full).  So no link
       between components is left out but those that share no band (5 in a
       million at the lowest similarity).

    A document without words (null, empty, blank) is linked with nothing.  Rows
    with the same id count as linked.  Rows without an id are classes' members
    but never name a component.  Ids must be integers.  An empty table gives an
    empty result; other columns, whatever their names, play no part.
    """
    sketched = saved(text_sketches(docs, id_col, text_col, size), "text_sketches")
    classes = saved(
        sketched.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.any_value(F.substring("sketch", 1, 2 * BANDS * ROWS)).alias("bands")),
        "shingle_classes",
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(band.alias("band"), F.xxhash64(band, F.substring("bands", band * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("key")),
    )
    banded = classes.select("node", F.explode(bands).alias("b")).select("b.key", "b.band", "node")
    sizes = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = saved(banded.join(sizes, "key"), "band_buckets")
    degrees = buckets.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = buckets.join(degrees, "node").groupBy("key").agg(F.max(F.struct("degree", "node"))["node"].alias("hub"))
    hubs = saved(hubs, "bucket_hubs")

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(buckets.select("node").distinct(), "node", "left_semi")
    sets = saved(_shingle_sets(texts, size), "shingle_sets")
    pairs = buckets.join(hubs, "key").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = saved(_verified(pairs, sets, percent), "similar_pairs")

    found = connected_components(links).withColumnRenamed("id", "_id")
    placed = saved(
        buckets.select("node").distinct().join(found, F.col("node") == F.col("_id"), "left")
        .select("node", F.coalesce("component", "node").alias("component")),
        "bucket_components",
    )
    hub_components = hubs.join(placed, hubs["hub"] == placed["node"]).select("key", "hub", F.col("component").alias("main"))
    others = (
        buckets.join(placed, "node").join(hub_components, "key").filter("node != hub")
        .select("key", "band", "node", "component", (F.col("component") != F.col("main")).alias("asks"))
    )
    unsettled = others.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first < last")
    others = saved(others.join(unsettled, "key", "left_semi"), "unsettled_members")
    sketches = _set_sketches(sets.join(others.select("node").distinct(), "node", "left_semi"))
    rest = others.join(sketches, "node").select("key", "band", "node", "component", "sketch", "smallest", "asks")
    more = saved(_remaining_links(rest, percent / 100), "remaining_links")
    confirmed = _verified(more.filter("NOT sure").select("a", "b"), sets, percent)

    components = connected_components(links.union(more.filter("sure").select("a", "b")).union(confirmed)).withColumnRenamed("id", "_id")
    labelled = classes.join(components, F.col("node") == F.col("_id"), "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("_component")
    )
    component = F.coalesce("_component", "doc_id")
    return sketched.join(labelled, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; same columns.

    Of several rows with that id one stays.  Rows without an id are left out.
    """
    kept = near_duplicates(docs, id_col, text_col, **limits).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs[id_col] == kept["_kept"], "left_semi").dropDuplicates([id_col])
