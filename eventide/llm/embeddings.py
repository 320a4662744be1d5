"""Link near-duplicate embeddings: binary codes from a learned rotation, then exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import paired_blocks
from eventide.llm.common import saved
from eventide.llm.components import connected_components


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: a rotation that brings vectors near the corners of a cube.

    Starting from a random rotation, it alternates between the nearest corner of
    every vector and the rotation that best maps the vectors onto those corners.
    A vector's code is its corner.  Bits are cut at zero and not at their median,
    which would run through the middle of a large group of near copies.
    """
    dims = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
    for _ in range(rounds):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows brought to length 1; rows of zeros stay.

    Each is first scaled by a power of two, which is exact, so that squares of
    very large or very small components don't overflow or vanish.
    """
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True, initial=0.0))[1])
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def index_shape(rows: int, dims: int, cosine: float, recall: float = 0.998) -> tuple[int, int]:
    """Bits per table and number of tables for an expected recall at the threshold.

    More rows take longer keys, so that buckets stay small, and longer keys take more tables.
    """
    bits = min(30, dims, max(8, math.ceil(math.log2(max(rows, 1) / 1000))) if rows > 1000 else 8)
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, vector, h1, h2) of the rows that can have links."""
    vector = F.col(vector_col).cast("array<double>")
    return (
        vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
        .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
        .withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    )


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.93, max_training: int = 10_000,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the vector that bears it.

    Equal vectors are compared once and counted as often as they occur.  Codes
    come from rotations learned on at most ``max_training`` vectors; every vector
    is indexed.  Vectors that agree in one of several short pieces of the code
    meet in a bucket and are compared exactly, in blocks of bounded size; only
    counts and one link per vector leave a block.

    A vector that is null, zero, or holds nulls, NaN or infinities has no links,
    nor has one without a label.  Vectors of different lengths aren't compared.
    Rows that share an id share its links.  Ids must be integers.  An empty table
    gives an empty result; other columns, whatever their names, play no part.
    """
    valid = valid_vectors(vectors, id_col, vector_col, label_col)
    classes = saved(
        valid.groupBy("label", "h1", "h2").agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
        ).withColumn("dims", F.size("vector")),
        "vector_classes",
    )
    sample = classes.select("vector", "dims").orderBy(F.xxhash64("vector")).limit(max_training).collect()
    dims = max([row["dims"] for row in sample], default=1)
    trained = np.array([row["vector"] for row in sample if row["dims"] == dims], float).reshape(-1, dims)
    trained = unit_rows(trained)
    bits, tables = index_shape(classes.count(), dims, cosine)
    per_rotation = max(1, dims // bits)
    learned = [learn_rotation(trained, seed) for seed in range(-(-tables // per_rotation))] if len(trained) else []
    model = vectors.sparkSession.sparkContext.broadcast(learned)
    powers = 1 << np.arange(bits, dtype=np.int64)
    node_type = classes.schema["node"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((batch.num_rows, dims))
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                x[row, : len(vector)] = vector[:dims]
            x = unit_rows(x)
            pieces = [
                (x @ rotation >= 0)[:, k * bits : (k + 1) * bits] @ powers[: min(bits, dims)]
                for rotation in model.value for k in range(per_rotation)
            ][:tables]
            codes = np.stack(pieces, axis=1)
            offsets = pa.array(np.arange(0, codes.size + 1, codes.shape[1]), pa.int32())
            yield batch.append_column("codes", pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int64())))

    coded = classes.select("label", "dims", "node", "copies", "vector")
    schema = f"label {classes.schema['label'].dataType.simpleString()}, dims int, node {node_type}, copies bigint, vector array<double>, codes array<bigint>"
    members = coded.mapInArrow(encode, schema).select("*", F.posexplode("codes").alias("table", "code"))
    members = members.withColumn("key", F.xxhash64("label", "dims", "table", "code"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    groups = paired_blocks(members.join(sizes, "key").select("key", "table", "node", "copies", "vector", "codes"), ["key"], "node")

    def compare(table: pa.Table) -> pa.Table:
        row, column, number = (table[c][0].as_py() for c in ("_row", "_column", "table"))
        part = table["_part"].to_numpy()
        x = unit_rows(np.array(table["vector"].to_pylist(), float))
        a, b = np.flatnonzero(part == row), np.flatnonzero(part == column)
        similar = x[a] @ x[b].T >= cosine
        i, j = np.nonzero(np.triu(similar, 1) if row == column else similar)
        a, b = a[i], b[j]
        codes, copies = np.array(table["codes"].to_pylist(), np.int64), table["copies"].to_numpy()
        new = ~(codes[a, :number] == codes[b, :number]).any(axis=1)  # counted where they first meet
        n = len(part)
        counts = np.bincount(a[new], copies[b[new]], n) + np.bincount(b[new], copies[a[new]], n)
        roots = np.arange(n)
        while len(a):
            lowest = np.minimum(roots[a], roots[b])
            if (roots[a] == lowest).all() and (roots[b] == lowest).all():
                break
            np.minimum.at(roots, a, lowest)
            np.minimum.at(roots, b, lowest)
        nodes, some = table["node"].to_numpy(), np.zeros(n, bool)
        some[a] = some[b] = True
        return pa.table({"node": nodes[some], "links": counts[some].astype(np.int64), "other": nodes[roots[some]]})

    met = groups.groupBy("key", "_row", "_column").applyInArrow(compare, f"node {node_type}, links bigint, other {node_type}")
    met = saved(met, "vector_links")
    counts = met.groupBy(F.col("node").alias("_counted")).agg(F.sum("links").alias("links"))
    components = connected_components(met.select("node", "other"))
    labelled = (
        classes.join(counts, F.col("node") == F.col("_counted"), "left").join(components, F.col("node") == F.col("id"), "left")
        .select(
            "label", "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    found = valid.join(labelled, ["label", "h1", "h2"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id").distinct()
    own = vectors.select(F.col(id_col).alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return own.join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
