"""Exact search for the vectors with the greatest inner products.

Vectors are sorted by length, so that each batch a task reads is a bucket of
vectors of nearly equal length.  A query knows a score that its answers reach.
Divided by its own length and the bucket's, that is the least cosine that a vector
of this bucket needs, and it decides how the bucket is searched: not at all, by
length, or by coordinates.  Products are then computed for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved, shuffle_partitions
from eventide.llm.ranking import BestRows, best_of_all

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_EXACT = float(1 << 53)
_SLACK = 1e-9  # more than the rounding error of a cosine
_BY_COORDINATE = 0.8  # from this cosine on, a coordinate's range is narrow enough to leave out most vectors
_COORDINATES = 6


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of ``dims`` columns; short ones are filled up with zeros."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    out, owner = np.zeros((len(sizes), dims)), np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[owner[column < dims], column[column < dims]] = values[column < dims]
    return out


def lengths(x: np.ndarray) -> np.ndarray:
    largest = np.abs(x).max(axis=1, initial=1.0, keepdims=True)
    return largest[:, 0] * np.linalg.norm(x / largest, axis=1)


def products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers, exact; ``bound`` is the greatest possible one.

    Doubles hold them below 2**53.  Larger ones are computed in Python's integers and
    end at the limits of 64 bits.
    """
    if bound < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, _LOWEST + 1, _HIGHEST).astype(np.int64)


class Queries:
    """Some queries, their lengths, and for each the score that its answers reach."""

    def __init__(self, ids: list[int], vectors: list[list[float]], floor: np.ndarray | None = None):
        self.ids, self.vectors = np.array(ids, np.int64), vectors
        self.dims = max(map(len, vectors), default=0)
        self.x = matrix(pa.array(vectors, pa.list_(pa.float64())), self.dims)
        self.length = np.maximum(lengths(self.x), 1.0)  # of whole numbers: 0 or at least 1
        self.floor = np.full(len(ids), _LOWEST) if floor is None else floor
        unit = np.abs(self.x / self.length[:, None])
        self.strongest = np.argsort(-unit, axis=1)[:, :_COORDINATES]

    def search(self, best: BestRows, ids: np.ndarray, x: np.ndarray) -> None:
        """Add a bucket's answers to ``best``."""
        length = lengths(x)
        order = np.argsort(-length, kind="stable")
        ids, x, length = ids[order], x[order], length[order]
        longest = max(length[0], 1.0)
        least = best.floor / self.length  # what a vector's part along the query must reach
        cosine = least / longest
        by_coordinate = (cosine >= _BY_COORDINATE) & (cosine <= 1 + _SLACK)
        by_length = np.flatnonzero(cosine < _BY_COORDINATE)
        by_length = by_length[np.argsort(least[by_length])]
        for some in np.array_split(by_length, 1 + len(by_length) * len(ids) // 4_000_000):
            if len(some):
                n = np.searchsorted(-length, -(least[some].min() * (1 - _SLACK)), side="right") if least[some].min() > 0 else len(ids)
                self._keep(best, some, ids[:n], products(self.x[some], x[:n], longest * self.length[some].max()))
        if by_coordinate.any():
            self._by_coordinate(best, np.flatnonzero(by_coordinate), cosine, ids, x, length)

    def _by_coordinate(self, best: BestRows, some: np.ndarray, cosine: np.ndarray, ids: np.ndarray, x: np.ndarray, length: np.ndarray) -> None:
        """Look only at vectors whose coordinate lies where an angle to the query that small allows it.

        Of a query's strongest coordinates, the one whose range holds the fewest vectors is taken.
        """
        unit = x / np.maximum(length, 1.0)[:, None]
        apart = np.arccos(np.minimum(cosine[some], 1.0))
        first, last, chosen = np.zeros(len(some), np.int64), np.full(len(some), len(ids)), np.zeros(len(some), np.int64)
        orders: dict[int, np.ndarray] = {}
        for rank in range(self.strongest.shape[1]):
            for column in np.unique(self.strongest[some, rank]).tolist():
                if column not in orders:
                    orders[column] = np.argsort(unit[:, column])
                values = unit[orders[column], column]
                those = np.flatnonzero(self.strongest[some, rank] == column)
                angle = np.arccos(np.clip(self.x[some[those], column] / self.length[some[those]], -1, 1))
                low = np.searchsorted(values, np.cos(np.minimum(np.pi, angle + apart[those])) - 1e-7, side="left")
                high = np.searchsorted(values, np.cos(np.maximum(0, angle - apart[those])) + 1e-7, side="right")
                fewer = high - low < last[those] - first[those]
                if rank == 0:
                    fewer[:] = True
                first[those[fewer]], last[those[fewer]], chosen[those[fewer]] = low[fewer], high[fewer], column
        for query, low, high, column in zip(some, first, last, chosen.tolist()):
            if low < high:
                near = orders[column][low:high]
                self._keep(best, np.array([query]), ids[near], products(self.x[query][None], x[near], length[0] * self.length[query]))

    def _keep(self, best: BestRows, some: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        floor = best.floor[some]
        if scores.shape[1] > best.k + 1:  # one may be the query itself
            place = scores.shape[1] - best.k - 1
            floor = np.maximum(floor, np.partition(scores, place, axis=1)[:, place])
        query, row = np.nonzero(scores >= floor[:, None])
        other = ids[row] != self.ids[some[query]]
        best.add(some[query[other]], scores[query, row][other], ids[row[other]])


def _search(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(number, rank, id, score): the ``k`` best rows of every query, numbered as in ``queries``."""
    known = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = known.value
        best = BestRows(len(queries.ids), k, queries.floor)
        for batch in batches:
            if batch.num_rows and len(queries.ids):
                queries.search(best, batch.column("id").to_numpy(), matrix(batch.column("vector"), queries.dims))
        yield pa.record_batch({"number": pa.array(best.key), "id": pa.array(best.id), "score": pa.array(best.score)})

    return best_of_all(vectors.select("id", "vector").mapInArrow(run, "number bigint, id bigint, score bigint"), "number", k)


def largest_products(
    vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: float = 256.0, block_rows: int = 20_000,
) -> DataFrame:
    """For every row that meets ``asked``, the ``k`` rows with the greatest inner products: (query_id, rank, vec_id, score).

    Components are turned into floor(scale * x) first, so scores are whole numbers
    and the result is exact.  Equal scores rank by id.  A query doesn't find rows
    with its own id.

    Rows without an id, and vectors that are null or hold null, NaN or infinity, take
    no part.  Repeated vectors each take a rank, a repeated query is answered once,
    and of vectors of different lengths the shorter counts as filled up with zeros.
    A query without other vectors gives no rows, nor does an empty table.  Other
    columns aren't read but by ``asked``.  Ids must be integers.

    Queries are broadcast in blocks of about ``block_rows``; every block reads all vectors once.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def floor(v: Column) -> Column:
        """As a double: Spark's own floor() ends at 64 bits."""
        near = F.rint(v * scale)
        return near - F.when(near > v * scale, 1.0).otherwise(0.0)

    valid = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.transform(x, floor).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    by_length = saved(
        valid.withColumn("square", square).repartitionByRange(shuffle_partitions(vectors), F.col("square").desc(), "id")
        .sortWithinPartitions(F.col("square").desc()), "vectors_by_length",
    )
    queries = saved(by_length.filter("asked").select("id", "vector").distinct(), "query_vectors")
    blocks = 1 + queries.count() // block_rows

    def answers(block: int) -> DataFrame:
        rows = queries.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).collect()
        ids, vectors_ = [row["id"] for row in rows], [row["vector"] for row in rows]
        # All queries are rows of the table, so a query's best products with the others are a first bound.
        bound = np.full(len(ids), _LOWEST)
        for number, score in _search(queries, Queries(ids, vectors_), k).filter(F.col("rank") == k).select("number", "score").collect():
            bound[number] = score
        found = _search(by_length, Queries(ids, vectors_, bound), k)
        names = vectors.sparkSession.createDataFrame(list(enumerate(ids)), "number bigint, query_id bigint")
        return found.join(F.broadcast(names), "number").select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")

    return reduce(DataFrame.unionAll, map(answers, range(blocks)))
