"""Pack pieces of text into as few fixed-length sequences as best fit can."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import free_name, saved, shuffle_partitions


def best_fit_plan(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, per sequence, first sequence, offset).

    ``counts`` maps a length to its number of pieces.  Lengths are taken from the
    longest down.  All pieces of a length are matched at once with the smallest
    gaps that hold them, as many sequences of one gap as there are pieces to
    fill them; ranks settle which piece takes which place, and the gaps shrink
    before the next match.  The outcome is that of best-fit decreasing done
    piece by piece.  Work and memory depend on ``size``, not on the number of pieces.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # gap: runs of (first sequence, number)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[length], length
        while left:
            while gap < size and not gaps[gap]:
                gap += 1
            per = gap // length
            if gaps[gap]:
                first, n = gaps[gap].pop()
            else:
                first, n = sequences, -(-left // per)
                sequences += n
            full = min(n, left // per)
            if full:
                plan.append((length, rank, per, first, size - gap))
                gaps[gap - per * length].append((first, full))
                rank, left = rank + full * per, left - full * per
            if left and full < n:
                plan.append((length, rank, left, first + full, size - gap))
                gaps[gap - left * length].append((first + full, 1))
                left, full = 0, full + 1
            if full < n:
                gaps[gap].append((first + full, n - full))
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = 2048, order_by: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in sequences of at most ``size``.

    ``length`` must be between 1 and ``size`` (null: an error).  Pieces fill each
    sequence from 0 without gaps or overlaps.  Pieces of one length are ranked in
    many hash buckets at once, so a length that a third of all pieces share is
    no bottleneck; only one count per length leaves the executors.  ``order_by``
    must tell all different rows apart, so that a recomputed task ranks them alike.
    """
    bucket, rank = free_name(pieces, "_bucket"), free_name(pieces, "_rank")
    dealt = pieces.withColumn(bucket, F.pmod(F.xxhash64(*order_by), F.lit(shuffle_partitions(pieces))).cast("int"))
    counts = saved(dealt.groupBy("length", bucket).agg(F.count(F.lit(1)).alias("_n")), "length_counts")
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(length is None or not 1 <= length <= size for length in totals):
        raise ValueError(f"lengths must be between 1 and {size}")
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit_plan(totals, size))

    before = Window.partitionBy("length").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    nth = F.row_number().over(Window.partitionBy("length", bucket).orderBy(*order_by))
    ranked = dealt.withColumn(rank, nth - 1).join(earlier, ["length", bucket]).withColumn(rank, F.col(rank) + F.col("_earlier"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        lengths, ranks, per, first, offset = plan.value.T
        stride = np.int64(1) << 48
        starts = lengths * stride + ranks
        order = np.argsort(starts)
        row = order[np.searchsorted(starts[order], length.to_numpy() * stride + nth.to_numpy(), "right") - 1]
        sequence, slot = np.divmod(nth.to_numpy() - ranks[row], per[row])
        return pd.DataFrame({"sequence_id": first[row] + sequence, "offset": offset[row] + slot * length.to_numpy()})

    placed = ranked.withColumn("_place", place("length", rank))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
