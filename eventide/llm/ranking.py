"""Keep the best rows of every key, in tasks and across them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class BestRows:
    """The ``k`` highest scores of each of ``n`` keys so far, ties to the smaller id.

    ``floor`` is a key's lowest score that can still enter.
    """

    def __init__(self, n: int, k: int, floor: np.ndarray | int = 1):
        self.n, self.k = n, k
        self.key, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.broadcast_to(np.asarray(floor, np.int64), n).copy()

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        able = score >= self.floor[key]
        key, score, ids = (np.concatenate([old, new[able]]) for old, new in ((self.key, key), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, key))
        key, score, ids = key[order], score[order], ids[order]
        begins = np.searchsorted(key, np.arange(self.n))
        rank = np.arange(len(key)) - begins[key]
        kept = rank < self.k
        full = rank == self.k - 1
        self.floor[key[full]] = np.maximum(self.floor[key[full]], score[full])
        self.key, self.score, self.id = key[kept], score[kept], ids[kept]


def best_of_all(found: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best (key, id, score) rows of every key with their ``rank``, from the best rows of all tasks."""
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
