"""Aggregates that micro-batches add to and late rows may still change.

Each micro-batch stores its own partial aggregates, one row per key it touched.
Reading groups the partials of every key, so a late row counts without any rewrite
of earlier data.  ``fold``, a batch job to run now and then, replaces the partials
so far by one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.batches import BatchTable


def merged_moments(parts: Column) -> Column:
    """An aggregate that joins partial (n, mean, squares) structs; a key has one per batch that touched it."""

    def joined(a: Column, b: Column) -> Column:
        n = a["n"] + b["n"]
        apart = b["mean"] - a["mean"]
        return F.struct(
            n.alias("n"),
            (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"),
        )

    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(F.filter(F.collect_list(parts), lambda p: p["n"] > 0), none, joined)


MERGES = {"sum": F.sum, "min": F.min, "max": F.max, "any": F.any_value, "moments": merged_moments}


@dataclass(frozen=True)
class Aggregates:
    """Partial aggregates in ``table``, whose columns are ``keys``, its partition column and values.

    ``merges`` names how two partials of a value combine: ``sum``, ``min``, ``max``, ``moments``
    (count, mean and squared deviations) or ``any`` (equal in all of a key's partials).  The columns
    in ``latest`` take their values from the partial with the greatest ``latest_by``.
    """

    table: BatchTable
    keys: tuple[str, ...]
    merges: dict[str, str]
    latest: tuple[str, ...] = field(default=())
    latest_by: str | None = None

    def combine(self, partials: DataFrame) -> DataFrame:
        """One row per key."""
        values = [MERGES[how](F.col(name)).alias(name) for name, how in self.merges.items()]
        values += [F.max_by(name, self.latest_by).alias(name) for name in self.latest]
        return partials.groupBy(*self.keys, *self.table.partition_by).agg(*values)

    def add(self, partials: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch's partials; returns them as stored."""
        self.table.write(self.combine(partials), batch_id)
        spark = partials.sparkSession
        return spark.read.schema(self.table.schema).parquet(f"{self.table.folder}/{self.table.name}/batch_id={batch_id}")

    def read(self, spark: SparkSession, where: Column | None = None, last: int | None = None) -> DataFrame:
        """One row per key of the batches up to ``last`` (default: all that are committed).

        ``where``, on keys or the partition column, filters before grouping.
        """
        partials = self.table.read(spark, last=last)
        return self.combine(partials if where is None else partials.filter(where))

    def fold(self, spark: SparkSession) -> None:
        """Replace the partials of all committed batches by one row per key."""
        self.table.replace(spark, lambda partials: self.combine(partials).hint("rebalance", *self.table.partition_by))
