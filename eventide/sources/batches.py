"""Tables that a stream adds to, one folder per micro-batch.

A replayed micro-batch replaces its own folder and nothing else.  ``replace``
writes a cleaned or merged copy of everything committed so far beside the old
files.  Readers take it once it is complete, so they see the old table or the new
one, and a stopped rewrite loses nothing.  They list only what they read: the
latest complete copy and the batches after it that the stream has committed.
Replaced files stay until an operator purges them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventide.session import list_names, path_exists


def numbered(spark: SparkSession, path: str, prefix: str = "", holding: str = "") -> dict[int, str]:
    """Entries of a folder by the number after ``prefix``; with ``holding``, only folders that have a file of that name."""
    names = list_names(spark, path) if path_exists(spark, path) else []
    found = [(name.removeprefix(prefix).split(".")[0], name) for name in names if name.startswith(prefix)]
    return {
        int(number): f"{path}/{name}" for number, name in found
        if number.isdigit() and (not holding or path_exists(spark, f"{path}/{name}/{holding}"))
    }


@dataclass(frozen=True)
class BatchTable:
    """The table ``name`` in ``folder``, filled by the stream whose checkpoint is ``folder/_checkpoints/<stream>``."""

    folder: str
    name: str
    stream: str
    schema: str
    partition_by: tuple[str, ...]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.folder}/{self.name}/batch_id={batch_id}")

    def last_batch(self, spark: SparkSession) -> int:
        """The last micro-batch that the stream has committed; -1 before the first."""
        return max(numbered(spark, f"{self.folder}/_checkpoints/{self.stream}/commits"), default=-1)

    def copies(self, spark: SparkSession) -> dict[int, str]:
        """Complete copies by the last batch they cover."""
        return numbered(spark, f"{self.folder}/copies/{self.name}", "upto=", holding="_SUCCESS")

    def read(self, spark: SparkSession, after: int = -1, last: int | None = None) -> DataFrame:
        """Every row of the committed batches, or of those up to ``last`` (a stream reads its current one too).

        Batches up to ``after`` are left out, except where a copy has merged them with later ones.
        """
        last = self.last_batch(spark) if last is None else last
        copies = self.copies(spark)
        covered = max(copies, default=-1)
        batches = numbered(spark, f"{self.folder}/{self.name}", "batch_id=")
        new = [path for number, path in sorted(batches.items()) if max(covered, after) < number <= last]
        parts = [spark.read.schema(self.schema).parquet(copies[covered])] if covered > after else []
        if new:
            parts.append(spark.read.schema(self.schema).option("basePath", f"{self.folder}/{self.name}").parquet(*new))
        if not parts:  # nothing is stored yet
            return spark.createDataFrame([], self.schema)
        columns = spark.createDataFrame([], self.schema).columns
        return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])

    def replace(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the stored rows by ``change`` of them, laid out in files as it arranges them.

        New batches may come in meanwhile; they stay as they are.  Without batches since
        the last copy there is nothing to do.
        """
        last = self.last_batch(spark)
        if last < 0 or last in self.copies(spark):
            return
        rows = change(self.read(spark, last=last))
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.folder}/copies/{self.name}/upto={last}.{uuid.uuid4().hex[:12]}")
