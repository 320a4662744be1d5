"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import run_path


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor sees: nothing is
    computed twice, a lost executor costs only its own tasks, and Spark knows
    the table's size when it chooses a join.
    """
    spark = df.sparkSession
    path = run_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def heavy_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of a bigint column that could overload one shuffle partition.

    A frequent-items sketch finds every value with more than a quarter of one
    partition's share of the rows.  There are at most four such values per
    partition, so the result is small enough to broadcast whatever the input.
    """
    partitions = shuffle_partitions(df)
    tracked = min(1_000_000, max(10_000, 64 * partitions))
    top = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {tracked}, {tracked})").alias("top"))
    found = top.select("n", F.explode("top").alias("top")).filter(F.col("top.count") * 4 * partitions > F.col("n"))
    return found.select(F.col("top.item").alias(key))


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends only on the given values."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def hashed_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by the hash of their ``key``; all of them if there are no more.

    A threshold on the hash leaves about twice as many before any row is moved, so
    what one task receives doesn't grow with the table.
    """
    total = df.count()
    share = min(1.0, (2 * rows + 100) / max(total, 1))
    return df.filter(uniform(*[F.col(k) for k in key]) <= share).orderBy(F.xxhash64(*key)).limit(rows)
