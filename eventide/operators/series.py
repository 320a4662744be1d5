"""Time series over a range cut into equal buckets, and operations on series.

A range ``[start, end]`` in whole seconds is cut into ``n`` equal half-open
buckets ``[start + i*w, start + (i+1)*w)``, labelled by their start.  The
bucket of a row is integer arithmetic on microseconds, so assigning buckets
needs no join; the ``n`` labels come from ``spark.range(n)`` for zero fill.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 20
TOP_TERMS = 10

STATS_COLUMNS = [
    "count", "min", "max", "avg", "sum", "sum_of_squares", "variance", "std_deviation",
]


def utc(text: str) -> datetime:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` as a UTC instant."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def from_epoch(seconds: int | float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


@dataclass(frozen=True)
class Buckets:
    """``n`` equal half-open buckets over ``[start, end]``."""

    start: datetime
    end: datetime
    n: int = BUCKETS

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError("start must be before end")

    @property
    def start_us(self) -> int:
        return _micros(self.start)

    @property
    def width_us(self) -> int:
        return (_micros(self.end) - self.start_us) // self.n

    def index(self, ts: Column) -> Column:
        """Bucket number of a timestamp, null outside ``[start, end)``."""
        us = F.unix_micros(ts)
        inside = (us >= F.lit(self.start_us)) & (us < F.lit(self.start_us + self.width_us * self.n))
        return F.when(inside, ((us - F.lit(self.start_us)) / F.lit(self.width_us)).cast("bigint"))

    def label(self, index: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + index * F.lit(self.width_us))

    def frame(self, spark: SparkSession) -> DataFrame:
        """All bucket numbers, for zero fill (``n`` rows)."""
        return spark.range(self.n).withColumnRenamed("id", "bucket")


def _micros(t: datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def closed_range(ts: Column, start: datetime, end: datetime) -> Column:
    """``start <= ts <= end``."""
    return (ts >= F.lit(start)) & (ts <= F.lit(end))


def stats_aggregates(v: Column) -> list[Column]:
    """Count, extremes, mean, sums and population spread of a numeric column."""
    return [
        F.count(v).alias("count"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("avg"),
        F.sum(v).alias("sum"),
        F.sum(v * v).alias("sum_of_squares"),
        F.var_pop(v).alias("variance"),
        F.stddev_pop(v).alias("std_deviation"),
    ]


def fill_buckets(spark: SparkSession, b: Buckets, per_bucket: DataFrame) -> DataFrame:
    """Every bucket number left-joined with per-bucket results (missing buckets give nulls)."""
    return b.frame(spark).join(per_bucket, "bucket", "left")


def numeric_stats_series(df: DataFrame, ts: Column, value: Column, b: Buckets) -> DataFrame:
    """Per bucket: count, min, max, avg, sum, sum of squares, population variance and
    deviation, and avg +/- 2 deviations.  Empty buckets: count 0, the rest null."""
    per = (
        df.select(b.index(ts).alias("bucket"), value.cast("double").alias("v"))
        .filter(F.col("bucket").isNotNull() & F.col("v").isNotNull())
        .groupBy("bucket")
        .agg(*stats_aggregates(F.col("v")))
    )
    out = fill_buckets(df.sparkSession, b, per)
    return out.select(
        b.label(F.col("bucket")).alias("bucket_start"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        *STATS_COLUMNS[1:],
        (F.col("avg") + 2 * F.col("std_deviation")).alias("upper"),
        (F.col("avg") - 2 * F.col("std_deviation")).alias("lower"),
    ).orderBy("bucket_start")


def numeric_stats_point(df: DataFrame, ts: Column, value: Column, start: datetime, end: datetime) -> DataFrame:
    """The same statistics over one closed interval; exactly one row."""
    v = value.cast("double")
    return df.filter(closed_range(ts, start, end) & v.isNotNull()).agg(*stats_aggregates(v))


def count_series(df: DataFrame, ts: Column, b: Buckets, name: str = "doc_count", where: Column | None = None) -> DataFrame:
    """Rows per bucket (optionally only those meeting ``where``), zero for empty buckets."""
    per = df.select(b.index(ts).alias("bucket"), (where if where is not None else F.lit(True)).alias("_w"))
    per = per.filter(F.col("bucket").isNotNull() & F.col("_w")).groupBy("bucket").agg(F.count("*").alias(name))
    out = fill_buckets(df.sparkSession, b, per)
    return out.select(
        b.label(F.col("bucket")).alias("bucket_start"), F.coalesce(F.col(name), F.lit(0)).alias(name)
    ).orderBy("bucket_start")


def ranked(df: DataFrame, group: list[str], count_col: str, key_col: str, k: int) -> DataFrame:
    """Keep the top ``k`` rows of each group by count descending, then key ascending."""
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_terms(terms: Column, df: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms found in the most rows; each distinct term counts once per row.

    Counting is a partial aggregate (map-side combine), so a term held by a third
    of all rows costs one counter per task, not a hot shuffle key.
    """
    counted = (
        df.select(F.explode(F.array_distinct(terms)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("count"))
    )
    top = counted.orderBy(F.col("count").desc(), F.col("term")).limit(k)
    return ranked(top, [], "count", "term", k).select("rank", "term", "count")


def term_count_series(df: DataFrame, ts: Column, terms: Column, b: Buckets, k: int = TOP_TERMS) -> DataFrame:
    """Top ``k`` terms within each bucket, one sparse series per term."""
    counted = (
        df.select(b.index(ts).alias("bucket"), F.array_distinct(terms).alias("terms"))
        .filter(F.col("bucket").isNotNull())
        .select("bucket", F.explode("terms").alias("term"))
        .groupBy("bucket", "term")
        .agg(F.count("*").alias("count"))
    )
    top = ranked(counted, ["bucket"], "count", "term", k)
    return top.select(b.label(F.col("bucket")).alias("bucket_start"), "term", "count", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Operations on series


def latest_per_series(series: DataFrame) -> DataFrame:
    """Each term's last available point (bucket and count); terms may end in different buckets."""
    last = F.max_by(F.struct("bucket_start", "count"), F.col("bucket_start"))
    return series.groupBy("term").agg(last.alias("p")).select("term", "p.bucket_start", "p.count")


def stack_series(series: DataFrame) -> DataFrame:
    """Running total across terms within a bucket (terms in binary order) and each share in percent."""
    by_bucket = Window.partitionBy("bucket_start")
    running = by_bucket.orderBy("term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "bucket_start",
        "term",
        "count",
        F.sum("count").over(running).alias("stacked"),
        (F.lit(100.0) * F.col("count") / F.sum("count").over(by_bucket)).alias("percent"),
    )


def pair_series(x: DataFrame, y: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Align two single-valued series on ``bucket_start`` into ``(x, y)`` pairs."""
    for s in (x, y):
        if "term" in s.columns:
            raise ValueError("multi-term series cannot be paired")
    return x.select("bucket_start", F.col(x_col).alias("x")).join(
        y.select("bucket_start", F.col(y_col).alias("y")), "bucket_start", "full"
    ).orderBy("bucket_start")
