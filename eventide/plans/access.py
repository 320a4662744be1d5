"""Charts over parsed web server logs and collectd metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import series as TS
from eventide.plans.common import ACCESS_RECORDS_SQL, COLLECTD_RECORDS_SQL, TWO_DAYS, access, collectd


def access_bytes_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response sizes of parsed web server logs as 20 time buckets of statistics over two days."""
    return TS.numeric_stats_series(access(spark, data_dir), F.col("event_ts"), F.col("bytes"), TWO_DAYS)


def access_status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top status codes per bucket; a record holds one status, so counts are rows per status."""
    records = access(spark, data_dir)
    series = TS.term_count_series(records, F.col("event_ts"), F.array(F.col("status")), TWO_DAYS)
    return series.select("bucket_start", F.col("term").cast("int").alias("status"), "count", "rank")


def collectd_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """User CPU percentages from collectd as 20 time buckets of statistics over two days."""
    records = collectd(spark, data_dir).filter(F.col("doc_type").startswith("cpu.percent.user."))
    value = F.try_element_at(F.col("metrics"), F.lit("value-gauge"))
    return TS.numeric_stats_series(records, F.col("event_ts"), value, TWO_DAYS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

_START_US = 1709942400 * 1_000_000  # 2024-03-09T00:00:00Z
_WIDTH_US = 8640 * 1_000_000  # two days in twenty buckets
_BUCKET = f"(epoch_us(event_ts) - {_START_US}) // {_WIDTH_US}"
_INSIDE = f"epoch_us(event_ts) >= {_START_US} AND epoch_us(event_ts) < {_START_US + 20 * _WIDTH_US}"


def _stats_sql(values: str) -> str:
    return f"""
, per AS (
    SELECT {_BUCKET} AS bucket, count(v) AS c, min(v) AS mn, max(v) AS mx, avg(v) AS av, sum(v) AS sm,
           sum(v * v) AS sq, var_pop(v) AS vp, stddev_pop(v) AS sd
    FROM ({values}) WHERE v IS NOT NULL AND {_INSIDE} GROUP BY 1)
SELECT make_timestamp({_START_US} + b.range * {_WIDTH_US}) AS bucket_start, coalesce(c, 0) AS count,
       mn AS min, mx AS max, av AS avg, sm AS sum, sq AS sum_of_squares, vp AS variance, sd AS std_deviation,
       av + 2 * sd AS upper, av - 2 * sd AS lower
FROM range(20) b LEFT JOIN per ON per.bucket = b.range
"""


RESPONSE_SIZE_STATS_SQL = ACCESS_RECORDS_SQL + _stats_sql("SELECT event_ts, CAST(bytes AS DOUBLE) AS v FROM access")

TOP_STATUSES_PER_BUCKET_SQL = ACCESS_RECORDS_SQL + f"""
, counted AS (SELECT {_BUCKET} AS bucket, status, count(*) AS count FROM access WHERE {_INSIDE} GROUP BY 1, 2)
SELECT make_timestamp({_START_US} + bucket * {_WIDTH_US}) AS bucket_start, status, count,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY count DESC, status) AS INTEGER) AS rank
FROM counted QUALIFY rank <= 10
"""

USER_CPU_STATS_SQL = COLLECTD_RECORDS_SQL + _stats_sql(
    "SELECT event_ts, metrics['value-gauge'] AS v FROM collectd_all "
    "WHERE reason IS NULL AND starts_with(doc_type, 'cpu.percent.user.')"
)
