"""Sensor jobs: the reading store, rollups, range reads and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import readings as R
from eventide.operators import series as TS
from eventide.plans.common import BILLING_SENSORS, STORED_READINGS_SQL, TWO_DAYS, stored_readings, table, take_in_readings
from eventide.session import work_path
from eventide.sources.reading_store import compact_readings as merge_reading_files
from eventide.sources.reading_store import read_readings, reading_files
from eventide.streaming import jobs

RANGE_START = TS.utc("2024-03-09T18:00:00")
RANGE_END = TS.utc("2024-03-10T06:00:00")

def _readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_table(spark, data_dir, "readings", R.READING_SCHEMA)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into the date-partitioned store and the quarantine table; read the store back."""
    return read_readings(spark, take_in_readings(spark, data_dir)).select(*R.STORED_COLUMNS)


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reading store's files into few per date, in order of their sensors; returns what each file holds."""
    store = take_in_readings(spark, data_dir)
    merge_reading_files(spark, store)
    return reading_files(spark, store)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored readings into a table upserted by sensor and second; read it back."""
    sensors = table(spark, data_dir, "sensors")
    out = work_path(spark, "latest_reading", data_dir)
    stored = R.stored_readings(_readings_stream(spark, data_dir), sensors)
    t = jobs.run_latest_reading(stored, out)
    return t.read(spark).select("id", "measurement_time", "sensor_name", "date", "measurement_value", "arrival_seq")


def sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored readings into 15-second rollups upserted by sensor and window; read them back."""
    sensors = table(spark, data_dir, "sensors")
    out = work_path(spark, "sensor_rollup", data_dir)
    stored = R.stored_readings(_readings_stream(spark, data_dir), sensors)
    t = jobs.run_sensor_rollup(stored, out)
    return R.finish_rollups(t.read(spark)).select(*R.ROLLUP_COLUMNS)


def sensor_live_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest sensor's readings per 15-second interval of the live reading stream:
    readings, count, min, max and avg of their values (a live sensor panel)."""
    sensors = table(spark, data_dir, "sensors")
    busiest = _busiest(stored_readings(spark, data_dir))
    out = work_path(spark, "sensor_live_metric", data_dir, str(busiest))
    stored = R.stored_readings(_readings_stream(spark, data_dir), sensors)
    one = stored.filter(F.col("id") == F.lit(busiest)).withColumnRenamed(
        "measurement_time", "event_ts"
    )
    t = jobs.run_live_metric(one, F.col("measurement_value"), out)
    avg = F.when(F.col("count") > 0, F.col("sum") / F.col("count"))
    return t.read(spark).select(
        "window_start", F.col("doc_count").alias("readings"), "count", "min", "max", avg.alias("avg")
    )


def _busiest(stored: DataFrame) -> str | None:
    """The id with the most stored readings.  As a plain value it lets the store skip files of other sensors."""
    row = R.busiest_sensor(stored).first()
    return row and row["id"]


def sensor_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest sensor's readings strictly between 18:00 on 9 March and 06:00 on 10 March."""
    stored = stored_readings(spark, data_dir)
    return R.sensor_range(stored, _busiest(stored), RANGE_START, RANGE_END)


def sensor_rollup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest sensor's 15-second rollups whose latest reading lies inside the same open range."""
    stored = stored_readings(spark, data_dir)
    busiest = _busiest(stored)
    rollups = R.sensor_rollup(R.sensor_days(stored, busiest, RANGE_START, RANGE_END))
    return R.sensor_rollup_range(rollups, busiest, RANGE_START, RANGE_END)


def collection_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings of every sensor registered to the billing-api-sensors collection."""
    ns = table(spark, data_dir, "namespaces").filter(F.col("collection_name") == BILLING_SENSORS)
    sensors = table(spark, data_dir, "sensors")
    members = sensors.join(
        ns.select("collection_id"), F.array_contains("collection_ids", F.col("collection_id")), "left_semi"
    )
    return stored_readings(spark, data_dir).join(members.select(F.col("sensor_id").alias("id")), "id", "left_semi").select(
        "arrival_seq", "id", "sensor_name", "measurement_time", "measurement_value"
    )


def sensor_stats_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest sensor's readings as 20 time buckets of statistics over two days."""
    stored = stored_readings(spark, data_dir)
    one = stored.filter(F.col("id") == F.lit(_busiest(stored)))
    return TS.numeric_stats_series(one, F.col("measurement_time"), F.col("measurement_value"), TWO_DAYS)


def trailing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 20 rollup points of every sensor (live dashboard panel)."""
    return R.trailing_points(R.sensor_rollup(stored_readings(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

_BUSIEST = "(SELECT id FROM stored GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)"
_OPEN_RANGE = (
    "measurement_time > TIMESTAMP '2024-03-09 18:00:00' AND measurement_time < TIMESTAMP '2024-03-10 06:00:00'"
)
_ROLLUPS = """
, rollups AS (
    SELECT id, any_value(sensor_name) AS sensor_name, any_value(date) AS date,
           make_timestamp(epoch_us(measurement_time) // 15000000 * 15000000) AS window_start,
           max(measurement_time) AS measurement_time, min(measurement_value) AS min, max(measurement_value) AS max,
           avg(measurement_value) AS avg, count(measurement_value) AS count, sum(measurement_value) AS sum
    FROM stored GROUP BY id, epoch_us(measurement_time) // 15000000)
"""
_TWO_DAYS_START_US = 1709942400 * 1_000_000  # 2024-03-09T00:00:00Z
_TWO_DAYS_WIDTH_US = 8640 * 1_000_000  # two days in twenty buckets

STORED_READING_ROWS_SQL = STORED_READINGS_SQL + """
SELECT arrival_seq, sensor_name, id, date, measurement_time, measurement_value FROM stored
"""

LATEST_READING_PER_SECOND_SQL = STORED_READINGS_SQL + """
SELECT id, measurement_time, sensor_name, date, measurement_value, arrival_seq FROM stored
QUALIFY row_number() OVER (PARTITION BY id, measurement_time ORDER BY arrival_seq DESC) = 1
"""

SENSOR_ROLLUPS_SQL = STORED_READINGS_SQL + _ROLLUPS + """
SELECT id, sensor_name, date, window_start, measurement_time, min, max, avg, count, sum FROM rollups
"""

BUSIEST_SENSOR_NIGHT_READINGS_SQL = STORED_READINGS_SQL + f"""
SELECT arrival_seq, measurement_time, measurement_value FROM stored
WHERE id = {_BUSIEST} AND {_OPEN_RANGE}
"""

BUSIEST_SENSOR_NIGHT_ROLLUPS_SQL = STORED_READINGS_SQL + _ROLLUPS + f"""
SELECT window_start, measurement_time, min, max, avg FROM rollups
WHERE id = {_BUSIEST} AND {_OPEN_RANGE}
"""

BILLING_SENSOR_READINGS_SQL = STORED_READINGS_SQL + """
, members AS (
    SELECT s.sensor_id FROM sensors s, namespaces n
    WHERE n.collection_name = 'billing-api-sensors' AND list_contains(s.collection_ids, n.collection_id))
SELECT arrival_seq, id, sensor_name, measurement_time, measurement_value FROM stored
WHERE id IN (SELECT sensor_id FROM members)
"""

BUSIEST_SENSOR_STATS_SQL = STORED_READINGS_SQL + f"""
, vals AS (
    SELECT (epoch_us(measurement_time) - {_TWO_DAYS_START_US}) // {_TWO_DAYS_WIDTH_US} AS bucket, measurement_value AS v
    FROM stored
    WHERE id = {_BUSIEST} AND measurement_value IS NOT NULL
      AND epoch_us(measurement_time) >= {_TWO_DAYS_START_US}
      AND epoch_us(measurement_time) < {_TWO_DAYS_START_US + 20 * _TWO_DAYS_WIDTH_US})
, per AS (
    SELECT bucket, count(v) AS c, min(v) AS mn, max(v) AS mx, avg(v) AS av, sum(v) AS sm, sum(v * v) AS sq,
           var_pop(v) AS vp, stddev_pop(v) AS sd
    FROM vals GROUP BY 1)
SELECT make_timestamp({_TWO_DAYS_START_US} + b.range * {_TWO_DAYS_WIDTH_US}) AS bucket_start, coalesce(c, 0) AS count,
       mn AS min, mx AS max, av AS avg, sm AS sum, sq AS sum_of_squares, vp AS variance, sd AS std_deviation,
       av + 2 * sd AS upper, av - 2 * sd AS lower
FROM range(20) b LEFT JOIN per ON per.bucket = b.range
"""

LATEST_TWENTY_ROLLUPS_SQL = STORED_READINGS_SQL + _ROLLUPS + """
SELECT id, window_start, avg, CAST(rank AS INTEGER) AS rank FROM (
    SELECT id, window_start, avg, row_number() OVER (PARTITION BY id ORDER BY window_start DESC) AS rank FROM rollups)
WHERE rank <= 20
"""

BUSIEST_SENSOR_PER_INTERVAL_SQL = STORED_READINGS_SQL + f"""
SELECT make_timestamp(epoch_us(measurement_time) // 15000000 * 15000000) AS window_start, count(*) AS readings,
       count(measurement_value) AS count, min(measurement_value) AS min, max(measurement_value) AS max,
       avg(measurement_value) AS avg
FROM stored WHERE id = {_BUSIEST} GROUP BY 1
"""
