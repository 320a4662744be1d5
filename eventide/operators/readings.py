"""Sensor readings: enrichment, the reading store, rollups and range reads.

Readings are enriched by an equi-join with the sensor registry.  The registry
grows with the fleet, so the join is left to the optimizer (broadcast while
the registry is under Spark's measured size threshold, a shuffle join beyond
it) instead of a forced broadcast hint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import utc_day
from eventide.operators.ingest import utc_date

READING_SCHEMA = (
    "arrival_seq bigint, received_at timestamp_ntz, channel string, sensor_id string, "
    "time_of_measurement double, measurement_value double"
)
STORED_COLUMNS = ["arrival_seq", "sensor_name", "id", "date", "measurement_time", "measurement_value"]
ROLLUP_COLUMNS = [
    "id", "sensor_name", "date", "window_start", "measurement_time", "min", "max", "avg", "count", "sum",
]
# Separator between the sensor name and its measurement in stored names.
NAME_SEPARATOR = "--|--"
ROLLUP_SECONDS = 15


def classify_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each reading with its stored fields and a reject reason (null when stored)."""
    registry = sensors.select(
        F.col("sensor_id").alias("_sid"),
        F.concat(F.col("sensor_name"), F.lit(NAME_SEPARATOR), F.col("measurement")).alias("sensor_name"),
    )
    joined = readings.join(registry, readings["sensor_id"] == registry["_sid"], "left")
    # NaN and times outside the years 1 to 9999 count as no time.
    t = F.when(F.col("time_of_measurement").between(-62_135_596_800.0, 253_402_300_799.0), F.col("time_of_measurement"))
    reason = (
        F.when(F.col("channel").isNull() | (F.col("channel") == ""), F.lit("no_channel"))
        .when(F.col("sensor_id").isNull() | (F.col("sensor_id") == ""), F.lit("no_sensor"))
        .when(t.isNull() | (t == 0), F.lit("no_time"))
        .when(F.col("_sid").isNull(), F.lit("unknown_sensor"))
    )
    measured = F.timestamp_seconds(F.floor(t))
    return joined.select(
        "arrival_seq",
        "sensor_name",
        F.col("sensor_id").alias("id"),
        utc_date(measured).alias("date"),
        measured.alias("measurement_time"),
        "measurement_value",
        reason.alias("reason"),
    )


def stored_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return classify_readings(readings, sensors).filter(F.col("reason").isNull()).select(*STORED_COLUMNS)


def reading_rejects(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return classify_readings(readings, sensors).filter(F.col("reason").isNotNull()).select("arrival_seq", "reason")


def latest_reading(stored: DataFrame) -> DataFrame:
    """One reading per sensor and second: the last written (greatest arrival) wins.

    ``max_by`` is an ordinary partial aggregate, so a hot sensor is combined
    map-side before the shuffle rather than collected into one task.
    """
    winner = F.max_by(F.struct("sensor_name", "date", "measurement_value", "arrival_seq"), F.col("arrival_seq"))
    return (
        stored.groupBy("id", "measurement_time")
        .agg(winner.alias("w"))
        .select("id", "measurement_time", "w.sensor_name", "w.date", "w.measurement_value", "w.arrival_seq")
    )


def rollup_window(ts: Column, seconds: int = ROLLUP_SECONDS) -> Column:
    """Start of the tumbling event-time window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def rollup_partials(stored: DataFrame, seconds: int = ROLLUP_SECONDS) -> DataFrame:
    """Mergeable per-window aggregates of stored readings (min, max, count, sum, latest time)."""
    v = F.col("measurement_value")
    return (
        stored.withColumn("window_start", rollup_window(F.col("measurement_time"), seconds))
        .groupBy("id", "window_start")
        .agg(
            F.max_by(F.struct("sensor_name", "date"), F.col("measurement_time")).alias("_k"),
            F.max("measurement_time").alias("measurement_time"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.count(v).alias("count"),
            F.sum(v).alias("sum"),
        )
        .select("id", "_k.sensor_name", "_k.date", "window_start", "measurement_time", "min", "max", "count", "sum")
    )


def finish_rollups(partials: DataFrame) -> DataFrame:
    """Rollup rows in their published form, with ``avg = sum / count``."""
    avg = F.when(F.col("count") > 0, F.col("sum") / F.col("count"))
    return partials.select(
        "id", "sensor_name", "date", "window_start", "measurement_time", "min", "max", avg.alias("avg"),
        "count", "sum",
    )


def sensor_rollup(stored: DataFrame, seconds: int = ROLLUP_SECONDS) -> DataFrame:
    """15-second min, max and avg per sensor, stamped with the latest reading time."""
    return finish_rollups(rollup_partials(stored, seconds))


def _date_span(start: datetime, end: datetime) -> Column:
    """Partition predicate for every UTC date the open range touches."""
    return (F.col("date") >= F.lit(utc_day(start))) & (F.col("date") <= F.lit(utc_day(end)))


def sensor_days(stored: DataFrame, sensor_id: str | None, start: datetime, end: datetime) -> DataFrame:
    """A sensor's readings of every UTC date the range touches, from which whole rollup windows can be made."""
    return stored.filter(_date_span(start, end) & (F.col("id") == F.lit(sensor_id)))


def sensor_range(stored: DataFrame, sensor_id: str | None, start: datetime, end: datetime) -> DataFrame:
    """A sensor's readings with ``start < measurement_time < end`` (both ends open).

    The date predicate lets a date-partitioned store prune to the dates the
    range touches.
    """
    inside = (F.col("measurement_time") > F.lit(start)) & (F.col("measurement_time") < F.lit(end))
    return sensor_days(stored, sensor_id, start, end).filter(inside).select("arrival_seq", "measurement_time", "measurement_value")


def sensor_rollup_range(rollups: DataFrame, sensor_id: str | None, start: datetime, end: datetime) -> DataFrame:
    """A sensor's rollups whose latest reading time lies strictly inside the range."""
    return rollups.filter(
        _date_span(start, end)
        & (F.col("id") == F.lit(sensor_id))
        & (F.col("measurement_time") > F.lit(start))
        & (F.col("measurement_time") < F.lit(end))
    ).select("window_start", "measurement_time", "min", "max", "avg")


def collection_readings(stored: DataFrame, sensors: DataFrame, collection_id: Column | str) -> DataFrame:
    """Readings of every sensor whose ``collection_ids`` contains the collection."""
    cid = F.lit(collection_id) if isinstance(collection_id, str) else collection_id
    members = sensors.filter(F.coalesce(F.array_contains("collection_ids", cid), F.lit(False))).select(
        F.col("sensor_id").alias("id")
    )
    return stored.join(members, "id", "left_semi").select(
        "arrival_seq", "id", "sensor_name", "measurement_time", "measurement_value"
    )


def busiest_sensor(stored: DataFrame) -> DataFrame:
    """The id with the most stored readings (ties by id), as a one-row DataFrame."""
    counts = stored.groupBy("id").count()
    return counts.orderBy(F.col("count").desc(), F.col("id")).limit(1).select("id")


def trailing_points(rollups: DataFrame, points: int = 20) -> DataFrame:
    """The latest ``points`` rollup windows of every sensor, ranked 1 = latest.

    ``row_number`` with a rank filter becomes a per-partition group limit, so
    only the top rows of each sensor cross the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.col("window_start").desc())
    return (
        rollups.select("id", "window_start", "avg")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= points)
    )
