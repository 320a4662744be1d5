"""The reading store: sensor readings partitioned by UTC date and sorted by sensor.

Every micro-batch leaves files of its own.  ``compact_readings`` merges them into
few files per date that follow each other by sensor, so that file statistics let a
read of one sensor skip the others' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.batches import BatchTable

STORED_SCHEMA = (
    "arrival_seq bigint, sensor_name string, id string, date date, measurement_time timestamp, measurement_value double"
)
_ORDER = ["date", "id", "measurement_time", "arrival_seq"]


def reading_table(store: str) -> BatchTable:
    return BatchTable(store, "readings", "readings", STORED_SCHEMA, ("date",))


def read_readings(spark: SparkSession, store: str) -> DataFrame:
    """Every stored reading, resends and corrections included."""
    return reading_table(store).read(spark)


def compact_readings(spark: SparkSession, store: str) -> None:
    """Merge the stored files of every date into few, in the order of their sensors' ids.

    Ranges are cut by time too, so a sensor with a large part of all readings is
    spread over several files and tasks.
    """
    reading_table(store).replace(spark, lambda rows: rows.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER))


def reading_files(spark: SparkSession, store: str) -> DataFrame:
    """The stored files: ``date``, ``file`` (its place by sensor within the date), ``first_id``, ``last_id``, ``readings``."""
    files = read_readings(spark, store).groupBy("date", F.input_file_name().alias("name")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("readings")
    )
    place = F.row_number().over(Window.partitionBy("date").orderBy("first_id", "last_id", "name")) - 1
    return files.select("date", place.alias("file"), "first_id", "last_id", "readings")
