"""Daily summaries of the web clients of every collection, from which any span of days is answered.

A summary is a sketch of a day's client addresses.  Sketches of several days merge
into the sketch of all of them, in which a client seen on several days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.session import path_exists
from eventide.sources.batches import numbered
from eventide.sources.event_store import event_table, read_event_store

SUMMARY_SCHEMA = "collection string, event_date date, clients binary"
# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a day.
_SKETCH_BITS = 14


def _summaries(spark: SparkSession, store: str) -> dict[int, str]:
    found = numbered(spark, f"{store}/client_summaries", "upto=")
    return {upto: path for upto, path in found.items() if path_exists(spark, f"{path}/_SUCCESS")}


def summarise_clients(spark: SparkSession, store: str) -> None:
    """Summarise the web access events that came into the event store since the last run.

    An event that is summarised twice changes nothing, so a stopped run is simply repeated.
    """
    last, done = event_table(store).last_batch(spark), max(_summaries(spark, store), default=-1)
    if last <= done:
        return
    client = J.as_text(J.member(F.col("body"), "$['clientIP']"))
    clients = read_event_store(spark, store, after=done).filter(F.col("doc_type") == "apacheAccess").select(
        "collection", "event_date", client.alias("client")
    )
    days = clients.filter(F.col("client").isNotNull()).groupBy("collection", "event_date").agg(
        F.hll_sketch_agg("client", _SKETCH_BITS).alias("clients")
    )
    days.write.mode("overwrite").parquet(f"{store}/client_summaries/upto={last}")


def client_days(spark: SparkSession, store: str) -> DataFrame:
    """One merged summary per collection and day that has a client."""
    paths = list(_summaries(spark, store).values())
    parts = spark.read.schema(SUMMARY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY_SCHEMA)
    return parts.groupBy("collection", "event_date").agg(F.hll_union_agg("clients").alias("clients"))


def distinct_clients(days: DataFrame, first: date, last: date) -> DataFrame:
    """Estimated distinct clients per collection from ``first`` to ``last``, both included."""
    span = days.filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    return span.groupBy("collection").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("distinct_clients"))


def distinct_clients_by_span(days: DataFrame) -> DataFrame:
    """The same for every span between two days of a collection: ``collection, first_date, last_date, distinct_clients``.

    Each first day is followed through the later ones with a running union, so a span costs one merge.
    """
    starts = days.select(F.col("collection").alias("_of"), F.col("event_date").alias("first_date"))
    spans = days.join(starts, (F.col("collection") == F.col("_of")) & (F.col("first_date") <= F.col("event_date")))
    so_far = Window.partitionBy("collection", "first_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return spans.withColumn("all", F.hll_union_agg("clients").over(so_far)).select(
        "collection", "first_date", F.col("event_date").alias("last_date"), F.hll_sketch_estimate("all").alias("distinct_clients")
    )
