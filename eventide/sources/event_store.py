"""The event store: events and metric records, partitioned by collection and UTC date.

The ingest stream adds to it batch by batch; ``rewrite_events`` replaces what the
batches left by a cleaned copy in few files (see ``sources.batches``).  Filters on
``collection`` and ``event_date`` prune whole partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.batches import BatchTable

# Events have a body, metric records a host and their values.
STORE_SCHEMA = (
    "msg_id bigint, elem int, collection string, doc_type string, event_ts timestamp, event_date date, body variant, "
    "host string, metrics map<string,double>"
)


def event_table(store: str) -> BatchTable:
    return BatchTable(store, "events", "ingest", STORE_SCHEMA, ("collection", "event_date"))


def read_store(spark: SparkSession, store: str, after: int = -1) -> DataFrame:
    """Every stored event and metric record, each as often as it is stored."""
    return event_table(store).read(spark, after)


def read_event_store(spark: SparkSession, store: str, after: int = -1) -> DataFrame:
    """Stored events with the columns of ``operators.ingest.accepted_events``; ``body`` is a VARIANT."""
    events = read_store(spark, store, after).filter(F.col("body").isNotNull())
    return events.select("msg_id", "elem", "collection", "doc_type", "event_ts", "event_date", "body")


def read_metric_store(spark: SparkSession, store: str) -> DataFrame:
    """Stored metric records with the columns of ``operators.ingest.collectd_records`` and their date."""
    records = read_store(spark, store).filter(F.col("body").isNull())
    return records.select("msg_id", "elem", "collection", "doc_type", "event_ts", "host", "metrics", "event_date")


def without_copies(rows: DataFrame) -> DataFrame:
    """One row of each ``msg_id`` and ``elem``; rows that lack either are nobody's copies and all stay.

    Copies are few, so combining them before the shuffle would sort every row for
    little.  Rows are dealt by their key first and sorted once, where copies meet.
    """
    unkeyed = F.col("msg_id").isNull() | F.col("elem").isNull()
    key = ["msg_id", "elem", "_own"]
    numbered = rows.withColumn("_own", F.when(unkeyed, F.monotonically_increasing_id()))
    return numbered.repartition(*key).dropDuplicates(key).drop("_own")


def rewrite_events(spark: SparkSession, store: str, change: Callable[[DataFrame], DataFrame] = without_copies) -> None:
    """Replace the stored table by ``change`` of it, in files of a good size."""
    # Spark sizes the files: it splits busy collections and joins small partitions.
    event_table(store).replace(spark, lambda rows: change(rows).hint("rebalance", "collection", "event_date"))
