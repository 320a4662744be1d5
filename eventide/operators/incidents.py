"""Alert incidents: unbroken runs of firing windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_COLUMNS = ["rule_id", "started_at", "alert_name", "ended_at", "windows", "peak"]


def _runs(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Join the pieces of each key that touch in time."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    new = F.coalesce(F.lag("ended_at").over(order) != F.col("started_at"), F.lit(True))
    numbered = pieces.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("windows").alias("windows"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
    ).drop("_run")


def alert_incidents(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule and run of firing windows without a gap: when it began and ended, and its peak.

    ``peak`` is the greatest value observed, or the smallest for rules that fire below
    their threshold.  Runs are found within each hour first.  Only those that reach
    the edge of their hour can go on in the next, so a rule that fires for months
    sorts two rows an hour in one task, not every window.
    """
    hour = F.date_trunc("hour", "window_start")
    windows = alerts.select(
        "rule_id", hour.alias("hour"), F.col("window_start").alias("started_at"), F.col("window_end").alias("ended_at"),
        F.lit(1).cast("bigint").alias("windows"), F.col("observed").alias("lowest"), F.col("observed").alias("highest"),
    )
    pieces = _runs(windows, ["rule_id", "hour"])
    at_edge = (F.col("started_at") == F.col("hour")) | (F.col("ended_at") >= F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    whole = pieces.filter(~at_edge).drop("hour").unionByName(_runs(pieces.filter(at_edge).drop("hour"), ["rule_id"]))
    named = rules.select("rule_id", "alert_name", (F.trim(F.coalesce("condition", F.lit(""))) == "<").alias("below"))
    return whole.join(named, "rule_id").withColumn("peak", F.when(F.col("below"), F.col("lowest")).otherwise(F.col("highest"))).select(*INCIDENT_COLUMNS)
