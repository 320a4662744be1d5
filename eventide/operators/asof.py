"""As-of joins: each event beside the latest state of its subject at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 6 * 3600


def latest_before(
    events: DataFrame, states: DataFrame, key: str, ts: str, ties: list[str], values: list[str], slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """``events`` with ``state``: the latest row of ``states`` with the same ``key`` that isn't later than the event.

    ``state`` is a struct of the state's ``ts``, ``ties`` and ``values``, null if there
    is none; of several states at one time the greatest by ``ties`` counts.  Every
    event stays, as often as it occurs; one without a key has no state.

    Both tables are laid side by side and sorted by key and time, so nothing is
    compared pair by pair.  Time is cut into slices, so that many tasks share a busy
    key.  What a slice inherits from earlier ones is one row.
    """
    stamp = F.floor(F.unix_seconds(F.col(ts)) / slice_seconds)
    event, state = F.struct(*events.columns), F.struct(*[F.col(c) for c in (ts, *ties, *values)])
    kind = state_type(states, [ts, *ties, *values])
    left = events.select(F.col(key).alias("_key"), stamp.alias("_slice"), F.col(ts).alias("_ts"), event.alias("_event"), F.lit(None).cast(kind).alias("state"))
    right = states.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), stamp.alias("_slice"), F.col(ts).alias("_ts"), F.lit(None).cast(left.schema["_event"].dataType).alias("_event"), state.alias("state")
    )
    rows = left.filter(F.col("_key").isNotNull()).unionByName(right)
    # The latest state of all slices before, for each key and slice.
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = rows.groupBy("_key", "_slice").agg(F.max("state").alias("_latest")).select("_key", "_slice", F.max("_latest").over(before).alias("_inherited"))
    # States go before events of the same time; they grow in time and ties, so the greatest so far is the latest.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_ts", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        rows.withColumn("state", F.max("state").over(so_far)).filter(F.col("_event").isNotNull())
        .join(inherited, ["_key", "_slice"]).select("_event", F.coalesce("state", "_inherited").alias("state"))
    )
    keyless = left.filter(F.col("_key").isNull()).select("_event", "state")
    return found.unionByName(keyless).select("_event.*", "state")


def state_type(states: DataFrame, columns: list[str]):
    return states.select(F.struct(*columns).alias("s")).schema["s"].dataType
