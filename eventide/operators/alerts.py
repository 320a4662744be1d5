"""Threshold alerts over tumbling event-time windows.

Four rule kinds, evaluated per rule and 15-second window ``[15k, 15(k+1))``:

* ``numeric``     – a statistic (min, max, avg, sum, count, std_deviation) of a
  field's JSON-number values;
* ``search_term`` – the number of events whose field shares a token with the
  rule's search term;
* ``term``        – the number of events whose field tokens include the rule's
  key exactly as stored;
* ``relative``    – statistic(this window) minus statistic(the adjacent previous
  window).

A rule fires when ``observed <condition> threshold`` holds (``>`` when the
condition is empty or null); a null observation never fires.

Rules are a small fixed table, broadcast into an equi-join on ``doc_type``;
each event meets only the rules of its type.  Field values are read from the
body as a map, so the field can differ per rule without any driver-side
expression building.  Per-window results are mergeable partial aggregates
(count, sum, squared deviations, min, max, hits), so the same definition serves a
batch and a stream that merges micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.functions.tokens import tokens

WINDOW_SECONDS = 15
ALERT_COLUMNS = ["rule_id", "window_start", "window_end", "observed", "threshold"]
PARTIAL_KEYS = ["rule_id", "window_start"]
SUPPORTED_STATISTICS = ["min", "max", "avg", "sum", "count", "std_deviation"]


def alert_events(events: DataFrame, collectd: DataFrame | None = None) -> DataFrame:
    """Events to evaluate: accepted events, plus collectd records with their metrics as fields."""
    base = events.select("collection", "doc_type", "event_ts", "body")
    if collectd is None:
        return base
    metrics = collectd.select(
        "collection", "doc_type", "event_ts", F.to_variant_object(F.col("metrics")).alias("body")
    )
    return base.unionByName(metrics)


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def moments(x: Column) -> Column:
    """An aggregate: the count, mean and sum of squared deviations of the non-null values.

    Unlike a sum of squares it keeps its precision when values are large and close together.
    """
    n = F.count(x)
    return F.struct(
        n.alias("n"), F.coalesce(F.avg(x), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(x) * n, F.lit(0.0)).alias("squares")
    )


def _matches(text_tokens: Column, query: Column) -> Column:
    q = F.array_distinct(tokens(query))
    return F.when(F.size(q) == 0, F.lit(True)).otherwise(F.coalesce(F.arrays_overlap(text_tokens, q), F.lit(False)))


def window_partials(events: DataFrame, rules: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per rule and window: mergeable partial aggregates of its scoped events.

    A relative rule compares a window with the adjacent previous one, so each of
    its rows is also counted, in the ``prev_*`` columns, for the following
    window.  One ``explode`` gives each row its roles, and one aggregation
    computes both sides: no self-join, and the events are read once.
    """
    r = rules.select(
        "rule_id", "kind", F.col("collection_id").alias("_rule_collection"), F.col("doc_type").alias("_rule_type"),
        F.col("field").alias("_field"), F.col("search_term").alias("_search"), F.col("field_key").alias("_key"),
    )
    scoped = events.join(
        r,
        (events["doc_type"] == r["_rule_type"])
        & (r["_rule_collection"].isNull() | (events["collection"] == r["_rule_collection"])),
        "inner",
    )
    fields = F.try_variant_get(F.col("body"), "$", "map<string,variant>")
    value = F.try_element_at(fields, F.col("_field"))
    x = J.as_number(value)
    field_toks = tokens(J.as_text(value))
    hit = (
        F.when(F.col("kind") == "search_term", _matches(field_toks, F.col("_search")))
        .when(F.col("kind") == "term", F.coalesce(F.array_contains(field_toks, F.col("_key")), F.lit(False)))
        .otherwise(F.lit(False))
    )
    roles = F.when(F.col("kind") == "relative", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    rows = scoped.select(
        "rule_id", window_start(F.col("event_ts"), seconds).alias("_ws"), x.alias("x"), hit.alias("hit"),
        F.explode(roles).alias("role"),
    ).select(
        "rule_id",
        F.when(F.col("role") == 0, F.col("_ws")).otherwise(F.col("_ws") + step).alias("window_start"),
        "x", "hit", "role",
    )
    cur = F.col("role") == 0
    prev = F.col("role") == 1
    xc = F.when(cur, F.col("x"))
    xp = F.when(prev, F.col("x"))
    return rows.groupBy(*PARTIAL_KEYS).agg(
        F.count_if(cur).alias("events"),
        F.count(xc).alias("n"),
        F.sum(xc).alias("sum"),
        moments(xc).alias("spread"),
        F.min(xc).alias("min"),
        F.max(xc).alias("max"),
        F.count_if(cur & F.col("hit")).alias("hits"),
        F.count_if(prev).alias("prev_events"),
        F.count(xp).alias("prev_n"),
        F.sum(xp).alias("prev_sum"),
        moments(xp).alias("prev_spread"),
        F.min(xp).alias("prev_min"),
        F.max(xp).alias("prev_max"),
    )


_MOMENTS = "struct<n: bigint, mean: double, squares: double>"
PARTIAL_SCHEMA = (
    f"events bigint, n bigint, sum double, spread {_MOMENTS}, min double, max double, hits bigint, prev_events bigint, "
    f"prev_n bigint, prev_sum double, prev_spread {_MOMENTS}, prev_min double, prev_max double"
)
# How two sets of partials of the same key combine (used by streams folding in micro-batches).
PARTIAL_MERGES = {
    "events": "sum", "n": "sum", "sum": "sum", "spread": "moments", "min": "min", "max": "max", "hits": "sum",
    "prev_events": "sum", "prev_n": "sum", "prev_sum": "sum", "prev_spread": "moments", "prev_min": "min",
    "prev_max": "max",
}


def _statistic(name: Column, prefix: str = "") -> Column:
    n = F.col(prefix + "n")
    return (
        F.when(name == "min", F.col(prefix + "min"))
        .when(name == "max", F.col(prefix + "max"))
        .when(name == "avg", F.when(n > 0, F.col(prefix + "sum") / n))
        .when(name == "sum", F.col(prefix + "sum"))
        .when(name == "count", n.cast("double"))
        .when(name == "std_deviation", F.when(n > 0, F.sqrt(F.col(prefix + "spread.squares") / n)))
    )


def _compare(observed: Column, condition: Column, threshold: Column) -> Column:
    c = F.coalesce(F.nullif(F.trim(condition), F.lit("")), F.lit(">"))
    return (
        F.when(c == ">", observed > threshold)
        .when(c == ">=", observed >= threshold)
        .when(c == "<", observed < threshold)
        .when(c == "<=", observed <= threshold)
        .when((c == "=") | (c == "=="), observed == threshold)
    )


def fire(partials: DataFrame, rules: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Firing windows from per-window partials: ``rule_id, window_start, window_end, observed, threshold``.

    Only windows holding a scoped event are evaluated; a relative rule's previous
    side is null when the adjacent previous window held none.
    """
    r = rules.select("rule_id", "kind", "statistic", "field_key", "threshold", "condition")
    p = partials.filter(F.col("events") > 0).join(r, "rule_id")
    relative = F.col("kind") == "relative"
    stat_name = F.when(relative, F.col("field_key")).otherwise(F.col("statistic"))
    previous = F.when(F.col("prev_events") > 0, _statistic(stat_name, "prev_"))
    observed = (
        F.when(F.col("kind") == "numeric", _statistic(stat_name))
        .when(F.col("kind").isin("search_term", "term"), F.col("hits").cast("double"))
        .when(relative, _statistic(stat_name) - previous)
    )
    scored = p.select("rule_id", "window_start", observed.alias("observed"), "threshold", "condition")
    fired = scored.filter(F.coalesce(_compare(F.col("observed"), F.col("condition"), F.col("threshold")), F.lit(False)))
    return fired.select(
        "rule_id",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "observed",
        "threshold",
    )


def evaluate_alerts(events: DataFrame, rules: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every rule over every window holding one of its scoped events; one row per firing window."""
    return fire(window_partials(events, rules, seconds), rules, seconds)
