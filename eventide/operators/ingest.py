"""Event ingest: JSON messages to routed, typed, timestamped events.

A posted message is a JSON object (one event) or a JSON array (one event per
item).  Each item is routed to a collection, typed and timestamped; items that
cannot be are rejected with a reason.  Items holding ``dsnames`` are collectd
metric records and go through :func:`collectd_records` instead.

The same functions serve tables and streams: they only add columns, filter and
explode, so ``readStream`` input works unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_values as J

RAW_EVENT_SCHEMA = "msg_id bigint, received_at timestamp_ntz, query_channel string, payload string"

EVENT_COLUMNS = ["msg_id", "elem", "collection", "doc_type", "event_ts", "event_date", "body"]
COLLECTD_COLUMNS = ["msg_id", "elem", "collection", "doc_type", "event_ts", "host", "metrics"]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def epoch_to_timestamp(v: Column) -> Column:
    """A JSON number of epoch seconds to a timestamp, rounded half away from zero to the microsecond.

    A time after the year 9999 or before the year 1, such as milliseconds taken for seconds, gives null.
    """
    seconds = F.try_variant_get(v, "$", "decimal(38,6)")
    known = seconds.between(F.lit(-62_135_596_800), F.lit(253_402_300_799))
    return F.timestamp_micros((F.when(known, seconds) * F.lit(1_000_000)).cast("bigint"))


def message_items(raw: DataFrame) -> DataFrame:
    """One row per item of each posted message.

    Adds ``elem`` (position in a top-level array, 0 for an object), ``item``
    (the VARIANT), ``from_array``, ``bad_json`` and ``is_collectd``.  An
    unparseable message, or one that is JSON null, a number or a string, gives
    one row with null ``elem`` and ``bad_json``; an empty array gives none.
    The split is one ``posexplode_outer`` (no per-element lambdas), so it stays
    inside generated code.
    """
    v = F.try_parse_json(F.col("payload"))
    arr = F.try_variant_get(v, "$", "array<variant>")
    items = F.when(arr.isNotNull(), arr).when(J.is_object(v), F.array(v))
    out = raw.select("*", arr.isNotNull().alias("from_array"), F.posexplode_outer(items).alias("elem", "item"))
    # An empty array explodes to one all-null row; it holds no items.
    out = out.filter(~(F.col("from_array") & F.col("elem").isNull()))
    bad = ~J.is_object(F.col("item"))
    collectd = ~bad & J.member(F.col("item"), "$['dsnames']").isNotNull()
    return out.select("*", bad.alias("bad_json"), collectd.alias("is_collectd"))


def _route(item: Column, use_fields_channel: bool) -> Column:
    """First non-empty of the request channel, the body channel and ``@fields.channel[0]``."""
    candidates = [
        F.nullif(F.col("query_channel"), F.lit("")),
        F.nullif(J.as_string(J.member(item, "$['channel']")), F.lit("")),
    ]
    if use_fields_channel:
        candidates.append(F.nullif(J.as_string(J.member(item, "$['@fields']['channel'][0]")), F.lit("")))
    return F.coalesce(*candidates)


def classify_events(raw: DataFrame) -> DataFrame:
    """Every non-collectd item with its routing, type, time and reject reason (null if accepted)."""
    return classify_event_items(message_items(raw))


def classify_event_items(items: DataFrame) -> DataFrame:
    """:func:`classify_events` of messages that are already split."""
    items = items.filter(~F.col("is_collectd"))
    item = F.col("item")
    doc_type = F.coalesce(
        F.nullif(J.as_string(J.member(item, "$['docType']")), F.lit("")),
        F.nullif(J.as_string(J.member(item, "$['@type']")), F.lit("")),
    )
    written = J.as_string(J.member(item, "$['@timestamp']"))
    # A time without a date would become a time of the day on which it is read.
    stamped = F.when(written.rlike(r"^\s*[+-]?\d{4,}-\d"), F.try_to_timestamp(written))
    ingest_ts = F.date_trunc("second", F.col("received_at").cast("timestamp"))
    routed = items.select(
        "*",
        _route(item, True).alias("collection"),
        doc_type.alias("doc_type"),
        F.coalesce(stamped, ingest_ts).alias("event_ts"),
    )
    reason = (
        F.when(F.col("bad_json"), F.lit("bad_json"))
        .when(F.col("collection").isNull(), F.lit("no_channel"))
        .when(F.col("doc_type").isNull(), F.lit("no_type"))
    )
    return routed.select("*", utc_date(F.col("event_ts")).alias("event_date"), reason.alias("reason"))


def accepted_events(raw: DataFrame) -> DataFrame:
    """Accepted events with the body kept as a VARIANT for further work."""
    return (
        classify_events(raw)
        .filter(F.col("reason").isNull())
        .select("msg_id", "elem", "collection", "doc_type", "event_ts", "event_date", F.col("item").alias("body"))
    )


def event_rows(events: DataFrame) -> DataFrame:
    """Events in their stored form: the body as JSON text."""
    return events.select(*EVENT_COLUMNS[:-1], F.to_json("body").alias("body"))


def event_rejects(raw: DataFrame) -> DataFrame:
    """Rejected items of the event ingest: ``msg_id, elem, reason``."""
    return classify_events(raw).filter(F.col("reason").isNotNull()).select("msg_id", "elem", "reason")


# ---------------------------------------------------------------------------
# collectd metric batches


def _missing(v: Column) -> Column:
    """Absent, JSON null, empty string or the number 0."""
    return (
        v.isNull()
        | F.is_variant_null(v)
        | (J.as_string(v) == F.lit(""))
        | (J.as_number(v) == F.lit(0.0))
    )


def _metrics(item: Column) -> Column:
    """``<dsname>-<dstype>`` to value, over the shortest of the three arrays; the last repeat wins."""
    names = F.coalesce(F.try_variant_get(item, "$['dsnames']", "array<string>"), F.array().cast("array<string>"))
    types = F.coalesce(F.try_variant_get(item, "$['dstypes']", "array<string>"), F.array().cast("array<string>"))
    raw_values = F.coalesce(
        F.try_variant_get(item, "$['values']", "array<variant>"), F.array().cast("array<variant>")
    )
    n = F.least(F.size(names), F.size(types), F.size(raw_values))
    values = F.transform(F.slice(raw_values, 1, n), J.as_number)
    entries = F.transform(
        F.arrays_zip(F.slice(names, 1, n).alias("n"), F.slice(types, 1, n).alias("t"), values.alias("v")),
        lambda e, i: F.struct(
            F.concat(e["n"], F.lit("-"), e["t"]).alias("key"), e["v"].alias("value"), i.alias("pos")
        ),
    )
    entries = F.filter(entries, lambda e: e["key"].isNotNull())
    last = F.filter(
        entries,
        lambda e: ~F.exists(entries, lambda f: (f["key"] == e["key"]) & (f["pos"] > e["pos"])),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))


def classify_collectd(raw: DataFrame) -> DataFrame:
    """Every collectd record inside array payloads with its typed fields and reject reason."""
    return classify_collectd_items(message_items(raw))


def classify_collectd_items(items: DataFrame) -> DataFrame:
    """:func:`classify_collectd` of messages that are already split."""
    items = items.filter(F.col("is_collectd") & F.col("from_array"))
    item = F.col("item")
    parts = ["plugin", "type", "type_instance", "plugin_instance"]
    required = ["plugin", "plugin_instance", "type", "type_instance", "time"]
    missing = None
    for name in required:
        m = _missing(J.member(item, f"$['{name}']"))
        missing = m if missing is None else (missing | m)
    doc_type = F.concat_ws(".", *[J.as_text(J.member(item, f"$['{p}']")) for p in parts])
    out = items.select(
        "msg_id",
        "elem",
        _route(item, False).alias("collection"),
        doc_type.alias("doc_type"),
        epoch_to_timestamp(J.member(item, "$['time']")).alias("event_ts"),
        J.as_text(J.member(item, "$['host']")).alias("host"),
        _metrics(item).alias("metrics"),
        missing.alias("_missing"),
    )
    reason = F.when(F.col("collection").isNull(), F.lit("no_channel")).when(
        F.col("_missing"), F.lit("missing_field")
    )
    return out.withColumn("reason", reason).drop("_missing")


def collectd_records(raw: DataFrame) -> DataFrame:
    """Accepted collectd records: one metric event per record."""
    return classify_collectd(raw).filter(F.col("reason").isNull()).select(*COLLECTD_COLUMNS)


def collectd_rejects(raw: DataFrame) -> DataFrame:
    return classify_collectd(raw).filter(F.col("reason").isNotNull()).select("msg_id", "elem", "reason")


# ---------------------------------------------------------------------------
# Plugins re-expressed as column logic


def app_log_levels(events: DataFrame) -> DataFrame:
    """The level of an application log event: the third white-space word of its message.

    Messages with fewer than three words (or no string message) keep the
    event's own ``level`` field.
    """
    message = J.as_string(J.member(F.col("body"), "$['message']"))
    words = F.split(F.regexp_replace(message, r"^\s+|(?<!\s)\s++$", ""), r"\s+")
    level = F.when(F.size(words) >= 3, F.get(words, 2)).otherwise(
        J.as_string(J.member(F.col("body"), "$['level']"))
    )
    return events.select("msg_id", "elem", level.alias("level"))


def epoch_event_time(events: DataFrame) -> DataFrame:
    """The event's own ``time`` (epoch seconds) as a timestamp beside the ingest time.

    A missing, non-numeric or zero time gives null.
    """
    t = J.member(F.col("body"), "$['time']")
    event_time = F.when(J.is_number(t) & (J.as_number(t) != 0), epoch_to_timestamp(t))
    return events.select("msg_id", "elem", F.col("event_ts").alias("ingest_ts"), event_time.alias("event_time"))


def csv_to_events(rows: DataFrame, field_names: list[str], doc_type: str) -> DataFrame:
    """Rows of a headerless CSV dataset to events of one type; values stay text.

    Columns are named by position; a null value leaves its key out of the body.
    """
    named = [F.col(c).cast("string").alias(n) for c, n in zip(rows.columns, field_names)]
    body = F.to_json(F.struct(F.lit(doc_type).alias("docType"), *named))
    return rows.select(F.lit(doc_type).alias("doc_type"), body.alias("body"))
