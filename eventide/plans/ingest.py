"""Ingest jobs over the posted messages, web server logs and CSV datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.operators import enrich as E
from eventide.operators import ingest as I
from eventide.operators import profile as P
from eventide.operators import readings as R
from eventide.operators import workbench as W
from eventide.operators.asof import latest_before
from eventide.operators.access_logs import ACCESS_COLUMNS, access_rejects, with_event_date
from eventide.plans.common import (
    ACCEPTED_EVENTS_SQL, ACCESS_RECORDS_SQL, COLLECTD_RECORDS_SQL, STORED_READINGS_SQL, TOKEN_REGEX_SQL, access,
    collection_events, event_store, events, table, take_in_messages,
)
from eventide.session import run_path, work_path
from eventide.sources.client_summaries import client_days, distinct_clients_by_span, summarise_clients
from eventide.sources.event_store import read_event_store, read_metric_store, rewrite_events
from eventide.streaming import jobs


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posted messages into the event store and its quarantine tables; read the events back."""
    return I.event_rows(read_event_store(spark, take_in_messages(spark, data_dir)))


def ingest_collectd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ingest; read the metric records back, one per collectd record."""
    return read_metric_store(spark, take_in_messages(spark, data_dir)).select(*I.COLLECTD_COLUMNS)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite an event store so that messages delivered more than once leave their events once; read it back.

    The store is one of its own: searches of the shared one count every delivery.
    """
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    table(spark, data_dir, "raw_events")
    out = work_path(spark, "deduplicated_events", data_dir)
    jobs.run_ingest_events(raw, out)
    rewrite_events(spark, out)
    return I.event_rows(read_event_store(spark, out))


LOAD_RECORDS = "load.load.relative.0"


def log_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every system log message beside its host's latest load reading at that moment."""
    store = event_store(spark, data_dir)
    body = F.col("body")
    messages = read_event_store(spark, store).filter(F.col("doc_type") == "syslog").select(
        "msg_id", "elem", J.as_string(J.member(body, "$['@source_host']")).alias("host"), "event_ts",
        J.as_string(J.member(body, "$['@message']")).alias("message"),
    )
    load = F.col("metrics")["shortterm-gauge"]
    loads = read_metric_store(spark, store).filter((F.col("doc_type") == LOAD_RECORDS) & load.isNotNull()).withColumn("load", load)
    found = latest_before(messages, loads, "host", "event_ts", ties=["msg_id", "elem"], values=["load"])
    return found.select(*messages.columns, F.col("state.event_ts").alias("load_ts"), F.col("state.load").alias("load"))


def ingest_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server log lines; store records by UTC date and quarantine the rest."""
    lines = table(spark, data_dir, "access_lines")
    out = run_path(spark, "ingest_access_logs", data_dir)
    with_event_date(access(spark, data_dir)).write.partitionBy("event_date").parquet(f"{out}/records")
    access_rejects(lines).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records").select(*ACCESS_COLUMNS)


def app_log_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level of every application log event, taken from the third word of its message."""
    return I.app_log_levels(events(spark, data_dir).filter(F.col("doc_type") == "Java"))


def epoch_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web access events timestamped from their own epoch-seconds time beside the ingest time."""
    return I.epoch_event_time(events(spark, data_dir).filter(F.col("doc_type") == "apacheAccess"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input per ingest job and reason."""
    raw = table(spark, data_dir, "raw_events")
    parts = [
        I.event_rejects(raw).select(F.lit("events").alias("source"), "reason"),
        I.collectd_rejects(raw).select(F.lit("collectd").alias("source"), "reason"),
        access_rejects(table(spark, data_dir, "access_lines")).select(
            F.lit("access").alias("source"), F.lit("unparseable").alias("reason")
        ),
        R.reading_rejects(table(spark, data_dir, "readings"), table(spark, data_dir, "sensors")).select(
            F.lit("readings").alias("source"), "reason"
        ),
    ]
    rejects = W.union_sources(parts)
    return rejects.groupBy("source", "reason").agg(F.count("*").alias("rejected"))


def enrich_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with each enabled plugin that reaches it through its scopes, once per plugin."""
    return E.enrich_scoped(
        events(spark, data_dir), table(spark, data_dir, "plugin_scopes"), table(spark, data_dir, "namespaces")
    )


# Record enrichers run by the chain job, in order.
DEFAULT_CHAIN = [
    ("level-from-message", E.level_from_message),
    ("epoch-time", E.time_from_epoch),
    ("status-class", E.strict_status),
    ("split-values", E.split_values),
]


def enrich_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted event through the stock record enrichers."""
    return E.enrich_chain(events(spark, data_dir), DEFAULT_CHAIN)


def event_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted events to the topic and archive sinks; return both sinks' contents."""
    table(spark, data_dir, "raw_events")
    out = work_path(spark, "event_fanout", data_dir)
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    jobs.run_event_fanout(I.event_rows(I.accepted_events(raw)), out)
    schema = "msg_id bigint, elem int, channel string, body string"
    topic = spark.read.schema(schema).json(f"{out}/topic").withColumn("sink", F.lit("topic"))
    archive = spark.read.schema(schema).parquet(f"{out}/archive").withColumn("sink", F.lit("archive"))
    return topic.unionByName(archive).select("sink", "msg_id", "elem", "channel", "body")


def csv_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows, read as a headerless CSV dataset, as ``employee`` events with text values."""
    rows = table(spark, data_dir, "employees")
    headerless = rows.toDF(*[f"_c{i}" for i in range(len(rows.columns))])
    return I.csv_to_events(headerless, ["id", "fname", "lname"], "employee")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web access and application log events, projected differently, unioned by column name."""
    ev = events(spark, data_dir)
    body = F.col("body")
    a = ev.filter(F.col("doc_type") == "apacheAccess").select(
        "msg_id", "elem", "doc_type",
        J.as_string(J.member(body, "$['clientIP']")).alias("client_ip"),
        J.as_integer(J.member(body, "$['bytes']")).alias("bytes"),
    )
    b = ev.filter(F.col("doc_type") == "Java").select(
        "msg_id", "elem", "doc_type",
        J.as_string(J.member(body, "$['level']")).alias("level"),
        J.as_integer(J.member(body, "$['httpStatus']")).alias("http_status"),
    )
    return W.union_sources([a, b]).select("msg_id", "elem", "doc_type", "client_ip", "bytes", "level", "http_status")


def approx_distinct_clients(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct client addresses per collection and day (HyperLogLog++ sketches)."""
    ev = events(spark, data_dir).filter(F.col("doc_type") == "apacheAccess")
    client = J.as_text(J.member(F.col("body"), "$['clientIP']"))
    return (
        ev.select("collection", "event_date", client.alias("client"))
        .filter(F.col("client").isNotNull())
        .groupBy("collection", "event_date")
        .agg(F.approx_count_distinct("client", relative_error).alias("distinct_clients"))
    )


def distinct_clients_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per collection and span of days, from stored daily summaries."""
    store = event_store(spark, data_dir)
    summarise_clients(spark, store)
    return distinct_clients_by_span(client_days(spark, store))


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document types, fields and field types seen in every collection's events."""
    return P.field_catalog(events(spark, data_dir))


def field_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default metrics of every field of the billing log: statistics for numbers, top terms otherwise."""
    return P.field_metrics(collection_events(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

ACCEPTED_EVENT_ROWS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT msg_id, elem, collection, doc_type, event_ts, event_date, CAST(body AS VARCHAR) AS body FROM events
"""

COLLECTD_METRIC_EVENTS_SQL = COLLECTD_RECORDS_SQL + """
SELECT msg_id, elem, collection, doc_type, event_ts, host, metrics FROM collectd_all WHERE reason IS NULL
"""

EVENTS_WITHOUT_COPIES_SQL = ACCEPTED_EVENTS_SQL + """
SELECT msg_id, elem, collection, doc_type, event_ts, event_date, CAST(body AS VARCHAR) AS body FROM events
QUALIFY row_number() OVER (PARTITION BY msg_id, elem) = 1
"""

SYSTEM_LOGS_WITH_LOAD_SQL = ACCEPTED_EVENTS_SQL + """
, loads AS (
    SELECT host, event_ts AS load_ts, msg_id AS load_id, elem AS load_elem, metrics['shortterm-gauge'] AS load
    FROM (""" + COLLECTD_RECORDS_SQL + """ SELECT * FROM collectd_all WHERE reason IS NULL)
    WHERE doc_type = 'load.load.relative.0' AND metrics['shortterm-gauge'] IS NOT NULL)
, messages AS (
    SELECT row_number() OVER () AS rid, msg_id, elem, event_ts,
           CASE WHEN json_type(body, '$."@source_host"') = 'VARCHAR' THEN json_extract_string(body, '$."@source_host"') END AS host,
           CASE WHEN json_type(body, '$."@message"') = 'VARCHAR' THEN json_extract_string(body, '$."@message"') END AS message
    FROM events WHERE doc_type = 'syslog')
SELECT m.msg_id, m.elem, m.host, m.event_ts, m.message, l.load_ts, l.load
FROM messages m LEFT JOIN loads l ON m.host = l.host AND l.load_ts <= m.event_ts
QUALIFY row_number() OVER (PARTITION BY m.rid ORDER BY l.load_ts DESC, l.load_id DESC, l.load_elem DESC) = 1
"""

PARSED_ACCESS_LINES_SQL = ACCESS_RECORDS_SQL + """
SELECT * FROM access
"""

APP_LOG_LEVELS_SQL = ACCEPTED_EVENTS_SQL + r"""
, msgs AS (
    SELECT msg_id, elem,
           CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN
                regexp_split_to_array(regexp_replace(json_extract_string(body, '$.message'), '^\s+|\s+$', '', 'g'), '\s+')
           END AS words,
           CASE WHEN json_type(body, '$.level') = 'VARCHAR' THEN json_extract_string(body, '$.level') END AS own_level
    FROM events WHERE doc_type = 'Java')
SELECT msg_id, elem, CASE WHEN len(words) >= 3 THEN words[3] ELSE own_level END AS level FROM msgs
"""

ACCESS_EVENT_TIMES_SQL = ACCEPTED_EVENTS_SQL + """
SELECT msg_id, elem, event_ts AS ingest_ts,
       CASE WHEN json_type(body, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract(body, '$.time') AS DOUBLE) <> 0
            THEN make_timestamp(CAST(CAST(json_extract_string(body, '$.time') AS DECIMAL(38, 6)) * 1000000 AS BIGINT))
       END AS event_time
FROM events WHERE doc_type = 'apacheAccess'
"""

_EVENT_REJECTS = ACCEPTED_EVENTS_SQL + """
, event_rejects AS (
    SELECT CASE WHEN NOT is_obj THEN 'bad_json' WHEN collection IS NULL THEN 'no_channel'
                WHEN doc_type IS NULL THEN 'no_type' END AS reason
    FROM classified)
"""

INGEST_REJECT_COUNTS_SQL = (
    _EVENT_REJECTS
    + ", collectd_part AS (" + COLLECTD_RECORDS_SQL.replace("WITH parsed AS", "SELECT * FROM (WITH parsed AS", 1)
    + " SELECT reason FROM collectd_all WHERE reason IS NOT NULL))"
    + ", access_part AS (" + ACCESS_RECORDS_SQL.replace("WITH trimmed AS", "SELECT * FROM (WITH trimmed AS", 1)
    + " SELECT 'unparseable' AS reason FROM access_rejects))"
    + ", readings_part AS (" + STORED_READINGS_SQL.replace("WITH joined AS", "SELECT * FROM (WITH joined AS", 1)
    + " SELECT reason FROM classified WHERE reason IS NOT NULL))"
    + """
SELECT 'events' AS source, reason, count(*) AS rejected FROM event_rejects WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'collectd', reason, count(*) FROM collectd_part GROUP BY reason
UNION ALL SELECT 'access', reason, count(*) FROM access_part GROUP BY reason
UNION ALL SELECT 'readings', reason, count(*) FROM readings_part GROUP BY reason
"""
)

PLUGINS_REACHING_EVENTS_SQL = ACCEPTED_EVENTS_SQL + """
, scopes AS (
    SELECT plugin_id, plugin_name, scope_kind, scope_id, unnest(doc_types) AS doc_type FROM plugin_scopes WHERE enabled)
, reach AS (
    SELECT DISTINCT s.doc_type, n.collection_id AS collection, s.plugin_id, s.plugin_name
    FROM scopes s JOIN namespaces n ON
         (s.scope_kind = 'collection' AND s.scope_id = n.collection_id)
      OR (s.scope_kind = 'application' AND s.scope_id = n.application_id)
      OR (s.scope_kind = 'group' AND s.scope_id = n.group_id)
      OR (s.scope_kind = 'tenant' AND s.scope_id = n.tenant_id)
    UNION
    SELECT doc_type, scope_id, plugin_id, plugin_name FROM scopes WHERE scope_kind = 'collection')
SELECT e.msg_id, e.elem, r.plugin_id, r.plugin_name
FROM events e JOIN reach r ON e.doc_type = r.doc_type AND e.collection = r.collection
"""

EMPLOYEE_EVENTS_SQL = """
SELECT 'employee' AS doc_type,
       '{"docType":"employee"'
       || CASE WHEN id IS NULL THEN '' ELSE ',"id":' || to_json(id) END
       || CASE WHEN fname IS NULL THEN '' ELSE ',"fname":' || to_json(fname) END
       || CASE WHEN lname IS NULL THEN '' ELSE ',"lname":' || to_json(lname) END
       || '}' AS body
FROM employees
"""

ACCESS_AND_APP_LOG_UNION_SQL = ACCEPTED_EVENTS_SQL + """
SELECT msg_id, elem, doc_type,
       CASE WHEN json_type(body, '$.clientIP') = 'VARCHAR' THEN json_extract_string(body, '$.clientIP') END AS client_ip,
       CASE WHEN json_type(body, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.bytes') AS BIGINT) END AS bytes,
       CAST(NULL AS VARCHAR) AS level, CAST(NULL AS BIGINT) AS http_status
FROM events WHERE doc_type = 'apacheAccess'
UNION ALL
SELECT msg_id, elem, doc_type, NULL, NULL,
       CASE WHEN json_type(body, '$.level') = 'VARCHAR' THEN json_extract_string(body, '$.level') END,
       CASE WHEN json_type(body, '$.httpStatus') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.httpStatus') AS BIGINT) END
FROM events WHERE doc_type = 'Java'
"""

EVENT_COPIES_PER_SINK_SQL = ACCEPTED_EVENTS_SQL + """
SELECT sink, msg_id, elem, collection AS channel, CAST(body AS VARCHAR) AS body
FROM events, (VALUES ('topic'), ('archive')) s(sink)
"""

_EVENT_FIELDS = """
, nodes AS (
    SELECT e.rid, e.collection, e.doc_type, replace(substr(t.fullkey, 3), '"', '') AS field, t.type, t.value
    FROM (SELECT row_number() OVER () AS rid, * FROM {events}) e, json_tree(e.body) t
    WHERE t.fullkey <> '$' AND strpos(t.fullkey, '[') = 0 AND t.type <> 'NULL')
, typed AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN 'long' WHEN type = 'DOUBLE' THEN 'double'
                   WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'BOOLEAN' THEN 'boolean'
                   WHEN type = 'OBJECT' THEN 'object' WHEN type = 'ARRAY' THEN 'array' END AS json_type
    FROM nodes)
"""

EVENT_FIELD_TYPES_SQL = ACCEPTED_EVENTS_SQL + _EVENT_FIELDS.format(events="events") + """
SELECT collection, doc_type, field, json_type AS type, count(*) AS doc_count FROM typed GROUP BY 1, 2, 3, 4
"""

BILLING_FIELD_METRICS_SQL = ACCEPTED_EVENTS_SQL + _EVENT_FIELDS.format(events="billing") + """
, terms AS (
    SELECT doc_type, field,
           unnest(list_distinct(regexp_extract_all(lower(CASE WHEN type = 'VARCHAR' THEN json_extract_string(value, '$')
                                                               ELSE CAST(value AS VARCHAR) END), """ + TOKEN_REGEX_SQL + """))) AS term
    FROM typed WHERE json_type IN ('string', 'boolean'))
, term_counts AS (SELECT doc_type, field, term, count(*) AS count FROM terms GROUP BY 1, 2, 3)
SELECT doc_type, field, 'numeric' AS kind, CAST(NULL AS VARCHAR) AS term, count(*) AS count,
       min(CAST(value AS DOUBLE)) AS min, max(CAST(value AS DOUBLE)) AS max, avg(CAST(value AS DOUBLE)) AS avg
FROM typed WHERE json_type IN ('long', 'double') GROUP BY 1, 2
UNION ALL
SELECT doc_type, field, 'term', term, count, NULL, NULL, NULL FROM term_counts
QUALIFY row_number() OVER (PARTITION BY doc_type, field ORDER BY count DESC, term) <= 10
"""
