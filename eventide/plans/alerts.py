"""Alert and live dashboard jobs, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.tokens import matches_any
from eventide.operators import alerts as A
from eventide.operators import ingest as I
from eventide.operators import search as S
from eventide.operators.incidents import alert_incidents as alert_incident_runs
from eventide.plans.common import (
    ACCEPTED_EVENTS_SQL, BILLING_LOGS, COLLECTD_RECORDS_SQL, TOKEN_REGEX_SQL, collectd, events, table,
)
from eventide.session import work_path
from eventide.streaming import jobs


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule over every 15-second window of events and collectd metrics."""
    ev = A.alert_events(events(spark, data_dir), collectd(spark, data_dir))
    return A.evaluate_alerts(ev, table(spark, data_dir, "alert_rules"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outage: every rule's unbroken runs of firing windows."""
    return alert_incident_runs(evaluate_alerts(spark, data_dir), table(spark, data_dir, "alert_rules"))


def alert_stream(spark: SparkSession, data_dir: str, lateness_seconds: int = 6 * 3600) -> DataFrame:
    """The rules evaluated on the event stream; returns every alert appended so far."""
    rules = table(spark, data_dir, "alert_rules")
    out = work_path(spark, "alert_stream", data_dir)
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    jobs.run_alert_stream(raw, rules, out, lateness_seconds=lateness_seconds)
    return jobs.read_alerts(spark, out)


def live_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-size points per 15-second interval of the billing access log stream."""
    namespaces = table(spark, data_dir, "namespaces")
    out = work_path(spark, "live_metric", data_dir)
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    stream = S.scope_events(
        I.accepted_events(raw), namespaces, collection_name=BILLING_LOGS, doc_type="apacheAccess"
    )
    t = jobs.run_live_metric(stream, S.field_number("bytes"), out)
    avg = F.when(F.col("count") > 0, F.col("sum") / F.col("count"))
    return t.read(spark).select("window_start", "doc_count", "count", "min", "max", avg.alias("avg"))


def live_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing application log lines matching 'Pool TIMEOUT' per 15-second interval of the live stream."""
    namespaces = table(spark, data_dir, "namespaces")
    out = work_path(spark, "live_match_count", data_dir)
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    stream = S.scope_events(I.accepted_events(raw), namespaces, collection_name=BILLING_LOGS, doc_type="Java")
    hit = F.when(matches_any(S.field_tokens("message"), "Pool TIMEOUT"), F.lit(1.0))
    t = jobs.run_live_metric(stream, hit, out)
    return t.read(spark).select("window_start", "doc_count", F.col("count").alias("match_count"))


def live_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent client addresses of billing access events per 15-second interval of the live stream."""
    namespaces = table(spark, data_dir, "namespaces")
    out = work_path(spark, "live_top_clients", data_dir)
    raw = jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA)
    stream = S.scope_events(I.accepted_events(raw), namespaces, collection_name=BILLING_LOGS, doc_type="apacheAccess")
    t = jobs.run_live_terms(stream, S.field_tokens("clientIP"), out)
    return jobs.live_top_terms(spark, t, k=10).select("window_start", "term", "count", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

def _tokens(text: str) -> str:
    return "regexp_extract_all(lower(" + text + "), " + TOKEN_REGEX_SQL + ")"


_PATH = """'$."' || r.field || '"'"""

FIRING_ALERT_WINDOWS_SQL = ACCEPTED_EVENTS_SQL + """
, metric_events AS (""" + COLLECTD_RECORDS_SQL.replace("WITH parsed AS", "SELECT * FROM (WITH parsed AS", 1) + """
    SELECT collection, doc_type, event_ts, CAST(to_json(metrics) AS JSON) AS body FROM collectd_all WHERE reason IS NULL))
, alert_events AS (
    SELECT collection, doc_type, event_ts, body FROM events
    UNION ALL SELECT * FROM metric_events)
, scoped AS (
    SELECT r.rule_id, make_timestamp(epoch_us(e.event_ts) // 15000000 * 15000000) AS window_start,
           CASE WHEN json_type(e.body, """ + _PATH + """) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract(e.body, """ + _PATH + """) AS DOUBLE) END AS x,
           CASE WHEN json_type(e.body, """ + _PATH + """) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                THEN json_extract_string(e.body, """ + _PATH + """) END AS text,
           r.kind, r.search_term, r.field_key
    FROM alert_events e JOIN alert_rules r
      ON e.doc_type = r.doc_type AND (r.collection_id IS NULL OR e.collection = r.collection_id))
, with_hits AS (
    SELECT *, CASE
        WHEN kind = 'search_term' THEN len(""" + _tokens("search_term") + """) = 0
             OR coalesce(list_has_any(""" + _tokens("text") + ", " + _tokens("search_term") + """), false)
        WHEN kind = 'term' THEN coalesce(list_contains(""" + _tokens("text") + """, field_key), false)
        ELSE false END AS hit
    FROM scoped)
, windows AS (
    SELECT rule_id, window_start, count(x) AS n, min(x) AS mn, max(x) AS mx, avg(x) AS av, sum(x) AS sm,
           stddev_pop(x) AS sd, count(*) FILTER (WHERE hit) AS hits
    FROM with_hits GROUP BY 1, 2)
, stats AS (
    SELECT w.*, r.kind, r.threshold, coalesce(nullif(trim(r.condition), ''), '>') AS cond,
           CASE coalesce(CASE WHEN r.kind = 'relative' THEN r.field_key ELSE r.statistic END, '')
                WHEN 'min' THEN mn WHEN 'max' THEN mx WHEN 'avg' THEN av WHEN 'sum' THEN sm
                WHEN 'count' THEN CAST(n AS DOUBLE) WHEN 'std_deviation' THEN sd END AS stat
    FROM windows w JOIN alert_rules r USING (rule_id))
, observed AS (
    SELECT s.rule_id, s.window_start, s.threshold, s.cond,
           CASE WHEN s.kind = 'numeric' THEN s.stat
                WHEN s.kind IN ('search_term', 'term') THEN CAST(s.hits AS DOUBLE)
                WHEN s.kind = 'relative' THEN s.stat - p.stat END AS observed
    FROM stats s LEFT JOIN stats p
      ON s.kind = 'relative' AND p.rule_id = s.rule_id AND p.window_start = s.window_start - INTERVAL 15 SECOND)
SELECT rule_id, window_start, window_start + INTERVAL 15 SECOND AS window_end, observed, threshold FROM observed
WHERE CASE cond WHEN '>' THEN observed > threshold WHEN '>=' THEN observed >= threshold
                WHEN '<' THEN observed < threshold WHEN '<=' THEN observed <= threshold
                WHEN '=' THEN observed = threshold WHEN '==' THEN observed = threshold END
"""

ALERT_INCIDENTS_SQL = "WITH firing AS (SELECT * FROM (" + FIRING_ALERT_WINDOWS_SQL + """))
, numbered AS (
    SELECT *, window_start - to_seconds(15 * row_number() OVER (PARTITION BY rule_id ORDER BY window_start)) AS run FROM firing)
SELECT rule_id, min(window_start) AS started_at, any_value(alert_name) AS alert_name, max(window_end) AS ended_at,
       count(*) AS windows, CASE WHEN any_value(trim(coalesce(condition, ''))) = '<' THEN min(observed) ELSE max(observed) END AS peak
FROM numbered JOIN alert_rules USING (rule_id) GROUP BY rule_id, run
"""

BILLING_RESPONSE_SIZE_PER_INTERVAL_SQL = ACCEPTED_EVENTS_SQL + """
, vals AS (
    SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start,
           CASE WHEN json_type(body, '$.bytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.bytes') AS DOUBLE) END AS v
    FROM billing WHERE doc_type = 'apacheAccess')
SELECT window_start, count(*) AS doc_count, count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS avg
FROM vals GROUP BY window_start
"""

BILLING_TIMEOUT_MATCHES_PER_INTERVAL_SQL = ACCEPTED_EVENTS_SQL + """
SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start, count(*) AS doc_count,
       count(*) FILTER (WHERE list_has_any(""" + _tokens(
    "CASE WHEN json_type(body, '$.message') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
    "THEN json_extract_string(body, '$.message') END"
) + """, ['pool', 'timeout'])) AS match_count
FROM billing WHERE doc_type = 'Java' GROUP BY 1
"""

BILLING_TOP_CLIENTS_PER_INTERVAL_SQL = ACCEPTED_EVENTS_SQL + """
, terms AS (
    SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start,
           unnest(list_distinct(""" + _tokens(
    "CASE WHEN json_type(body, '$.clientIP') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
    "THEN json_extract_string(body, '$.clientIP') END"
) + """)) AS term
    FROM billing WHERE doc_type = 'apacheAccess')
, counted AS (SELECT window_start, term, count(*) AS count FROM terms GROUP BY 1, 2)
SELECT window_start, term, count,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, term) AS INTEGER) AS rank
FROM counted QUALIFY rank <= 10
"""
