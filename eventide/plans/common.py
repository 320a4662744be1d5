"""Shared inputs of the ready-made jobs: tables of a data folder and standard scopes."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import ingest as I
from eventide.operators import readings as R
from eventide.operators import search as S
from eventide.operators.access_logs import access_records
from eventide.operators.series import Buckets, utc
from eventide.session import mark, path_exists, read_table, use_utc, work_path
from eventide.sources.event_store import read_event_store
from eventide.sources.reading_store import read_readings
from eventide.sources.tables import TABLE_SCHEMAS
from eventide.streaming import jobs

# The busiest log collection and the parameters of the standard reports.
BILLING_LOGS = "billing-api-logs"
BILLING_SENSORS = "billing-api-sensors"
DAY_RANGE = Buckets(utc("2024-03-09T06:00:00"), utc("2024-03-09T16:00:00"))
TWO_DAYS = Buckets(utc("2024-03-09T00:00:00"), utc("2024-03-11T00:00:00"))
MORNING_HOUR = Buckets(utc("2024-03-09T06:00:00"), utc("2024-03-09T07:00:00"))


# Tables whose rows grow with the data and carry per-row parsing work.
FACT_TABLES = {"raw_events", "access_lines", "readings", "conn_lines", "ratings"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name, spread=name in FACT_TABLES, schema=TABLE_SCHEMAS.get(name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the posted messages, bodies as VARIANT."""
    return I.accepted_events(table(spark, data_dir, "raw_events"))


_INGEST = threading.Lock()


def _take_in(spark: SparkSession, data_dir: str, name: str, ingest: Callable[[str], None], unless_filled: bool) -> str:
    """Run an ingest job over what arrived since its last run; returns its store's folder.

    One run at a time: callers in other threads wait for it.  On a cluster it is a job of its own.
    """
    use_utc(spark)
    out = work_path(spark, name, data_dir)
    filled = f"{out}/_filled"
    with _INGEST:
        if not (unless_filled and path_exists(spark, filled)):
            ingest(out)
            mark(spark, filled)
    return out


def take_in_messages(spark: SparkSession, data_dir: str, unless_filled: bool = False) -> str:
    """Bring the event store up to date with the posted messages."""

    def ingest(out: str) -> None:
        jobs.run_ingest_events(jobs.stream_table(spark, data_dir, "raw_events", I.RAW_EVENT_SCHEMA), out)

    return _take_in(spark, data_dir, "event_store", ingest, unless_filled)


def take_in_readings(spark: SparkSession, data_dir: str, unless_filled: bool = False) -> str:
    """Bring the reading store up to date with the posted sensor readings."""

    def ingest(out: str) -> None:
        jobs.run_ingest_readings(jobs.stream_table(spark, data_dir, "readings", R.READING_SCHEMA), table(spark, data_dir, "sensors"), out)

    return _take_in(spark, data_dir, "reading_store", ingest, unless_filled)


def event_store(spark: SparkSession, data_dir: str) -> str:
    """The event store's folder.  Searches only read it; the very first one has it filled."""
    use_utc(spark)
    out = work_path(spark, "event_store", data_dir)
    return out if path_exists(spark, f"{out}/_filled") else take_in_messages(spark, data_dir, unless_filled=True)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same events as :func:`events`, read from the store, which is partitioned by collection and date."""
    return read_event_store(spark, event_store(spark, data_dir))


def collection_events(
    spark: SparkSession, data_dir: str, collection: str = BILLING_LOGS, doc_type: str | None = None, within: Buckets | None = None
) -> DataFrame:
    """Stored events of one collection, and of the closed time range ``within`` if given; other partitions aren't read."""
    found = S.scope_events(
        stored_events(spark, data_dir), table(spark, data_dir, "namespaces"), collection_name=collection, doc_type=doc_type
    )
    return S.time_range_filter(found, within.start, within.end) if within else found


def collectd(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.collectd_records(table(spark, data_dir, "raw_events"))


def access(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_records(table(spark, data_dir, "access_lines"))


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading store's rows.  Reports only read the store; the very first one has it filled."""
    use_utc(spark)
    out = work_path(spark, "reading_store", data_dir)
    return read_readings(spark, out if path_exists(spark, f"{out}/_filled") else take_in_readings(spark, data_dir, unless_filled=True))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).
# An independent statement of the accepted events, for checking the Spark jobs.

ACCEPTED_EVENTS_SQL = r"""
WITH parsed AS (
    SELECT msg_id, received_at, query_channel,
           CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM raw_events
), array_items AS (
    SELECT msg_id, received_at, query_channel, j,
           CAST(unnest(range(CAST(json_array_length(j) AS BIGINT))) AS INTEGER) AS elem
    FROM parsed WHERE json_type(j) = 'ARRAY'
), items AS (
    SELECT msg_id, received_at, query_channel, elem, json_extract(j, '$[' || elem || ']') AS item
    FROM array_items
    UNION ALL
    SELECT msg_id, received_at, query_channel, 0, j FROM parsed WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT msg_id, received_at, query_channel, NULL, NULL FROM parsed
    WHERE j IS NULL OR json_type(j) NOT IN ('OBJECT', 'ARRAY')
), flagged AS (
    SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS is_obj,
           coalesce(json_type(item) = 'OBJECT' AND json_extract(item, '$.dsnames') IS NOT NULL, false) AS is_collectd
    FROM items
), classified AS (
    SELECT msg_id, elem, item, is_obj,
        coalesce(
            nullif(query_channel, ''),
            CASE WHEN json_type(item, '$.channel') = 'VARCHAR'
                 THEN nullif(json_extract_string(item, '$.channel'), '') END,
            CASE WHEN json_type(item, '$."@fields".channel[0]') = 'VARCHAR'
                 THEN nullif(json_extract_string(item, '$."@fields".channel[0]'), '') END) AS collection,
        coalesce(
            CASE WHEN json_type(item, '$.docType') = 'VARCHAR'
                 THEN nullif(json_extract_string(item, '$.docType'), '') END,
            CASE WHEN json_type(item, '$."@type"') = 'VARCHAR'
                 THEN nullif(json_extract_string(item, '$."@type"'), '') END) AS doc_type,
        coalesce(
            CASE WHEN json_type(item, '$."@timestamp"') = 'VARCHAR'
                 THEN try_cast(replace(json_extract_string(item, '$."@timestamp"'), 'Z', '') AS TIMESTAMP) END,
            date_trunc('second', received_at)) AS event_ts
    FROM flagged WHERE NOT is_collectd
), events AS (
    SELECT msg_id, elem, collection, doc_type, event_ts, CAST(event_ts AS DATE) AS event_date, item AS body
    FROM classified
    WHERE is_obj AND collection IS NOT NULL AND doc_type IS NOT NULL
), billing AS (
    SELECT e.* FROM events e JOIN namespaces n ON e.collection = n.collection_id
    WHERE n.collection_name = 'billing-api-logs'
)"""

# Lower-cased word tokens, the same rule as the Spark tokenizer.
TOKEN_REGEX_SQL = r"'[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'"

# collectd records inside array payloads, with their routing and completeness.
COLLECTD_RECORDS_SQL = r"""
WITH parsed AS (
    SELECT msg_id, query_channel, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM raw_events
), array_items AS (
    SELECT msg_id, query_channel, j, CAST(unnest(range(CAST(json_array_length(j) AS BIGINT))) AS INTEGER) AS elem
    FROM parsed WHERE json_type(j) = 'ARRAY'
), records AS (
    SELECT row_number() OVER () AS rid, msg_id, query_channel, elem, json_extract(j, '$[' || elem || ']') AS item
    FROM array_items
), collectd AS (
    SELECT * FROM records WHERE json_type(item) = 'OBJECT' AND json_extract(item, '$.dsnames') IS NOT NULL
), fields AS (
    SELECT rid, msg_id, elem, item,
        coalesce(nullif(query_channel, ''),
                 CASE WHEN json_type(item, '$.channel') = 'VARCHAR'
                      THEN nullif(json_extract_string(item, '$.channel'), '') END) AS collection,
        list_bool_or([
            json_type(item, '$.' || f) IS NULL OR json_type(item, '$.' || f) = 'NULL'
            OR (json_type(item, '$.' || f) = 'VARCHAR' AND json_extract_string(item, '$.' || f) = '')
            OR (json_type(item, '$.' || f) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND TRY_CAST(json_extract(item, '$.' || f) AS DOUBLE) = 0)
            FOR f IN ['plugin', 'plugin_instance', 'type', 'type_instance', 'time']]) AS missing
    FROM collectd
), entries AS (
    SELECT rid, i, json_extract_string(item, '$.dsnames[' || i || ']') || '-' || json_extract_string(item, '$.dstypes[' || i || ']') AS k,
           CASE WHEN json_type(item, '$.values[' || i || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(item, '$.values[' || i || ']') AS DOUBLE) END AS v
    FROM (
        SELECT rid, item, unnest(range(CAST(least(
            coalesce(json_array_length(item, '$.dsnames'), 0),
            coalesce(json_array_length(item, '$.dstypes'), 0),
            coalesce(json_array_length(item, '$.values'), 0)) AS BIGINT))) AS i
        FROM fields WHERE json_type(item, '$.dsnames') = 'ARRAY' AND json_type(item, '$.dstypes') = 'ARRAY'
                      AND json_type(item, '$.values') = 'ARRAY')
), last_entries AS (
    SELECT rid, k, v FROM entries WHERE k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rid, k ORDER BY i DESC) = 1
), maps AS (
    SELECT rid, map_from_entries(list({'k': k, 'v': v})) AS metrics FROM last_entries GROUP BY rid
), collectd_all AS (
    SELECT f.msg_id, f.elem, f.collection,
           concat_ws('.', json_extract_string(item, '$.plugin'), json_extract_string(item, '$.type'),
                     json_extract_string(item, '$.type_instance'), json_extract_string(item, '$.plugin_instance')) AS doc_type,
           make_timestamp(CAST(TRY_CAST(json_extract_string(item, '$.time') AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) AS event_ts,
           CASE WHEN json_type(item, '$.host') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(item, '$.host') END AS host,
           coalesce(m.metrics, MAP {}) AS metrics,
           CASE WHEN f.collection IS NULL THEN 'no_channel' WHEN f.missing THEN 'missing_field' END AS reason
    FROM fields f LEFT JOIN maps m ON m.rid = f.rid
)"""

# Stored sensor readings and the reason a reading is refused.
STORED_READINGS_SQL = r"""
WITH joined AS (
    SELECT r.*, s.sensor_id AS known, s.sensor_name || '--|--' || s.measurement AS registry_name
    FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
), classified AS (
    SELECT *,
        CASE WHEN channel IS NULL OR channel = '' THEN 'no_channel'
             WHEN sensor_id IS NULL OR sensor_id = '' THEN 'no_sensor'
             WHEN time_of_measurement IS NULL OR time_of_measurement = 0 THEN 'no_time'
             WHEN known IS NULL THEN 'unknown_sensor' END AS reason,
        make_timestamp(CAST(floor(time_of_measurement) AS BIGINT) * 1000000) AS measured
    FROM joined
), stored AS (
    SELECT arrival_seq, registry_name AS sensor_name, sensor_id AS id, CAST(measured AS DATE) AS date,
           measured AS measurement_time, measurement_value
    FROM classified WHERE reason IS NULL
)"""

# Parsed combined-format access log lines.
ACCESS_RECORDS_SQL = r"""
WITH trimmed AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\s+$', '') AS t FROM access_lines
), matched AS (
    SELECT *, regexp_extract(t,
        '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$',
        ['client', 'ident', 'usr', 'ts', 'req', 'status', 'bytes', 'ref', 'agent']) AS g,
        regexp_matches(t,
        '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"$') AS ok
    FROM trimmed
), typed AS (
    SELECT *, CASE WHEN ok THEN timezone('UTC', try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z')) END AS event_ts,
           strpos(g.req, ' ') AS first_space, length(g.req) - strpos(reverse(g.req), ' ') + 1 AS last_space
    FROM matched
), access AS (
    SELECT file_name, line_no, g.client AS client_ip, g.ident AS ident, g.usr AS remote_user, event_ts,
           CASE WHEN g.req = '-' THEN NULL WHEN first_space > 0 THEN substr(g.req, 1, first_space - 1) ELSE g.req END AS method,
           CASE WHEN g.req <> '-' AND first_space > 0 THEN substr(g.req, first_space + 1, greatest(last_space - first_space - 1, 0)) END AS path,
           CASE WHEN g.req <> '-' AND first_space > 0 THEN substr(g.req, last_space + 1) END AS protocol,
           TRY_CAST(g.status AS INTEGER) AS status,
           CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes,
           g.ref AS referer, replace(g.agent, '\"', '"') AS user_agent
    FROM typed WHERE ok AND event_ts IS NOT NULL
), access_rejects AS (
    SELECT file_name, line_no, line FROM typed WHERE NOT ok OR event_ts IS NULL
)"""
