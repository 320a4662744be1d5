"""Search, facet and time-series jobs over the events of a collection."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.tokens import matches_any
from eventide.operators import facets as FA
from eventide.operators import requests as R
from eventide.operators import search as S
from eventide.operators import series as TS
from eventide.plans.common import (
    ACCEPTED_EVENTS_SQL, BILLING_LOGS, DAY_RANGE, MORNING_HOUR, TOKEN_REGEX_SQL, TWO_DAYS, collection_events, stored_events, table,
)

RANK_QUERY = "pool timeout gateway"
COUNT_QUERY = "Pool TIMEOUT"


def _billing(spark, data_dir, doc_type=None, within=None):
    return collection_events(spark, data_dir, BILLING_LOGS, doc_type, within)


def time_range_filter(spark: SparkSession, data_dir: str, start: datetime | None = DAY_RANGE.start,
                      end: datetime | None = DAY_RANGE.end, now: datetime | None = None) -> DataFrame:
    """Billing log events in a closed time range (default 06:00-16:00 on 9 March; without bounds the 5 minutes before ``now``)."""
    return S.time_range_filter(_billing(spark, data_dir), start, end, now=now).select("msg_id", "elem", "event_ts")


def calendar_range_filter(spark: SparkSession, data_dir: str, now: datetime = TS.utc("2024-03-10T13:20:00")) -> DataFrame:
    """Billing log events per calendar preset (this/last hour, day, week, month; trailing spans) relative to ``now``."""
    return S.calendar_range_filter(_billing(spark, data_dir), now).select("preset", "msg_id", "elem", "event_ts")


def time_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing log events in each of 20 equal time buckets, zero for empty buckets."""
    return TS.count_series(_billing(spark, data_dir, within=DAY_RANGE), F.col("event_ts"), DAY_RANGE, "doc_count")


def numeric_stats_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-size statistics of billing access events in 20 time buckets (flagship chart)."""
    ev = _billing(spark, data_dir, "apacheAccess", DAY_RANGE)
    return TS.numeric_stats_series(ev, F.col("event_ts"), S.field_number("bytes"), DAY_RANGE)


def match_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing application log lines sharing a word with 'Pool TIMEOUT', per time bucket."""
    return S.match_count_series(_billing(spark, data_dir, "Java", DAY_RANGE), "message", COUNT_QUERY, DAY_RANGE)


def term_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent client addresses of billing access events within each time bucket."""
    ev = _billing(spark, data_dir, "apacheAccess", DAY_RANGE)
    return TS.term_count_series(ev, F.col("event_ts"), S.field_tokens("clientIP"), DAY_RANGE)


def numeric_stats_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-size statistics of billing access events over one closed hour."""
    ev = _billing(spark, data_dir, "apacheAccess", MORNING_HOUR)
    return TS.numeric_stats_point(ev, F.col("event_ts"), S.field_number("bytes"), MORNING_HOUR.start, MORNING_HOUR.end)


def match_count_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing application log lines matching 'Pool TIMEOUT' over one closed hour."""
    ev = _billing(spark, data_dir, "Java", MORNING_HOUR)
    return S.match_count_point(ev, "message", COUNT_QUERY, MORNING_HOUR.start, MORNING_HOUR.end)


def term_count_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent client addresses of billing access events over one closed hour."""
    ev = _billing(spark, data_dir, "apacheAccess", MORNING_HOUR)
    return TS.top_terms(S.field_tokens("clientIP"), ev).select(F.col("rank").cast("int"), "term", "count")


def pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response size (x) against timeout-matching log lines (y) per bucket.

    Both series come from the same events, so they are computed by one
    conditional aggregation over one scan rather than joined.
    """
    ev = _billing(spark, data_dir, within=DAY_RANGE).filter(F.col("doc_type").isin("apacheAccess", "Java"))
    x = F.when(F.col("doc_type") == "apacheAccess", S.field_number("bytes"))
    y = (F.col("doc_type") == "Java") & matches_any(S.field_tokens("message"), COUNT_QUERY)
    per = (
        ev.select(DAY_RANGE.index(F.col("event_ts")).alias("bucket"), x.alias("x"), y.alias("y"))
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.avg("x").alias("x"), F.count_if("y").alias("y"))
    )
    return TS.fill_buckets(spark, DAY_RANGE, per).select(
        DAY_RANGE.label(F.col("bucket")).alias("bucket_start"), "x", F.coalesce(F.col("y"), F.lit(0)).alias("y")
    )


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's last available point of the top-client series (pie chart data)."""
    return TS.latest_per_series(term_count_series(spark, data_dir))


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-client series stacked within each bucket, as running totals and percentage shares."""
    return TS.stack_series(term_count_series(spark, data_dir))


def _java_two_days(spark, data_dir):
    return _billing(spark, data_dir, "Java", TWO_DAYS)


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most relevant billing application log lines for 'pool timeout gateway'."""
    return S.search_ranked(_java_two_days(spark, data_dir), "message", RANK_QUERY)


def search_page(spark: SparkSession, data_dir: str, offset: int = 10) -> DataFrame:
    """The second page (hits 11-20) of the same search."""
    return S.search_ranked(_java_two_days(spark, data_dir), "message", RANK_QUERY, offset=offset)


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of billing application log lines matching the search, independent of paging."""
    return S.hit_count(_java_two_days(spark, data_dir), "message", RANK_QUERY)


def terms_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten level tokens found in the most billing application log events."""
    return FA.terms_facet(_billing(spark, data_dir, "Java"), "level").select(
        F.col("rank").cast("int"), "term", "doc_count"
    )


DEFAULT_FACETS = FA.default_facets(None) + FA.default_facets("apacheAccess")


def facet_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default facets of an untyped billing search (type, time) and of access logs (status), in one pass."""
    ev = _billing(spark, data_dir, within=DAY_RANGE)
    return FA.facet_set(ev, DEFAULT_FACETS, DAY_RANGE)


def text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing application log lines sharing a word with 'Résumé UPLOAD', in any case."""
    return S.text_match(_billing(spark, data_dir, "Java"), "message", "Résumé UPLOAD").select("msg_id", "elem")


def text_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing events with any value, at any depth, sharing a word with 'timeout 203.0.113.77'."""
    return S.text_match_all(_billing(spark, data_dir), "timeout 203.0.113.77").select("msg_id", "elem")


def term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing access events with status token 200 from client 203.0.113.77."""
    ev = _billing(spark, data_dir, "apacheAccess")
    return S.term_filter(ev, [("http_status", "200"), ("clientIP", "203.0.113.77")]).select("msg_id", "elem")


def search_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full request on the billing log: application errors mentioning a timeout in the day range,
    with the best page of hits, the total and level and time facets."""
    request = R.SearchRequest(
        collection=BILLING_LOGS,
        doc_type="Java",
        start=DAY_RANGE.start,
        end=DAY_RANGE.end,
        match="timeout pool",
        search_field="message",
        filters=[("level", "error")],
        facets=[
            {"scope": "Java", "doc_type": None, "facet": "level", "kind": "terms", "field": "level"},
            {"scope": "Java", "doc_type": None, "facet": "time", "kind": "time"},
        ],
    )
    return R.search_request(stored_events(spark, data_dir), table(spark, data_dir, "namespaces"), request)


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best timeout hits of the billing application log as flat display rows."""
    return R.flatten_hits(S.ranked_page(_java_two_days(spark, data_dir), "message", RANK_QUERY))


def scope_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application log events of every collection of the billing-api application."""
    return S.scope_events(
        stored_events(spark, data_dir), table(spark, data_dir, "namespaces"), application_name="billing-api", doc_type="Java"
    ).select("msg_id", "elem", "collection")


def configured_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facet configured for each tenant over the events of two days: top terms, time buckets, numeric ranges."""
    found = S.time_range_filter(stored_events(spark, data_dir), TWO_DAYS.start, TWO_DAYS.end)
    return FA.configured_facets(found, table(spark, data_dir, "facets"), table(spark, data_dir, "namespaces"), TWO_DAYS)


def facet_set_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's events per configured numeric interval of a field."""
    return FA.numeric_range_facets(
        stored_events(spark, data_dir), table(spark, data_dir, "facets"), table(spark, data_dir, "namespaces"), TWO_DAYS
    )


OUTAGE_QUERY = "timeout REFUSED exhausted"


def concurrent_searches(spark: SparkSession, data_dir: str, at_once: int = 16) -> DataFrame:
    """Every application's ten best log lines for an outage query, each searched by a request of its own.

    The requests run side by side, as those of many users do.  They only read the
    event store, so none waits for another or for new events being stored.
    """
    namespaces = table(spark, data_dir, "namespaces")
    applications = namespaces.select("application_id", "application_name").distinct().collect()

    def answer(application) -> list[tuple]:
        mine = namespaces.filter(F.col("application_id") == application["application_id"])
        events = S.in_collections(stored_events(spark, data_dir).filter(F.col("doc_type") == "Java"), mine)
        hits = S.search_ranked(S.time_range_filter(events, TWO_DAYS.start, TWO_DAYS.end), "message", OUTAGE_QUERY)
        return [(application["application_id"], h["rank"], application["application_name"], h["msg_id"], h["elem"], h["score"]) for h in hits.collect()]

    with ThreadPoolExecutor(at_once) as pool:
        answers = [row for rows in pool.map(inheritable_thread_target(spark)(answer), applications) for row in rows]
    schema = "application_id string, rank int, application_name string, msg_id bigint, elem int, score double"
    return spark.createDataFrame(answers, schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

_DAY_START_US = 1709964000 * 1_000_000  # 2024-03-09T06:00:00Z
_DAY_WIDTH_US = 1800 * 1_000_000  # ten hours in twenty buckets
_HOUR_FILTER = "event_ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-09 07:00:00'"
_IN_DAY = f"epoch_us(event_ts) >= {_DAY_START_US} AND epoch_us(event_ts) < {_DAY_START_US + 20 * _DAY_WIDTH_US}"
_BUCKET = f"(epoch_us(event_ts) - {_DAY_START_US}) // {_DAY_WIDTH_US}"
_LABEL = f"make_timestamp({_DAY_START_US} + b.range * {_DAY_WIDTH_US})"


def _leaf_text_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(body, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
        f"THEN json_extract_string(body, '{path}') END"
    )


def _tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {TOKEN_REGEX_SQL})"


_NUMBER_BYTES = (
    "CASE WHEN json_type(body, '$.bytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract(body, '$.bytes') AS DOUBLE) END"
)
_MATCHES_POOL_TIMEOUT = f"list_has_any({_tokens_sql(_leaf_text_sql('$.message'))}, ['pool', 'timeout'])"

BILLING_EVENTS_PER_BUCKET_SQL = ACCEPTED_EVENTS_SQL + f"""
, per AS (SELECT {_BUCKET} AS bucket, count(*) AS c FROM billing WHERE {_IN_DAY} GROUP BY 1)
SELECT {_LABEL} AS bucket_start, coalesce(per.c, 0) AS doc_count
FROM range(20) b LEFT JOIN per ON per.bucket = b.range
"""

BILLING_RESPONSE_SIZE_STATS_SQL = ACCEPTED_EVENTS_SQL + f"""
, vals AS (SELECT event_ts, {_NUMBER_BYTES} AS v FROM billing WHERE doc_type = 'apacheAccess')
, per AS (
    SELECT {_BUCKET} AS bucket, count(v) AS c, min(v) AS mn, max(v) AS mx, avg(v) AS av, sum(v) AS sm,
           sum(v * v) AS sq, var_pop(v) AS vp, stddev_pop(v) AS sd
    FROM vals WHERE v IS NOT NULL AND {_IN_DAY} GROUP BY 1)
SELECT {_LABEL} AS bucket_start, coalesce(c, 0) AS count, mn AS min, mx AS max, av AS avg, sm AS sum,
       sq AS sum_of_squares, vp AS variance, sd AS std_deviation, av + 2 * sd AS upper, av - 2 * sd AS lower
FROM range(20) b LEFT JOIN per ON per.bucket = b.range
"""

BILLING_TIMEOUT_MATCHES_PER_BUCKET_SQL = ACCEPTED_EVENTS_SQL + f"""
, per AS (
    SELECT {_BUCKET} AS bucket, count(*) AS c FROM billing
    WHERE doc_type = 'Java' AND {_IN_DAY} AND {_MATCHES_POOL_TIMEOUT} GROUP BY 1)
SELECT {_LABEL} AS bucket_start, coalesce(per.c, 0) AS match_count
FROM range(20) b LEFT JOIN per ON per.bucket = b.range
"""

BILLING_TOP_CLIENTS_PER_BUCKET_SQL = ACCEPTED_EVENTS_SQL + f"""
, terms AS (
    SELECT {_BUCKET} AS bucket, unnest(list_distinct({_tokens_sql(_leaf_text_sql('$.clientIP'))})) AS term
    FROM billing WHERE doc_type = 'apacheAccess' AND {_IN_DAY})
, counted AS (SELECT bucket, term, count(*) AS count FROM terms GROUP BY 1, 2)
, ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY count DESC, term) AS INTEGER) AS rank FROM counted)
SELECT make_timestamp({_DAY_START_US} + bucket * {_DAY_WIDTH_US}) AS bucket_start, term, count, rank
FROM ranked WHERE rank <= 10
"""

BILLING_RESPONSE_SIZE_HOUR_STATS_SQL = ACCEPTED_EVENTS_SQL + f"""
, vals AS (SELECT {_NUMBER_BYTES} AS v FROM billing WHERE doc_type = 'apacheAccess' AND {_HOUR_FILTER})
SELECT count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS avg, sum(v) AS sum, sum(v * v) AS sum_of_squares,
       var_pop(v) AS variance, stddev_pop(v) AS std_deviation
FROM vals
"""

BILLING_TIMEOUT_MATCHES_HOUR_SQL = ACCEPTED_EVENTS_SQL + f"""
SELECT count(*) AS match_count FROM billing
WHERE doc_type = 'Java' AND {_HOUR_FILTER} AND {_MATCHES_POOL_TIMEOUT}
"""

BILLING_TOP_CLIENTS_HOUR_SQL = ACCEPTED_EVENTS_SQL + f"""
, terms AS (
    SELECT unnest(list_distinct({_tokens_sql(_leaf_text_sql('$.clientIP'))})) AS term
    FROM billing WHERE doc_type = 'apacheAccess' AND {_HOUR_FILTER})
, counted AS (SELECT term, count(*) AS count FROM terms GROUP BY 1)
, ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count FROM counted)
SELECT rank, term, count FROM ranked WHERE rank <= 10
"""

BILLING_SIZE_AGAINST_TIMEOUTS_SQL = ACCEPTED_EVENTS_SQL + f"""
, x AS (
    SELECT {_BUCKET} AS bucket, avg({_NUMBER_BYTES}) AS x FROM billing
    WHERE doc_type = 'apacheAccess' AND {_IN_DAY} GROUP BY 1)
, y AS (
    SELECT {_BUCKET} AS bucket, count(*) AS y FROM billing
    WHERE doc_type = 'Java' AND {_IN_DAY} AND {_MATCHES_POOL_TIMEOUT} GROUP BY 1)
SELECT {_LABEL} AS bucket_start, x.x AS x, coalesce(y.y, 0) AS y
FROM range(20) b LEFT JOIN x ON x.bucket = b.range LEFT JOIN y ON y.bucket = b.range
"""

_TOP_CLIENT_SERIES = BILLING_TOP_CLIENTS_PER_BUCKET_SQL.split("SELECT make_timestamp", 1)
_SERIES_CTE = (
    _TOP_CLIENT_SERIES[0]
    + ", series AS (SELECT make_timestamp"
    + _TOP_CLIENT_SERIES[1]
    + ")"
)

LATEST_CLIENT_POINTS_SQL = _SERIES_CTE + """
SELECT term, max(bucket_start) AS bucket_start, arg_max(count, bucket_start) AS count FROM series GROUP BY term
"""

STACKED_CLIENT_SHARES_SQL = _SERIES_CTE + """
SELECT bucket_start, term, count,
       sum(count) OVER (PARTITION BY bucket_start ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked,
       100.0 * count / sum(count) OVER (PARTITION BY bucket_start) AS percent
FROM series
"""

_RANKING_SQL = ACCEPTED_EVENTS_SQL + f"""
, scoped AS (
    SELECT row_number() OVER () AS rid, msg_id, elem, {_tokens_sql(_leaf_text_sql('$.message'))} AS toks
    FROM billing
    WHERE doc_type = 'Java' AND event_ts BETWEEN TIMESTAMP '2024-03-09 00:00:00' AND TIMESTAMP '2024-03-11 00:00:00')
, q AS (SELECT unnest(list_distinct({_tokens_sql("'pool timeout gateway'")})) AS t)
, n AS (SELECT count(*) AS n FROM scoped)
, dfs AS (
    SELECT q.t, count(*) AS df FROM scoped, q WHERE list_contains(scoped.toks, q.t) GROUP BY q.t)
, matched AS (
    SELECT s.rid, s.msg_id, s.elem, len(s.toks) AS len, q.t,
           len(list_filter(s.toks, lambda x: x = q.t)) AS tf
    FROM scoped s, q WHERE list_contains(s.toks, q.t))
, scored AS (
    SELECT m.rid, m.msg_id, m.elem,
           round(count(*) / (SELECT count(*) FROM q)
                 * sum(sqrt(m.tf) * pow(1 + ln(n.n / (d.df + 1.0)), 2)) / sqrt(any_value(m.len)), 6) AS score
    FROM matched m JOIN dfs d ON d.t = m.t CROSS JOIN n
    GROUP BY m.rid, m.msg_id, m.elem)
, ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY score DESC, msg_id, elem) AS INTEGER) AS rank, msg_id, elem, score
    FROM scored)
"""

BILLING_TIMEOUT_SEARCH_TOP_SQL = _RANKING_SQL + "SELECT * FROM ranked WHERE rank <= 10"
BILLING_TIMEOUT_SEARCH_SECOND_PAGE_SQL = _RANKING_SQL + "SELECT * FROM ranked WHERE rank BETWEEN 11 AND 20"
BILLING_TIMEOUT_SEARCH_TOTAL_SQL = _RANKING_SQL + "SELECT count(*) AS total FROM scored"

BILLING_TOP_LEVELS_SQL = ACCEPTED_EVENTS_SQL + f"""
, terms AS (SELECT unnest(list_distinct({_tokens_sql(_leaf_text_sql('$.level'))})) AS term FROM billing WHERE doc_type = 'Java')
, counted AS (SELECT term, count(*) AS doc_count FROM terms GROUP BY 1)
, ranked AS (SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, term) AS INTEGER) AS rank, term, doc_count FROM counted)
SELECT * FROM ranked WHERE rank <= 10
"""

BILLING_DEFAULT_FACETS_SQL = ACCEPTED_EVENTS_SQL + f"""
, scoped AS (
    SELECT * FROM billing
    WHERE event_ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-09 16:00:00')
, types AS (SELECT doc_type AS key, count(*) AS doc_count FROM scoped GROUP BY 1)
, time_per AS (SELECT {_BUCKET} AS bucket, count(*) AS c FROM scoped WHERE {_IN_DAY} GROUP BY 1)
, statuses AS (
    SELECT unnest(list_distinct({_tokens_sql(_leaf_text_sql('$.http_status'))})) AS key
    FROM scoped WHERE doc_type = 'apacheAccess')
, status_counts AS (SELECT key, count(*) AS doc_count FROM statuses GROUP BY 1)
SELECT 'all' AS scope, 'type' AS facet, key, doc_count FROM types
QUALIFY row_number() OVER (ORDER BY doc_count DESC, key) <= 10
UNION ALL
SELECT 'all', 'time', strftime({_LABEL}, '%Y-%m-%dT%H:%M:%SZ'), coalesce(c, 0)
FROM range(20) b LEFT JOIN time_per ON time_per.bucket = b.range
UNION ALL
SELECT 'apacheAccess', 'http_status', key, doc_count FROM status_counts
QUALIFY row_number() OVER (ORDER BY doc_count DESC, key) <= 10
"""

BILLING_RESUME_UPLOAD_MATCHES_SQL = ACCEPTED_EVENTS_SQL + f"""
SELECT msg_id, elem FROM billing
WHERE doc_type = 'Java' AND list_has_any({_tokens_sql(_leaf_text_sql('$.message'))}, {_tokens_sql("'Résumé UPLOAD'")})
"""

BILLING_ANY_FIELD_MATCHES_SQL = ACCEPTED_EVENTS_SQL + f"""
, numbered AS (SELECT row_number() OVER () AS rid, msg_id, elem, body FROM billing)
, leaves AS (
    SELECT n.rid, n.msg_id, n.elem, CASE WHEN t.type = 'VARCHAR' THEN json_extract_string(t.value, '$')
                                         ELSE CAST(t.value AS VARCHAR) END AS text
    FROM numbered n, json_tree(n.body) t
    WHERE t.type NOT IN ('OBJECT', 'ARRAY', 'NULL'))
SELECT any_value(msg_id) AS msg_id, any_value(elem) AS elem FROM leaves
WHERE list_has_any({_tokens_sql('text')}, {_tokens_sql("'timeout 203.0.113.77'")})
GROUP BY rid
"""

BILLING_OK_REQUESTS_FROM_CLIENT_SQL = ACCEPTED_EVENTS_SQL + f"""
SELECT msg_id, elem FROM billing
WHERE doc_type = 'apacheAccess'
  AND coalesce(list_contains({_tokens_sql(_leaf_text_sql('$.http_status'))}, '200'), false)
  AND coalesce(list_contains({_tokens_sql(_leaf_text_sql('$.clientIP'))}, '203.0.113.77'), false)
"""

BILLING_API_APP_LOGS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT e.msg_id, e.elem, e.collection FROM events e JOIN namespaces n ON e.collection = n.collection_id
WHERE n.application_name = 'billing-api' AND e.doc_type = 'Java'
"""

BILLING_DAYTIME_EVENTS_SQL = ACCEPTED_EVENTS_SQL + """
SELECT msg_id, elem, event_ts FROM billing
WHERE event_ts BETWEEN TIMESTAMP '2024-03-09 06:00:00' AND TIMESTAMP '2024-03-09 16:00:00'
"""

# Calendar presets for now = 2024-03-10 13:20:00 UTC, a Sunday; weeks start on Sunday.
BILLING_CALENDAR_PRESETS_SQL = ACCEPTED_EVENTS_SQL + """
, presets(preset, lo, hi, closed) AS (VALUES
    ('hour_this', TIMESTAMP '2024-03-10 13:00:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('day_this', TIMESTAMP '2024-03-10 00:00:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('week_this', TIMESTAMP '2024-03-10 00:00:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('month_this', TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('hour_last', TIMESTAMP '2024-03-10 12:00:00', TIMESTAMP '2024-03-10 13:00:00', false),
    ('day_last', TIMESTAMP '2024-03-09 00:00:00', TIMESTAMP '2024-03-10 00:00:00', false),
    ('week_last', TIMESTAMP '2024-03-03 00:00:00', TIMESTAMP '2024-03-10 00:00:00', false),
    ('month_last', TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-03-01 00:00:00', false),
    ('trailing_minute', TIMESTAMP '2024-03-10 13:19:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('trailing_hour', TIMESTAMP '2024-03-10 12:20:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('trailing_day', TIMESTAMP '2024-03-09 13:20:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('trailing_week', TIMESTAMP '2024-03-03 13:20:00', TIMESTAMP '2024-03-10 13:20:00', true),
    ('trailing_30_days', TIMESTAMP '2024-02-09 13:20:00', TIMESTAMP '2024-03-10 13:20:00', true))
SELECT p.preset, b.msg_id, b.elem, b.event_ts FROM billing b JOIN presets p
  ON b.event_ts >= p.lo AND (b.event_ts < p.hi OR (p.closed AND b.event_ts = p.hi))
"""

OUTAGE_SEARCH_PER_APPLICATION_SQL = ACCEPTED_EVENTS_SQL + f"""
, scoped AS (
    SELECT row_number() OVER () AS rid, n.application_id, e.msg_id, e.elem, {_tokens_sql(_leaf_text_sql('$.message'))} AS toks
    FROM events e JOIN namespaces n ON e.collection = n.collection_id
    WHERE doc_type = 'Java' AND event_ts BETWEEN TIMESTAMP '2024-03-09 00:00:00' AND TIMESTAMP '2024-03-11 00:00:00')
, q AS (SELECT unnest(['timeout', 'refused', 'exhausted']) AS t)
, n AS (SELECT application_id, count(*) AS n FROM scoped GROUP BY 1)
, matched AS (
    SELECT s.rid, s.application_id, s.msg_id, s.elem, len(s.toks) AS len, q.t, len(list_filter(s.toks, lambda x: x = q.t)) AS tf
    FROM scoped s, q WHERE list_contains(s.toks, q.t))
, dfs AS (SELECT application_id, t, count(*) AS df FROM matched GROUP BY 1, 2)
, scored AS (
    SELECT application_id, m.rid, m.msg_id, m.elem,
           round(count(*) / 3 * sum(sqrt(m.tf) * pow(1 + ln(n.n / (d.df + 1.0)), 2)) / sqrt(any_value(m.len)), 6) AS score
    FROM matched m JOIN dfs d USING (application_id, t) JOIN n USING (application_id)
    GROUP BY 1, 2, 3, 4)
, ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY application_id ORDER BY score DESC, msg_id, elem) AS INTEGER) AS rank FROM scored)
SELECT application_id, rank, application_name, msg_id, elem, score
FROM ranked JOIN (SELECT DISTINCT application_id, application_name FROM namespaces) USING (application_id) WHERE rank <= 10
"""

# Each tenant's facets against the events of its collections, with the body's value under the facet's field.
_TENANT_FACETS = ACCEPTED_EVENTS_SQL + """
, chosen AS (
    SELECT t.tenant_id, f.facet_id, f.facet_name, f.doc_type, f.field, f.kind, f.ranges
    FROM facets f JOIN (SELECT DISTINCT tenant_id FROM namespaces) t ON f.tenant_id IS NULL OR f.tenant_id = t.tenant_id
    WHERE f.enabled)
, met AS (
    SELECT c.*, e.doc_type AS type, e.event_ts, json_extract(e.body, '$."' || c.field || '"') AS value
    FROM events e JOIN namespaces n ON e.collection = n.collection_id
    JOIN chosen c ON c.tenant_id = n.tenant_id AND c.doc_type IN ('none', e.doc_type))
, intervals AS (
    SELECT * EXCLUDE (ranges), unnest(range(len(ranges))) AS position, unnest(ranges) AS r
    FROM chosen WHERE kind = 'range' AND field <> '@timestamp')
"""
_IN_INTERVAL = """m.tenant_id = i.tenant_id AND m.facet_id = i.facet_id AND json_type(m.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND (i.r.low IS NULL OR CAST(m.value AS DOUBLE) >= i.r.low) AND (i.r.high IS NULL OR CAST(m.value AS DOUBLE) < i.r.high)"""

TENANT_EVENTS_PER_INTERVAL_SQL = _TENANT_FACETS + f"""
SELECT i.tenant_id, i.facet_id, i.facet_name, CAST(i.position AS INTEGER) AS position, i.r.low AS low, i.r.high AS high, count(m.facet_id) AS doc_count
FROM intervals i LEFT JOIN met m ON {_IN_INTERVAL}
GROUP BY ALL
"""

TENANT_FACETS_SQL = _TENANT_FACETS + f"""
, during AS (SELECT * FROM met WHERE event_ts BETWEEN TIMESTAMP '2024-03-09 00:00:00' AND TIMESTAMP '2024-03-11 00:00:00')
, terms AS (
    SELECT tenant_id, facet_id, facet_name, unnest(CASE WHEN field = '_type' THEN [type]
           WHEN json_type(value) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
           THEN list_distinct({_tokens_sql("json_extract_string(value, '$')")}) END) AS key
    FROM during WHERE kind = 'terms')
, counted AS (SELECT tenant_id, facet_id, facet_name, key, count(*) AS doc_count FROM terms GROUP BY ALL)
SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY tenant_id, facet_id ORDER BY doc_count DESC, key) <= 10
UNION ALL
SELECT i.tenant_id, i.facet_id, i.facet_name, CAST(i.position AS VARCHAR), count(m.facet_id)
FROM intervals i LEFT JOIN during m ON {_IN_INTERVAL} GROUP BY ALL
UNION ALL
SELECT c.tenant_id, c.facet_id, c.facet_name, strftime(TIMESTAMP '2024-03-09 00:00:00' + to_seconds(b.range * 8640), '%Y-%m-%dT%H:%M:%SZ'), count(m.facet_id)
FROM chosen c CROSS JOIN range(20) b LEFT JOIN during m ON m.tenant_id = c.tenant_id AND m.facet_id = c.facet_id
     AND epoch_us(m.event_ts) - epoch_us(TIMESTAMP '2024-03-09 00:00:00') BETWEEN b.range * 8640000000 AND b.range * 8640000000 + 8639999999
WHERE c.kind = 'range' AND c.field = '@timestamp' GROUP BY ALL
"""
