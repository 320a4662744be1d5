"""Search over events: scope, time range, text match, term filters, ranking and facets.

Events are ``(msg_id, elem, collection, doc_type, event_ts, event_date, body)``
with ``body`` a VARIANT.  Every step is a filter or projection on that frame,
so a request composes into one scan; rankings use top-k (no global sort), and
corpus statistics for scoring are aggregated to one row per query term.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import utc_day
from eventide.functions import json_values as J
from eventide.functions.tokens import matches_any, query_tokens, tokens
from eventide.operators.series import Buckets, closed_range, count_series

HITS_PER_PAGE = 10
DEFAULT_SPAN = timedelta(minutes=5)
DEFAULT_ROUNDING_SECONDS = 15


def field_value(field: str) -> Column:
    """The VARIANT at a (dotted) body field."""
    return J.member(F.col("body"), J.path(field))


def field_text(field: str) -> Column:
    """A body field as text the way JSON writes scalars (numbers and booleans included)."""
    return J.as_text(field_value(field))


def field_number(field: str) -> Column:
    """A body field when it holds a JSON number, as a double."""
    return J.as_number(field_value(field))


def field_tokens(field: str) -> Column:
    return tokens(field_text(field))


# ---------------------------------------------------------------------------
# Scope and time


def in_collections(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Events whose collection is one of ``collections.collection_id``.

    The namespace is a small fixed registry, so it is broadcast into a semi join.
    """
    ids = collections.select(F.col("collection_id").alias("collection")).distinct()
    return events.join(ids, "collection", "left_semi")


def scope_events(
    events: DataFrame,
    namespaces: DataFrame,
    *,
    collection_name: str | None = None,
    application_name: str | None = None,
    doc_type: str | None = None,
) -> DataFrame:
    """Restrict events to the collections named (directly or through their application) and a type."""
    out = events
    if doc_type is not None:
        out = out.filter(F.col("doc_type") == doc_type)
    if collection_name is not None or application_name is not None:
        ns = namespaces
        if collection_name is not None:
            ns = ns.filter(F.col("collection_name") == collection_name)
        if application_name is not None:
            ns = ns.filter(F.col("application_name") == application_name)
        out = in_collections(out, ns)
    return out


def default_range(now: datetime, span: timedelta = DEFAULT_SPAN, step: int = DEFAULT_ROUNDING_SECONDS):
    """The ``span`` ending at ``now`` rounded up to a multiple of ``step`` seconds."""
    epoch = now.timestamp()
    end = math.ceil(epoch / step) * step
    end_dt = datetime.fromtimestamp(end, tz=timezone.utc)
    return end_dt - span, end_dt


def time_range_filter(
    events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Events with ``start <= event_ts <= end``; without bounds the 5 minutes before ``now``.

    Both bounds or neither must be given, with ``start < end``.  A predicate on
    ``event_date`` is added so a date-partitioned store prunes partitions.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is None:
        if now is None:
            now = datetime.now(tz=timezone.utc)
        start, end = default_range(now)
    if start >= end:
        raise ValueError("start must be before end")
    dates = (F.col("event_date") >= F.lit(utc_day(start))) & (F.col("event_date") <= F.lit(utc_day(end)))
    return events.filter(dates & closed_range(F.col("event_ts"), start, end))


def calendar_ranges(now: datetime) -> dict[str, tuple[datetime, datetime, bool]]:
    """Preset ranges relative to ``now`` in UTC: ``name -> (start, end, end_inclusive)``.

    ``*_this`` run from the start of the current period to now, ``*_last`` cover
    the whole previous period, ``trailing_*`` the length before now.  Weeks start
    on Sunday.
    """
    now = now.astimezone(timezone.utc)
    hour = now.replace(minute=0, second=0, microsecond=0)
    day = hour.replace(hour=0)
    week = day - timedelta(days=(day.weekday() + 1) % 7)
    month = day.replace(day=1)
    prev_month = (month - timedelta(days=1)).replace(day=1)
    return {
        "hour_this": (hour, now, True),
        "day_this": (day, now, True),
        "week_this": (week, now, True),
        "month_this": (month, now, True),
        "hour_last": (hour - timedelta(hours=1), hour, False),
        "day_last": (day - timedelta(days=1), day, False),
        "week_last": (week - timedelta(days=7), week, False),
        "month_last": (prev_month, month, False),
        "trailing_minute": (now - timedelta(minutes=1), now, True),
        "trailing_hour": (now - timedelta(hours=1), now, True),
        "trailing_day": (now - timedelta(days=1), now, True),
        "trailing_week": (now - timedelta(days=7), now, True),
        "trailing_30_days": (now - timedelta(days=30), now, True),
    }


def calendar_range_filter(events: DataFrame, now: datetime, presets: list[str] | None = None) -> DataFrame:
    """One row per preset and event inside that preset's range.

    The presets form a small fixed table; each event is tagged with every preset
    it falls in by one projection (no join), then exploded.
    """
    ranges = calendar_ranges(now)
    names = presets or list(ranges)
    ts = F.col("event_ts")
    tags = []
    for name in names:
        start, end, inclusive = ranges[name]
        inside = (ts >= F.lit(start)) & ((ts <= F.lit(end)) if inclusive else (ts < F.lit(end)))
        tags.append(F.when(inside, F.lit(name)))
    earliest = min(ranges[n][0] for n in names)
    latest = max(ranges[n][1] for n in names)
    return (
        events.filter(closed_range(ts, earliest, latest))
        .select("*", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("preset"))
    )


# ---------------------------------------------------------------------------
# Matching


def text_match(events: DataFrame, field: str, query: str) -> DataFrame:
    """Events whose field shares any token with the query (an empty query keeps all)."""
    return events.filter(matches_any(field_tokens(field), query))


def text_match_all(events: DataFrame, query: str) -> DataFrame:
    """Events in which any leaf value of the body, at any depth, shares a token with the query."""
    return events.filter(matches_any(tokens(J.leaf_text(F.col("body"))), query))


def term_filter(events: DataFrame, filters: list[tuple[str, str]]) -> DataFrame:
    """Events meeting every ``(field, value)`` filter: the value, as given, equals one token."""
    cond = F.lit(True)
    for field, value in filters:
        cond = cond & F.coalesce(F.array_contains(field_tokens(field), F.lit(value)), F.lit(False))
    return events.filter(cond)


# ---------------------------------------------------------------------------
# Relevance


def query_terms(spark, query: str) -> list[str]:
    """The distinct tokens of a query, in order, computed by the same Spark expression as field tokens."""
    return list(spark.range(1).select(query_tokens(query).alias("q")).first()["q"] or [])


def scored_hits(events: DataFrame, field: str, query: str) -> DataFrame:
    """Hits with their TF-IDF score over the given scope.

    ``idf(t) = 1 + ln(N / (df(t) + 1))`` over the scoped events;
    ``score = (m / |q|) * sum over matched t of sqrt(tf(t)) * idf(t)^2 / sqrt(len)``.
    Corpus statistics (N and one document count per query term) are a single
    one-row aggregate, broadcast to the hits; term frequencies are array
    arithmetic, so scoring stays inside generated code.
    """
    terms = query_terms(events.sparkSession, query)
    toks = F.col("_toks")
    with_tokens = events.withColumn("_toks", field_tokens(field))
    if not terms:
        return with_tokens.filter(F.lit(False)).withColumn("score", F.lit(None).cast("double")).drop("_toks")
    present = [F.coalesce(F.array_contains(toks, F.lit(t)), F.lit(False)) for t in terms]
    stats = with_tokens.agg(
        F.count("*").alias("_n"), *[F.count_if(p).alias(f"_df{i}") for i, p in enumerate(present)]
    )
    any_match = present[0]
    for p in present[1:]:
        any_match = any_match | p
    hits = with_tokens.filter(any_match).crossJoin(F.broadcast(stats))
    matched = sum(p.cast("int") for p in present)
    total = F.lit(0.0)
    for i, (t, p) in enumerate(zip(terms, present)):
        tf = F.size(toks) - F.size(F.array_remove(toks, F.lit(t)))
        idf = F.lit(1.0) + F.log(F.col("_n") / (F.col(f"_df{i}") + F.lit(1.0)))
        total = total + F.when(p, F.sqrt(tf.cast("double")) * F.pow(idf, 2)).otherwise(F.lit(0.0))
    score = (matched / F.lit(len(terms))) * total / F.sqrt(F.size(toks).cast("double"))
    return hits.withColumn("score", F.round(score, 6)).drop("_toks", "_n", *[f"_df{i}" for i in range(len(terms))])


def ranked_page(events: DataFrame, field: str, query: str, offset: int = 0, size: int = HITS_PER_PAGE) -> DataFrame:
    """Hits ``offset + 1`` to ``offset + size`` with their event columns, ``rank`` and ``score``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject), so no global
    sort of the hits happens; only the page is numbered.
    """
    order = [F.col("score").desc(), F.col("msg_id").asc(), F.col("elem").asc()]
    page = scored_hits(events, field, query).orderBy(*order).limit(offset + size)
    numbered = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col("rank") > offset)


def search_ranked(events: DataFrame, field: str, query: str, offset: int = 0, size: int = HITS_PER_PAGE) -> DataFrame:
    """Hits ``offset + 1`` to ``offset + size`` by score, then ``msg_id`` and ``elem``."""
    return ranked_page(events, field, query, offset, size).select("rank", "msg_id", "elem", "score")


def hit_count(events: DataFrame, field: str, query: str) -> DataFrame:
    """The number of events matching the query, independent of paging; one row."""
    return text_match(events, field, query).agg(F.count("*").alias("total"))


def match_count_series(events: DataFrame, field: str, query: str, b: Buckets) -> DataFrame:
    """Matching events per bucket, zero for empty buckets."""
    return count_series(events, F.col("event_ts"), b, "match_count", matches_any(field_tokens(field), query))


def match_count_point(events: DataFrame, field: str, query: str, start: datetime, end: datetime) -> DataFrame:
    m = matches_any(field_tokens(field), query) & closed_range(F.col("event_ts"), start, end)
    return events.agg(F.count_if(m).alias("match_count"))
