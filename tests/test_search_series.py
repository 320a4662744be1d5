"""Tokens, time ranges, buckets, top terms and relevance on small made-up events."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions.tokens import tokens
from eventide.operators import ingest as I
from eventide.operators import search as S
from eventide.operators import series as TS
from eventide.operators.facets import configured_facets, facet_set
from eventide.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2024, 3, 9, 6, 0, 0)


def events(spark, rows):
    """Made-up accepted events: (msg_id, seconds after T0, doc_type, body JSON)."""
    data = [
        (m, "c", t, T0 + dt.timedelta(seconds=s), b)
        for m, s, t, b in rows
    ]
    df = spark.createDataFrame(data, "msg_id bigint, collection string, doc_type string, event_ts timestamp, body string")
    return df.select(
        "msg_id", F.lit(0).alias("elem"), "collection", "doc_type", "event_ts",
        I.utc_date(F.col("event_ts")).alias("event_date"), F.parse_json("body").alias("body"),
    )


def test_tokens(spark):
    texts = ["Error at 203.0.113.7: can't parse 1.5e3", "RÉSUMÉ ünïcode_x", "fe80::1 a..b 'q'", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got[0] == ["error", "at", "203.0.113.7", "can't", "parse", "1.5e3"]
    assert got[1] == ["résumé", "ünïcode_x"]
    assert got[2] == ["fe80", "1", "a", "b", "q"]
    assert got[3] is None


def test_match_any_and_empty_query(spark):
    df = events(spark, [
        (1, 0, "Java", '{"message": "Pool exhausted"}'),
        (2, 0, "Java", '{"message": "all good"}'),
        (3, 0, "Java", '{"other": "pool"}'),
    ])
    assert {r.msg_id for r in S.text_match(df, "message", "POOL timeout").collect()} == {1}
    assert S.text_match(df, "message", "  !! ").count() == 3
    assert {r.msg_id for r in S.text_match_all(df, "pool").collect()} == {1, 3}


def test_text_match_all_reads_nested_values_not_keys(spark):
    df = events(spark, [
        (1, 0, "x", '{"a": {"b": [1, {"c": "Deep Timeout"}]}}'),
        (2, 0, "x", '{"timeout": 5}'),
        (3, 0, "x", '{"n": 203.5, "flag": true, "s": "line\\nnext"}'),
    ])
    assert {r.msg_id for r in S.text_match_all(df, "timeout").collect()} == {1}
    assert {r.msg_id for r in S.text_match_all(df, "203.5").collect()} == {3}
    assert {r.msg_id for r in S.text_match_all(df, "true next").collect()} == {3}


def test_term_filter_is_exact_token(spark):
    df = events(spark, [
        (1, 0, "a", '{"http_status": 200, "clientIP": "203.0.113.77"}'),
        (2, 0, "a", '{"http_status": "200", "clientIP": "203.0.113.77"}'),
        (3, 0, "a", '{"http_status": "ERROR", "clientIP": "203.0.113.77"}'),
        (4, 0, "a", '{"clientIP": "203.0.113.77"}'),
    ])
    assert {r.msg_id for r in S.term_filter(df, [("http_status", "200"), ("clientIP", "203.0.113.77")]).collect()} == {1, 2}
    assert S.term_filter(df, [("http_status", "ERROR")]).count() == 0


def test_time_range_bounds_and_default(spark):
    df = events(spark, [(1, 0, "a", "{}"), (2, 3600, "a", "{}"), (3, 3601, "a", "{}"), (4, -1, "a", "{}")])
    got = {r.msg_id for r in S.time_range_filter(df, T0, T0 + dt.timedelta(hours=1)).collect()}
    assert got == {1, 2}
    now = dt.datetime(2024, 3, 9, 12, 0, 7, tzinfo=dt.timezone.utc)
    start, end = S.default_range(now)
    assert (start, end) == (
        dt.datetime(2024, 3, 9, 11, 55, 15, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 3, 9, 12, 0, 15, tzinfo=dt.timezone.utc),
    )
    with pytest.raises(ValueError):
        S.time_range_filter(df, T0, None)
    with pytest.raises(ValueError):
        S.time_range_filter(df, T0, T0)


def test_calendar_ranges_start_weeks_on_sunday():
    now = dt.datetime(2024, 3, 13, 8, 30, tzinfo=dt.timezone.utc)  # a Wednesday
    ranges = S.calendar_ranges(now)
    assert ranges["week_this"][0] == dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    assert ranges["week_last"][:2] == (
        dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    )
    assert ranges["month_last"][:2] == (
        dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    )
    assert ranges["hour_last"][2] is False and ranges["trailing_30_days"][2] is True


def test_buckets_edges_and_empty_buckets(spark):
    b = TS.Buckets(T0.replace(tzinfo=dt.timezone.utc), (T0 + dt.timedelta(seconds=2000)).replace(tzinfo=dt.timezone.utc))
    df = events(spark, [
        (1, 0, "a", '{"v": 1}'),
        (2, 99, "a", '{"v": 3}'),
        (3, 100, "a", '{"v": "text"}'),
        (4, 2000, "a", '{"v": 5}'),
        (5, -1, "a", '{"v": 5}'),
        (6, 1999, "a", '{"v": 2.5}'),
    ])
    counts = [r.doc_count for r in TS.count_series(df, F.col("event_ts"), b).collect()]
    assert len(counts) == 20 and counts[0] == 2 and counts[1] == 1 and counts[19] == 1 and sum(counts) == 4
    stats = TS.numeric_stats_series(df, F.col("event_ts"), S.field_number("v"), b).collect()
    assert stats[0]["count"] == 2 and stats[0]["avg"] == 2.0 and stats[0]["variance"] == 1.0
    assert stats[0]["upper"] == 4.0 and stats[0]["lower"] == 0.0 and stats[0]["sum_of_squares"] == 10.0
    assert stats[1]["count"] == 0 and stats[1]["avg"] is None
    assert stats[19]["count"] == 1 and stats[19]["std_deviation"] == 0.0


def test_top_terms_ties_and_distinct_per_event(spark):
    rows = [(i, 0, "a", '{"t": "w%02d w%02d"}' % (i, i)) for i in range(12)]
    rows.append((100, 0, "a", '{"t": "w05 w11"}'))
    df = events(spark, rows)
    top = TS.top_terms(S.field_tokens("t"), df).collect()
    assert [r.term for r in top] == ["w05", "w11", "w00", "w01", "w02", "w03", "w04", "w06", "w07", "w08"]
    assert [r["count"] for r in top][:3] == [2, 2, 1]
    assert [r.rank for r in top] == list(range(1, 11))


def test_facets_in_one_pass(spark):
    b = TS.Buckets(T0.replace(tzinfo=dt.timezone.utc), (T0 + dt.timedelta(seconds=2000)).replace(tzinfo=dt.timezone.utc))
    df = events(spark, [
        (1, 0, "web", '{"http_status": 200}'),
        (2, 150, "web", '{"http_status": "404"}'),
        (3, 150, "app", '{"level": "ERROR"}'),
    ])
    facets = [
        {"scope": "all", "doc_type": None, "facet": "type", "kind": "doc_type"},
        {"scope": "all", "doc_type": None, "facet": "time", "kind": "time"},
        {"scope": "web", "doc_type": "web", "facet": "status", "kind": "terms", "field": "http_status"},
    ]
    got = {(r.scope, r.facet, r.key): r.doc_count for r in facet_set(df, facets, b).collect()}
    assert got[("all", "type", "web")] == 2 and got[("all", "type", "app")] == 1
    assert got[("all", "time", "2024-03-09T06:00:00Z")] == 1 and got[("all", "time", "2024-03-09T06:01:40Z")] == 2
    assert got[("all", "time", "2024-03-09T06:03:20Z")] == 0
    assert got[("web", "status", "200")] == 1 and got[("web", "status", "404")] == 1
    assert sum(1 for k in got if k[1] == "time") == 20


def test_configured_facets_count_the_events_once(spark):
    b = TS.Buckets(T0.replace(tzinfo=dt.timezone.utc), (T0 + dt.timedelta(seconds=2000)).replace(tzinfo=dt.timezone.utc))
    words = " ".join(f"w{i:02}" for i in range(12))
    df = events(spark, [
        (1, 0, "web", f'{{"n": 5, "text": "{words}"}}'),
        (1, 0, "web", f'{{"n": 5, "text": "{words}"}}'),  # stored twice, counts twice
        (2, 150, "app", '{"n": "5", "text": "w11 w11"}'),
        (3, 150, None, '{"n": 15, "text": null}'),
    ])
    intervals = [(None, 10.0), (0.0, 20.0), (20.0, None)]
    rows = [
        ("text", None, "none", "Words", "text", "terms", None, True),
        ("type", None, "none", "Types", "_type", "terms", None, True),
        ("time", None, "none", None, "@timestamp", "range", None, True),
        ("n", "t1", "none", "Numbers", "n", "range", intervals, True),
        ("n", "t1", "none", "Numbers", "n", "range", intervals, True),  # listed twice, shown and counted twice
        ("other", None, "none", "Other", "n", "sum", intervals, True),
        ("off", None, "none", "Off", "text", "terms", None, False),
    ]
    facets = spark.createDataFrame(rows, TABLE_SCHEMAS["facets"])
    owners = [("c", "t1"), ("empty", "t2"), ("unowned", None)]
    namespaces = spark.createDataFrame([(c, c, "a", "a", "g", "g", t, t) for c, t in owners], TABLE_SCHEMAS["namespaces"])
    found = configured_facets(df, facets, namespaces, b)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get(body") == 1
    got = Counter(map(tuple, found.collect()))
    times = [f"2024-03-09T06:{s // 60:02}:{s % 60:02}Z" for s in range(0, 2000, 100)]
    expected = [("t1", "text", "Words", "w11", 3), *[("t1", "text", "Words", f"w{i:02}", 2) for i in range(9)]]
    expected += [("t1", "type", "Types", "web", 2), ("t1", "type", "Types", "app", 1), ("t1", "type", "Types", None, 1)]
    expected += [("t1", "n", "Numbers", key, count) for key, count in (("0", 4), ("1", 6), ("2", 0))] * 2
    expected += [(t, "time", None, key, 2 if t == "t1" and i < 2 else 0) for t in ("t1", "t2", None) for i, key in enumerate(times)]
    assert got == Counter(expected)


def _brute_force_scores(docs, query):
    rule = re.compile(r"[\w]+(?:['.][\w]+)*")
    toks = {k: rule.findall(v.lower()) for k, v in docs.items()}
    q = sorted(set(rule.findall(query.lower())))
    n = len(docs)
    df = {t: sum(1 for d in toks.values() if t in d) for t in q}
    scores = {}
    for k, d in toks.items():
        matched = [t for t in q if t in d]
        if not matched:
            continue
        total = sum(math.sqrt(Counter(d)[t]) * (1 + math.log(n / (df[t] + 1))) ** 2 for t in matched)
        scores[k] = round(len(matched) / len(q) * total / math.sqrt(len(d)), 6)
    return scores


def test_relevance_matches_brute_force(spark):
    docs = {
        1: "Pool timeout at gateway pool",
        2: "timeout",
        3: "nothing to see",
        4: "gateway gateway gateway down",
        5: "pool",
        6: "Timeout TIMEOUT timeout pool gateway",
    }
    df = events(spark, [(k, 0, "Java", '{"message": "%s"}' % v) for k, v in docs.items()])
    expected = _brute_force_scores(docs, "pool timeout gateway")
    page = S.search_ranked(df, "message", "pool timeout gateway", size=10).collect()
    assert {r.msg_id: r.score for r in page} == pytest.approx(expected)
    assert [r.rank for r in page] == list(range(1, len(expected) + 1))
    scores = [r.score for r in page]
    assert scores == sorted(scores, reverse=True)
    second = S.search_ranked(df, "message", "pool timeout gateway", offset=2, size=2).collect()
    assert [r.rank for r in second] == [3, 4] and [r.msg_id for r in second] == [r.msg_id for r in page[2:4]]
    assert S.hit_count(df, "message", "pool timeout gateway").first().total == len(expected)


def test_default_facets_per_type():
    from eventide.operators.facets import default_facets

    assert [f["facet"] for f in default_facets(None)] == ["type", "time"]
    assert [(f["scope"], f["field"]) for f in default_facets("apacheAccess")] == [("apacheAccess", "http_status")]
    assert [f["field"] for f in default_facets("Java")] == ["level"]
    assert default_facets("person") == []
