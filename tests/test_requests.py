"""Whole search requests, flat hit rows and the saved headcount workflow, against direct computations."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.operators import ingest as I
from eventide.operators import requests as RQ
from eventide.operators import search as S
from eventide.operators.series import Buckets
from eventide.plans import workbench

T0 = dt.datetime(2024, 3, 9, 6, 0, 0)
UTC = dt.timezone.utc


def events(spark, rows):
    """Made-up accepted events: (msg_id, seconds after T0, collection, doc_type, body JSON)."""
    data = [(m, c, t, T0 + dt.timedelta(seconds=s), b) for m, s, c, t, b in rows]
    df = spark.createDataFrame(data, "msg_id bigint, collection string, doc_type string, event_ts timestamp, body string")
    return df.select(
        "msg_id", F.lit(0).alias("elem"), "collection", "doc_type", "event_ts",
        I.utc_date(F.col("event_ts")).alias("event_date"), F.parse_json("body").alias("body"),
    )


def namespaces(spark):
    return spark.createDataFrame(
        [("c1", "logs", "a1", "app", "g1", "grp", "t1", "ten"), ("c2", "other", "a2", "app2", "g1", "grp", "t1", "ten")],
        "collection_id string, collection_name string, application_id string, application_name string, "
        "group_id string, group_name string, tenant_id string, tenant_name string",
    )


ROWS = [
    (1, 10, "c1", "Java", '{"level": "ERROR", "message": "pool timeout"}'),
    (2, 20, "c1", "Java", '{"level": "ERROR", "message": "gateway timeout timeout"}'),
    (3, 30, "c1", "Java", '{"level": "WARN", "message": "pool timeout"}'),
    (4, 40, "c1", "Java", '{"level": "error", "message": "all fine"}'),
    (5, 50, "c2", "Java", '{"level": "ERROR", "message": "pool timeout"}'),
    (6, 99999, "c1", "Java", '{"level": "ERROR", "message": "pool timeout"}'),
    (7, 60, "c1", "web", '{"level": "ERROR", "message": "timeout"}'),
]


def test_search_request_combines_page_total_and_facets(spark):
    ev = events(spark, ROWS)
    start, end = T0.replace(tzinfo=UTC), (T0 + dt.timedelta(hours=1)).replace(tzinfo=UTC)
    request = RQ.SearchRequest(
        collection="logs", doc_type="Java", start=start, end=end, match="timeout pool", search_field="message",
        filters=[("level", "error")], size=2,
        facets=[{"scope": "s", "doc_type": None, "facet": "level", "kind": "terms", "field": "level"}],
    )
    got = RQ.search_request(ev, namespaces(spark), request).collect()
    hits = sorted((r.rank, r.msg_id) for r in got if r.part == "hit")
    total = [r["count"] for r in got if r.part == "total"]
    facets = {(r.facet, r.key): r["count"] for r in got if r.part == "facet"}
    # Scope: collection c1, Java, first hour, level token "error" -> events 1, 2 and 4; 1 and 2 match the query.
    scoped = ev.filter(F.col("msg_id").isin(1, 2, 4))
    expected_page = [(r.rank, r.msg_id) for r in S.search_ranked(scoped, "message", "timeout pool", size=2).collect()]
    assert hits == expected_page and {m for _, m in hits} == {1, 2}
    assert total == [2]
    assert facets == {("level", "error"): 2}


def _flatten(body: dict, prefix: str = "") -> dict:
    out = {}
    for key, value in body.items():
        name = prefix + key
        if isinstance(value, dict):
            out.update(_flatten(value, name + "."))
        elif isinstance(value, list):
            out[name] = ", ".join(json.dumps(v) if not isinstance(v, str) else v for v in value)
        elif isinstance(value, bool):
            out[name] = "true" if value else "false"
        elif value is None:
            out[name] = None
        else:
            out[name] = value if isinstance(value, str) else json.dumps(value)
    return out


def test_flat_hit_rows_merge_fields_and_metadata(spark):
    bodies = {
        1: {"message": "pool timeout", "tags": ["a", "b"], "@fields": {"program": "sshd", "pid": 7}, "_id": "mine"},
        2: {"message": "timeout", "ok": True, "n": 2.5},
    }
    ev = events(spark, [(k, 0, "c1", "Java", json.dumps(v)) for k, v in bodies.items()])
    rows = RQ.flatten_hits(S.ranked_page(ev, "message", "timeout pool")).collect()
    assert len(rows) == 2
    for r in rows:
        expected = {k: v for k, v in _flatten(bodies[r.msg_id]).items() if k != "_id"}
        expected.update({"_id": f"{r.msg_id}:0", "_index": "c1", "_type": "Java", "_score": str(r.score)})
        assert r.fields == expected
        assert r.message == bodies[r.msg_id]["message"]


def test_headcount_workflow_matches_direct_count(spark, sf001):
    got = {(r.dept_name, r.staff) for r in workbench.transform_workflow(spark, sf001).collect()}
    e = spark.read.parquet(f"{sf001}/employees.parquet")
    m = spark.read.parquet(f"{sf001}/memberships.parquet")
    d = spark.read.parquet(f"{sf001}/departments.parquet")
    direct = (
        e.join(m, e.id == m.emp_id).join(d, m.dept_id == d.id)
        .groupBy(d.name).agg(F.count_distinct(e.id).alias("staff"))
        .filter(F.col("staff") >= 3)
    )
    assert got == {(r.name, str(r.staff)) for r in direct.collect()}


def test_buckets_reject_an_empty_range():
    import pytest

    with pytest.raises(ValueError):
        Buckets(T0.replace(tzinfo=UTC), T0.replace(tzinfo=UTC))
