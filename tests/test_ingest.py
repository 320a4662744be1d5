"""Ingest of posted messages, collectd batches, access log lines and sensor readings on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from eventide.operators import access_logs as AL
from eventide.operators import ingest as I
from eventide.operators import readings as R

RECEIVED = dt.datetime(2024, 3, 9, 12, 0, 5, 750000)


def raw(spark, rows):
    """Made-up posted messages: (msg_id, query_channel, payload)."""
    data = [(m, RECEIVED, ch, p) for m, ch, p in rows]
    return spark.createDataFrame(data, I.RAW_EVENT_SCHEMA)


def test_messages_route_type_and_timestamp(spark):
    df = raw(spark, [
        (1, "c1", '{"docType": "Java", "message": "x"}'),
        (2, None, '{"@type": "syslog", "@fields": {"channel": ["", "c2"]}, "@timestamp": "2024-03-09T01:02:03.456Z"}'),
        (3, "", '{"docType": "", "@type": "web", "channel": "c3"}'),
        (4, None, '[{"docType": "a", "channel": "c4"}, 5, {"docType": "b"}, {"dsnames": ["x"], "channel": "c4"}]'),
        (5, None, "not json"),
        (6, None, "null"),
        (7, None, "[]"),
        (8, None, '"text"'),
        (9, "c9", '{"message": "no type"}'),
        (10, None, '{"@fields": {"channel": [""]}, "docType": "Java"}'),
        (11, "c11", '{"docType": 7}'),
    ])
    rows = I.classify_events(df).select("msg_id", "elem", "collection", "doc_type", "event_ts", "reason").collect()
    got = {(r.msg_id, r.elem): r for r in rows}
    assert got[(1, 0)].collection == "c1" and got[(1, 0)].doc_type == "Java" and got[(1, 0)].reason is None
    assert got[(1, 0)].event_ts == dt.datetime(2024, 3, 9, 12, 0, 5)
    assert got[(2, 0)].collection is None and got[(2, 0)].reason == "no_channel"
    assert got[(3, 0)].collection == "c3" and got[(3, 0)].doc_type == "web"
    assert got[(4, 0)].collection == "c4" and got[(4, 0)].reason is None
    assert got[(4, 1)].reason == "bad_json"
    assert got[(4, 2)].reason == "no_channel"
    assert (4, 3) not in got  # a collectd record is left to the collectd ingest
    assert got[(5, None)].reason == "bad_json"
    assert got[(6, None)].reason == "bad_json"
    assert not any(k[0] == 7 for k in got)
    assert got[(8, None)].reason == "bad_json"
    assert got[(9, 0)].reason == "no_type"
    assert got[(10, 0)].reason == "no_channel"
    assert got[(11, 0)].reason == "no_type"


def test_fields_channel_uses_first_item_only(spark):
    df = raw(spark, [
        (1, None, '{"@type": "syslog", "@fields": {"channel": ["c1", "c2"]}, "@timestamp": "2024-03-09T01:02:03.456Z"}'),
        (2, None, '{"@type": "syslog", "@fields": {"channel": ["", "c2"]}}'),
    ])
    got = {r.msg_id: r for r in I.classify_events(df).collect()}
    assert got[1].collection == "c1" and got[1].reason is None
    assert got[1].event_ts == dt.datetime(2024, 3, 9, 1, 2, 3, 456000)
    assert got[1].event_date == dt.date(2024, 3, 9)
    assert got[2].reason == "no_channel"


def test_duplicate_messages_stay_duplicated(spark):
    payload = '{"docType": "Java", "channel": "c"}'
    df = raw(spark, [(1, None, payload), (1, None, payload)])
    assert I.accepted_events(df).count() == 2


def test_body_keeps_text_and_unicode(spark):
    # Made-up body with escaped and raw non-ASCII text.
    payload = '{"docType": "Java", "channel": "c", "message": "caf\\u00e9 über", "n": 1.50}'
    body = I.event_rows(I.accepted_events(raw(spark, [(1, None, payload)]))).first().body
    assert json.loads(body) == {"docType": "Java", "channel": "c", "message": "café über", "n": 1.5}


def test_collectd_records(spark):
    batch = [
        {"host": "h", "plugin": "net", "plugin_instance": "eth0", "type": "octets", "type_instance": "all",
         "time": 1704448800.5, "dsnames": ["rx", "tx"], "dstypes": ["derive", "derive"], "values": [10, 20]},
        {"host": "h", "plugin": "cpu", "plugin_instance": "0", "type": "percent", "type_instance": "user",
         "time": 1704448800.25, "dsnames": ["value", "value", "extra"], "dstypes": ["gauge", "gauge"],
         "values": [1.5, 2.5, 3.5]},
        {"host": "h", "plugin": "disk", "plugin_instance": "", "type": "ops", "type_instance": "all",
         "time": 1704448800, "dsnames": ["r"], "dstypes": ["derive"], "values": [1]},
        {"host": "h", "plugin": "mem", "plugin_instance": 0, "type": "used", "type_instance": "all",
         "time": 1704448800, "dsnames": ["v"], "dstypes": ["gauge"], "values": [1]},
        {"host": "h", "plugin": "mem", "plugin_instance": "a", "type": "used", "type_instance": "all",
         "time": 0, "dsnames": ["v"], "dstypes": ["gauge"], "values": [1]},
    ]
    df = raw(spark, [(1, "c", json.dumps(batch)), (2, None, json.dumps(batch[:1]))])
    rows = I.classify_collectd(df).collect()
    got = {(r.msg_id, r.elem): r for r in rows}
    first = got[(1, 0)]
    assert first.doc_type == "net.octets.all.eth0" and first.reason is None
    assert first.metrics == {"rx-derive": 10.0, "tx-derive": 20.0}
    assert first.event_ts == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)
    second = got[(1, 1)]
    assert second.doc_type == "cpu.percent.user.0"
    assert second.metrics == {"value-gauge": 2.5}
    assert got[(1, 2)].reason == "missing_field"
    assert got[(1, 3)].reason == "missing_field"
    assert got[(1, 4)].reason == "missing_field"
    assert got[(2, 0)].reason == "no_channel"


def test_app_log_level_from_third_word(spark):
    df = raw(spark, [
        (1, "c", '{"docType": "Java", "level": "INFO", "message": "2024-01-05 10:00:00 WARN disk nearly full"}'),
        (2, "c", '{"docType": "Java", "level": "INFO", "message": "  short  msg  "}'),
        (3, "c", '{"docType": "Java", "message": 42}'),
        (4, "c", '{"docType": "Java", "level": "ERROR", "message": "a\\tb\\nc d"}'),
    ])
    levels = {r.msg_id: r.level for r in I.app_log_levels(I.accepted_events(df)).collect()}
    assert levels == {1: "WARN", 2: "INFO", 3: None, 4: "c"}


def test_epoch_event_time(spark):
    df = raw(spark, [
        (1, "c", '{"docType": "apacheAccess", "time": 1709961616.6235725}'),
        (2, "c", '{"docType": "apacheAccess", "time": "1709961616"}'),
        (3, "c", '{"docType": "apacheAccess", "time": 0}'),
        (4, "c", '{"docType": "apacheAccess"}'),
    ])
    times = {r.msg_id: r.event_time for r in I.epoch_event_time(I.accepted_events(df)).collect()}
    assert times[1] == dt.datetime(2024, 3, 9, 5, 20, 16, 623573)
    assert times[2] is None and times[3] is None and times[4] is None


def test_access_line_parsing(spark):
    # Made-up log lines, including malformed ones.
    lines = [
        ("f", 1, '192.0.2.7 - - [05/Jan/2024:10:00:00 -0600] "GET /a.html HTTP/1.1" 200 512 "http://example.com" "Agent"'),
        ("f", 2, '2001:db8::1 - bob [05/Jan/2024:10:00:00 +0100] "-" 408 - "-" "say \\"hi\\""  \r'),
        ("f", 3, '192.0.2.7 - - [05/Jan/2024:10:00:00 -0600] "GET /a.html HTTP/1.1" 200'),
        ("f", 4, ""),
        ("f", 5, '192.0.2.7 - - [31/Feb/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"'),
        ("f", 6, '192.0.2.7 - - [05/Jan/2024:10:00:00 +0000] "GET /q?a=b c HTTP/1.0" 304 0 "-" "-"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in AL.access_records(df).collect()}
    assert set(got) == {1, 2, 6}
    first = got[1]
    assert first.event_ts == dt.datetime(2024, 1, 5, 16, 0, 0) and first.bytes == 512 and first.status == 200
    assert (first.method, first.path, first.protocol) == ("GET", "/a.html", "HTTP/1.1")
    second = got[2]
    assert second.method is None and second.path is None and second.bytes is None
    assert second.user_agent == 'say "hi"' and second.remote_user == "bob" and second.client_ip == "2001:db8::1"
    assert second.event_ts == dt.datetime(2024, 1, 5, 9, 0, 0)
    assert got[6].path == "/q?a=b c"
    assert sorted(r.line_no for r in AL.access_rejects(df).collect()) == [3, 4, 5]


def test_readings_are_enriched_or_refused(spark):
    sensors = spark.createDataFrame(
        [("s1", " Pump", "d", "c", "k", "temp", "raw", "C", ["col"])],
        "sensor_id string, sensor_name string, description string, sensor_class string, container_id string, "
        "measurement string, measurement_type string, unit string, collection_ids array<string>",
    )
    readings = spark.createDataFrame(
        [
            (1, RECEIVED, "ch", "s1", 1709942399.999, 1.0),
            (2, RECEIVED, "", "s1", 1709942399.0, 1.0),
            (3, RECEIVED, "ch", "", 1709942399.0, 1.0),
            (4, RECEIVED, "ch", "s1", 0.0, 1.0),
            (5, RECEIVED, "ch", "s9", 1709942399.0, 1.0),
            (6, RECEIVED, "ch", "s1", 1709942400.5, None),
        ],
        R.READING_SCHEMA,
    )
    stored = {r.arrival_seq: r for r in R.stored_readings(readings, sensors).collect()}
    assert set(stored) == {1, 6}
    assert stored[1].sensor_name == " Pump--|--temp"
    # 1709942400 is 2024-03-09T00:00:00Z; times are floored to the second.
    assert stored[1].measurement_time == dt.datetime(2024, 3, 8, 23, 59, 59)
    assert stored[1].date == dt.date(2024, 3, 8)
    assert stored[6].measurement_value is None and stored[6].date == dt.date(2024, 3, 9)
    assert stored[6].measurement_time == dt.datetime(2024, 3, 9, 0, 0, 0)
    reasons = {r.arrival_seq: r.reason for r in R.reading_rejects(readings, sensors).collect()}
    assert reasons == {2: "no_channel", 3: "no_sensor", 4: "no_time", 5: "unknown_sensor"}


def test_latest_reading_and_rollup(spark):
    stored = spark.createDataFrame(
        [
            (1, "n", "s", dt.date(2024, 3, 9), dt.datetime(2024, 3, 9, 0, 0, 1), 5.0),
            (2, "n", "s", dt.date(2024, 3, 9), dt.datetime(2024, 3, 9, 0, 0, 1), None),
            (3, "n", "s", dt.date(2024, 3, 9), dt.datetime(2024, 3, 9, 0, 0, 14), 7.0),
            (4, "n", "s", dt.date(2024, 3, 9), dt.datetime(2024, 3, 9, 0, 0, 15), 9.0),
        ],
        "arrival_seq bigint, sensor_name string, id string, date date, measurement_time timestamp, measurement_value double",
    )
    latest = {r.measurement_time.second: r for r in R.latest_reading(stored).collect()}
    assert latest[1].arrival_seq == 2 and latest[1].measurement_value is None
    rollups = {r.window_start.second: r for r in R.sensor_rollup(stored).collect()}
    first = rollups[0]
    assert (first["min"], first["max"], first["count"], first["sum"], first["avg"]) == (5.0, 7.0, 2, 12.0, 6.0)
    assert first.measurement_time == dt.datetime(2024, 3, 9, 0, 0, 14)
    assert rollups[15]["count"] == 1


def test_plugins_reach_events_through_scopes_once(spark):
    from eventide.operators import enrich as E

    ns = spark.createDataFrame(
        [("c1", "n1", "a1", "app", "g1", "grp", "t1", "ten"), ("c2", "n2", "a2", "app2", "g1", "grp", "t1", "ten")],
        "collection_id string, collection_name string, application_id string, application_name string, "
        "group_id string, group_name string, tenant_id string, tenant_name string",
    )
    added = dt.datetime(2024, 1, 1)
    scopes = spark.createDataFrame(
        [
            ("p1", "geo", True, ["web"], "collection", "c1", added),
            ("p1", "geo", True, ["web"], "group", "g1", added),
            ("p2", "off", False, ["web"], "tenant", "t1", added),
            ("p3", "lost", True, ["web"], "collection", "c9", added),
            ("p4", "none", True, ["web"], "tenant", "nobody", added),
        ],
        "plugin_id string, plugin_name string, enabled boolean, doc_types array<string>, scope_kind string, "
        "scope_id string, added_at timestamp",
    )
    events = I.accepted_events(raw(spark, [
        (1, "c1", '{"docType": "web"}'),
        (2, "c2", '{"docType": "web"}'),
        (3, "c9", '{"docType": "web"}'),
        (4, "c1", '{"docType": "app"}'),
    ]))
    pairs = sorted((r.msg_id, r.plugin_id) for r in E.enrich_scoped(events, scopes, ns).collect())
    assert pairs == [(1, "p1"), (2, "p1"), (3, "p3")]
    from pyspark.sql import functions as F

    tagged = E.apply_scoped(events, scopes, ns, "p1", {"doc_type": F.concat(F.col("doc_type"), F.lit("+geo"))})
    assert sorted((r.msg_id, r.doc_type) for r in tagged.collect()) == [(1, "web+geo"), (2, "web+geo"), (3, "web"), (4, "app")]


def test_record_enrichers_fan_out_and_skip_failures(spark):
    from eventide.operators import enrich as E

    def explode_items(record):
        return [{**record, "item": i} for i in record.get("items", [])] or record

    def boom(record):
        raise ValueError("made-up failure")

    events = I.accepted_events(raw(spark, [
        (1, "c", '{"docType": "a", "items": [1, 2]}'),
        (2, "c", '{"docType": "a"}'),
    ]))
    rows = E.enrich_chain(events, [("explode", explode_items), ("boom", boom)]).collect()
    got = sorted((r.msg_id, r.part, json.loads(r.body).get("item"), tuple(r.failed)) for r in rows)
    assert got == [(1, 0, 1, ("boom", "boom")), (1, 1, 2, ("boom", "boom")), (2, 0, None, ("boom",))]
