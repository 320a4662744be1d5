"""Streams equal batch: inputs split over several files, one file per micro-batch, and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalize
from eventide.operators import alerts as A
from eventide.operators import ingest as I
from eventide.operators import readings as R
from eventide.operators import search as S
from eventide.sources.event_store import read_event_store, read_metric_store
from eventide.sources.batches import BatchTable
from eventide.sources.reading_store import STORED_SCHEMA
from eventide.streaming import jobs
from eventide.streaming.aggregates import Aggregates


RECEIVED_AT = dt.datetime(2024, 3, 9, 12, 0, 0)


def split_files(df, folder: str, parts: int, order: str) -> None:
    """Write a table as ``parts`` Parquet files in arrival order (file i holds the i-th slice)."""
    n = df.count()
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(order)))
    step = n // parts + 1
    for p in range(parts):
        part = ranked.filter((F.col("_i") > p * step) & (F.col("_i") <= (p + 1) * step)).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{p:02d}"))


def stream_parts(spark, folder: str, schema: str):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def same(a, b) -> bool:
    return normalize(a.columns, a.collect()) == normalize(b.columns, b.collect())


def test_event_ingest_stream_equals_batch_and_resumes(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    split_files(raw, f"{scratch_dir}/in", 3, "msg_id")
    out = f"{scratch_dir}/out"
    jobs.run_ingest_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), out)
    stored = I.event_rows(read_event_store(spark, out))
    expected = I.event_rows(I.accepted_events(raw))
    assert same(stored, expected)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == I.event_rejects(raw).count()
    # A restart over the same input repeats nothing.
    jobs.run_ingest_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), out)
    assert same(I.event_rows(read_event_store(spark, out)), expected)


def _stored_readings(spark, rows):
    """Made-up stored readings: (arrival_seq, id, seconds after midnight, value)."""
    day = dt.datetime(2024, 3, 9)
    data = [
        (a, "n", i, day.date(), day + dt.timedelta(seconds=s), v)
        for a, i, s, v in rows
    ]
    return spark.createDataFrame(
        data, "arrival_seq bigint, sensor_name string, id string, date date, measurement_time timestamp, measurement_value double"
    )


def test_rollup_stream_takes_late_readings(spark, scratch_dir):
    batches = [
        [(1, "a", 0, 1.0), (2, "a", 3, 5.0), (3, "b", 16, 2.0)],
        [(4, "a", 20, 4.0), (5, "a", 1, -3.0)],  # reading 5 is late for window [0, 15)
        [(6, "a", 2, None), (7, "b", 29, 8.0)],
    ]
    schema = "arrival_seq bigint, sensor_name string, id string, date date, measurement_time timestamp, measurement_value double"
    for i, rows in enumerate(batches):
        _stored_readings(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/in/part{i}")
    table = jobs.run_sensor_rollup(stream_parts(spark, f"{scratch_dir}/in", schema), f"{scratch_dir}/out")
    got = R.finish_rollups(table.read(spark)).select(*R.ROLLUP_COLUMNS)
    everything = _stored_readings(spark, [r for b in batches for r in b])
    assert same(got, R.sensor_rollup(everything).select(*R.ROLLUP_COLUMNS))
    first = {(r.id, r.window_start.second): r for r in got.collect()}[("a", 0)]
    assert (first["min"], first["max"], first["count"]) == (-3.0, 5.0, 3)
    # Restarting replays nothing and keeps the rollups unchanged.
    jobs.run_sensor_rollup(stream_parts(spark, f"{scratch_dir}/in", schema), f"{scratch_dir}/out")
    assert same(R.finish_rollups(table.read(spark)).select(*R.ROLLUP_COLUMNS), got)


def test_latest_reading_upserts(spark, scratch_dir):
    schema = "arrival_seq bigint, sensor_name string, id string, date date, measurement_time timestamp, measurement_value double"
    _stored_readings(spark, [(1, "a", 5, 1.0), (2, "b", 5, 2.0)]).coalesce(1).write.parquet(f"{scratch_dir}/in/p0")
    _stored_readings(spark, [(3, "a", 5, None), (4, "a", 6, 4.0)]).coalesce(1).write.parquet(f"{scratch_dir}/in/p1")
    table = jobs.run_latest_reading(stream_parts(spark, f"{scratch_dir}/in", schema), f"{scratch_dir}/out")
    got = {(r.id, r.measurement_time.second): (r.arrival_seq, r.measurement_value) for r in table.read(spark).collect()}
    assert got == {("a", 5): (3, None), ("b", 5): (2, 2.0), ("a", 6): (4, 4.0)}


def test_alert_stream_equals_batch(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    rules = spark.read.parquet(f"{sf0001}/alert_rules.parquet")
    split_files(raw, f"{scratch_dir}/in", 4, "msg_id")
    out = f"{scratch_dir}/out"
    jobs.run_alert_stream(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), rules, out, lateness_seconds=6 * 3600)
    streamed = jobs.read_alerts(spark, out)
    batch = A.evaluate_alerts(A.alert_events(I.accepted_events(raw), I.collectd_records(raw)), rules)
    assert streamed.count() == batch.count()
    assert same(streamed, batch)
    jobs.run_alert_stream(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), rules, out)
    assert jobs.read_alerts(spark, out).count() == batch.count()


def test_live_metric_stream_equals_batch(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    split_files(raw, f"{scratch_dir}/in", 3, "msg_id")
    events = I.accepted_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA))
    access = events.filter(F.col("doc_type") == "apacheAccess")
    table = jobs.run_live_metric(access, S.field_number("bytes"), f"{scratch_dir}/out")
    got = table.read(spark).select("window_start", "doc_count", "count", "min", "max", "sum")
    batch = jobs.metric_partials(
        I.accepted_events(raw).filter(F.col("doc_type") == "apacheAccess"), S.field_number("bytes"), 15
    ).select("window_start", "doc_count", "count", "min", "max", "sum")
    assert same(got, batch)


def test_fanout_sinks_each_get_every_event_once(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    split_files(raw, f"{scratch_dir}/in", 2, "msg_id")
    events = I.event_rows(I.accepted_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA)))
    out = f"{scratch_dir}/out"
    jobs.run_event_fanout(events, out)
    jobs.run_event_fanout(I.event_rows(I.accepted_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA))), out)
    expected = I.accepted_events(raw).count()
    assert spark.read.schema("msg_id bigint").json(f"{out}/topic").count() == expected
    assert spark.read.parquet(f"{out}/archive").count() == expected


def test_live_terms_stream_equals_batch(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    split_files(raw, f"{scratch_dir}/in", 3, "msg_id")
    events = I.accepted_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA))
    access = events.filter(F.col("doc_type") == "apacheAccess")
    table = jobs.run_live_terms(access, S.field_tokens("clientIP"), f"{scratch_dir}/out")
    got = jobs.live_top_terms(spark, table, k=3)
    batch_events = I.accepted_events(raw).filter(F.col("doc_type") == "apacheAccess")
    counted = (
        batch_events.select(A.window_start(F.col("event_ts")).alias("window_start"),
                            F.explode(F.array_distinct(S.field_tokens("clientIP"))).alias("term"))
        .groupBy("window_start", "term").agg(F.count("*").alias("count"))
    )
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("term"))
    expected = counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
    assert same(got, expected)


def test_bus_messages_take_the_raw_event_shape(spark):
    from eventide.sources import messages

    # Made-up bus messages with a key that is not used.
    bus = spark.createDataFrame(
        [(b"k", b'{"docType": "Java", "channel": "c"}', "t", 7, RECEIVED_AT)],
        "key binary, value binary, topic string, offset bigint, timestamp timestamp",
    )
    raw = messages.posted_messages(bus)
    assert raw.columns == ["msg_id", "received_at", "query_channel", "payload"]
    assert I.accepted_events(raw).count() == 1
    rows = messages.json_rows(bus, "docType string, channel string").collect()
    assert rows[0].docType == "Java" and rows[0].channel == "c"


def test_alert_stream_emits_a_window_that_fires_late_once(spark, scratch_dir):
    # Made-up messages: a count rule fires only once the late message for its window arrives.
    rules = spark.createDataFrame(
        [("r1", "count > 1", "numeric", None, "web", "@timestamp", "bytes", "count", None, None, 1.0, ">")],
        "rule_id string, alert_name string, kind string, collection_id string, doc_type string, ts_field string, "
        "field string, statistic string, search_term string, field_key string, threshold double, condition string",
    )

    def message(msg_id, ts, received):
        payload = json.dumps({"docType": "web", "channel": "c", "bytes": 5, "@timestamp": ts})
        return (msg_id, received, None, payload)

    first = [message(1, "2024-03-09T00:00:01Z", RECEIVED_AT), message(2, "2024-03-09T05:00:00Z", RECEIVED_AT)]
    late = [message(3, "2024-03-09T00:00:02Z", RECEIVED_AT), message(4, "2024-03-09T05:00:01Z", RECEIVED_AT)]
    spark.createDataFrame(first, I.RAW_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/p0")
    spark.createDataFrame(late, I.RAW_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/p1")
    out = f"{scratch_dir}/out"
    jobs.run_alert_stream(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), rules, out,
                          lateness_seconds=3600, drain=False)
    got = [(r.rule_id, r.window_start, r.observed) for r in jobs.read_alerts(spark, out).collect()]
    assert got == [("r1", dt.datetime(2024, 3, 9, 0, 0, 0), 2.0)]


def test_alert_stream_counts_rows_that_come_after_a_planned_stop(spark, scratch_dir):
    # Made-up messages: the deviation rule fires only with the second message, which comes after the stop.
    rules = spark.createDataFrame(
        [("r1", "spread", "numeric", None, "web", "@timestamp", "bytes", "std_deviation", None, None, 0.4, ">")],
        "rule_id string, alert_name string, kind string, collection_id string, doc_type string, ts_field string, "
        "field string, statistic string, search_term string, field_key string, threshold double, condition string",
    )

    def post(msg_id, number):
        payload = json.dumps({"docType": "web", "channel": "c", "bytes": number, "@timestamp": "2024-03-09T05:00:00Z"})
        rows = spark.createDataFrame([(msg_id, RECEIVED_AT, None, payload)], I.RAW_EVENT_SCHEMA)
        rows.coalesce(1).write.parquet(f"{scratch_dir}/in/p{msg_id}")

    def alerts():
        jobs.run_alert_stream(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), rules, f"{scratch_dir}/out")
        return jobs.read_alerts(spark, f"{scratch_dir}/out")

    post(1, 1709942400.25)
    assert alerts().count() == 0
    post(2, 1709942401.25)
    got = alerts()
    assert [r.observed for r in got.collect()] == [0.5]
    raw = spark.read.option("recursiveFileLookup", "true").schema(I.RAW_EVENT_SCHEMA).parquet(f"{scratch_dir}/in")
    assert same(got, A.evaluate_alerts(A.alert_events(I.accepted_events(raw)), rules))
    assert alerts().count() == 1


def test_stream_table_reads_a_folder_of_part_files(spark, sf0001, scratch_dir):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    raw.repartition(3).write.parquet(f"{scratch_dir}/tables/raw_events.parquet")
    stream = jobs.stream_table(spark, f"{scratch_dir}/tables", "raw_events", I.RAW_EVENT_SCHEMA)
    out = f"{scratch_dir}/out"
    jobs.run_ingest_events(stream, out)
    assert read_event_store(spark, out).count() == I.accepted_events(raw).count()
    assert read_metric_store(spark, out).count() == I.collectd_records(raw).count()


def test_folding_keeps_reads_unchanged(spark, scratch_dir):
    schema = "k string, date date, n bigint, lo double, seq bigint, v string"
    table = Aggregates(
        BatchTable(scratch_dir, "t", "s", schema, ("date",)), ("k",), {"n": "sum", "lo": "min", "seq": "max"}, latest=("v",), latest_by="seq"
    )
    day = dt.date(2024, 3, 9)
    batches = [
        [("a", day, 1, 5.0, 1, "x"), ("b", day, 2, 1.0, 2, "y")],
        [("a", day, 3, 2.0, 3, "z")],
        [("c", day, 1, 9.0, 4, "w"), ("a", day, 1, 7.0, 5, "q")],
    ]

    def commit(batch_id):
        """Add a batch and do what a stream does once a batch is finished."""
        table.add(spark.createDataFrame(batches[batch_id], schema), batch_id)
        os.makedirs(f"{scratch_dir}/_checkpoints/s/commits", exist_ok=True)
        open(f"{scratch_dir}/_checkpoints/s/commits/{batch_id}", "w").close()

    def rows():
        return {r.k: (r.n, r.lo, r["seq"], r.v) for r in table.read(spark).collect()}

    commit(0)
    commit(1)
    before = rows()
    table.fold(spark)
    assert list(table.table.copies(spark)) == [1]
    assert rows() == before == {"a": (4, 2.0, 3, "z"), "b": (2, 1.0, 2, "y")}
    commit(2)
    got = rows()
    assert got == {"a": (5, 2.0, 5, "q"), "b": (2, 1.0, 2, "y"), "c": (1, 9.0, 4, "w")}
    table.fold(spark)
    assert rows() == got and sorted(table.table.copies(spark)) == [1, 2]
    # A replayed batch rewrites only its own folder.
    table.add(spark.createDataFrame(batches[2], schema), 2)
    assert rows() == got


def test_rollup_stream_folded_after_every_batch(spark, scratch_dir):
    batches = [
        [(1, "a", 0, 1.0), (2, "a", 3, 5.0)],
        [(3, "a", 1, -3.0), (4, "b", 16, 2.0)],
        [(5, "a", 2, None), (6, "b", 29, 8.0)],
    ]
    for i, rows in enumerate(batches):
        _stored_readings(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/in/part{i}")
        table = jobs.run_sensor_rollup(stream_parts(spark, f"{scratch_dir}/in", STORED_SCHEMA), f"{scratch_dir}/out")
        table.fold(spark)
    assert max(table.table.copies(spark)) == 2
    got = R.finish_rollups(table.read(spark)).select(*R.ROLLUP_COLUMNS)
    everything = _stored_readings(spark, [r for b in batches for r in b])
    assert same(got, R.sensor_rollup(everything).select(*R.ROLLUP_COLUMNS))


def test_topic_readings_set_aside_what_is_no_object_and_repeat_nothing(spark, scratch_dir):
    # Made-up messages, some of them deliberately unreadable.
    reading = '{"sensor_name":"n","id":"a","date":"2024-03-09","measurement_time":"2024-03-09T10:00:00.000Z","measurement_value":1.5}'
    values = [reading, reading, '{"id":"b","measurement_value":null}', "no_time", "[1]", "7", "", None, '{"id":']

    def take_in():
        jobs.run_topic_readings(stream_parts(spark, f"{scratch_dir}/in", "key string, value string"), f"{scratch_dir}/out")
        stored = jobs.topic_reading_table(f"{scratch_dir}/out").read(spark).select("id", "date", "measurement_time", "measurement_value")
        return sorted(map(tuple, stored.collect())), spark.read.parquet(f"{scratch_dir}/out/unreadable").count()

    def post(name, posted):
        spark.createDataFrame([("k", v) for v in posted], "key string, value string").coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")

    post("p0", values)
    one = ("a", dt.date(2024, 3, 9), dt.datetime(2024, 3, 9, 10), 1.5)
    assert take_in() == ([one, one, ("b", None, None, None)], 6)
    post("p1", [reading])
    assert take_in() == ([one, one, one, ("b", None, None, None)], 6)
    assert take_in() == ([one, one, one, ("b", None, None, None)], 6)


def test_topic_readings_are_not_held_in_memory(spark, scratch_dir, monkeypatch):
    held = []
    frame = type(spark.range(1))
    for name in ("persist", "cache"):
        monkeypatch.setattr(frame, name, lambda self, *level: held.append(self.columns) or self)
    # Made-up messages, one of them deliberately unreadable.
    spark.createDataFrame([('{"id":"a"}',), ("no_time",)], "value string").write.parquet(f"{scratch_dir}/in")
    jobs.run_topic_readings(jobs.stream_folder(spark, f"{scratch_dir}/in", "value string"), f"{scratch_dir}/out")
    assert [r["id"] for r in jobs.topic_reading_table(f"{scratch_dir}/out").read(spark).collect()] == ["a"]
    assert [r["value"] for r in spark.read.parquet(f"{scratch_dir}/out/unreadable").collect()] == ["no_time"]
    assert not held
