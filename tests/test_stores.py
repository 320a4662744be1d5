"""The reading store and the daily client summaries: merged files, late batches and what a read can skip."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from eventide.operators import ingest as I
from eventide.operators import readings as R
from eventide.session import use_utc
from eventide.sources import client_summaries as clients
from eventide.sources import reading_store as store
from eventide.streaming import jobs
from test_streaming import stream_parts

DAY = dt.datetime(2024, 3, 9)


def take_in_readings(spark, folder: str, name: str, rows: list[tuple]) -> str:
    """Post made-up readings (arrival_seq, sensor, seconds after midnight, value) and ingest them."""
    start = DAY.replace(tzinfo=dt.timezone.utc).timestamp()
    posted = [(seq, DAY, "c", sensor, start + seconds, value) for seq, sensor, seconds, value in rows]
    spark.createDataFrame(posted, R.READING_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{name}")
    sensors = spark.createDataFrame([(s, s, "m") for s in "abcde"], "sensor_id string, sensor_name string, measurement string")
    jobs.run_ingest_readings(stream_parts(spark, f"{folder}/in", R.READING_SCHEMA), sensors, f"{folder}/out")
    return f"{folder}/out"


def test_merged_files_follow_each_other_by_sensor_and_lose_nothing(spark, scratch_dir):
    use_utc(spark)
    # Sensor "b" sends most readings; some are resent, some have no value, some fall on the next day.
    sent = [(i, "b" if i % 3 else "acde"[i % 4], i * 400, None if i % 7 == 0 else i / 2) for i in range(400)]
    for part in range(4):
        out = take_in_readings(spark, scratch_dir, f"p{part}", sent[part * 100 : part * 100 + 100] + sent[:2])
    before = sorted(map(str, store.read_readings(spark, out).collect()))
    earlier = store.read_readings(spark, out)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows, yet several files
    try:
        store.compact_readings(spark, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(before) == 408
    assert sorted(map(str, store.read_readings(spark, out).collect())) == before
    assert sorted(map(str, earlier.collect())) == before  # a read that began before still sees the old files
    files = store.reading_files(spark, out).orderBy("date", "file").collect()
    assert sum(f["readings"] for f in files) == 408 and len(files) > 2
    for _, of_date in itertools.groupby(files, key=lambda f: f["date"]):
        of_date = list(of_date)
        assert [f["file"] for f in of_date] == list(range(len(of_date)))
        assert all(a["last_id"] <= b["first_id"] for a, b in zip(of_date, of_date[1:]))
    take_in_readings(spark, scratch_dir, "late", [(900, "a", 5, 1.0)])
    assert store.read_readings(spark, out).count() == 409


def test_range_reads_push_date_and_sensor_to_the_files(spark, scratch_dir):
    use_utc(spark)
    out = take_in_readings(spark, scratch_dir, "p", [(i, "ab"[i % 2], i * 3600, 1.0) for i in range(40)])
    start = DAY.replace(tzinfo=dt.timezone.utc)
    read = R.sensor_range(store.read_readings(spark, out), "a", start, start + dt.timedelta(hours=4))
    assert sorted(r["arrival_seq"] for r in read.collect()) == [2]  # both ends are open
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(id,a)" in plan.split("PushedFilters: [", 1)[1]


def test_client_spans_come_from_summaries_and_count_returning_clients_once(spark, scratch_dir):
    use_utc(spark)

    def post(name: str, visits: list[tuple[int, int]]) -> None:
        """Made-up web requests: (client, day)."""
        rows = []
        for i, (client, day) in enumerate(visits):
            time = (DAY + dt.timedelta(days=day)).isoformat() + "Z"
            rows.append((i, DAY, f"c{client % 2}", json.dumps({"docType": "apacheAccess", "clientIP": f"10.{client}", "@timestamp": time})))
        spark.createDataFrame(rows, I.RAW_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")
        jobs.run_ingest_events(stream_parts(spark, f"{scratch_dir}/in", I.RAW_EVENT_SCHEMA), f"{scratch_dir}/out")
        clients.summarise_clients(spark, f"{scratch_dir}/out")

    first = [(client, day) for client in range(3000) for day in range(3) if client % (day + 1) == 0]
    late = [(client, 1) for client in range(2900, 3400)] + first[:50]
    post("p0", first)
    post("p1", late)
    days = clients.client_days(spark, f"{scratch_dir}/out")
    got = {(r[0], r[1], r[2]): r[3] for r in clients.distinct_clients_by_span(days).collect()}
    assert len(got) == 2 * 6
    for (collection, start, end), estimate in got.items():
        span = range((start - DAY.date()).days, (end - DAY.date()).days + 1)
        exact = len({c for c, day in first + late if day in span and f"c{c % 2}" == collection})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)
        one = clients.distinct_clients(days, start, end).filter(F.col("collection") == collection).first()
        assert one["distinct_clients"] == estimate
