"""The event store under concurrent use, stopped rewrites and late batches."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import differences
from eventide.functions import json_values as J
from eventide.operators import ingest as I
from eventide.plans import search
from eventide.session import list_names, use_utc
from eventide.sources import event_store as store
from eventide.streaming import jobs
from test_streaming import stream_parts

RECEIVED_AT = dt.datetime(2024, 3, 9, 12, 0, 0)


def post(spark, folder: str, name: str, rows: list[tuple[int, str]]) -> None:
    """Made-up messages, each an event of one of two collections."""
    raw = [(i, RECEIVED_AT, f"c{i % 2}", json.dumps({"docType": "web", "text": text})) for i, text in rows]
    spark.createDataFrame(raw, I.RAW_EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{name}")


def take_in(spark, folder: str) -> str:
    jobs.run_ingest_events(stream_parts(spark, f"{folder}/in", I.RAW_EVENT_SCHEMA), f"{folder}/out")
    return f"{folder}/out"


def ids(spark, out: str) -> list[int]:
    return sorted(r["msg_id"] for r in store.read_event_store(spark, out).collect())


def test_searches_run_side_by_side_on_a_new_and_a_filled_store(spark, sf0001, tmp_path):
    spark_data = tmp_path / "tables"
    spark_data.symlink_to(sf0001)  # a path of its own, so the first search finds no store
    cases = [
        (search.hit_count, None), (search.time_facet, search.BILLING_EVENTS_PER_BUCKET_SQL), (search.terms_facet, search.BILLING_TOP_LEVELS_SQL),
        (search.search_ranked, search.BILLING_TIMEOUT_SEARCH_TOP_SQL), (search.match_count_point, search.BILLING_TIMEOUT_MATCHES_HOUR_SQL),
    ] * 2
    for _ in range(2):
        with ThreadPoolExecutor(len(cases)) as pool:
            results = list(pool.map(lambda case: case[0](spark, str(spark_data)).collect(), cases))
        for (job, sql), rows in zip(cases, results):
            if sql:
                assert not differences(spark.createDataFrame(rows, job(spark, str(spark_data)).schema), sql, sf0001)


def test_rewrite_leaves_each_event_once_and_merges_files(spark, scratch_dir):
    for part in range(3):
        post(spark, scratch_dir, f"p{part}", [(i, "a") for i in range(part * 2, part * 2 + 4)])
    out = take_in(spark, scratch_dir)
    assert len(ids(spark, out)) == 12
    before = store.read_event_store(spark, out)
    store.rewrite_events(spark, out)
    assert ids(spark, out) == list(range(8))
    assert before.count() == 12  # a search that began before the rewrite still reads the old files
    files = store.read_store(spark, out).select(F.input_file_name().alias("f"), "collection").distinct()
    assert files.count() == 2
    store.rewrite_events(spark, out)
    assert len(list_names(spark, f"{out}/copies/events")) == 1
    # Batches that come later are read beside the copy, and taken into the next one.
    post(spark, scratch_dir, "p9", [(7, "a"), (20, "b")])
    take_in(spark, scratch_dir)
    assert ids(spark, out) == [*range(8), 7, 20]
    store.rewrite_events(spark, out)
    assert ids(spark, out) == [*range(8), 20]


def test_copies_are_dropped_in_one_pass(spark):
    keys = [(1, 0), (1, 0), (1, 0), (1, 1), (2, 0), (None, 0), (None, 0), (3, None), (3, None)]  # rows without a full key all stay
    rows = spark.createDataFrame(keys, "msg_id bigint, elem int").select(
        "*", F.parse_json(F.lit('{"a": 1}')).alias("body"), F.create_map(F.lit("m"), F.lit(1.5)).alias("metrics")
    )
    found = store.without_copies(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("Exchange") == 1
    assert found.columns == rows.columns
    assert Counter((r.msg_id, r.elem) for r in found.collect()) == Counter([(1, 0), (1, 1), (2, 0), *keys[5:]])
    assert store.without_copies(rows.limit(0)).count() == 0


def test_stopped_rewrite_loses_nothing(spark, scratch_dir):
    post(spark, scratch_dir, "p0", [(i, "a") for i in [1, 1, 2, 3]])
    out = take_in(spark, scratch_dir)

    def fails_midway(rows):
        broken = F.when(F.col("msg_id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("msg_id"))
        return rows.withColumn("msg_id", broken.cast("bigint"))

    with pytest.raises(Exception, match="stopped"):
        store.rewrite_events(spark, out, fails_midway)
    assert ids(spark, out) == [1, 1, 2, 3]
    store.rewrite_events(spark, out)
    assert ids(spark, out) == [1, 2, 3]


def test_batches_still_being_written_are_not_read(spark, scratch_dir):
    post(spark, scratch_dir, "p0", [(1, "a")])
    out = take_in(spark, scratch_dir)
    stored = store.read_store(spark, out)
    stored.drop("collection", "event_date").write.parquet(f"{out}/events/batch_id=1/collection=c1/event_date=2024-03-09")
    assert ids(spark, out) == [1]


def test_bodies_keep_their_fractions_and_repeated_keys(spark, scratch_dir):
    texts = ['{"docType":"t","x":1.0}', '{"docType":"t","x":1}', '{"docType":"t","x":5,"x":6}', '{"docType":"t","@timestamp":"10:00:00"}']
    spark.createDataFrame([(i, RECEIVED_AT, "c", t) for i, t in enumerate(texts)], I.RAW_EVENT_SCHEMA).write.parquet(f"{scratch_dir}/in/p")
    use_utc(spark)
    out = take_in(spark, scratch_dir)
    x = J.member(F.col("body"), "$['x']")
    rows = store.read_event_store(spark, out).orderBy("msg_id").select(J.json_type(x).alias("t"), J.as_integer(x).alias("i"), "event_ts").collect()
    assert [(r["t"], r["i"]) for r in rows] == [("double", None), ("long", 1), ("long", 6), (None, None)]
    assert rows[3]["event_ts"] == RECEIVED_AT  # a time without a date is no timestamp
