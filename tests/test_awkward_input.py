"""Single odd values must not stop a job or change its neighbours; made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import strip
from eventide.functions.tokens import tokens
from eventide.operators import ml, profile, search
from eventide.operators.ingest import epoch_to_timestamp
from eventide.session import read_table
from eventide.sources import datasets
from eventide.sources.batches import BatchTable
from eventide.streaming.aggregates import Aggregates


def test_long_joined_token(spark):
    row = spark.range(1).select(F.size(tokens(F.lit("a." * 50_000 + "a b"))).alias("n")).first()
    assert row["n"] == 2


def test_blanks_inside_a_long_line_take_linear_time(spark):
    row = spark.range(1).select(F.length(strip(F.lit(" \t a" + " " * 200_000 + "b \n"))).alias("n")).first()
    assert row["n"] == 200_002


def test_epoch_out_of_range_is_null(spark):
    df = spark.createDataFrame([("1709942400.5",), ("1709942400000000000",), ("1e30",)], "j string")
    got = [r["t"] for r in df.select(epoch_to_timestamp(F.parse_json("j")).alias("t")).collect()]
    assert got[0] is not None and got[1:] == [None, None]


def test_fields_at_any_depth(spark):
    body = "1"
    for i in range(14, 0, -1):
        body = f'{{"k{i}": {body}}}'
    events = spark.createDataFrame([(1, 0, "c", "t", body)], "msg_id int, elem int, collection string, doc_type string, b string")
    fields = profile.field_catalog(events.withColumn("body", F.parse_json("b")).drop("b")).collect()
    assert max(r["field"].count(".") for r in fields) == 13


def test_range_given_in_another_zone(spark):
    zone = timezone(timedelta(hours=-5))
    events = spark.sql("SELECT TIMESTAMP '2024-03-10 01:00:00' AS event_ts, DATE '2024-03-10' AS event_date")
    start = datetime(2024, 3, 9, 19, 30, tzinfo=zone)
    assert search.time_range_filter(events, start, start + timedelta(hours=1)).count() == 1


def test_saving_never_replaces_a_table(spark, scratch_dir):
    spark.sql("CREATE TABLE IF NOT EXISTS precious USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError):
        datasets.save_dataset(spark.range(2).toDF("x"), os.path.join(scratch_dir, "d"), "precious")
    assert spark.table("precious").count() == 1


def test_one_column_dataset_keeps_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("a",), (None,), ("",)], "x string")
    back = datasets.save_dataset(df, os.path.join(scratch_dir, "d"), "one_column")
    assert sorted((r["x"] for r in back.collect()), key=str) == ["", None, "a"]


def test_aggregates_after_empty_batches_and_an_unfinished_fold(spark, scratch_dir):
    schema = "k string, day string, n bigint"
    table = Aggregates(BatchTable(scratch_dir, "t", "s", schema, ("day",)), ("k",), {"n": "sum"})
    rows = spark.createDataFrame([("a", "d1", 1), ("a", "d1", 2)], schema)
    assert table.add(rows.limit(0), 0).count() == 0
    assert table.read(spark, last=0).count() == 0
    table.add(rows, 1)
    os.makedirs(f"{scratch_dir}/_checkpoints/s/commits/1")
    os.makedirs(f"{scratch_dir}/copies/t/upto=1.x/day=d1")
    table.fold(spark)
    assert list(table.table.copies(spark)) == [1]
    assert [tuple(r) for r in table.read(spark).select("k", "n").collect()] == [("a", 3)]


@pytest.mark.parametrize("partitions", [1, 8])
def test_clusters_of_connection_records_are_near_the_best(spark, sf001, partitions):
    records = ml.numeric_text_scan(read_table(spark, sf001, "conn_lines")).repartition(partitions)
    cost = ml.kmeans_clusters(records)[1].first()["sum_squared_distances"]
    best = min(ml.kmeans_clusters(records, seed=s, starts=5)[1].first()["sum_squared_distances"] for s in (100, 200))
    assert cost <= 1.5 * best


def test_unfinished_copies_do_not_hide_a_complete_one(spark, scratch_dir):
    table = BatchTable(scratch_dir, "t", "s", "k string, day string", ("day",))
    for name in ("upto=1.0", "upto=1.m/_SUCCESS", "upto=1.z"):
        os.makedirs(f"{scratch_dir}/copies/t/{name}")
    assert table.copies(spark) == {1: f"{scratch_dir}/copies/t/upto=1.m"}
