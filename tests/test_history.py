"""Incidents, as-of joins, deep fields, recommendations and strict inputs against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import number
from eventide.operators import asof, incidents, ingest as I, ml as M, profile
from eventide.sources import datasets

START = dt.datetime(2024, 3, 9, 22, 0, 0)


def test_incidents_are_unbroken_runs(spark):
    """A run over three hours, one that touches only the hour's edge, single windows, and two rules side by side."""
    rng = random.Random(3)
    firing = {"long": set(range(100, 700)), "edge": {239, 240, 242, 479, 481}, "low": {i for i in range(900) if rng.random() < 0.7}}
    rows, expected = [], []
    for rule, windows in firing.items():
        values = {i: float(rng.randint(1, 99)) for i in windows}
        rows += [(rule, START + dt.timedelta(seconds=15 * i), START + dt.timedelta(seconds=15 * i + 15), v, 5.0) for i, v in values.items()]
        for first in sorted(i for i in windows if i - 1 not in windows):
            last = first
            while last + 1 in windows:
                last += 1
            run = [values[i] for i in range(first, last + 1)]
            expected.append((
                rule, START + dt.timedelta(seconds=15 * first), f"alert {rule}", START + dt.timedelta(seconds=15 * last + 15), len(run),
                min(run) if rule == "low" else max(run),
            ))
    alerts = spark.createDataFrame(rows, "rule_id string, window_start timestamp, window_end timestamp, observed double, threshold double")
    rules = spark.createDataFrame([(r, f"alert {r}", "<" if r == "low" else None) for r in firing], "rule_id string, alert_name string, condition string")
    assert sorted(map(tuple, incidents.alert_incidents(alerts.repartition(5), rules).collect())) == sorted(expected)
    assert incidents.alert_incidents(alerts.limit(0), rules).count() == 0


def test_latest_state_of_each_event(spark):
    """Many slices, states far back, equal times, repeated rows and events without a key."""
    rng = random.Random(4)
    hosts = ["a", "a", "a", "b", "c", None]
    states = [(rng.choice(hosts), START + dt.timedelta(minutes=rng.randint(0, 2000)), i, rng.random()) for i in range(60)]
    states += [("a", START, 900, 1.0), ("a", START, 901, 2.0)]
    events = [(rng.choice(hosts), START + dt.timedelta(minutes=rng.randint(-50, 4000)), f"m{i}") for i in range(300)]
    events += [("a", START, "tie"), ("a", START, "tie"), ("nowhere", START, "x")]
    expected = []
    for host, ts, message in events:
        before = [(t, i, v) for h, t, i, v in states if h == host and host is not None and t <= ts]
        expected.append((host, ts, message, max(before)[2] if before else None))
    left = spark.createDataFrame(events, "host string, ts timestamp, message string").repartition(4)
    right = spark.createDataFrame(states, "host string, ts timestamp, id int, load double").repartition(3)
    got = asof.latest_before(left, right, "host", "ts", ["id"], ["load"], slice_seconds=3600)
    assert sorted(map(tuple, got.select("host", "ts", "message", "state.load").collect()), key=str) == sorted(expected, key=str)


def test_fields_are_found_at_any_depth(spark):
    deep: dict = {"end": 1}
    for i in range(199):
        deep = {"k": deep}
    bodies = [{"docType": "t", "deep": deep}, {"docType": "t", "a": {"b": {"c": {"d": {"e": 1.0}}}}}]
    raw = [(i, START, "c", json.dumps(b)) for i, b in enumerate(bodies)]
    found = profile.field_catalog(I.accepted_events(spark.createDataFrame(raw, I.RAW_EVENT_SCHEMA))).collect()
    fields = {r["field"]: (r["type"], r["doc_count"]) for r in found}
    assert fields[".".join(["deep", *["k"] * 199, "end"])] == ("long", 1)
    assert fields["a.b.c.d.e"] == ("double", 1) and fields["a.b.c.d"] == ("object", 1) and fields["docType"] == ("string", 2)
    assert len(fields) == 1 + 201 + 5


def test_recommendations_are_the_best_unrated_items(spark, scratch_dir):
    from pyspark.ml.recommendation import ALSModel

    rng = random.Random(5)
    rows = [(u, i, float((u + i) % 5 + 1)) for u in range(30) for i in range(25) if rng.random() < 0.4] + [(0, 3, None), (99, 3, None)]
    rows += [(77, i, 3.0) for i in range(25)]  # has rated everything
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    M.als_model(ratings, f"{scratch_dir}/model", rank=4)
    model = ALSModel.load(f"{scratch_dir}/model")
    users, items = ({r["id"]: r["features"] for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    rated = {(u, i) for u, i, r in rows if r is not None}
    for block in (100_000, 7):
        found = M.recommend_items(ratings, model, k=10, block_items=block).collect()
        by_user = {u: [(r["item_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["user_id"] == u] for u in users}
        for user, got in by_user.items():
            scores = {i: sum(a * b for a, b in zip(users[user], v)) for i, v in items.items() if (user, i) not in rated}
            assert [i for i, _ in got] == sorted(scores, key=lambda i: -scores[i])[:10]
            assert all(abs(s - scores[i]) < 1e-5 for i, s in got)


def test_only_decimal_notation_is_a_number(spark):
    texts = ["1", "-2.5e3", ".5", "1d", "1f", "NaN", "Infinity", "", None, "0x1p3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [1.0, -2500.0, 0.5] + [None] * 7


def test_appending_other_columns_is_an_error(spark, scratch_dir):
    datasets.save_dataset(spark.createDataFrame([("1", "a")], "id string, name string"), f"{scratch_dir}/d", "people_kept_whole")
    with pytest.raises(ValueError, match="can't be added"):
        datasets.save_dataset(spark.createDataFrame([("2", "b", "c")], "id string, name string, town string"), f"{scratch_dir}/d", "people_kept_whole")
    assert datasets.save_dataset(spark.createDataFrame([("b", "2")], "name string, id string"), f"{scratch_dir}/d", "people_kept_whole").count() == 2
