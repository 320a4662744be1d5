"""Datasets, views, workflows, statistics and models on small made-up inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import ml as M
from eventide.operators import workbench as W
from eventide.operators import workflow as WF
from eventide.sources import datasets as D


def test_dataset_round_trip_keeps_nulls_and_awkward_text(spark, scratch_dir):
    # Made-up rows with quotes, delimiters, newlines, edge spaces and empty versus null.
    rows = [
        (" 1", 'say "hi", ok', None),
        ("2\t", "", "multi\nline"),
        ("3", "ünïcode, ß", " lead"),
        (None, "x", "trail "),
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    D.write_delimited(df.coalesce(1), f"{scratch_dir}/one")
    D.write_delimited(df, f"{scratch_dir}/two")
    back = D.read_dataset(spark, [f"{scratch_dir}/one", f"{scratch_dir}/two"])
    assert back.columns == ["id", "a", "b"]
    assert sorted(back.collect(), key=str) == sorted(df.collect() * 2, key=str)


def test_save_then_append_is_a_bag_union(spark, scratch_dir):
    first = spark.createDataFrame([("1", "a"), ("1", "a")], "k string, v string")
    second = spark.createDataFrame([("1", "a"), ("2", None)], "k string, v string")
    D.save_dataset(first, f"{scratch_dir}/ds", "bag_test")
    got = D.append_dataset(second, f"{scratch_dir}/ds", "bag_test")
    assert sorted(got.collect(), key=str) == sorted(first.collect() + second.collect(), key=str)
    assert spark.table("bag_test").count() == 4
    again = D.save_dataset(first, f"{scratch_dir}/elsewhere", "bag_test")
    assert again.count() == 6
    with pytest.raises(Exception):
        D.save_dataset(first, f"{scratch_dir}/ds", "bag_test", mode="create")
    assert D.save_dataset(first, f"{scratch_dir}/ds2", "bag_test", mode="create").count() == 2


def test_view_requests(spark, scratch_dir):
    people = spark.createDataFrame([("1", "ann", 3), ("2", "bob", 4), ("3", None, 5)], "id string, name string, age int")
    member = spark.createDataFrame([("1", "d1"), ("2", "d1"), ("2", "d2"), (None, "d3")], "emp string, dept string")
    datasets = {"people": people, "member": member}
    assert sorted(W.requested_view(datasets, W.ViewRequest("people")).collect()) == sorted(people.collect())
    joined = W.ViewRequest("people", joins=[(("people", "id"), ("member", "emp"))])
    assert W.requested_view(datasets, joined).count() == 3
    grouped = W.ViewRequest(
        "people", joined.joins, ["people.age > 3"], group_by=["member.dept"], save_as="requested",
        columns=[{"fieldNames": ["member.dept"], "function": "upper"}, {"fieldNames": ["age"], "function": "max", "newFieldName": "oldest"}],
    )
    for times in (1, 2):
        rows = W.requested_view(datasets, grouped, f"{scratch_dir}/requested").collect()
        assert sorted(tuple(r) for r in rows) == sorted([("D1", "4"), ("D2", "4")] * times)
        assert rows[0].asDict().keys() == {"dept", "oldest"}


def test_rows_are_appended_by_the_dataset_name(spark, scratch_dir):
    D.save_dataset(spark.createDataFrame([("1", "a")], "k string, v string"), f"{scratch_dir}/ds", "by_name")
    got = D.append_dataset(spark.createDataFrame([("b", "2")], "v string, k string"), f"{scratch_dir}/other", "by_name")
    assert sorted(tuple(r) for r in got.collect()) == [("1", "a"), ("2", "b")]


def test_preview_caps_only_the_preview(spark):
    df = spark.range(250).select(F.col("id").cast("string").alias("id"))
    assert D.preview(df).count() == 100
    assert D.preview(df.limit(7)).count() == 7


def test_select_filter_group_and_joins(spark):
    emp = spark.createDataFrame([("1", " ann "), ("2", "Bob"), ("2", "Bob"), (None, "x")], "id string, name string")
    mem = spark.createDataFrame([("1", "d1"), ("2", "d1"), ("3", "d2"), (None, "d3")], "emp_id string, dept string")
    projected = W.select_columns(emp, [
        {"fieldNames": ["name"], "newFieldName": "clean", "function": "strip"},
        {"fieldNames": ["name"], "newFieldName": "up", "function": "upper"},
        {"fieldNames": ["id", "name"], "newFieldName": "both", "function": "concat"},
    ])
    assert projected.first().asDict() == {"clean": "ann", "up": " ANN ", "both": "1 ann "}
    assert W.filter_rows(emp, [("name", "= 'Bob'")]).count() == 2
    assert W.filter_rows(emp, "id IS NULL").count() == 1
    left = W.join_typed(emp.alias("e"), mem.alias("m"), F.col("e.id") == F.col("m.emp_id"), "left")
    assert left.count() == 4 and left.filter(F.col("dept").isNull()).count() == 1
    anti = W.join_typed(mem.alias("m"), emp.alias("e"), F.col("e.id") == F.col("m.emp_id"), "left_anti")
    assert {r.emp_id for r in anti.collect()} == {"3", None}
    with pytest.raises(ValueError):
        W.join_typed(emp, mem, F.lit(True), "sideways")
    grouped = W.group_aggregate(mem, ["dept"], [("count", "*", "n"), ("count_distinct", "emp_id", "people")])
    assert {r.dept: (r.n, r.people) for r in grouped.collect()} == {"d1": (2, 2), "d2": (1, 1), "d3": (1, 0)}


def test_set_ops_and_union_by_name(spark):
    a = spark.createDataFrame([("1",), ("1",), (" 1",)], "v string")
    b = spark.createDataFrame([("1",), ("2",)], "v string")
    got = {(r.op, r.value) for r in W.set_ops(a, b).collect()}
    assert got == {("union", "1"), ("union", " 1"), ("union", "2"), ("intersect", "1"), ("except", " 1")}
    u = W.union_sources([spark.createDataFrame([(1, "x")], "a int, b string"), spark.createDataFrame([(2, 3.5)], "a int, c double")])
    assert sorted(u.collect(), key=str) == sorted([(1, "x", None), (2, None, 3.5)], key=str)


def test_text_and_math_functions_are_null_safe(spark):
    df = spark.createDataFrame([("  12\t", "Ann", None), ("abc", None, "Lee"), ("-4", "É", "ß")], "id string, f string, l string")
    text = {r.id: r for r in W.text_functions(df, "id", "f", "l").collect()}
    assert text["  12\t"].id_stripped == "12" and text["  12\t"].joined is None
    assert text["-4"].fname_lower == "é" and text["-4"].joined == "Éß"
    maths = {r.id: r for r in W.math_functions(df, "id").collect()}
    assert maths["  12\t"].x == 12.0 and maths["  12\t"].root == pytest.approx(math.sqrt(12))
    assert maths["abc"].x is None and maths["abc"].sine is None
    assert math.isnan(maths["-4"].root)


def test_workflow_runs_steps_in_order_and_stops_on_failure(spark, scratch_dir):
    base = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")

    def bigger(outputs, minimum=0):
        return outputs["counts"].filter(F.col("n") >= minimum)

    def broken(outputs):
        raise RuntimeError("made-up failure")

    steps = [
        WF.Step("counts", sql="SELECT g, count(*) AS n FROM base GROUP BY g"),
        WF.Step("big", fn=bigger, params={"minimum": 0}),
        WF.Step("final", sql="SELECT g, n FROM big WHERE n >= {minimum}", params={"minimum": 0}),
    ]
    out = WF.run_workflow(spark, {"base": base}, steps, overrides={1: {"minimum": 4}})
    assert {(r.g, r.n) for r in out.collect()} == {(0, 4)}
    saved = WF.run_and_save(spark, {"base": base}, steps, f"{scratch_dir}/wf", "wf_result")
    assert saved.count() == 3 and set(saved.columns) == {"g", "n"}
    with pytest.raises(WF.WorkflowError, match="step 1"):
        WF.run_workflow(spark, {"base": base}, [steps[0], WF.Step("bad", fn=broken), steps[2]])


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")


def _conn_line(values, label="normal."):
    fields = [str(values[0]), "tcp", "http", "SF"] + [str(v) for v in values[1:]] + [label]
    return ",".join(fields)


def test_numeric_scan_stats_and_transpose(spark):
    rng = np.random.default_rng(3)
    good = [list(rng.integers(0, 9, size=38)) for _ in range(6)]
    for g in good:
        g[15] = 0  # field 18 is always zero
    rows = [_conn_line(g) for g in good]
    rows.append(_conn_line(good[0])[:-8])  # 41 fields
    rows.append(_conn_line(good[1]).replace(",tcp,", ",tcp,,", 1).replace(",SF,", ",", 1) + "")
    rows.append("")
    bad = list(good[2])
    rows.append(_conn_line(bad).replace(",SF,", ",SF,?,", 1).replace(f",SF,?,{bad[1]},", ",SF,?,", 1))
    records = M.numeric_text_scan(_lines(spark, rows))
    by_id = {r.line_id: r for r in records.collect()}
    assert set(range(6)) <= set(by_id) and 6 not in by_id and 8 not in by_id
    assert by_id[0].features == [float(v) for v in good[0]]
    assert all(by_id[i].complete for i in range(6))
    matrix = np.array(good, dtype=float)
    stats = {r.position: r for r in M.column_stats(records).collect()}
    positions = M.numeric_positions()
    complete_ids = [i for i, r in by_id.items() if r.complete]
    full = np.array([by_id[i].features for i in sorted(complete_ids)], dtype=float)
    for j, p in enumerate(positions):
        assert stats[p]["count"] == len(full)
        assert stats[p].mean == pytest.approx(full[:, j].mean())
        assert stats[p].variance == pytest.approx(full[:, j].var(ddof=1))
        assert stats[p].nonzeros == int((full[:, j] != 0).sum())
    assert stats[18].mean == 0 and stats[18].nonzeros == 0
    pairs = {(r.column_x, r.column_y): r for r in M.covariance_correlation(records, [(4, 5), (4, 18)]).collect()}
    assert pairs[(4, 5)].covariance == pytest.approx(np.cov(full[:, 1], full[:, 2])[0, 1])
    assert pairs[(4, 18)].correlation is None and pairs[(4, 18)].covariance == 0
    transposed = {r.position: r["values"] for r in M.transpose_matrix(records).collect()}
    ordered = [by_id[i].features for i in sorted(by_id)]
    for j, p in enumerate(positions):
        assert transposed[p] == [row[j] for row in ordered]
    del matrix


def test_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(0, 1, size=(20, 38))
    far = rng.normal(9, 1, size=(20, 38))
    rows = [_conn_line([float(x) for x in v]) for v in np.vstack([near, far])]
    assigned, costs = M.kmeans_clusters(M.numeric_text_scan(_lines(spark, rows)))
    got = assigned.collect()
    centers = {r.cluster: tuple(r.center) for r in got}
    assert len(centers) == 2 and len(set(centers.values())) == 2
    points = np.vstack([near, far])
    for r in got:
        x = points[r.line_id]
        d = {c: np.linalg.norm(x - np.array(v)) for c, v in centers.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        assert r.distance == pytest.approx(d[r.cluster])
    report = costs.first()
    assert report.sum_squared_distances == pytest.approx(sum(r.distance ** 2 for r in got))
    assert report.sum_distances == pytest.approx(sum(r.distance for r in got))


def test_als_fits_two_taste_groups(spark, scratch_dir):
    # Made-up explicit ratings: users 0-1 like items 0-1, users 2-3 like items 2-3.
    rows = [(u, i, 5.0 if (u < 2) == (i < 2) else 1.0) for u in range(4) for i in range(4)]
    rows.append((0, 0, None))
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    out = M.als_model(ratings, f"{scratch_dir}/model", rank=4, iterations=10, reg=0.01)
    got = out.collect()
    assert len(got) == 16
    rmse = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in got) / len(got))
    assert rmse < 0.6 and all(math.isfinite(r.prediction) for r in got)
