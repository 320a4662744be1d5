"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb

JSON_COLUMNS = {"body", "json"}


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _value(v, column: str):
    if v is None:
        return None
    if column in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if f == int(f) and abs(f) < 1e15:
            return float(int(f))
        # Sums added in another order differ in the last bits; dropping those first keeps a value
        # that ends in a 5, such as an amount of money, from rounding both ways.
        return float(f"{float(f'{f:.13g}'):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x, column) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x, column)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_value(x, column) for x in v)
    return v


def normalize(columns: list[str], rows) -> Counter:
    return Counter(tuple(_value(v, c) for v, c in zip(row, columns)) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the reference rows (empty when equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(sql, data_dir)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = normalize(s_cols, s_rows), normalize(d_cols, d_rows)
    only_spark = list((a - b).elements())
    only_ref = list((b - a).elements())
    if only_spark or only_ref:
        problems.append(f"{len(s_rows)} vs {len(d_rows)} rows; {len(only_spark)} only in Spark, {len(only_ref)} only in reference")
        problems.extend(f"  spark: {r}" for r in only_spark[:limit])
        problems.extend(f"  ref:   {r}" for r in only_ref[:limit])
    return problems
