"""Workbench views: projections, filters, joins, grouping, SQL and set operations.

Views are declared as DataFrame calls (or SQL over registered datasets) and
left to the optimizer: filters are pushed below joins, unused columns pruned,
and the join strategy chosen from measured sizes with adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import text as T
from eventide.sources.datasets import save_dataset

# ---------------------------------------------------------------------------
# Projection and filtering


def select_columns(df: DataFrame, columns: list[dict]) -> DataFrame:
    """Pick, rename or compute columns.

    Each entry is ``{"fieldNames": [...], "newFieldName": name, "function": fn}``;
    ``function`` names a workbench function (strip, lower, upper, concat, sqrt,
    sin), an aggregate or any Spark SQL function, applied to the listed columns.
    """
    return df.select(*[_computed(spec).alias(_output_name(spec)) for spec in columns])


def _computed(spec: dict) -> Column:
    cols = [F.lit(1) if c == "*" else F.col(c) for c in spec["fieldNames"]]
    fn = spec.get("function")
    if fn is None:
        return cols[0]
    known = T.FUNCTIONS.get(fn) or AGGREGATES.get(fn)
    return known(*cols) if known else F.call_function(fn, *cols)


def _output_name(spec: dict) -> str:
    return spec.get("newFieldName") or spec["fieldNames"][0].rsplit(".", 1)[-1]


def retype_columns(df: DataFrame, columns: list[dict]) -> DataFrame:
    """Rename, cast, hide and reorder text columns.

    Each entry is ``{"name": source, "newName": target, "type": spark type,
    "show": bool, "position": int}``.  Text is stripped of edge white space
    before a numeric cast; text that does not convert becomes null.
    """
    shown = sorted((c for c in columns if c.get("show", True)), key=lambda c: c.get("position", 0))
    out = []
    for c in shown:
        col = F.col(c["name"])
        kind = c.get("type", "string")
        if kind != "string":
            col = T.strip(col).try_cast(kind)
        out.append(col.alias(c.get("newName", c["name"])))
    return df.select(*out)


def filter_rows(df: DataFrame, where: str | list[tuple[str, str]]) -> DataFrame:
    """Keep rows meeting a SQL predicate, or every ``(column, predicate)`` pair."""
    if isinstance(where, str):
        return df.filter(F.expr(where))
    cond = F.lit(True)
    for column, predicate in where:
        cond = cond & F.expr(f"`{column}` {predicate}")
    return df.filter(cond)


# ---------------------------------------------------------------------------
# Joins


def join_chain(tables: dict[str, DataFrame], first: str, pairs: list[tuple[tuple[str, str], tuple[str, str]]]) -> DataFrame:
    """Left-deep inner equi-joins: each ``((left_table, left_col), (right_table, right_col))``
    adds its right table.  Columns keep ``table.column`` names through aliases."""
    out = tables[first].alias(first)
    for (lt, lc), (rt, rc) in pairs:
        out = out.join(tables[rt].alias(rt), F.col(f"{lt}.{lc}") == F.col(f"{rt}.{rc}"), "inner")
    return out


def join_typed(left: DataFrame, right: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """A join of a caller-chosen type (inner, left, right, full, left_semi, left_anti)."""
    allowed = {"inner", "left", "right", "full", "left_semi", "left_anti", "left_outer", "right_outer", "full_outer"}
    if how not in allowed:
        raise ValueError(f"unsupported join type {how!r}")
    return left.join(right, on, how)


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` beside every row of ``right``: |left| x |right| rows, whatever their sizes."""
    return left.crossJoin(right)


def workbench_join_view(
    employees: DataFrame,
    memberships: DataFrame,
    departments: DataFrame,
    department_name: str,
) -> DataFrame:
    """Employees of one department through memberships, with derived name columns.

    Keys compare as exact text.  ``fname_upper`` is the upper-cased first name,
    ``full_name`` first name, a space and last name (null without a last name).
    """
    tables = {"e": employees, "m": memberships, "d": departments}
    joined = join_chain(tables, "e", [(("e", "id"), ("m", "emp_id")), (("m", "dept_id"), ("d", "id"))])
    kept = joined.filter((F.col("d.name") == department_name) & (F.col("e.fname") != ""))
    return kept.select(
        F.col("e.id").alias("emp_id"),
        T.upper(F.col("e.fname")).alias("fname_upper"),
        T.concat(F.col("e.fname"), F.lit(" "), F.col("e.lname")).alias("full_name"),
        F.col("d.name").alias("dept_name"),
    )


# ---------------------------------------------------------------------------
# Grouping, SQL and set operations


AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "count_distinct": lambda c: F.count_distinct(c),
    "approx_count_distinct": lambda c: F.approx_count_distinct(c),
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def group_aggregate(df: DataFrame, keys: list[str], aggregates: list[tuple[str, str, str]]) -> DataFrame:
    """Group by ``keys`` and compute ``(function, column, alias)`` aggregates (``*`` counts rows)."""
    exprs = []
    for fn, column, alias in aggregates:
        col = F.lit(1) if column == "*" else F.col(column)
        exprs.append(AGGREGATES[fn](col).alias(alias))
    return df.groupBy(*keys).agg(*exprs)


@dataclass(frozen=True)
class ViewRequest:
    """A view over named datasets, as a user puts it together.

    ``joins`` are pairs as :func:`join_chain` takes them, ``conditions`` SQL
    predicates that must all hold, and ``columns`` entries as
    :func:`select_columns` takes them (none: every column).  With ``group_by``,
    there is one row per group, and columns are aggregates or computed from the
    grouping.  ``save_as`` names the dataset to which the result is added.
    """

    first: str
    joins: list[tuple[tuple[str, str], tuple[str, str]]] = field(default_factory=list)
    conditions: list[str] = field(default_factory=list)
    columns: list[dict] = field(default_factory=list)
    group_by: list[str] = field(default_factory=list)
    save_as: str | None = None


def requested_view(datasets: dict[str, DataFrame], request: ViewRequest, folder: str | None = None) -> DataFrame:
    """The rows that a request asks for; ``folder`` is where a new dataset is saved."""
    rows = join_chain(datasets, request.first, request.joins)
    for condition in request.conditions:
        rows = rows.filter(F.expr(condition))
    if request.group_by:
        columns = request.columns or [{"fieldNames": [key]} for key in request.group_by]
        computed = [_computed(spec).alias(f"_output{i}") for i, spec in enumerate(columns)]  # apart from the keys' own names
        groups = rows.groupBy(*request.group_by).agg(*computed)
        rows = groups.select(*[F.col(f"_output{i}").alias(_output_name(spec)) for i, spec in enumerate(columns)])
    elif request.columns:
        rows = select_columns(rows, request.columns)
    if request.save_as is None:
        return rows
    if folder is None:
        raise ValueError("a request with save_as needs a folder for the dataset")
    return save_dataset(rows, folder, request.save_as)


def sql_view(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run SQL over named datasets, registered as temporary views; no row cap."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def set_ops(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union, intersect and except of two one-column results, with set semantics."""
    a1 = a.toDF("value")
    b1 = b.toDF("value")
    return (
        a1.union(b1).distinct().withColumn("op", F.lit("union"))
        .unionByName(a1.intersect(b1).withColumn("op", F.lit("intersect")))
        .unionByName(a1.subtract(b1).withColumn("op", F.lit("except")))
        .select("op", "value")
    )


def union_sources(sources: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns a source lacks are null."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def json_rows(df: DataFrame) -> DataFrame:
    """One JSON object per row; null fields are left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def text_functions(df: DataFrame, id_col: str, first: str, last: str) -> DataFrame:
    """The workbench text functions applied to a row: strip, case and concatenation."""
    return df.select(
        F.col(id_col).alias("id"),
        T.strip(F.col(id_col)).alias("id_stripped"),
        T.lower(F.col(first)).alias("fname_lower"),
        T.upper(F.col(last)).alias("lname_upper"),
        T.concat(F.col(first), F.col(last)).alias("joined"),
    )


def math_functions(df: DataFrame, column: str) -> DataFrame:
    """Square root and sine of a text column read as a number (null when it is not one)."""
    x = T.to_double(F.col(column))
    return df.select(F.col(column).alias("id"), x.alias("x"), T.sqrt(x).alias("root"), T.sin(x).alias("sine"))
