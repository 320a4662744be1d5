"""Profiling of dynamic event bodies: which fields exist, their types and default metrics.

A body is flattened to ``(field, value)`` pairs with dotted paths for keys of
nested objects (the object itself is a field too; arrays are not entered).
Flattening is a projection of nested higher-order functions over a few levels,
followed by one ``inline``, and repeated only for objects that go deeper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.functions.tokens import tokens
from eventide.operators.series import TOP_TERMS, ranked
from eventide.session import checkpoint_root

LEVELS = 4

_ENTRY = "array<struct<field:string,value:variant>>"


def _children(prefix: Column | None, v: Column) -> Column:
    """The key/value pairs of an object VARIANT with their dotted paths (empty otherwise)."""
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    out = F.transform(
        entries,
        lambda e: F.struct(
            (e["key"] if prefix is None else F.concat(prefix, F.lit("."), e["key"])).alias("field"),
            e["value"].alias("value"),
        ),
    )
    return F.coalesce(out, F.array().cast(_ENTRY))


def _levels(body: Column, depth: int, prefix: Column | None = None) -> list[Column]:
    """The ``(field, value)`` pairs of each of the first ``depth`` levels of objects."""
    level = _children(prefix, body)
    levels = [level]
    for _ in range(depth - 1):
        level = F.flatten(F.transform(level, lambda e: _children(e["field"], e["value"])))
        levels.append(level)
    return levels


def body_fields(events: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every event with the ``field`` and ``value`` of each of its body's fields, at any depth.

    A step takes in ``LEVELS`` levels of objects, and most data ends there.  What is
    nested deeper is saved and goes on in the next step.
    """
    def step(rows: DataFrame, prefix: Column | None) -> DataFrame:
        levels = _levels(F.col("body"), LEVELS, prefix)
        above, last = (
            F.transform(F.concat(*some), lambda e: F.struct(e["field"].alias("field"), e["value"].alias("value"), end.alias("last")))
            for some, end in ((levels[:-1], F.lit(False)), (levels[-1:], F.lit(True)))
        )
        return rows.select(*keys, F.inline(F.concat(above, last)))

    found = [step(events, None)]
    while True:
        deeper = found[-1].filter(F.col("last") & (F.size(_children(None, F.col("value"))) > 0))
        if deeper.isEmpty():
            return reduce(DataFrame.unionAll, found).drop("last")
        checkpoint_root(events.sparkSession)
        rest = deeper.select(*keys, F.col("field").alias("prefix"), F.col("value").alias("body")).checkpoint()
        found.append(step(rest, F.col("prefix")))


def field_values(events: DataFrame) -> DataFrame:
    """One row per event field: the event's keys plus ``field``, ``value`` and ``type``."""
    pairs = body_fields(events, ["msg_id", "elem", "collection", "doc_type"])
    return pairs.withColumn("type", J.json_type(F.col("value"))).filter(F.col("type").isNotNull())


def field_catalog(events: DataFrame) -> DataFrame:
    """Document types per collection, their fields and the types those fields hold.

    More than one type row for a field marks a type conflict.
    """
    return (
        field_values(events)
        .groupBy("collection", "doc_type", "field", "type")
        .agg(F.count("*").alias("doc_count"))
    )


def field_metrics(events: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Default metrics for every field at once.

    Numeric values (long, double) get one ``numeric`` row with count, min, max
    and avg; string and boolean values get ``term`` rows for the top ``k``
    tokens by number of events containing them.  One pass: every field value
    becomes either one numeric row or one row per distinct token, and a single
    aggregation computes both kinds before the top-k selection of terms.
    """
    values = field_values(events)
    numeric = F.col("type").isin("long", "double")
    textual = F.col("type").isin("string", "boolean")
    x = F.try_variant_get("value", "$", "double")
    terms = F.array_distinct(tokens(J.as_text(F.col("value"))))
    n = F.size(terms)
    as_terms = F.arrays_zip(
        F.array_repeat(F.lit("term"), n).alias("kind"),
        terms.alias("term"),
        F.array_repeat(F.lit(None).cast("double"), n).alias("x"),
    )
    as_number = F.array(F.struct(F.lit("numeric").alias("kind"), F.lit(None).cast("string").alias("term"), x.alias("x")))
    no_rows = F.array().cast("array<struct<kind:string,term:string,x:double>>")
    rows = values.select(
        "doc_type", "field", F.inline(F.when(numeric, as_number).when(textual, as_terms).otherwise(no_rows))
    )
    counted = rows.groupBy("doc_type", "field", "kind", "term").agg(
        F.count("*").alias("count"), F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("avg")
    )
    top = ranked(counted.filter(F.col("kind") == "term"), ["doc_type", "field"], "count", "term", k).drop("rank")
    return counted.filter(F.col("kind") == "numeric").unionByName(top).select(
        "doc_type", "field", "kind", "term", "count", "min", "max", "avg"
    )
