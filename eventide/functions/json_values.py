"""Typed access to JSON event bodies held as Spark VARIANT values.

Event bodies are parsed once with ``try_parse_json`` and read with
``try_variant_get``.  JSON is loosely typed, so the helpers here take only
values of the expected JSON kind: a field holding the text "12" is not a
number, and a field holding 12 is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL).*"


def path(field: str) -> str:
    """A VARIANT path for a top-level key or a dotted path of object keys.

    Keys are written in bracket form, so names such as ``@timestamp`` or
    ``value-gauge`` need no escaping.
    """
    return "$" + "".join("['" + p.replace("'", "\\'") + "']" for p in field.split("."))


def key_path(key: str) -> str:
    """A VARIANT path for one top-level key, even when the key holds dots."""
    return "$['" + key.replace("'", "\\'") + "']"


def member(v: Column, variant_path: str) -> Column:
    """The raw VARIANT at a path; SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(v, variant_path, "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMERIC_KINDS), F.lit(False))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_integer(v: Column) -> Column:
    """The value when it is a JSON integer (no fraction, no exponent) within 64 bits."""
    return F.when(kind(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))


def as_text(v: Column) -> Column:
    """A scalar as JSON writes it: strings as they are, numbers and booleans as text.

    Objects, arrays and JSON null give null.
    """
    k = kind(v)
    return F.when(
        k.isNotNull() & ~k.startswith("OBJECT") & ~k.startswith("ARRAY") & (k != "VOID"),
        F.try_variant_get(v, "$", "string"),
    )


def json_type(v: Column) -> Column:
    """The profiling type of a VARIANT: long, double, string, boolean, object, array or null.

    A number written without fraction or exponent is a long; every other
    number is a double.  A number with the fraction 0, such as 1.0, is held as a
    short decimal without places; integers are decimals only beyond 64 bits.
    """
    k = kind(v)
    return (
        F.when(k.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$") | k.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("long"))
        .when(k.rlike(r"^(DECIMAL|DOUBLE|FLOAT)"), F.lit("double"))
        .when(k == "STRING", F.lit("string"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k.startswith("ARRAY"), F.lit("array"))
    )


# A JSON string (key or value), a number or a boolean, scanning compact JSON text
# left to right; keys are the strings followed by a colon.
_JSON_SCALARS = r'"(?:[^"\\]++|\\.)*+":?|-?[0-9][0-9.eE+-]*+|true|false'
_JSON_ESCAPE = r"\\(?:u[0-9a-fA-F]{4}|.)"


def leaf_text(v: Column) -> Column:
    """Every leaf value of a JSON document at any depth, joined by spaces.

    Strings are taken as they are, numbers as JSON writes them and booleans as
    ``true``/``false``; keys and nulls are left out.  Escapes that remain in the
    compact JSON (quotes, backslashes and control characters) become spaces,
    which separate tokens just as those characters do.
    """
    scalars = F.regexp_extract_all(F.to_json(v), F.lit(_JSON_SCALARS), 0)
    values = F.filter(scalars, lambda s: ~s.endswith('":'))
    return F.regexp_replace(F.array_join(values, " "), _JSON_ESCAPE, " ")
