"""Workbench scalar functions: strip, case, concatenation and math on text columns.

All are native Spark expressions (no Python UDFs) and all are null-safe:
null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java regex with Unicode character classes).
# Looking behind, a run of blanks inside the text is tried once and not from each of its blanks.
_EDGE_SPACE = r"(?U)^\s+|(?<!\s)\s++$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP, ...)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lower(c: Column) -> Column:
    return F.lower(c)


def upper(c: Column) -> Column:
    return F.upper(c)


def concat(*cols: Column) -> Column:
    """Join texts; null when any part is null."""
    return F.concat(*cols)


def number(c: Column) -> Column:
    """Text in decimal notation as a double, else null.

    Spark's cast also reads ``1d``, ``1f``, ``NaN`` and ``Infinity``, which are no numbers in a data file.
    """
    return F.when(~c.rlike("[A-DF-Za-df-z]"), c.try_cast("double"))


def to_double(c: Column) -> Column:
    """Text read as a number after stripping white space; null when it is not one."""
    return number(strip(c))


def to_long(c: Column) -> Column:
    """Text read as a whole 64-bit number after stripping; null otherwise."""
    return strip(c).try_cast("bigint")


def sqrt(c: Column) -> Column:
    return F.sqrt(c)


def sin(c: Column) -> Column:
    return F.sin(c)


# Names under which workbench projections and aggregates may call these functions.
FUNCTIONS = {
    "strip": strip,
    "lower": lower,
    "toLowerCase": lower,
    "upper": upper,
    "concat": concat,
    "sqrt": lambda c: sqrt(to_double(c)),
    "sin": lambda c: sin(to_double(c)),
}
