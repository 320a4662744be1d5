"""Workbench datasets: named sets of delimited text files, read and written by Spark.

A dataset is one or more CSV folders and files with a header row; every column
reads as text.  Saving writes headed CSV in parallel (one file per task, never
forced into one partition) and registers the folder as a table in the session
catalog, so later SQL can name it.  Saving under an existing name adds files
to that dataset's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One CSV dialect for writing and reading back text exactly: values are quoted
# only when needed, white space is kept, null is an empty unquoted field and an
# empty string is an empty quoted field, and quoted fields may span lines.
TEXT_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# When reading, an unquoted empty field must come back as null and a quoted
# empty field as "".  The reader maps unquoted empties to ``nullValue`` before
# comparing with it, so a sentinel that text never holds keeps the two apart.
_READ_NULL = "\u0000"


def _read_options(base: dict, dialect: dict | None) -> dict:
    options = dict(base)
    options.update(dialect or {})
    options["nullValue"] = _READ_NULL
    options["emptyValue"] = ""
    return options


def read_dataset(spark: SparkSession, paths: list[str], dialect: dict | None = None) -> DataFrame:
    """Read folders and files of headed CSV as one table of text columns."""
    options = _read_options(TEXT_DIALECT, dialect)
    options["inferSchema"] = "false"
    return spark.read.options(**options).csv(paths)


def read_typed(spark: SparkSession, paths: list[str], dialect: dict) -> DataFrame:
    """Read delimited text with a chosen dialect, inferring column types."""
    options = _read_options({"header": "true", "inferSchema": "true", "multiLine": "true"}, dialect)
    return spark.read.options(**options).csv(paths)


def write_delimited(df: DataFrame, path: str, dialect: dict | None = None, mode: str = "errorifexists") -> None:
    """Write delimited text; by default refuses to write into an existing folder."""
    options = dict(TEXT_DIALECT)
    options.update(dialect or {})
    df.write.mode(mode).options(**options).csv(path)


def save_dataset(df: DataFrame, path: str, name: str, mode: str = "append") -> DataFrame:
    """Write a result as a headed CSV dataset at ``path`` and register it as ``name``.

    Rows are added to the dataset of that name, wherever it lies; if there is
    none, one is made at ``path``.  They must have its columns.  ``mode="create"`` asks for a new dataset
    instead: it writes a new folder (an existing one is an error; nothing is
    replaced) and points ``name`` at it.  Returns the dataset as registered, read
    back as text.
    """
    if mode not in ("create", "append"):
        raise ValueError("mode is 'create' or 'append'")
    spark = df.sparkSession
    registered = spark.catalog.tableExists(f"`{name}`")
    if registered and spark.catalog.getTable(f"`{name}`").tableType == "MANAGED":
        raise ValueError(f"{name} is a table that keeps its own files; choose another dataset name")
    if registered and mode == "append":
        path = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").filter("col_name = 'Location'").first()["data_type"]
        columns = spark.table(f"`{name}`").columns
        if {c.lower() for c in df.columns} != {c.lower() for c in columns}:
            raise ValueError(f"{name} has the columns {columns}; rows with {df.columns} can't be added to it")
        df = df.select(*[f"`{c}`" for c in columns])  # files hold columns by position
    text = df.select([df[c].cast("string").alias(c) for c in df.columns])
    # The only column's null would be an empty line, which readers skip; the sentinel reads as null too.
    dialect = {"nullValue": _READ_NULL} if len(df.columns) == 1 else None
    write_delimited(text, path, dialect, mode="errorifexists" if mode == "create" else "append")
    if registered and mode == "append":
        spark.sql(f"REFRESH TABLE `{name}`")
        return spark.table(f"`{name}`")
    columns = ", ".join(f"`{c}` STRING" for c in df.columns)
    options = _read_options(TEXT_DIALECT, None)
    opts = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING csv OPTIONS ({opts}) LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE `{name}`")
    return spark.table(name)


def _sql_text(value: str) -> str:
    """A value as the body of a single-quoted SQL string literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'").replace("\u0000", "\\u0000")


def append_dataset(df: DataFrame, path: str, name: str) -> DataFrame:
    """Add the rows of ``df`` to the saved dataset ``name`` (bag union)."""
    return save_dataset(df, path, name, mode="append")


def preview(df: DataFrame, rows: int = 100) -> DataFrame:
    """Up to ``rows`` rows for a quick look, in no set order.  Previews only; saves are never capped."""
    return df.limit(rows)
