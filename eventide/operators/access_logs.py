"""Combined-format web server log lines to typed access records.

``ip ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path proto" status bytes "referer" "agent"``

Parsing is one regular expression per line (JVM side, inside whole-stage
codegen); lines that do not match, or whose time is not a real date, go to a
reject output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ingest import utc_date

ACCESS_COLUMNS = [
    "file_name", "line_no", "client_ip", "ident", "remote_user", "event_ts", "method", "path",
    "protocol", "status", "bytes", "referer", "user_agent",
]

_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
# Combined log format; groups: client, ident, user, time, request, status, bytes, referer, agent.
COMBINED_LINE = (
    r"^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    + _QUOTED + r" (\d{3}) (\d+|-) " + _QUOTED + " " + _QUOTED + "$"
)
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``parsed`` true when it is a valid record."""
    text = F.regexp_replace(F.col("line"), r"(?<!\s)\s++$|^\s++$", "")

    def group(i: int):
        return F.regexp_extract(F.col("_text"), COMBINED_LINE, i)

    request = group(5)
    first_space = F.instr(request, " ")
    has_parts = (request != F.lit("-")) & (first_space > 0)
    method = F.when(request == F.lit("-"), F.lit(None)).when(
        first_space > 0, F.substring_index(request, " ", 1)
    ).otherwise(request)
    protocol = F.when(has_parts, F.substring_index(request, " ", -1))
    path_len = F.length(request) - F.length(F.substring_index(request, " ", 1)) - F.length(
        F.substring_index(request, " ", -1)
    ) - F.lit(2)
    path = F.when(has_parts, F.substring(request, first_space + 1, F.greatest(path_len, F.lit(0))))
    out = (
        lines.withColumn("_text", text)
        .withColumn("_match", F.col("_text").rlike(COMBINED_LINE))
        .select(
            "*",
            group(1).alias("client_ip"),
            group(2).alias("ident"),
            group(3).alias("remote_user"),
            F.try_to_timestamp(group(4), F.lit(_TIME_FORMAT)).alias("event_ts"),
            method.alias("method"),
            path.alias("path"),
            protocol.alias("protocol"),
            group(6).try_cast("int").alias("status"),
            F.when(group(7) != F.lit("-"), group(7).try_cast("bigint")).alias("bytes"),
            group(8).alias("referer"),
            F.regexp_replace(group(9), r'\\"', '"').alias("user_agent"),
        )
    )
    return out.withColumn("parsed", F.coalesce(F.col("_match") & F.col("event_ts").isNotNull(), F.lit(False)))


def access_records(lines: DataFrame) -> DataFrame:
    """Parsed access records, one per valid line."""
    return classify_lines(lines).filter("parsed").select(*ACCESS_COLUMNS)


def access_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are empty, truncated or junk: ``file_name, line_no, line``."""
    return classify_lines(lines).filter(~F.col("parsed")).select("file_name", "line_no", "line")


def with_event_date(records: DataFrame) -> DataFrame:
    """Add the UTC date used to partition stored access records."""
    return records.withColumn("event_date", utc_date(F.col("event_ts")))
