"""Message-bus sources: message values as JSON rows.

A message bus (Kafka or any ``readStream`` source with ``value`` and
``timestamp`` columns) delivers each posted document as a message value; keys
are not used.  These helpers give such a stream the shape the ingest operators
take, so the same jobs run over a bus or over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_values as J

def json_rows(messages: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """Message values parsed as JSON rows of a declared schema (unparseable values give nulls)."""
    return messages.select(F.from_json(F.col(value_col).cast("string"), schema).alias("row")).select("row.*")


def json_object_rows(messages: DataFrame, schema: str, value_col: str = "value") -> DataFrame:
    """Each message's ``value`` as text and, if it is a JSON object, as a typed ``row``; other values have a null row."""
    value = F.col(value_col).cast("string")
    return messages.select(value.alias("value"), F.when(J.is_object(F.try_parse_json(value)), F.from_json(value, schema)).alias("row"))


def posted_messages(
    messages: DataFrame,
    value_col: str = "value",
    time_col: str = "timestamp",
    channel_col: str | None = None,
    sequence_col: str = "offset",
) -> DataFrame:
    """Bus messages as posted raw events: ``msg_id, received_at, query_channel, payload``.

    The sequence (offset) numbers messages, the bus timestamp is the arrival
    time, and a header or topic column may carry the request's channel.
    """
    channel = F.col(channel_col).cast("string") if channel_col else F.lit(None).cast("string")
    return messages.select(
        F.col(sequence_col).cast("bigint").alias("msg_id"),
        F.col(time_col).cast("timestamp_ntz").alias("received_at"),
        channel.alias("query_channel"),
        F.col(value_col).cast("string").alias("payload"),
    )
