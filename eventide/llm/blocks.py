"""Compare the members of buckets with each other, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, keys: list[str], id_col: str, askers: str | None = None, size: int = 1000) -> DataFrame:
    """``members`` dealt so that every two members of a bucket meet in exactly one group.

    Buckets of more than ``size`` members are split by a hash of the id, and each
    pair of parts forms a group, so that no group exceeds about twice ``size``
    whatever the bucket holds.  New columns: ``_row`` and ``_column`` (the group
    within the bucket) and ``_part`` (the member's own part).  Only the members
    are copied; pairs are never written out.

    With ``askers``, a boolean column, members meet only where at least one of the
    two asks: ``_row`` numbers parts of askers, which have their own part in
    ``_ask_part``, and each meets every part.  Two askers may meet twice.
    """
    asks = F.col(askers) if askers else F.lit(True)
    totals = members.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_parts"), F.ceil(F.count_if(asks) / size).cast("int").alias("_ask_parts")
    )
    part = F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int")
    ask_part = F.pmod(F.xxhash64(id_col), F.col("_ask_parts")).cast("int")
    dealt = members.join(totals, keys).filter("_ask_parts > 0").withColumn("_part", part).withColumn("_ask_part", F.when(asks, ask_part))
    if askers is None:
        groups = F.transform(
            F.sequence(F.lit(0), F.col("_parts") - 1),
            lambda other: F.struct(F.least("_part", other).alias("row"), F.greatest("_part", other).alias("column")),
        )
    else:
        asked = F.transform(F.sequence(F.lit(0), F.col("_ask_parts") - 1), lambda row: F.struct(row.alias("row"), F.col("_part").alias("column")))
        asking = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda column: F.struct(F.col("_ask_part").alias("row"), column.alias("column")))
        groups = F.array_distinct(F.when(asks, F.concat(asked, asking)).otherwise(asked))
    return (
        dealt.withColumn("_group", F.explode(groups))
        .select(*members.columns, "_part", "_ask_part", F.col("_group.row").alias("_row"), F.col("_group.column").alias("_column"))
    )
