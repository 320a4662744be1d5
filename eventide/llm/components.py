"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node with a link; the component is its smallest id.

    ``links`` has two columns of node ids in any order.  Every round hangs each
    node's neighbours on its smallest one, first the larger neighbours, then the
    smaller.  That keeps components whole, halves their depth and never makes
    more rows than there were, so the rounds grow with the logarithm of a
    component's size.  A node with very many links is aggregated map-side and
    joined like any other skewed key.  Each round is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct()
    edges = saved(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("root")).select(F.col("node").alias("_node"), F.least("node", "root").alias("root"))
        large = (
            both.filter("other > node").join(lowest, F.col("node") == F.col("_node"))
            .select(F.col("other").alias("high"), F.col("root").alias("low")).filter("high != low").distinct()
        )
        large = saved(large, "links")
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        hung = large.join(lowest.withColumnRenamed("high", "_node"), F.col("high") == F.col("_node"))
        small = hung.select(F.greatest("low", "root").alias("high"), F.least("low", "root").alias("low")).filter("high != low")
        edges = saved(small.union(lowest.select("high", "root")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
