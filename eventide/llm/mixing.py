"""Mix document sources to target weights by repeating and leaving out documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import free_name, saved, shuffle_partitions, uniform


def repetition_rates(
    docs: DataFrame,
    weights: DataFrame | None = None,
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
    smoothing: float = 0.5,
) -> DataFrame:
    """The mean number of copies per document of each source: (source, rate).

    ``weights`` (source, weight) states each source's share of the mixed text;
    shares need not sum to one, and sources it doesn't name get none.  Without
    it, a source's weight is its size to the power ``smoothing``, which lifts
    small sources.  The mix holds ``epochs`` times the text of ``docs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.greatest(F.sum(F.coalesce(F.char_length(text_col), F.lit(0))), F.lit(1)).cast("double").alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, sizes["source"].eqNullSafe(given["_source"]), "left").drop("_source")
        weighted = weighted.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    weighted = saved(weighted, "source_weights")
    total = weighted.agg(F.sum("size").alias("_size"), F.sum("weight").alias("_weight"))
    rate = F.coalesce(F.try_divide(epochs * F.col("weight") * F.col("_size"), F.col("_weight") * F.col("size")), F.lit(0.0))
    return weighted.crossJoin(F.broadcast(total)).select("source", rate.alias("rate"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Per source the cumulative Poisson probabilities of 0, 1, 2, ... copies: (source, cumulative).

    The tail left out is smaller than a double can add to one.
    """
    upto = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)))).over(upto)
    return (
        rates.filter(F.col("rate") > 0)
        .select("source", "rate", F.explode(F.sequence(F.lit(0), reach)).alias("k"))
        .withColumn("p", F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial))
        .withColumn("upto", F.sum("p").over(upto))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("upto")).alias("cumulative"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
    smoothing: float = 0.5,
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` repeated so that each source reaches its weight, in random order.

    Every document is repeated a Poisson number of times whose mean is its
    source's repetition rate (see ``repetition_rates``).  The draw inverts the
    distribution at a hash of seed, id and text, so a rerun or a recomputed task
    gives the same mix, and rows equal in both get equally many copies.  Copies
    are dealt to partitions and ordered within them by another hash: a global
    shuffle.  ``copy_col`` names a column for the copy's number, from 1.

    A null source is a source of its own; a null text weighs nothing but is
    repeated like the others.  Columns of any name pass through unchanged; an
    empty table gives an empty mix.
    """
    tables = saved(poisson_tables(repetition_rates(docs, weights, source_col, text_col, epochs, smoothing)), "poisson_tables")
    tables = tables.select(F.col("source").alias("_mix_source"), F.col("cumulative").alias("_mix_cumulative"))
    draw = uniform(F.lit(seed), docs[id_col], docs[text_col])
    copies = F.size(F.filter(tables["_mix_cumulative"], lambda p: p < draw))
    copy = free_name(docs, copy_col or "_copy")
    order = free_name(docs, "_order")
    mixed = (
        docs.join(tables, docs[source_col].eqNullSafe(tables["_mix_source"]))
        .select(*[docs[c] for c in docs.columns], copies.alias(copy))
        .filter(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(copy), F.col(text_col)))
        .repartition(shuffle_partitions(docs), order)
        .sortWithinPartitions(order)
    )
    return mixed.select(*docs.columns, *([copy] if copy_col else []))
