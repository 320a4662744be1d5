"""Facets: top terms and time histograms of a search, computed in one pass.

``facet_set`` tags every event with its ``(scope, facet, key)`` pairs in one
projection, counts them with one aggregate (partial aggregation before the
shuffle) and ranks terms facets with a per-facet top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.functions.tokens import tokens
from eventide.operators.search import field_text, field_tokens
from eventide.operators.series import TOP_TERMS, Buckets, top_terms

TIME_KEY_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def terms_facet(events: DataFrame, field: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` tokens of a field found in the most events (each counted once per event)."""
    return top_terms(field_tokens(field), events, k).withColumnRenamed("count", "doc_count")


# Facets shown by default for a document type: the field whose terms are counted.
DEFAULT_TERM_FIELDS = {"apacheAccess": "http_status", "Java": "level"}


def default_facets(doc_type: str | None, scope: str | None = None) -> list[dict]:
    """The default facets of a search: type and time facets without a type, else the
    type's term facet (status for access logs, level for application logs) when it has one."""
    scope = scope or (doc_type or "all")
    if doc_type is None:
        return [
            {"scope": scope, "doc_type": None, "facet": "type", "kind": "doc_type"},
            {"scope": scope, "doc_type": None, "facet": "time", "kind": "time"},
        ]
    field = DEFAULT_TERM_FIELDS.get(doc_type)
    if field is None:
        return []
    return [{"scope": scope, "doc_type": doc_type, "facet": field, "kind": "terms", "field": field}]


def exact_terms(field: str) -> Column:
    """A field's whole value as one term (keyword facet)."""
    return F.array(field_text(field))


def facet_set(events: DataFrame, facets: list[dict], b: Buckets, k: int = TOP_TERMS) -> DataFrame:
    """Several facets of one search in a single scan.

    Each facet is ``{"scope": name, "doc_type": type or None, "facet": name,
    "kind": "terms" | "keyword" | "time" | "doc_type", "field": field}``.
    ``terms`` counts distinct tokens per event, ``keyword`` and ``doc_type``
    the exact value, ``time`` the buckets of ``b`` (all of them, zero filled).
    """
    pairs = []
    for f in facets:
        applies = F.lit(True) if f.get("doc_type") is None else (F.col("doc_type") == F.lit(f["doc_type"]))
        kind = f["kind"]
        if kind == "terms":
            keys = F.array_distinct(field_tokens(f["field"]))
        elif kind == "keyword":
            keys = F.array_distinct(exact_terms(f["field"]))
        elif kind == "doc_type":
            keys = F.array(F.col("doc_type"))
        elif kind == "time":
            idx = b.index(F.col("event_ts"))
            keys = F.array(F.date_format(b.label(idx), TIME_KEY_FORMAT))
            keys = F.when(idx.isNotNull(), keys)
        else:
            raise ValueError(f"unknown facet kind {kind!r}")
        keys = F.coalesce(F.when(applies, keys), F.array().cast("array<string>"))
        n = F.size(keys)
        pair = F.arrays_zip(
            F.array_repeat(F.lit(f["scope"]), n).alias("scope"),
            F.array_repeat(F.lit(f["facet"]), n).alias("facet"),
            keys.alias("key"),
        )
        pairs.append(pair)
    tagged = events.select(F.inline(F.concat(*pairs))).filter(F.col("key").isNotNull())
    counts = tagged.groupBy("scope", "facet", "key").agg(F.count("*").alias("doc_count"))

    time_names = [(f["scope"], f["facet"]) for f in facets if f["kind"] == "time"]
    is_time = F.lit(False)
    for scope, facet in time_names:
        is_time = is_time | ((F.col("scope") == scope) & (F.col("facet") == facet))
    w = Window.partitionBy("scope", "facet").orderBy(F.col("doc_count").desc(), F.col("key").asc())
    out = counts.filter(~is_time).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")
    if time_names:
        zero = b.frame(events.sparkSession).select(
            F.date_format(b.label(F.col("bucket")), TIME_KEY_FORMAT).alias("key"), F.lit(0).cast("bigint").alias("doc_count")
        )
        for scope, facet in time_names:
            filled = (
                counts.filter((F.col("scope") == scope) & (F.col("facet") == facet))
                .select("key", "doc_count")
                .unionByName(zero)
                .groupBy("key")
                .agg(F.sum("doc_count").alias("doc_count"))
                .select(F.lit(scope).alias("scope"), F.lit(facet).alias("facet"), "key", "doc_count")
            )
            out = out.unionByName(filled)
    return out.select("scope", "facet", "key", F.col("doc_count").cast("bigint").alias("doc_count"))


# ---------------------------------------------------------------------------
# Facets configured in a table


def tenant_facets(facets: DataFrame, namespaces: DataFrame) -> DataFrame:
    """The facets switched on for each tenant: its own and those of every tenant.  Both registries are small."""
    tenants = namespaces.select(F.col("tenant_id").alias("_tenant")).distinct()
    own = F.col("tenant_id").isNull() | (F.col("tenant_id") == F.col("_tenant"))
    chosen = facets.filter("enabled").join(tenants, own).drop("tenant_id")
    return chosen.select(F.col("_tenant").alias("tenant_id"), "facet_id", "facet_name", "doc_type", "field", "kind", "ranges")


def _facet_keys(facet: Column, b: Buckets) -> Column:
    """The keys of one facet that an event counts for; ``facet`` may differ from row to row."""
    field = facet["field"]
    value = F.col("values")[field]
    x = J.as_number(value)
    inside = F.filter(
        F.transform(facet["ranges"], lambda r, i: F.when(
            (r["low"].isNull() | (x >= r["low"])) & (r["high"].isNull() | (x < r["high"])), i.cast("string"))),
        lambda i: i.isNotNull(),
    )
    bucket = b.index(F.col("event_ts"))
    return (
        F.when((facet["kind"] == "terms") & (field == "_type"), F.array("doc_type"))
        .when(facet["kind"] == "terms", F.array_distinct(tokens(J.as_text(value))))
        .when(field == "@timestamp", F.when(bucket.isNotNull(), F.array(F.date_format(b.label(bucket), TIME_KEY_FORMAT))))
        .when(x.isNotNull(), inside)
    )


def count_facets(events: DataFrame, chosen: DataFrame, namespaces: DataFrame, b: Buckets) -> DataFrame:
    """``tenant_id, facet_id, key, doc_count`` of all chosen facets in one scan of the events.

    Each event meets the list of its tenant's facets and gives one row for every key
    it counts for.  Facets are data, so any number of them makes the same plan.
    """
    lists = chosen.groupBy("tenant_id").agg(F.collect_list(F.struct("facet_id", "doc_type", "field", "kind", "ranges")).alias("facets"))
    scopes = namespaces.select(F.col("collection_id").alias("collection"), "tenant_id").join(lists, "tenant_id")
    mine = F.filter("facets", lambda f: f["doc_type"].isin("none") | (f["doc_type"] == F.col("doc_type")))
    met = events.join(scopes, "collection").select(
        "tenant_id", "doc_type", "event_ts", F.try_variant_get("body", "$", "map<string,variant>").alias("values"), F.explode(mine).alias("facet")
    )
    keys = met.select("tenant_id", F.col("facet.facet_id").alias("facet_id"), F.explode(_facet_keys(F.col("facet"), b)).alias("key"))
    return keys.groupBy("tenant_id", "facet_id", "key").agg(F.count(F.lit(1)).alias("doc_count"))


def numeric_range_facets(events: DataFrame, facets: DataFrame, namespaces: DataFrame, b: Buckets) -> DataFrame:
    """Events per tenant and configured interval ``low <= value < high``, with zeros; intervals may overlap."""
    chosen = tenant_facets(facets, namespaces).filter("kind = 'range' AND field != '@timestamp'")
    counts = count_facets(events, chosen, namespaces, b).select("tenant_id", "facet_id", F.col("key").cast("int").alias("position"), "doc_count")
    intervals = chosen.select("tenant_id", "facet_id", "facet_name", F.posexplode("ranges").alias("position", "range"))
    return intervals.join(counts, ["tenant_id", "facet_id", "position"], "left").select(
        "tenant_id", "facet_id", "facet_name", "position", "range.low", "range.high", F.coalesce("doc_count", F.lit(0)).alias("doc_count")
    )


def configured_facets(events: DataFrame, facets: DataFrame, namespaces: DataFrame, b: Buckets, k: int = TOP_TERMS) -> DataFrame:
    """Every facet configured for each tenant: the top ``k`` terms, time buckets and numeric ranges, these with zeros."""
    chosen = tenant_facets(facets, namespaces)
    terms = chosen.filter("kind = 'terms'").select("tenant_id", "facet_id", F.col("facet_name").alias("terms_name"), F.lit(True).alias("is_terms"))
    # Terms and ranges stay in one table of counts: used in two joins, it would be counted twice from the events.
    counts = (
        count_facets(events, chosen, namespaces, b)
        .join(F.broadcast(terms), ["tenant_id", "facet_id"], "left")
        .withColumn("range_key", F.when(F.col("is_terms").isNull(), F.col("key")))
    )
    # The terms of a facet are ranked together, each key of a range by itself, so that all of those stay.
    order = Window.partitionBy("tenant_id", "facet_id", "range_key").orderBy(F.col("doc_count").desc(), "key")
    top = counts.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)
    buckets = F.transform(F.sequence(F.lit(0), F.lit(b.n - 1)), lambda i: F.date_format(b.label(i.cast("bigint")), TIME_KEY_FORMAT))
    positions = F.transform("ranges", lambda r, i: i.cast("string"))
    every = chosen.filter("kind = 'range'").select(
        "tenant_id", "facet_id", F.col("facet_name").alias("range_name"), F.lit(True).alias("is_range"),
        F.explode(F.when(F.col("field") == "@timestamp", buckets).otherwise(positions)).alias("range_key"),
    )
    return top.join(every, ["tenant_id", "facet_id", "range_key"], "full").filter("is_terms OR is_range").select(
        "tenant_id", "facet_id", F.coalesce("range_name", "terms_name").alias("facet_name"), F.coalesce("key", "range_key").alias("key"),
        F.coalesce("doc_count", F.lit(0)).alias("doc_count"),
    )
