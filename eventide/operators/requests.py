"""Whole search requests and display rows for their hits.

A request names a scope (collection, document type), a time range, a text
query (on one field, or on every value of the body), exact-term filters and
facets.  ``search_request`` answers it with one DataFrame holding the ranked
page of hits, the total and every facet, each row tagged with its ``part``.
``flatten_hits`` turns hits into flat display rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json_values as J
from eventide.operators import search as S
from eventide.operators.facets import facet_set
from eventide.operators.profile import body_fields
from eventide.operators.series import Buckets

RESPONSE_SCHEMA = (
    "part string, rank int, msg_id bigint, elem int, score double, facet string, key string, count bigint"
)


@dataclass
class SearchRequest:
    """One search: scope, range, query, filters, paging and facets."""

    collection: str | None = None
    doc_type: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    match: str = ""
    search_field: str | None = None
    filters: list[tuple[str, str]] = field(default_factory=list)
    offset: int = 0
    size: int = S.HITS_PER_PAGE
    facets: list[dict] = field(default_factory=list)


def _matching(events: DataFrame, namespaces: DataFrame, request: SearchRequest) -> DataFrame:
    scoped = S.scope_events(events, namespaces, collection_name=request.collection, doc_type=request.doc_type)
    if request.start is not None or request.end is not None:
        scoped = S.time_range_filter(scoped, request.start, request.end)
    if request.filters:
        scoped = S.term_filter(scoped, request.filters)
    return scoped


def search_request(events: DataFrame, namespaces: DataFrame, request: SearchRequest) -> DataFrame:
    """The page of hits, the total and the facets of one request, in one DataFrame.

    Rows with ``part`` = ``hit`` carry ``rank, msg_id, elem, score``; the one
    ``total`` row carries ``count``; ``facet`` rows carry ``facet, key, count``.
    Facets count every matching event, not only the page.
    """
    scoped = _matching(events, namespaces, request)
    if request.search_field:
        field_name = request.search_field
        matched = S.text_match(scoped, field_name, request.match)
    else:
        field_name = None
        matched = S.text_match_all(scoped, request.match)

    if field_name is not None:
        page = S.search_ranked(scoped, field_name, request.match, request.offset, request.size)
    else:
        # Without a field the relevance is the token overlap with all leaf values.
        page = _rank_all(scoped, request)
    hits = page.select(
        F.lit("hit").alias("part"), "rank", "msg_id", "elem", "score",
        F.lit(None).cast("string").alias("facet"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("bigint").alias("count"),
    )
    total = matched.agg(F.count("*").alias("count")).select(
        F.lit("total").alias("part"), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(None).cast("int").alias("elem"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("facet"), F.lit(None).cast("string").alias("key"), "count",
    )
    parts = [hits, total]
    if request.facets:
        b = Buckets(request.start, request.end) if request.start and request.end else None
        counted = facet_set(matched, request.facets, b)
        parts.append(
            counted.select(
                F.lit("facet").alias("part"), F.lit(None).cast("int").alias("rank"),
                F.lit(None).cast("bigint").alias("msg_id"), F.lit(None).cast("int").alias("elem"),
                F.lit(None).cast("double").alias("score"), "facet", "key", F.col("doc_count").alias("count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rank_all(scoped: DataFrame, request: SearchRequest) -> DataFrame:
    """Hits of a query over every leaf value, scored by the same TF-IDF as a field search."""
    leaves = scoped.withColumn("body", F.to_variant_object(F.struct(J.leaf_text(F.col("body")).alias("text"))))
    return S.search_ranked(leaves, "text", request.match, request.offset, request.size)


# ---------------------------------------------------------------------------
# Display rows

METADATA_KEYS = ["_id", "_index", "_type", "_score"]


def _display(v: Column) -> Column:
    """A value as display text: scalars as JSON writes them, arrays of scalars joined by ", "."""
    items = F.try_variant_get(v, "$", "array<string>")
    return F.when(J.kind(v).startswith("ARRAY"), F.array_join(items, ", ")).otherwise(J.as_text(v))


def flatten_hits(page: DataFrame) -> DataFrame:
    """A page of ranked hits (event columns with ``rank`` and ``score``) as flat display rows.

    ``fields`` maps every body field (dotted paths into nested objects) to its
    display text, arrays joined with ", ", merged with the hit metadata
    ``_id`` (msg_id:elem), ``_index`` (collection), ``_type`` and ``_score``;
    metadata wins over a document field of the same name.  ``time`` and
    ``message`` are the first fields whose names contain those words, the
    columns a results table shows by default.
    """
    hit = ["rank", "msg_id", "elem", "score", "collection", "doc_type", "event_ts"]
    shown = body_fields(page, hit).filter(~J.kind(F.col("value")).startswith("OBJECT") & ~F.col("field").isin(METADATA_KEYS))
    # A dotted key and a nested one can give the same path; the smaller text is shown.
    named = shown.groupBy(*hit, "field").agg(F.min(_display(F.col("value"))).alias("text"))
    per_hit = named.groupBy(*hit).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "text"))).alias("doc_fields"),
        F.min_by("text", F.when(F.lower("field").contains("time"), F.col("field"))).alias("time"),
        F.min_by("text", F.when(F.lower("field").contains("message"), F.col("field"))).alias("message"),
    )
    metadata = F.create_map(
        F.lit("_id"), F.concat_ws(":", F.col("msg_id").cast("string"), F.col("elem").cast("string")),
        F.lit("_index"), F.col("collection"),
        F.lit("_type"), F.col("doc_type"),
        F.lit("_score"), F.col("score").cast("string"),
    )
    return per_hit.select(
        "rank", "msg_id", "elem", "score", "doc_type", "event_ts", "time", "message",
        F.map_concat(F.col("doc_fields"), metadata).alias("fields"),
    )

