"""Enrichment plugins: where they apply, and running user functions over events.

``plugin_reach`` resolves plugin scopes (collection, application, group or
tenant) against the namespace into ``(doc_type, collection) -> plugin`` pairs.
Both inputs are small fixed registries, so the result is bounded by their
product and is broadcast into an equi-join with the events: one row per event
and plugin, whatever the number of scopes that reach it.

``enrich_chain`` runs user callables over event bodies with ``mapInPandas``
(Arrow batches, one Python worker per task).  Column-level enrichments should
rather be plain ``DataFrame.transform`` steps; this path is for record
callables written against the JSON body.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SCOPE_KINDS = {
    "collection": "collection_id",
    "application": "application_id",
    "group": "group_id",
    "tenant": "tenant_id",
}


def plugin_reach(plugin_scopes: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Distinct ``(doc_type, collection, plugin_id, plugin_name)`` for every enabled plugin.

    A scope reaches the collections whose id, application, group or tenant
    equals its ``scope_id``; a collection scope also reaches a collection that
    is not in the namespace.  Scope ids naming nothing reach nothing.
    """
    scopes = plugin_scopes.filter(F.col("enabled")).select(
        "plugin_id", "plugin_name", "scope_kind", "scope_id", F.explode("doc_types").alias("doc_type")
    )
    ns_keys = namespaces.select(
        F.col("collection_id").alias("collection"),
        F.explode(
            F.array(*[
                F.struct(F.lit(kind).alias("scope_kind"), F.col(col).alias("scope_id"))
                for kind, col in SCOPE_KINDS.items()
            ])
        ).alias("k"),
    ).select("collection", "k.scope_kind", "k.scope_id")
    via_namespace = scopes.join(ns_keys, ["scope_kind", "scope_id"], "inner").select(
        "doc_type", "collection", "plugin_id", "plugin_name"
    )
    direct = scopes.filter(F.col("scope_kind") == "collection").select(
        "doc_type", F.col("scope_id").alias("collection"), "plugin_id", "plugin_name"
    )
    return via_namespace.unionByName(direct).distinct()


def enrich_scoped(events: DataFrame, plugin_scopes: DataFrame, namespaces: DataFrame) -> DataFrame:
    """One row per event and plugin that applies to it."""
    reach = plugin_reach(plugin_scopes, namespaces)
    return events.join(reach, ["doc_type", "collection"], "inner").select(
        "msg_id", "elem", "plugin_id", "plugin_name"
    )


def apply_scoped(
    events: DataFrame,
    plugin_scopes: DataFrame,
    namespaces: DataFrame,
    plugin_id: str,
    changes: dict[str, Column],
) -> DataFrame:
    """Apply a column-level enrichment to the events one plugin reaches, leaving others unchanged.

    ``changes`` maps a column to its enriched expression; an event reached by
    several scopes of the plugin is enriched once.
    """
    reach = (
        plugin_reach(plugin_scopes, namespaces)
        .filter(F.col("plugin_id") == plugin_id)
        .select("doc_type", "collection", F.lit(True).alias("_applies"))
        .distinct()
    )
    flagged = events.join(reach, ["doc_type", "collection"], "left")
    applies = F.coalesce(F.col("_applies"), F.lit(False))
    out = flagged
    for column, expr in changes.items():
        original = F.col(column) if column in events.columns else F.lit(None)
        out = out.withColumn(column, F.when(applies, expr).otherwise(original))
    return out.drop("_applies")


Enricher = Callable[[dict], "dict | list[dict] | None"]

CHAIN_SCHEMA = "msg_id bigint, elem int, part int, doc_type string, body string, failed array<string>"


def _run_chain(record: dict, enrichers: list[tuple[str, Enricher]]) -> tuple[list[dict], list[str]]:
    """Pass one record through the chain; a list result fans out, an exception skips that step."""
    current = [record]
    failed: list[str] = []
    for name, fn in enrichers:
        produced: list[dict] = []
        for rec in current:
            try:
                out = fn(dict(rec))
            except Exception:
                failed.append(name)
                produced.append(rec)
                continue
            if out is None:
                produced.append(rec)
            elif isinstance(out, list):
                produced.extend(o for o in out if isinstance(o, dict))
            else:
                produced.append(out)
        current = produced
    return current, failed


def enrich_chain(events: DataFrame, enrichers: list[tuple[str, Enricher]]) -> DataFrame:
    """Run each event body through ``enrichers`` in order.

    An enricher takes the body as a dict and returns a dict, a list of dicts
    (several events) or None (unchanged).  One that raises is skipped for that
    event, which carries on; its name is listed in ``failed``.  Output rows are
    ``msg_id, elem, part`` (position among the results), ``doc_type``, ``body``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for msg_id, elem, doc_type, body in zip(batch["msg_id"], batch["elem"], batch["doc_type"], batch["body"]):
                results, failed = _run_chain(json.loads(body), enrichers)
                for part, rec in enumerate(results):
                    kind = rec.get("docType") or rec.get("@type") or doc_type
                    rows.append((msg_id, elem, part, kind, json.dumps(rec, ensure_ascii=False), failed))
            yield pd.DataFrame(rows, columns=["msg_id", "elem", "part", "doc_type", "body", "failed"])

    # Ship this module's code with the task so workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = events.select("msg_id", "elem", "doc_type", F.to_json("body").alias("body"))
    return source.mapInPandas(run, CHAIN_SCHEMA)


# ---------------------------------------------------------------------------
# Record enrichers mirroring the stock plugins, for use with enrich_chain.


def level_from_message(record: dict) -> dict:
    """Application logs: the level is the third white-space word of the message."""
    message = record.get("message")
    if isinstance(message, str):
        words = message.split()
        if len(words) >= 3:
            record["level"] = words[2]
    return record


def time_from_epoch(record: dict) -> dict:
    """Web access events: ``@timestamp`` from the epoch-seconds ``time`` field (UTC)."""
    from datetime import datetime, timezone

    t = record.get("time")
    if isinstance(t, (int, float)) and not isinstance(t, bool) and t:
        record["@timestamp"] = datetime.fromtimestamp(t, tz=timezone.utc).isoformat().replace("+00:00", "Z")
    return record


def split_values(record: dict) -> list[dict] | dict:
    """Batches: a record holding a ``values`` list becomes one record per value."""
    values = record.get("values")
    if isinstance(values, list) and values:
        return [{**record, "values": None, "value": v, "index": i} for i, v in enumerate(values)]
    return record


def strict_status(record: dict) -> dict:
    """Raises on records without an integer status, to show that failures are skipped."""
    record["status_class"] = int(record["http_status"]) // 100
    return record
