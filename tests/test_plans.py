"""Physical plan checks: work stays in the JVM, joins and limits take the intended shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import ingest as I
from eventide.operators import search as S
from eventide.plans import ingest, search, sensors
from eventide.sources.event_store import read_event_store
from eventide.streaming import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_event_queries(spark, sf001):
    for job in (search.numeric_stats_series, search.search_ranked, search.facet_set, search.text_match_all,
                ingest.field_metrics, sensors.trailing_points):
        text = plan_text(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_record_enrichers_run_batched_in_python(spark, sf001):
    assert "MapInPandas" in plan_text(ingest.enrich_chain(spark, sf001))


def test_fixed_registries_are_broadcast(spark, sf001):
    text = plan_text(search.scope_events(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_ranking_is_top_k_not_a_global_sort(spark, sf001):
    text = plan_text(search.search_ranked(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_buckets_need_no_range_join(spark, sf001):
    text = plan_text(search.time_facet(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_event_store_prunes_dates(spark, sf0001, scratch_dir):
    raw = jobs.stream_table(spark, sf0001, "raw_events", I.RAW_EVENT_SCHEMA)
    jobs.run_ingest_events(raw, scratch_dir)
    store = read_event_store(spark, scratch_dir)
    start = dt.datetime(2024, 3, 9, 6, tzinfo=dt.timezone.utc)
    ranged = S.time_range_filter(store, start, start + dt.timedelta(hours=2))
    text = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "event_date" in text.split("PartitionFilters: [", 1)[1][:300]


def test_searches_read_only_their_collection_and_dates(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # show the filters in full
    for job in (search.numeric_stats_series, search.search_ranked, search.hit_count, search.term_count_point):
        filters = plan_text(job(spark, sf0001)).split("PartitionFilters: [", 1)[1].split("PushedFilters", 1)[0]
        assert "event_date" in filters and "dynamicpruning" in filters and "collection" in filters, job.__name__


def test_approximate_distinct_clients_within_tolerance(spark, sf001):
    approx = ingest.approx_distinct_clients(spark, sf001)
    events = ingest.events(spark, sf001).filter(F.col("doc_type") == "apacheAccess")
    client = F.when(F.schema_of_variant(F.try_variant_get("body", "$['clientIP']", "variant")) == "STRING",
                    F.try_variant_get("body", "$['clientIP']", "string"))
    exact = events.select("collection", "event_date", client.alias("c")).filter("c IS NOT NULL").groupBy(
        "collection", "event_date").agg(F.count_distinct("c").alias("exact"))
    joined = approx.join(exact, ["collection", "event_date"], "full").collect()
    assert joined
    for r in joined:
        assert r.distinct_clients is not None and r.exact is not None
        assert abs(r.distinct_clients - r.exact) <= max(1, 0.05 * r.exact)


def test_cross_join_takes_any_size(spark):
    from eventide.operators.workbench import join_cross

    assert join_cross(spark.range(3), spark.range(120_000)).count() == 360_000


def test_operators_run_on_the_event_store(spark, sf0001, scratch_dir):
    from eventide.operators import series as TS

    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    jobs.run_ingest_events(jobs.stream_table(spark, sf0001, "raw_events", I.RAW_EVENT_SCHEMA), scratch_dir)
    store = read_event_store(spark, scratch_dir)
    from_raw = I.accepted_events(raw)
    b = TS.Buckets(dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc))
    series = [TS.count_series(df, F.col("event_ts"), b).collect() for df in (store, from_raw)]
    assert series[0] == series[1]
    one = from_raw.select("collection").first()[0]
    scoped = store.filter(F.col("collection") == one)
    text = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "collection" in text.split("PartitionFilters: [", 1)[1][:300]
    assert scoped.count() == from_raw.filter(F.col("collection") == one).count()


def test_event_parsing_has_no_interpreted_lambdas(spark, sf001):
    from eventide.plans.common import events

    text = events(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in text.lower()
