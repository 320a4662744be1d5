"""Every job with a reference SQL statement returns exactly its rows (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from compare import differences
from eventide.plans import access, alerts, ingest, ml, search, sensors, workbench

CASES = [
    (search.time_facet, search.BILLING_EVENTS_PER_BUCKET_SQL),
    (search.numeric_stats_series, search.BILLING_RESPONSE_SIZE_STATS_SQL),
    (search.match_count_series, search.BILLING_TIMEOUT_MATCHES_PER_BUCKET_SQL),
    (search.term_count_series, search.BILLING_TOP_CLIENTS_PER_BUCKET_SQL),
    (search.numeric_stats_point, search.BILLING_RESPONSE_SIZE_HOUR_STATS_SQL),
    (search.match_count_point, search.BILLING_TIMEOUT_MATCHES_HOUR_SQL),
    (search.term_count_point, search.BILLING_TOP_CLIENTS_HOUR_SQL),
    (search.pair_series, search.BILLING_SIZE_AGAINST_TIMEOUTS_SQL),
    (search.latest_per_series, search.LATEST_CLIENT_POINTS_SQL),
    (search.stack_series, search.STACKED_CLIENT_SHARES_SQL),
    (search.search_ranked, search.BILLING_TIMEOUT_SEARCH_TOP_SQL),
    (search.search_page, search.BILLING_TIMEOUT_SEARCH_SECOND_PAGE_SQL),
    (search.hit_count, search.BILLING_TIMEOUT_SEARCH_TOTAL_SQL),
    (search.terms_facet, search.BILLING_TOP_LEVELS_SQL),
    (search.facet_set, search.BILLING_DEFAULT_FACETS_SQL),
    (search.text_match, search.BILLING_RESUME_UPLOAD_MATCHES_SQL),
    (search.text_match_all, search.BILLING_ANY_FIELD_MATCHES_SQL),
    (search.term_filter, search.BILLING_OK_REQUESTS_FROM_CLIENT_SQL),
    (search.scope_events, search.BILLING_API_APP_LOGS_SQL),
    (search.time_range_filter, search.BILLING_DAYTIME_EVENTS_SQL),
    (search.calendar_range_filter, search.BILLING_CALENDAR_PRESETS_SQL),
    (ingest.ingest_events, ingest.ACCEPTED_EVENT_ROWS_SQL),
    (ingest.ingest_collectd, ingest.COLLECTD_METRIC_EVENTS_SQL),
    (ingest.deduplicate_events, ingest.EVENTS_WITHOUT_COPIES_SQL),
    (ingest.log_host_load, ingest.SYSTEM_LOGS_WITH_LOAD_SQL),
    (alerts.alert_incidents, alerts.ALERT_INCIDENTS_SQL),
    (search.concurrent_searches, search.OUTAGE_SEARCH_PER_APPLICATION_SQL),
    (search.configured_facets, search.TENANT_FACETS_SQL),
    (search.facet_set_numeric_range, search.TENANT_EVENTS_PER_INTERVAL_SQL),
    (ingest.ingest_access_logs, ingest.PARSED_ACCESS_LINES_SQL),
    (ingest.app_log_levels, ingest.APP_LOG_LEVELS_SQL),
    (ingest.epoch_event_time, ingest.ACCESS_EVENT_TIMES_SQL),
    (ingest.reject_summary, ingest.INGEST_REJECT_COUNTS_SQL),
    (ingest.enrich_scoped, ingest.PLUGINS_REACHING_EVENTS_SQL),
    (ingest.csv_to_events, ingest.EMPLOYEE_EVENTS_SQL),
    (ingest.union_sources, ingest.ACCESS_AND_APP_LOG_UNION_SQL),
    (ingest.event_fanout, ingest.EVENT_COPIES_PER_SINK_SQL),
    (ingest.field_catalog, ingest.EVENT_FIELD_TYPES_SQL),
    (ingest.field_metrics, ingest.BILLING_FIELD_METRICS_SQL),
    (sensors.ingest_readings, sensors.STORED_READING_ROWS_SQL),
    (sensors.latest_reading, sensors.LATEST_READING_PER_SECOND_SQL),
    (sensors.sensor_rollup, sensors.SENSOR_ROLLUPS_SQL),
    (sensors.sensor_range, sensors.BUSIEST_SENSOR_NIGHT_READINGS_SQL),
    (sensors.sensor_rollup_range, sensors.BUSIEST_SENSOR_NIGHT_ROLLUPS_SQL),
    (sensors.collection_readings, sensors.BILLING_SENSOR_READINGS_SQL),
    (sensors.sensor_stats_series, sensors.BUSIEST_SENSOR_STATS_SQL),
    (sensors.trailing_points, sensors.LATEST_TWENTY_ROLLUPS_SQL),
    (sensors.sensor_live_metric, sensors.BUSIEST_SENSOR_PER_INTERVAL_SQL),
    (access.access_bytes_series, access.RESPONSE_SIZE_STATS_SQL),
    (access.access_status_series, access.TOP_STATUSES_PER_BUCKET_SQL),
    (access.collectd_metric_series, access.USER_CPU_STATS_SQL),
    (alerts.evaluate_alerts, alerts.FIRING_ALERT_WINDOWS_SQL),
    (alerts.alert_stream, alerts.FIRING_ALERT_WINDOWS_SQL),
    (alerts.live_metric, alerts.BILLING_RESPONSE_SIZE_PER_INTERVAL_SQL),
    (alerts.live_match_count, alerts.BILLING_TIMEOUT_MATCHES_PER_INTERVAL_SQL),
    (alerts.live_top_clients, alerts.BILLING_TOP_CLIENTS_PER_INTERVAL_SQL),
    (workbench.workbench_join_view, workbench.ENGINEERING_STAFF_SQL),
    (workbench.dataset_append, workbench.ENGINEERING_AND_SUPPORT_STAFF_SQL),
    (workbench.workbench_view, workbench.RETURNS_BY_NATION_SQL),
    (workbench.dataset_join_chain, workbench.ORDER_LINES_WITH_CUSTOMERS_SQL),
    (workbench.json_rows, workbench.DEPARTMENTS_AS_JSON_SQL),
    (workbench.retype_columns, workbench.EMPLOYEE_IDS_RETYPED_SQL),
    (workbench.join_typed, workbench.EMPLOYEES_WITH_DEPARTMENT_SQL),
    (workbench.join_cross, workbench.GLOBAL_RULES_PER_COLLECTION_SQL),
    (workbench.group_aggregate, workbench.MEMBERS_PER_DEPARTMENT_SQL),
    (workbench.sql_view, workbench.DEPARTMENT_HEADCOUNT_SQL),
    (workbench.sql_set_ops, workbench.MEMBERSHIP_SET_OPERATIONS_SQL),
    (workbench.scalar_text_functions, workbench.EMPLOYEE_TEXT_FUNCTIONS_SQL),
    (workbench.scalar_math_functions, workbench.EMPLOYEE_ID_MATH_SQL),
    (ml.numeric_text_scan, ml.CONNECTION_FEATURES_SQL),
    (ml.column_stats, ml.CONNECTION_COLUMN_STATS_SQL),
    (ml.covariance_correlation, ml.CONNECTION_PAIR_MOMENTS_SQL),
    (ml.transpose_matrix, ml.CONNECTION_COLUMNS_AS_ROWS_SQL),
    (ml.transpose_long, ml.CONNECTION_CELLS_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    problems = differences(job(spark, data_dir), sql, data_dir)
    assert not problems, "\n".join(problems)
