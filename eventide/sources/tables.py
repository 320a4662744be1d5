"""Schemas of the service's tables.

Reads declare them, so no file footer has to be opened to infer a schema
(on a table of many files that is one read per file before any work starts),
and a file with a drifted schema fails loudly instead of changing the plan.
"""

from __future__ import annotations

TABLE_SCHEMAS = {
    "raw_events": "msg_id bigint, received_at timestamp_ntz, query_channel string, payload string",
    "access_lines": "file_name string, line_no bigint, line string",
    "readings": (
        "arrival_seq bigint, received_at timestamp_ntz, channel string, sensor_id string, "
        "time_of_measurement double, measurement_value double"
    ),
    "sensors": (
        "sensor_id string, sensor_name string, description string, sensor_class string, container_id string, "
        "measurement string, measurement_type string, unit string, collection_ids array<string>"
    ),
    "namespaces": (
        "collection_id string, collection_name string, application_id string, application_name string, "
        "group_id string, group_name string, tenant_id string, tenant_name string"
    ),
    "alert_rules": (
        "rule_id string, alert_name string, kind string, collection_id string, doc_type string, ts_field string, "
        "field string, statistic string, search_term string, field_key string, threshold double, condition string"
    ),
    "sensor_rules": (
        "rule_id string, alert_name string, measurement string, statistic string, threshold double, condition string"
    ),
    "facets": (
        "facet_id string, tenant_id string, doc_type string, facet_name string, field string, kind string, "
        "ranges array<struct<low:double,high:double>>, enabled boolean"
    ),
    "plugin_scopes": (
        "plugin_id string, plugin_name string, enabled boolean, doc_types array<string>, scope_kind string, "
        "scope_id string, added_at timestamp_ntz"
    ),
    "employees": "id string, fname string, lname string",
    "departments": "id string, name string, description string",
    "memberships": "emp_id string, dept_id string",
    "ratings": "user_id int, item_id int, rating double",
    "conn_lines": "line_id bigint, line string",
}
