"""Every job over the given tables returns exactly what its reference SQL states."""

from __future__ import annotations

import pytest

from lakehour import jobs, reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir

JOBS = {
    "users_by_country_gender": jobs.users_by_country_gender,
    "name_frequency": jobs.name_frequency,
    "count_by_dimensions": jobs.count_by_dimensions,
    "count_by_value": jobs.count_by_value,
    "sort_by_count": jobs.sort_by_count,
    "preview_rows": jobs.preview_rows,
    "distinct_users_by_country_gender": jobs.distinct_users_by_country_gender,
    "top_names_per_country": jobs.top_names_per_country,
    "filter_equals": jobs.filter_equals,
    "current_user_profile": jobs.current_user_profile,
    "user_profile_history": jobs.user_profile_history,
    "hot_users": jobs.hot_users,
    "parse_json_payload": jobs.parse_json_payload,
    "flatten_payload": jobs.flatten_payload_job,
    "parse_timestamp": jobs.parse_timestamp_job,
    "stamp_partition": jobs.stamp_partition,
    "dedup_messages": jobs.dedup_messages_job,
    "payload_field_census": jobs.payload_field_census,
    "quarantine_bad_payloads": jobs.quarantine_bad_payloads,
    "ingest_hour_profile": jobs.ingest_hour_profile,
    "cross_hour_redeliveries": jobs.cross_hour_redeliveries,
    "kafka_offset_gaps": jobs.kafka_offset_gaps,
    "consumer_lag_by_hour": jobs.consumer_lag_by_hour,
    "list_table_files": jobs.list_table_files_job,
    "discover_partitions": jobs.discover_partitions,
    "pending_partitions": jobs.pending_partitions,
    "silver_only_hours": jobs.silver_only_hours,
    "parse_partition_path": jobs.parse_partition_path,
    "format_partition_path": jobs.format_partition_path,
    "sort_partitions": jobs.sort_partitions,
    "late_raw_files": jobs.late_raw_files,
    "scan_optional_target": jobs.scan_optional_target,
    "conform_schema": jobs.conform_schema,
    "project_columns": jobs.project_columns,
    "hash_key": jobs.hash_key_job,
    "hash_diff": jobs.hash_diff_job,
    "dedup_hub_keys": jobs.dedup_hub_keys,
    "dedup_satellite_versions": jobs.dedup_satellite_versions,
    "anti_join_key": jobs.anti_join_key,
    "anti_join_composite": jobs.anti_join_composite,
    "count_new_rows": jobs.count_new_rows,
    "satellite_version_counts": jobs.satellite_version_counts,
    "satellite_orphans": jobs.satellite_orphans,
    "vault_reconcile": jobs.vault_reconcile,
    "hashdiff_collisions": jobs.hashdiff_collisions,
    "satellite_hash_drift": jobs.satellite_hash_drift,
    "hub_key_check": jobs.hub_key_check,
    "silver_hour_reconcile": jobs.silver_hour_reconcile,
    "vault_load_history": jobs.vault_load_history,
    "profile_as_of": jobs.profile_as_of,
    "user_retention": jobs.user_retention,
    "rebuild_vault": jobs.rebuild_vault,
}

ORDERED = {"name_frequency", "preview_rows"}


def test_every_reference_query_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck_for, folder, name):
    tables = data_dir(folder)
    actual = spark_rows(JOBS[name](spark, tables))
    expected = duck_rows(duck_for(tables), reference_sql.QUERIES[name])
    assert_same_rows(actual, expected, ordered=name in ORDERED)
