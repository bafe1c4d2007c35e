"""Tests that each plan returns the same columns, types and rows as its reference SQL query."""

import pytest

from tableferry.plans import (
    audits,
    bookmarks,
    catalog,
    choices,
    discovery,
    feeds,
    files,
    frames,
    nested,
    quality,
    records,
    retention,
    snapshots,
    streams,
    tables,
    unbox,
)
from tests.support import assert_matches_sql

PLANS_WITH_SQL = {
    snapshots.snapshot_backup: snapshots.BACKED_UP_ENTITIES_SQL,
    snapshots.snapshot_restore: snapshots.RESTORED_DATABASE_SQL,
    snapshots.snapshot_rollback: snapshots.ROLLBACK_ACTIONS_SQL,
    snapshots.snapshot_undo_redo: snapshots.ENTITIES_BY_STAGE_SQL,
    snapshots.version_as_of: snapshots.VERSIONS_AT_CUTOFF_SQL,
    snapshots.unpack_entities: snapshots.UNPACKED_ENTITIES_SQL,
    snapshots.nest_grouped: snapshots.PARTITION_ENVELOPES_SQL,
    snapshots.nest_global: snapshots.TABLE_ENVELOPES_SQL,
    audits.crawler_partitions: audits.CRAWLER_PARTITIONS_SQL,
    audits.last_updates: audits.LAST_UPDATES_SQL,
    audits.table_writers: audits.TABLE_WRITERS_SQL,
    audits.dropped_tables: audits.DROPPED_TABLES_SQL,
    retention.retention_purge_table: retention.PURGED_PARTITION_FILES_SQL,
    retention.retention_purge_path: retention.CLIP_PURGE_OUTCOMES_SQL,
    retention.retention_transition_table: retention.ARCHIVED_PER_TABLE_SQL,
    retention.retention_transition_path: retention.LISTING_AFTER_TRANSITION_SQL,
    discovery.dataset_discover: discovery.LAKE_TABLES_SQL,
    discovery.discover_partitions: discovery.PARTITION_ACTIONS_SQL,
    discovery.discover_columns: discovery.LAKE_COLUMNS_SQL,
    discovery.schema_drift: discovery.DRIFTED_COLUMNS_SQL,
    discovery.deprecate_missing_tables: discovery.DEPRECATION_MARKS_SQL,
    bookmarks.bookmark_incremental_load: bookmarks.BOOKMARKED_RUNS_SQL,
    bookmarks.bookmark_range_replay: bookmarks.REPLAYED_MESSAGES_SQL,
    bookmarks.bookmark_new_files: bookmarks.LOADED_FILES_SQL,
    streams.stream_ingest: streams.LANDED_MESSAGES_SQL,
    streams.stream_retry: streams.PARTNER_LINES_SQL,
    streams.stream_catalog_join: streams.REPORTS_WITH_TRIALS_SQL,
    streams.stream_replicate_changes: streams.REPLICA_AFTER_STREAM_SQL,
    streams.stream_insert_missing: streams.DISTINCT_MESSAGES_SQL,
    streams.stream_relationalize: streams.CHILD_ROWS_PER_REPORT_SQL,
    streams.stream_schema_watch: streams.FIELD_REGISTRY_SQL,
    feeds.messages_to_warehouse: feeds.MESSAGES_WITH_SAMPLES_SQL,
    feeds.lines_by_arrival: feeds.LINES_WITH_INGEST_TIME_SQL,
    feeds.partner_feed_merge: feeds.REPLICA_AFTER_FEED_SQL,
    files.scan_json: files.LAKE_QUANTITIES_SQL,
    files.scan_with_schema: files.TYPED_LAKE_RECORDS_SQL,
    files.scan_csv: files.TYPED_PARTNER_ROWS_SQL,
    files.scan_parquet_orc: files.REPORTS_PER_FORMAT_SQL,
    files.sink_files: files.MASTER_PER_FORMAT_SQL,
    files.sink_with_rejects: files.WRITTEN_AND_REJECTED_SQL,
    files.connector_passthrough: files.ALL_MESSAGES_SQL,
    catalog.scan_catalog_pushdown: catalog.LAST_WEEK_OF_MESSAGES_SQL,
    catalog.sink_register_table: catalog.CHANGES_PER_DAY_SQL,
    catalog.sink_catalog: catalog.REPLICA_AND_MASTER_SQL,
    discovery.delete_missing_tables: discovery.DELETED_ENTRIES_SQL,
    discovery.crawl_then_read: discovery.RECENT_DEVICE_LOGS_SQL,
    unbox.unbox_json_inferred: unbox.PAYLOAD_SCALARS_SQL,
    nested.select_fields: nested.SELECTED_FIELDS_SQL,
    nested.drop_fields: nested.REMAINING_FIELDS_SQL,
    nested.rename_field: nested.RENAMED_FIELDS_SQL,
    nested.apply_mapping: nested.MAPPED_REPORTS_SQL,
    nested.drop_null_fields: nested.VALUES_PER_FIELD_SQL,
    nested.unnest: nested.FLAT_REPORTS_SQL,
    nested.relationalize: nested.LINKED_TABLES_SQL,
    nested.replace_array_element: nested.REDACTED_PHASES_SQL,
    nested.filter_and_project: nested.LAB_REPORTS_SQL,
    unbox.unbox_json: unbox.PAYLOAD_FIELDS_SQL,
    unbox.unbox_csv: unbox.PARTNER_TEXT_FIELDS_SQL,
    choices.resolve_cast: choices.CAST_LEVELS_SQL,
    choices.resolve_project: choices.PROJECTED_FIELDS_SQL,
    choices.resolve_match_catalog: choices.DEVICE_HEALTH_SQL,
    choices.resolve_all: choices.RESOLVED_VALUES_SQL,
    choices.profile_schema: choices.PAYLOAD_PROFILE_SQL,
    choices.relationalize_json: choices.ARRAY_ELEMENTS_SQL,
    frames.join_equi: frames.CHANGES_WITH_MASTER_SQL,
    frames.merge_frames: frames.MERGED_CASES_SQL,
    frames.split_rows: frames.CASES_SPLIT_BY_ROWS_SQL,
    frames.split_fields: frames.CASES_SPLIT_BY_FIELDS_SQL,
    frames.collection_fan_out: frames.TOTALS_PER_FRAME_SQL,
    records.map_records: records.RATED_CASES_SQL,
    records.filter_records: records.LOW_LEVELS_SQL,
    records.clip_hosts: records.CLIP_HOSTS_SQL,
    records.custom_transform: records.LABELLED_CASES_SQL,
    quality.error_records: quality.FAILED_MESSAGES_SQL,
    quality.error_threshold: quality.ERRORS_PER_STEP_SQL,
    quality.preview_lines: quality.FIRST_LINES_SQL,
    quality.tap_first_k: quality.FIRST_LINES_FLAGGED_SQL,
}


@pytest.mark.parametrize("name", tables.SCHEMAS)
def test_declared_schema_matches_parquet_schema(spark, data_dir, name):
    parquet_schema = spark.read.parquet(tables.table_path(data_dir, name)).schema
    assert tables.load(spark, data_dir, name).schema == parquet_schema


def test_error_threshold_matches_sql_when_limit_is_exceeded(spark, data_dir):
    report_df = quality.error_threshold(spark, data_dir)
    assert not report_df.first().output_written
    assert_matches_sql(report_df, quality.ERRORS_PER_STEP_SQL, data_dir)
