"""Schemas and loaders for the plans' input tables. All timestamps are UTC.

Unless noted otherwise, columns are nullable, rows may be duplicated, and referential integrity is
not guaranteed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.unbox import json_objects
from tableferry.sources.definitions import (
    DESCRIPTOR_SCHEMA,
    PARTITION_SCHEMA,
    TABLE_SCHEMA,
)
from tableferry.sources.files import read_files
from tableferry.sources.object_store import OBJECT_SCHEMA

RECORD_COLUMNS = [
    "record_id",
    "created_at",
    "updated_at",
    "org_id",
    "case_status",
    "risk_score",
    "amount",
    "note",
]

_RECORD_SCHEMA = """
    record_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, org_id bigint,
    case_status string, risk_score int, amount decimal(10,2), note string"""

SCHEMAS = {
    # An export of the master table of cases.
    "master_records": _RECORD_SCHEMA,
    # A stale replica of the master table. record_id is unique.
    "replica_records": """
        record_id bigint, org_id bigint, case_status string, note string, amount decimal(10,2),
        risk_score int, updated_at timestamp_ntz, created_at timestamp_ntz""",
    # The master table's change log. Rows with the same change_seq are redeliveries.
    "record_changes": f"""
        change_seq bigint, committed_at timestamp_ntz, captured_at timestamp_ntz, op string,
        {_RECORD_SCHEMA}""",
    # Raw lines from partner files. line_id is unique and defines their order.
    "partner_lines": """
        line_id bigint, file_name string, line_no int, received_at timestamp_ntz,
        line_text string""",
    # Automated device trials, each with a unique id and a recorded clip.
    "trial_assets": """
        id bigint, device_id bigint, created_date timestamp_ntz, video_file string,
        http_tag_url string""",
    # Trial result documents, each with a unique report_id.
    "trial_reports": """
        report_id bigint, trial_id bigint, device_id bigint, finished_at timestamp_ntz,
        reviewer string,
        rig struct<model: string, lang: string, serial_no: string,
                   os: struct<os_name: string, build: string>>,
        phases array<struct<phase_name: string, duration_ms: int, passed: boolean, remark: string,
                            marks: array<int>>>,
        tag_list array<string>, attrs map<string, string>, sensor_frame binary""",
    # Raw messages with a JSON payload. Rows with the same message_id are redeliveries.
    "device_messages": """
        message_id bigint, device_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,
        payload string""",
    # The object store that holds the clips and data lake files. object_key is unique.
    "stored_objects": OBJECT_SCHEMA,
    # The data lake catalog: one row per current table and partition, plus table version history.
    "catalog_tables": TABLE_SCHEMA,
    "catalog_partitions": PARTITION_SCHEMA,
    "catalog_versions": f"version_id bigint, {TABLE_SCHEMA}",
    # An older catalog backup. envelope_id is unique and defines the envelope order.
    "catalog_backup": f"""
        envelope_id bigint, entity_type string, db_name string, parent_name string,
        entities array<struct<
            table_name: string, description: string, owner_name: string, create_time: bigint,
            update_time: bigint, storage_descriptor: {DESCRIPTOR_SCHEMA},
            partition_keys: array<string>, params: map<string, string>, partition_name: string,
            part_values: array<string>>>""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_with_partition_hint(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load a table with a hint of at least one partition per core, for expensive per-row work."""
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return read_files(spark, path, "parquet", SCHEMAS[name], min_partitions=num_cores)


def load_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device messages with a JSON object payload, parsed into the variant column ``body``."""
    messages = load_with_partition_hint(spark, data_dir, "device_messages")
    return json_objects(messages, "payload", into="body")
