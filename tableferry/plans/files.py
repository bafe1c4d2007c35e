"""Reading and writing files."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    octet_length,
    spark_partition_id,
    when,
    zeroifnull,
)

from tableferry.functions import variants
from tableferry.jobs.partner_feed import PARTNER_FORMAT
from tableferry.operators.collection import map_frames, stack_frames
from tableferry.operators.layout import estimate_partition_count, resize
from tableferry.plans.sql_fragments import (
    PARTNER_ROWS_CTES,
    RECORD_COLUMNS_SQL,
    kind,
    split_lines_sql,
    number,
    strict_json_ctes,
    text,
    long_or_null,
)
from tableferry.plans.tables import RECORD_COLUMNS, table_path
from tableferry.plans.workbench import RunContext
from tableferry.session import run_concurrently
from tableferry.sources.checked_write import write_with_rejects
from tableferry.sources.connections import Connection
from tableferry.sources.files import read_files, write_files, write_resized
from tableferry.sources.text_files import parse_delimited_lines, read_json_objects

LAKE_SCHEMA = "id bigint, qty bigint, label string, score double, ok boolean"
STRICT_CASE_SCHEMA = (
    "record_id bigint NOT NULL, created_at timestamp_ntz NOT NULL, updated_at timestamp_ntz,"
    " org_id bigint, case_status string, risk_score int, amount decimal(6,2), note varchar(255)"
)

_JSON_FILES = """
    SELECT * FROM stored_objects
    WHERE object_key LIKE 'lake/%.json' AND NOT regexp_matches(object_key, '/[/_.]')"""
_LAKE_LINES = strict_json_ctes(split_lines_sql(_JSON_FILES), "line")


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake without a schema and return each line's ``qty`` with its JSON type."""
    store = RunContext(spark, data_dir, "scan_json").store(for_all_cores=True)
    lines = read_json_objects(store, ["lake/"])
    qty = variants.get_member(col("record"), "qty")
    return lines.select(
        "object_key",
        (col("read_state") == "corrupt").alias("is_corrupt"),
        variants.member_count(col("record")).alias("field_count"),
        variants.json_type(qty).alias("qty_type"),
        variants.project(qty, "double").alias("qty_number"),
        variants.project(qty, "string").alias("qty_text"),
    )


LAKE_QUANTITIES_SQL = f"""
    WITH {_LAKE_LINES}
    SELECT object_key, doc IS NULL AS is_corrupt, len(json_keys(doc))::INT AS field_count,
           {kind("doc->'$.qty'")} AS qty_type, {number("doc->'$.qty'")} AS qty_number,
           {text("doc->'$.qty'")} AS qty_text
    FROM parsed"""


def scan_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake with an explicit schema, flagging corrupt lines and type mismatches."""
    store = RunContext(spark, data_dir, "scan_typed").store(for_all_cores=True)
    lines = read_json_objects(store, ["lake/"], LAKE_SCHEMA)
    return lines.select("object_key", "record.*", "read_state")


TYPED_LAKE_RECORDS_SQL = f"""
    WITH {_LAKE_LINES},
    misfits AS (
        SELECT doc_no FROM nodes
        WHERE parent = 0 AND kind <> 'null' AND CASE key
            WHEN 'id' THEN kind <> 'long' WHEN 'qty' THEN kind <> 'long'
            WHEN 'label' THEN kind <> 'string' WHEN 'score' THEN kind NOT IN ('long', 'double')
            WHEN 'ok' THEN kind <> 'boolean' END)
    SELECT object_key, {long_or_null("doc->'$.id'")} AS id, {long_or_null("doc->'$.qty'")} AS qty,
           {text("doc->'$.label'")} AS label, {number("doc->'$.score'")} AS score,
           CASE WHEN json_type(doc->'$.ok') = 'BOOLEAN' THEN (doc->>'$.ok') = 'true' END AS ok,
           CASE WHEN doc IS NULL THEN 'corrupt'
                WHEN doc_no IN (SELECT * FROM misfits) THEN 'mismatch'
                ELSE 'clean' END AS read_state
    FROM parsed"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delimited partner files into typed rows and quarantine invalid lines."""
    ctx = RunContext(spark, data_dir, "scan_csv")
    csv_format = replace(PARTNER_FORMAT, line_breaks=False)
    valid_rows, rejected_lines = parse_delimited_lines(
        ctx.load("partner_lines"), csv_format
    )
    ctx.table("quarantine").replace(rejected_lines)
    return valid_rows.drop("line_id", "line_no", "received_at")


TYPED_PARTNER_ROWS_SQL = rf"""
    WITH {PARTNER_ROWS_CTES}
    SELECT file_name, record_id, updated_at, case_status, amount, note
    FROM partner_rows WHERE NOT regexp_matches(line_text, '[\r\n]')"""


def scan_parquet_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the nested reports through Parquet and ORC using the files' embedded schemas."""
    ctx = RunContext(spark, data_dir, "columnar")
    reports = ctx.load("trial_reports")
    stored = _round_trip_formats(ctx, reports, ["parquet", "orc"], declare_schema=False)
    return stored.select(
        "file_format",
        "report_id",
        "finished_at",
        "rig.os.os_name",
        array_size("phases").alias("phase_count"),
        col("attrs")["site"].alias("site"),
        octet_length("sensor_frame").alias("frame_bytes"),
    )


REPORTS_PER_FORMAT_SQL = """
    SELECT unnest(['parquet', 'orc']) AS file_format, report_id, finished_at, rig.os.os_name,
           len(phases)::INT AS phase_count, attrs['site'] AS site,
           octet_length(sensor_frame)::INT AS frame_bytes
    FROM trial_reports"""


def sink_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master records as JSON, CSV, Parquet and ORC, and read each export back."""
    ctx = RunContext(spark, data_dir, "export")
    master = ctx.load("master_records").select(*RECORD_COLUMNS)
    return _round_trip_formats(
        ctx, master, ["json", "csv", "parquet", "orc"], declare_schema=True
    )


MASTER_PER_FORMAT_SQL = f"""
    SELECT unnest(['json', 'csv', 'parquet', 'orc']) AS file_format, {RECORD_COLUMNS_SQL} FROM master_records"""


def _round_trip_formats(
    ctx: RunContext, df: DataFrame, formats: list[str], declare_schema: bool
) -> DataFrame:
    """Write and read back ``df`` in each format, and union the results with a ``file_format`` tag."""
    schema = df.schema if declare_schema else None

    def round_trip(file_format: str) -> DataFrame:
        path = ctx.folder(file_format)
        write_files(df, path, file_format)
        return read_files(ctx.spark, path, file_format, schema)

    stored = run_concurrently(ctx.spark, *(partial(round_trip, fmt) for fmt in formats))
    return stack_frames(dict(zip(formats, stored)), "file_format")


def sink_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master records with a stricter schema and return the written and rejected rows."""
    ctx = RunContext(spark, data_dir, "rejects")
    name = "master_records"
    target = ctx.table("target")
    errors = write_with_rejects(ctx.load(name), name, STRICT_CASE_SCHEMA, target.append)
    combined = stack_frames({name: target.read(), **errors})
    return combined.select("frame_name", "error_column", *RECORD_COLUMNS)


WRITTEN_AND_REJECTED_SQL = f"""
    SELECT 'master_records' || if(error_column IS NULL, '', '_errors') AS frame_name, *
    FROM (SELECT CASE WHEN record_id IS NULL THEN 'record_id'
                      WHEN created_at IS NULL THEN 'created_at'
                      WHEN abs(amount) > 9999.99 THEN 'amount'
                      WHEN length(note) > 255 THEN 'note' END AS error_column, {RECORD_COLUMNS_SQL}
          FROM master_records)"""


def resize_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages in three file layouts and return statistics for each.

    One layout has many evenly sized files. The other two compact them to a quarter as many,
    with and without a shuffle.
    """
    ctx = RunContext(spark, data_dir, "resize")
    messages = ctx.load("device_messages")
    min_files = max(5, math.ceil(estimate_partition_count(messages) / 4))
    max_files = 4 * min_files
    paths = {name: ctx.folder(name) for name in ("spread", "merged", "rebalanced")}
    run_concurrently(
        spark,
        partial(write_resized, messages, paths["spread"], max_files),
        partial(
            write_resized,
            resize(messages, max_files),
            paths["merged"],
            min_files,
            shuffle=False,
        ),
        partial(
            write_resized, resize(messages, max_files), paths["rebalanced"], min_files
        ),
    )
    stored = {
        name: read_files(spark, path, "parquet", messages.schema)
        for name, path in paths.items()
    }
    return stack_frames(map_frames(stored, _compute_layout_stats), "layout")


def _compute_layout_stats(messages: DataFrame) -> DataFrame:
    """Summarize message files in one row: totals, file count and maximum rows per file."""
    payload_size = octet_length("payload").alias("bytes")
    file_name = col("_metadata.file_name").alias("file")
    groups = (
        messages.select("message_id", payload_size, file_name)
        .groupingSets([["file"], ["message_id"]], "file", "message_id")
        .agg(count("*").alias("rows"), F.sum("bytes").alias("bytes"))
    )
    file_rows, file_bytes = (
        when(col("file").isNotNull(), col(c)) for c in ("rows", "bytes")
    )
    return groups.agg(
        zeroifnull(F.sum(file_rows)).alias("row_count"),
        count("message_id").alias("message_count"),
        zeroifnull(F.sum(file_bytes)).alias("payload_bytes"),
        count("file").cast("int").alias("file_count"),
        zeroifnull(F.max(file_rows)).alias("largest_file_rows"),
    )


def connector_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the messages through a generic connector configured by format name and options."""
    ctx = RunContext(spark, data_dir, "connector")
    connection = Connection(
        "orc", {"path": ctx.folder("messages"), "compression": "lz4"}
    )
    connection.write(ctx.load("device_messages"))
    return connection.read(spark)


ALL_MESSAGES_SQL = "SELECT * FROM device_messages"


def scan_partition_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages into at least 20 partitions and add each row's partition ID."""
    path = table_path(data_dir, "device_messages")
    messages = read_files(
        spark, path, "parquet", min_partitions=20, target_partitions=40
    )
    return messages.withColumn("partition_index", spark_partition_id())
