"""Ingestion of raw device and partner feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.functions.times import ingestion_columns
from tableferry.jobs.partner_feed import SOURCE_LINE_COLUMN, merge_feed
from tableferry.jobs.warehouse import load_messages
from tableferry.plans.sql_fragments import (
    DISTINCT_MESSAGES_CTES,
    PARTNER_ROWS_CTES,
    RECORD_COLUMNS_SQL,
    number,
    text,
    long_or_null,
)
from tableferry.plans.tables import RECORD_COLUMNS, load, load_with_partition_hint
from tableferry.plans.workbench import RunContext
from tableferry.sources.catalog import read_table


def messages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``messages`` and ``samples`` warehouse tables and return their left join."""
    ctx = RunContext(spark, data_dir, "warehouse")
    raw = load_with_partition_hint(spark, data_dir, "device_messages")
    database = ctx.new_database()
    load_messages(raw, database, ctx.folder("tables"), ctx.table("quarantine"))
    messages, samples = (
        read_table(spark, database, name) for name in ("messages", "samples")
    )
    messages = messages.select(
        "message_id", "device_id", "received_date", "kind", "model", "level"
    )
    return messages.join(samples, "message_id", "left")


MESSAGES_WITH_SAMPLES_SQL = f"""
    WITH {DISTINCT_MESSAGES_CTES},
    samples AS (
        SELECT item.doc_no, item.key::INT AS sample_index, item.value AS sample_value
        FROM nodes list JOIN nodes item ON item.doc_no = list.doc_no AND item.parent = list.id
        WHERE list.parent = 0 AND list.key = 'samples' AND list.kind = 'array')
    SELECT message_id, device_id, received_at::DATE AS received_date,
           {text("doc->'$.kind'")} AS kind, {text("doc->'$.device.model'")} AS model,
           {number("doc->'$.level'")} AS level, sample_index,
           {long_or_null("sample_value->'$.ch'")} AS channel, {number("sample_value->'$.val'")} AS reading
    FROM parsed LEFT JOIN samples USING (doc_no) WHERE doc IS NOT NULL"""


def lines_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ingestion time columns (year to minute) to partner lines, based on ``received_at``."""
    lines = load(spark, data_dir, "partner_lines")
    return lines.withColumns(ingestion_columns("minute", col("received_at")))


LINES_WITH_INGEST_TIME_SQL = """
    SELECT *, year(received_at)::INT AS ingest_year, month(received_at)::INT AS ingest_month,
           day(received_at)::INT AS ingest_day, hour(received_at)::INT AS ingest_hour,
           minute(received_at)::INT AS ingest_minute
    FROM partner_lines"""


def partner_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid partner lines into the replica and return it with source line IDs."""
    ctx = RunContext(spark, data_dir, "partner_feed")
    lines = ctx.load("partner_lines")
    replica = ctx.copy_of("replica_records")
    merged = merge_feed(lines, replica, ctx.table("quarantine"))
    return merged.select(*RECORD_COLUMNS, SOURCE_LINE_COLUMN)


REPLICA_AFTER_FEED_SQL = f"""
    WITH {PARTNER_ROWS_CTES},
    latest AS (
        SELECT * FROM partner_rows
        QUALIFY 1 = row_number() OVER (
            PARTITION BY record_id ORDER BY received_at DESC, line_id DESC))
    SELECT record_id, r.created_at, p.updated_at, r.org_id, p.case_status, r.risk_score, p.amount,
           p.note, line_id AS source_line_id
    FROM latest p LEFT JOIN replica_records r USING (record_id)
    UNION ALL
    SELECT {RECORD_COLUMNS_SQL}, NULL FROM replica_records ANTI JOIN latest USING (record_id)"""
