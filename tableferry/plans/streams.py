"""Streaming plans that read stored tables and run until all available data is processed."""

from __future__ import annotations

import math
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from tableferry.jobs.replication import LAST_SEQ_COLUMN, Replica
from tableferry.operators.collection import stack_frames
from tableferry.operators.layout import estimate_partition_count
from tableferry.plans.sql_fragments import MESSAGES_CTES, RECORD_COLUMNS_SQL, text
from tableferry.plans.tables import RECORD_COLUMNS, SCHEMAS
from tableferry.plans.workbench import RunContext
from tableferry.sources import catalog
from tableferry.sources.connections import Connection
from tableferry.sources.stored_table import BatchId
from tableferry.streaming import jobs
from tableferry.streaming.batches import METRICS_SCHEMA, StreamOptions, run_batches
from tableferry.streaming.sources import replay, stream_table

MIN_BATCHES = 3
MAX_BATCH_BYTES = 64 * 2**30


def _options(ctx: RunContext, **settings: Any) -> StreamOptions:
    return StreamOptions("10 seconds", ctx.folder("checkpoint"), drain=True, **settings)


def _uncached_options(ctx: RunContext, **settings: Any) -> StreamOptions:
    """Build stream options with caching disabled, for steps that read each batch only once."""
    return _options(ctx, storage_level=None, **settings)


def _read_as_stream(ctx: RunContext, table_name: str) -> DataFrame:
    """Read a table's files as a stream of size-limited micro-batches."""
    # Use a glob so the path can match either a single file or a directory.
    source = Connection("parquet", {"path": f"{ctx.data_dir}/{{{table_name}.parquet}}"})
    return source.read_stream(
        ctx.spark, SCHEMAS[table_name], maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def _replay_in_batches(ctx: RunContext, table_name: str) -> DataFrame:
    """Replay a table as multiple micro-batches, regardless of its file count."""
    df = ctx.load(table_name)
    num_batches = max(MIN_BATCHES, estimate_partition_count(df, MAX_BATCH_BYTES))
    files_per_batch = math.ceil(estimate_partition_count(df) / num_batches)
    return replay(df, ctx.folder("inbox"), num_batches, files_per_batch)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid device messages, partitioned by hour received, and quarantine the rest."""
    ctx = RunContext(spark, data_dir, "ingest")
    ingested = jobs.ingest_json(
        _read_as_stream(ctx, "device_messages"),
        payload="payload",
        fields="kind string",
        path=ctx.folder("messages"),
        quarantine=ctx.table("quarantine"),
        options=_options(ctx),
        clock="received_at",
    )
    return ingested.drop("received_at")


LANDED_MESSAGES_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, device_id, sent_at, payload, {text("doc->'$.kind'")} AS kind,
           year(received_at)::INT AS ingest_year, month(received_at)::INT AS ingest_month,
           day(received_at)::INT AS ingest_day, hour(received_at)::INT AS ingest_hour
    FROM parsed WHERE doc IS NOT NULL"""


def stream_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise idempotent retries by failing the first two batches twice each after writing."""
    ctx = RunContext(spark, data_dir, "retry")
    stream = _replay_in_batches(ctx, "partner_lines")
    target = ctx.table("lines")
    attempts = Counter()

    def write_then_fail(batch_df: DataFrame, batch_id: BatchId) -> None:
        target.append_once(batch_df, batch_id)
        attempts[batch_id] += 1
        if batch_id.number < 2 and attempts[batch_id] <= 2:
            raise RuntimeError(f"drill: batch {batch_id.number} fails after its write")

    # The failures are injected, so no backoff is needed before a restart.
    run_batches(stream, write_then_fail, _uncached_options(ctx, retry_waits=[0]))
    return target.read(stream.schema)


PARTNER_LINES_SQL = "SELECT * FROM partner_lines"


def stream_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reports from the catalog, join them to their trials, and append to another table."""
    ctx = RunContext(spark, data_dir, "catalog_stream")
    database = ctx.new_database()
    target = "reports_with_trials"
    catalog.write_table(
        ctx.load("trial_reports"), database, "reports", ctx.folder("reports")
    )
    trials = ctx.load("trial_assets").select("id", "created_date", "video_file")

    def join_trials(reports: DataFrame) -> DataFrame:
        reports = reports.select("report_id", "trial_id", "finished_at", "rig.model")
        return reports.join(trials, col("trial_id") == col("id")).drop("id")

    stream = stream_table(
        spark, database, "reports", maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    location = ctx.folder(target)
    options = _uncached_options(ctx)
    jobs.append_to_catalog(stream, join_trials, database, target, location, options)
    return catalog.read_table(spark, database, target).drop(jobs.BATCH_KEY)


REPORTS_WITH_TRIALS_SQL = """
    SELECT report_id, trial_id, finished_at, rig.model, created_date, video_file
    FROM trial_reports JOIN trial_assets ON trial_id = id"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages in micro-batches and aggregate the batch size and duration metrics."""
    ctx = RunContext(spark, data_dir, "metrics")
    archive = ctx.table("archive")
    metrics = ctx.table("metrics")
    stream = _replay_in_batches(ctx, "device_messages")
    run_batches(stream, archive.append_once, _uncached_options(ctx, metrics=metrics))
    return metrics.read(METRICS_SCHEMA).agg(
        zeroifnull(F.sum("record_count")).alias("total_records"),
        count_if(col("record_count") > 0).alias("batch_count"),
        zeroifnull(F.max("record_count")).alias("largest_batch"),
        zeroifnull(F.sum("processing_ms")).alias("total_ms"),
    )


def stream_replicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log to the replica as an out-of-order CDC stream."""
    ctx = RunContext(spark, data_dir, "stream_changes")
    replica = Replica(ctx.copy_of("replica_records"), "record_id")
    stream = _read_as_stream(ctx, "record_changes")
    jobs.replicate_changes(stream, replica, ctx.table("quarantine"), _options(ctx))
    return replica.read().select(*RECORD_COLUMNS, LAST_SEQ_COLUMN)


REPLICA_AFTER_STREAM_SQL = f"""
    WITH deciding AS (
        SELECT * FROM record_changes WHERE record_id IS NOT NULL AND op IN ('I', 'U', 'D')
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY change_seq DESC) = 1)
    SELECT {RECORD_COLUMNS_SQL}, change_seq AS last_seq FROM deciding WHERE op <> 'D'
    UNION ALL
    SELECT {RECORD_COLUMNS_SQL}, NULL FROM replica_records ANTI JOIN deciding USING (record_id)"""


def stream_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each message once, deduplicating broker redeliveries across batches."""
    ctx = RunContext(spark, data_dir, "stream_once")
    stream = _read_as_stream(ctx, "device_messages")
    target = ctx.table("messages")
    jobs.insert_missing(
        stream, target, "message_id", ctx.table("quarantine"), _options(ctx)
    )
    return target.read(stream.schema)


DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM device_messages"


def stream_relationalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the report stream into four related tables and count child rows per report."""
    ctx = RunContext(spark, data_dir, "stream_tables")
    stream = _read_as_stream(ctx, "trial_reports")
    tables = jobs.relationalize_stream(
        stream, "report_id", ctx.folder("tables"), _options(ctx)
    )
    frame_name = col("frame_name")
    per_report = stack_frames(tables).groupBy("report_id")
    return per_report.agg(
        F.max("rig_model").alias("model"),
        count_if(frame_name == "roottable_phases").alias("phase_rows"),
        count_if(frame_name == "roottable_phases_marks").alias("mark_rows"),
        count_if(frame_name == "roottable_tag_list").alias("tag_rows"),
        F.sum("val_duration_ms").alias("total_duration_ms"),
    )


CHILD_ROWS_PER_REPORT_SQL = """
    SELECT report_id, rig.model, coalesce(len(phases), 0) AS phase_rows,
           coalesce(list_sum([len(p.marks) FOR p IN phases]), 0)::BIGINT AS mark_rows,
           coalesce(len(tag_list), 0) AS tag_rows,
           list_sum([p.duration_ms FOR p IN phases])::BIGINT AS total_duration_ms
    FROM trial_reports"""


def stream_schema_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each payload field and type in the message stream, with first and last seen times."""
    ctx = RunContext(spark, data_dir, "schema_watch")
    stream = _read_as_stream(ctx, "device_messages")
    registry = ctx.table("register")
    return jobs.track_payload_schema(
        stream, "payload", "received_at", registry, _uncached_options(ctx)
    )


FIELD_REGISTRY_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT key AS field_name, kind AS field_type, count(*) AS record_count,
           min(received_at) AS first_seen, max(received_at) AS last_seen,
           count(*) FILTER (kind <> 'null') OVER (PARTITION BY key) > 1 AS is_choice
    FROM nodes JOIN parsed USING (doc_no) WHERE parent = 0 GROUP BY key, kind"""
