"""Streaming jobs whose results are independent of batch boundaries and restarts.

Each table tracks its last committed batch. If a job stops between the writes of a batch, replaying
that batch performs only the missing writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tableferry.functions.paths import as_list, column, columns
from tableferry.functions.times import to_utc_ntz, ingestion_columns
from tableferry.jobs.replication import Replica
from tableferry.operators.errors import Step, split_errors
from tableferry.operators.flatten import ROOT_NAME, relationalize
from tableferry.operators.keyed import has_non_null_keys
from tableferry.operators.profile import flag_choices, top_level_fields
from tableferry.operators.unbox import json_objects, unbox_json
from tableferry.session import run_concurrently, create_small_frame
from tableferry.sources import catalog
from tableferry.sources.stored_table import BatchId, StoredTable
from tableferry.streaming.batches import StreamOptions, run_batches

BATCH_KEY = "stream_batch"


def ingest_json(
    stream: DataFrame,
    payload: str,
    fields: StructType | str,
    path: str,
    quarantine: StoredTable,
    options: StreamOptions,
    granularity: str = "hour",
    clock: str | None = None,
) -> DataFrame:
    """Ingest JSON messages into a table partitioned by ingestion time.

    The payload's ``fields`` become columns, so their names must not collide with stream columns.
    ``clock`` names the timestamp column; the default is the batch processing time. Messages whose
    payload is not a JSON object are quarantined. The table is returned when the stream stops.
    """
    ingest_time = column(clock) if clock else None
    if clock and isinstance(stream.schema[clock].dataType, TimestampType):
        ingest_time = to_utc_ntz(ingest_time)
    partition_cols = ingestion_columns(granularity, ingest_time)
    target = StoredTable(stream.sparkSession, path, partition_by=list(partition_cols))

    def split_valid_and_errors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid_df, errors_df = split_errors(df, stream.columns)
        return (
            valid_df.select(*columns(stream.columns), "_fields.*").withColumns(
                partition_cols
            ),
            errors_df,
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        valid_df, errors_df = split_valid_and_errors(batch_df)
        _append_all({target: valid_df, quarantine: errors_df}, batch_id)

    # Parse payloads before the batch is cached so both writes reuse the parsed result.
    parsed_stream = unbox_json(
        stream, payload, fields, into="_fields", step=Step("ingest")
    )
    run_batches(parsed_stream, write_batch, options)
    return target.read(split_valid_and_errors(parsed_stream)[0].schema)


def append_to_catalog(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    database: str,
    table: str,
    location: str,
    options: StreamOptions,
) -> None:
    """Transform each batch (e.g. with a stream-static join) and append it to a catalog table.

    The table is registered at ``location`` if it does not exist. Each batch becomes one partition.
    """
    spark = stream.sparkSession
    qualified_name = catalog.qualified_table_name(database, table)
    if not spark.catalog.tableExists(qualified_name):
        fields = transform(create_small_frame(spark, [], stream.schema)).schema.fields
        schema = StructType([*fields, StructField(BATCH_KEY, StringType())])
        catalog.register_table(
            spark, database, table, schema, location, "parquet", [BATCH_KEY]
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        partition = f"{batch_id.writer}_{batch_id.number}"
        catalog.add_partition_once(
            transform(batch_df), database, table, BATCH_KEY, partition
        )

    run_batches(stream, write_batch, options)
    spark.catalog.refreshTable(qualified_name)


def replicate_changes(
    change_log: DataFrame,
    target: Replica,
    quarantine: StoredTable,
    options: StreamOptions,
) -> None:
    """Apply a CDC stream, tolerating late or duplicate changes and quarantining invalid ones."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        changes_df, rejected_df = target.screen(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: target.apply_batch(changes_df, batch_id),
            lambda: quarantine.append_once(rejected_df, batch_id),
        )

    run_batches(change_log, write_batch, options)


def insert_missing(
    stream: DataFrame,
    target: StoredTable,
    keys: str | Iterable[str],
    quarantine: StoredTable,
    options: StreamOptions,
) -> None:
    """Insert one row per new key and quarantine rows with null keys.

    Rows are deduplicated against the target table, so no watermark limits lateness. If the first
    key is an integer or string, only files that overlap the batch's range for that key are scanned.
    """
    keys = as_list(keys)
    first_key = column(keys[0])
    can_prune = isinstance(stream.schema[keys[0]].dataType, IntegralType | StringType)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stats_df = batch_df.agg(
            F.min(first_key), F.max(first_key), count_if(~has_non_null_keys(keys))
        )
        min_key, max_key, null_key_count = stats_df.first()
        existing_df = target.read(batch_df.schema)
        if can_prune:
            existing_df = existing_df.where(first_key.between(min_key, max_key))
        existing_df = existing_df.select(*columns(keys))
        # Keys are unique on both sides, so this join has no key skew.
        new_df = (
            batch_df.where(has_non_null_keys(keys))
            .dropDuplicates(keys)
            .join(existing_df, keys, "left_anti")
        )
        rejected = (
            {quarantine: batch_df.where(~has_non_null_keys(keys))}
            if null_key_count
            else {}
        )
        _append_all(
            {target: new_df.select(*columns(batch_df.columns)), **rejected}, batch_id
        )

    run_batches(stream, write_batch, options)


def relationalize_stream(
    stream: DataFrame,
    keys: str | Iterable[str],
    path: str,
    options: StreamOptions,
    root: str = ROOT_NAME,
) -> dict[str, DataFrame]:
    """Append each batch to a root table and a table per array, and return the tables by name."""
    keys = as_list(keys)
    schemas = {
        name: df.schema for name, df in relationalize(stream, keys, root).items()
    }
    tables = {
        name: StoredTable(stream.sparkSession, f"{path}/{name}") for name in schemas
    }

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        dfs_by_name = relationalize(batch_df, keys, root)
        _append_all({tables[name]: df for name, df in dfs_by_name.items()}, batch_id)

    run_batches(stream, write_batch, options)
    return {name: tables[name].read(schema) for name, schema in schemas.items()}


def track_payload_schema(
    stream: DataFrame,
    payload: str,
    clock: str,
    registry: StoredTable,
    options: StreamOptions,
) -> DataFrame:
    """Maintain and return a registry of the top-level fields and types in JSON payloads.

    Each field and type pair has a record count, first and last seen timestamps from the ``clock``
    column, and a flag for whether the field is a choice type.
    """

    def extract_observations(df: DataFrame) -> DataFrame:
        fields_df = top_level_fields(json_objects(df, payload), payload, keep=[clock])
        timestamp_cols = [
            column(clock).alias(name) for name in ("first_seen", "last_seen")
        ]
        record_count = lit(1).cast("bigint").alias("record_count")
        return fields_df.select(
            "field_name", "field_type", record_count, *timestamp_cols
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not registry.has_batch(batch_id):
            entries_df = extract_observations(batch_df).unionByName(
                registry.read(schema)
            )
            merged_df = entries_df.groupBy("field_name", "field_type").agg(
                F.sum("record_count").alias("record_count"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            registry.replace(merged_df, batch_id.as_state())

    schema = extract_observations(stream).schema
    run_batches(stream, write_batch, options)
    return flag_choices(registry.read(schema), "field_name")


def _append_all(
    dfs_by_table: Mapping[StoredTable, DataFrame], batch_id: BatchId
) -> None:
    writes = [
        partial(table.append_once, df, batch_id) for table, df in dfs_by_table.items()
    ]
    run_concurrently(next(iter(dfs_by_table)).spark, *writes)
