"""Plans for the nightly data lake crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_join, col, isnull, lit

from tableferry.functions.choices import JSON_SCALARS, json_key, keep_one
from tableferry.functions.paths import column
from tableferry.jobs import catalog_sync
from tableferry.jobs.catalog_sync import DeleteBehavior, UpdateBehavior
from tableferry.jobs.discovery import ALL_FORMATS, Crawler
from tableferry.operators.errors import split_errors
from tableferry.plans.sql_fragments import (
    UPDATED_BY_NIGHTLY,
    FOLDER,
    kind,
    split_lines_sql,
    number,
    strict_json_ctes,
    text,
    long_or_null,
)
from tableferry.plans.workbench import RunContext
from tableferry.session import create_small_frame
from tableferry.sources.catalog import read_table
from tableferry.sources.crawled import PARTITION_MARK
from tableferry.sources.definitions import (
    PARTITION_KEY,
    TABLE_KEY,
    StoredCatalog,
    is_written_by_crawler,
)
from tableferry.sources.object_store import KEY

_DATA_FILES = """
    SELECT *, steps[2] AS db_name, 'raw_' || steps[3] AS table_name, steps[4:-2] AS levels,
           nullif(array_to_string(steps[4:-2], '/'), '') AS partition_name
    FROM (SELECT *, string_split(object_key, '/') AS steps FROM stored_objects)
    WHERE steps[1] = 'lake' AND len(steps) >= 4 AND ends_with(object_key, '.json')
      AND len([step FOR step IN steps IF step[1] IN ('', '_', '.')]) = 0"""

_DISCOVERED_COLUMNS = f"""{strict_json_ctes(split_lines_sql(_DATA_FILES), "line")},
    found AS (
        SELECT db_name, table_name, key AS col_name, count(*) AS record_count,
               count(*) FILTER (kind = 'null') AS null_count,
               coalesce(string_agg(DISTINCT kind, '|' ORDER BY kind) FILTER (kind <> 'null'),
                        'null') AS col_type
        FROM nodes JOIN parsed USING (doc_no) WHERE parent = 0 GROUP BY ALL)"""


def _create_crawler(ctx: RunContext, formats: Sequence[str] = ("json",)) -> Crawler:
    return Crawler(
        "nightly", ctx.store(for_all_cores=True), "lake/", "raw_", formats=formats
    )


def dataset_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover lake tables with their sizes and partition keys, and register the new ones."""
    ctx = RunContext(spark, data_dir, "discover_tables")
    tables_df = catalog_sync.add_new_tables(_create_crawler(ctx), ctx.catalog())
    partition_keys = array_join("partition_keys", ",")
    return tables_df.withColumn("partition_keys", partition_keys).drop("file_format")


LAKE_TABLES_SQL = f"""
    WITH files AS ({_DATA_FILES}),
    key_depths AS (
        SELECT db_name, table_name, split_part(level, '=', 1) AS key, min(depth) AS depth
        FROM (SELECT *, unnest(levels) AS level, generate_subscripts(levels, 1) AS depth FROM files)
        WHERE contains(level, '=') GROUP BY ALL),
    key_lists AS (
        SELECT db_name, table_name, string_agg(key, ',' ORDER BY depth, key) AS keys
        FROM key_depths GROUP BY ALL)
    SELECT db_name, table_name, array_to_string(steps[1:3], '/') || '/' AS folder,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           max(modified_at) AS last_modified, count(DISTINCT partition_name) AS partition_count,
           coalesce(keys, '') AS partition_keys, update_time IS NULL AS is_new
    FROM files LEFT JOIN key_lists USING (db_name, table_name)
    LEFT JOIN catalog_tables USING (db_name, table_name)
    GROUP BY ALL"""


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register partitions that contain data, delete those that don't, and return all of them."""
    ctx = RunContext(spark, data_dir, "discover_partitions")
    return catalog_sync.sync_partitions(_create_crawler(ctx), ctx.catalog())


PARTITION_ACTIONS_SQL = f"""
    WITH found AS (
        SELECT db_name, table_name, partition_name, count(*) AS files, sum(size_bytes) AS bytes
        FROM ({_DATA_FILES}) WHERE partition_name IS NOT NULL GROUP BY ALL)
    SELECT db_name, table_name, partition_name, coalesce(files, 0) AS file_count,
           coalesce(bytes, 0)::BIGINT AS total_bytes,
           CASE WHEN files IS NULL THEN 'delete' WHEN known THEN 'keep' ELSE 'add' END
               AS crawl_action
    FROM found FULL JOIN (SELECT *, true AS known FROM catalog_partitions)
    USING (db_name, table_name, partition_name)"""


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each lake table's columns and merged types from all records in its files."""
    return _create_crawler(
        RunContext(spark, data_dir, "discover_columns")
    ).find_columns()


LAKE_COLUMNS_SQL = f"WITH {_DISCOVERED_COLUMNS} SELECT * FROM found"


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that differ between the lake and the catalog, and update the catalog."""
    ctx = RunContext(spark, data_dir, "drift")
    behavior = UpdateBehavior.UPDATE_IN_DATABASE
    return catalog_sync.sync_columns(_create_crawler(ctx), ctx.catalog(), behavior)


DRIFTED_COLUMNS_SQL = f"""
    WITH {_DISCOVERED_COLUMNS},
    filled AS (
        SELECT * FROM catalog_tables
        SEMI JOIN (SELECT * FROM parsed WHERE doc IS NOT NULL) USING (db_name, table_name)),
    declared AS (
        SELECT db_name, table_name, col.col_name, col.col_type AS catalog_type, place
        FROM (SELECT *, unnest(storage_descriptor.cols) AS col,
                     generate_subscripts(storage_descriptor.cols, 1) AS place
              FROM filled)
        WHERE col.col_name IS NOT NULL
        QUALIFY place = min(place) OVER (PARTITION BY db_name, table_name, col.col_name))
    SELECT db_name, table_name, col_name, catalog_type, col_type AS found_type,
           CASE WHEN place IS NULL THEN 'added' WHEN col_type IS NULL THEN 'removed'
                WHEN col_type <> 'null' AND col_type IS DISTINCT FROM catalog_type THEN 'retyped'
           END AS drift
    FROM declared
    FULL JOIN (SELECT * FROM found SEMI JOIN filled USING (db_name, table_name))
    USING (db_name, table_name, col_name)
    WHERE drift IS NOT NULL"""


def deprecate_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecate the nightly crawler's tables with no data and return the stored status flags."""
    ctx = RunContext(spark, data_dir, "deprecate")
    crawler = _create_crawler(ctx)
    catalog = ctx.catalog()
    status_df = catalog_sync.handle_missing_tables(
        crawler, catalog, DeleteBehavior.DEPRECATE_IN_DATABASE
    )
    deprecated = (
        is_written_by_crawler(crawler.name) & catalog_sync.is_deprecated()
    ).alias("deprecated")
    return status_df.join(catalog.tables().select(*TABLE_KEY, deprecated), TABLE_KEY)


DEPRECATION_MARKS_SQL = f"""
    SELECT db_name, table_name, has_data, NOT has_data AND {UPDATED_BY_NIGHTLY} AS deprecated
    FROM (SELECT *, EXISTS (
              SELECT 1 FROM stored_objects
              WHERE starts_with(object_key, prefix) AND ends_with(object_key, '.json')
                AND NOT regexp_matches(object_key[length(prefix):], '/[/_.]')) AS has_data
          FROM (SELECT *, {FOLDER} AS prefix FROM catalog_tables))"""


def delete_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the nightly crawler's tables with no data in any format and report deletion status."""
    ctx = RunContext(spark, data_dir, "delete_tables")
    crawler = _create_crawler(ctx, ALL_FORMATS)
    catalog = ctx.catalog()
    tables_df = catalog.tables()
    partitions_df = catalog.partitions()
    catalog_sync.handle_missing_tables(
        crawler, catalog, DeleteBehavior.DELETE_FROM_DATABASE
    )

    def flag_deleted(
        entity: str, before: DataFrame, after: DataFrame, key: list[str]
    ) -> DataFrame:
        joined_df = before.join(
            after.select(*key, lit(True).alias("kept")), key, "left"
        )
        name = (
            col("partition_name") if entity == "partition" else lit(None).cast("string")
        )
        id_cols = (
            lit(entity).alias("entity_type"),
            *TABLE_KEY,
            name.alias("partition_name"),
        )
        return joined_df.select(*id_cols, isnull("kept").alias("deleted"))

    partition_status_df = flag_deleted(
        "partition", partitions_df, catalog.partitions(), PARTITION_KEY
    )
    return flag_deleted("table", tables_df, catalog.tables(), TABLE_KEY).union(
        partition_status_df
    )


DELETED_ENTRIES_SQL = rf"""
    WITH fates AS (
        SELECT db_name, table_name, {UPDATED_BY_NIGHTLY} AND NOT EXISTS (
                   SELECT 1 FROM stored_objects
                   WHERE starts_with(object_key, prefix)
                     AND regexp_matches(object_key, '\.(json|csv|parquet|orc)$')
                     AND NOT regexp_matches(object_key[length(prefix):], '/[/_.]')) AS deleted
        FROM (SELECT *, {FOLDER} AS prefix FROM catalog_tables))
    SELECT 'table' AS entity_type, db_name, table_name, NULL::VARCHAR AS partition_name, deleted
    FROM fates
    UNION ALL
    SELECT 'partition', db_name, table_name, partition_name, coalesce(deleted, false)
    FROM catalog_partitions LEFT JOIN fates USING (db_name, table_name)"""


def crawl_then_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the lake into a new catalog, then read device logs since 2024-02-10 by table name."""
    ctx = RunContext(spark, data_dir, "crawl_and_read")
    catalog = StoredCatalog(spark, ctx.folder("catalog"))
    catalog_sync.crawl(_create_crawler(ctx), catalog)
    table_id = "telemetry", "raw_device_logs"
    is_logs_table = (col("db_name") == table_id[0]) & (col("table_name") == table_id[1])
    if (
        catalog.tables()
        .where(is_logs_table & array_contains("partition_keys", "dt"))
        .isEmpty()
    ):
        logs_df = create_small_frame(spark, [], f"{KEY} string")
    else:
        raw_df = read_table(spark, *table_id, "dt >= '2024-02-10'", catalog=catalog)
        logs_df, corrupt_df = split_errors(raw_df, [KEY])
        ctx.table("corrupt_lines").replace(corrupt_df)
    fields = {
        (PARTITION_MARK in field.metadata, json_key(field)): field
        for field in logs_df.schema
    }

    def typed(key: str, branch: str, is_partition: bool = False) -> Column:
        """Project a column to one type, or return null if the inferred schema lacks it."""
        if (field := fields.get((is_partition, key))) is None:
            return lit(None).cast(branch).alias(key)
        return keep_one(column(field.name), field.dataType, JSON_SCALARS[branch]).alias(
            key
        )

    return logs_df.select(
        KEY,
        *(typed(key, "string", is_partition=True) for key in ("dt", "device")),
        *map(
            typed,
            ("id", "label", "score", "ok"),
            ("long", "string", "double", "boolean"),
        ),
        *(
            typed("qty", name).alias(f"qty_{name}")
            for name in ("long", "double", "string")
        ),
    )


def _partition_value(key: str) -> str:
    return f"[level[{len(key) + 2}:] FOR level IN levels IF starts_with(level, '{key}=')][1]"


def _double_or_null(value: str) -> str:
    return f"if({kind(value)} = 'double', {number(value)}, NULL)"


_LOG_LINES = split_lines_sql(
    f"{_DATA_FILES} AND steps[2:3] = ['telemetry', 'device_logs']"
)

RECENT_DEVICE_LOGS_SQL = f"""
    WITH {strict_json_ctes(_LOG_LINES, "line")}
    SELECT object_key, {_partition_value("dt")} AS dt, {_partition_value("device")} AS device,
           {long_or_null("doc->'$.id'")} AS id, {text("doc->'$.label'")} AS label,
           {_double_or_null("doc->'$.score'")} AS score,
           if(json_type(doc->'$.ok') = 'BOOLEAN', (doc->>'$.ok') = 'true', NULL) AS ok,
           {long_or_null("doc->'$.qty'")} AS qty_long, {_double_or_null("doc->'$.qty'")} AS qty_double,
           {text("doc->'$.qty'")} AS qty_string
    FROM parsed WHERE doc IS NOT NULL AND dt >= '2024-02-10'"""
