"""Sync a stored catalog with the tables, partitions and columns a crawler finds in the lake."""

from __future__ import annotations

import logging
import time
from enum import StrEnum
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tableferry.functions.arrays import explode_with_index, named_struct
from tableferry.functions.types import as_schema
from tableferry.jobs.discovery import Crawler
from tableferry.operators.joins import keep_matching
from tableferry.session import materialize, run_concurrently, create_small_frame
from tableferry.sources.crawled import declared_type, is_file_of, scan_files
from tableferry.sources.definitions import (
    DESCRIPTOR_SCHEMA,
    PARTITION_KEY,
    TABLE_KEY,
    StoredCatalog,
    data_folder,
    is_written_by_crawler,
)

log = logging.getLogger(__name__)

# Key in a table's ``params`` that records when its data was found to be missing.
DEPRECATED_PARAM = "data_missing_since"


class UpdateBehavior(StrEnum):
    """How to handle schema drift between the data and the catalog."""

    LOG = "LOG"
    UPDATE_IN_DATABASE = "UPDATE_IN_DATABASE"


class DeleteBehavior(StrEnum):
    """How to handle tables whose data is missing."""

    LOG = "LOG"
    DELETE_FROM_DATABASE = "DELETE_FROM_DATABASE"
    DEPRECATE_IN_DATABASE = "DEPRECATE_IN_DATABASE"


def crawl(
    crawler: Crawler,
    catalog: StoredCatalog,
    on_update: UpdateBehavior | str = UpdateBehavior.UPDATE_IN_DATABASE,
    on_delete: DeleteBehavior | str = DeleteBehavior.DEPRECATE_IN_DATABASE,
    partition_scope: str = "false",
) -> None:
    """Register everything the crawler discovers so that ``read_table`` can read it by name.

    All files are read before the first write, so a read failure leaves the catalog unchanged.
    Only partitions that match the SQL predicate ``partition_scope`` can be deleted.
    """
    on_update = UpdateBehavior(on_update)
    on_delete = DeleteBehavior(on_delete)
    discovered_columns = materialize(_discover_columns(crawler), "columns")
    add_new_tables(crawler, catalog)
    sync_partitions(crawler, catalog, partition_scope)
    owned_tables = catalog.tables().where(is_written_by_crawler(crawler.name))
    if on_update == UpdateBehavior.LOG:
        is_new = col("storage_descriptor.cols").isNull()
        _handle_schema_drift(
            crawler,
            catalog,
            owned_tables.where(is_new),
            discovered_columns,
            UpdateBehavior.UPDATE_IN_DATABASE,
        )
        owned_tables = owned_tables.where(~is_new)
    _handle_schema_drift(crawler, catalog, owned_tables, discovered_columns, on_update)
    handle_missing_tables(crawler, catalog, on_delete)


def add_new_tables(crawler: Crawler, catalog: StoredCatalog) -> DataFrame:
    """Register new tables and return all discovered tables with an ``is_new`` flag."""
    registered = catalog.tables().select(*TABLE_KEY, lit(False).alias("is_new"))
    discovered = (
        crawler.find_tables()
        .join(registered, TABLE_KEY, "left")
        .fillna(True, ["is_new"])
    )
    discovered = materialize(discovered, "tables")
    now = _current_epoch_millis()
    definition = {
        "create_time": now,
        "update_time": now,
        "storage_descriptor": _build_storage_descriptor(
            col("folder"), col("file_format")
        ),
        "params": create_map(*map(lit, chain(*crawler.table_params().items()))),
    }
    catalog.change(put_tables=discovered.where("is_new").withColumns(definition))
    return discovered


def sync_partitions(
    crawler: Crawler, catalog: StoredCatalog, scope: str = "true"
) -> DataFrame:
    """Register partitions that contain data and delete registered partitions that don't.

    If several crawlers share the catalog, the SQL predicate ``scope`` must select the partitions
    this crawler may delete. Returns each partition's file totals and its ``crawl_action``.
    """
    registered = catalog.partitions().select(
        *PARTITION_KEY, expr(scope).eqNullSafe(True).alias("own")
    )
    action = (
        when(col("own").isNull(), "add")
        .when(col("file_count").isNotNull(), "keep")
        .when(col("own"), "delete")
    )
    partitions = crawler.find_partitions().join(registered, PARTITION_KEY, "full")
    partitions = materialize(
        partitions.withColumn("crawl_action", action).where(action.isNotNull()), "crawl"
    )

    name = col("partition_name")
    values = transform(
        split(name, "/"), lambda segment: regexp_replace(segment, "^[^=]*=", "")
    )
    folder = concat("folder", name, lit("/"))
    definition = {
        "part_values": values,
        "create_time": _current_epoch_millis(),
        "storage_descriptor": _build_storage_descriptor(
            folder, col("newest.file_format")
        ),
    }
    catalog.change(
        put_partitions=partitions.where("crawl_action = 'add'").withColumns(definition),
        delete_partitions=partitions.where("crawl_action = 'delete'"),
    )
    stat_columns = ["file_count", "total_bytes"]
    return partitions.select(*PARTITION_KEY, *stat_columns, "crawl_action").fillna(
        0, stat_columns
    )


def sync_columns(
    crawler: Crawler,
    catalog: StoredCatalog,
    behavior: UpdateBehavior | str,
    only_own: bool = False,
) -> DataFrame:
    """Detect added, removed and retyped columns, and log or apply the changes.

    Empty tables are skipped, and an all-null column keeps its type. Tables are matched by name, so
    set ``only_own`` if crawlers of other paths share the catalog.
    """
    behavior = UpdateBehavior(behavior)
    tables = (
        catalog.tables().where(is_written_by_crawler(crawler.name))
        if only_own
        else catalog.tables()
    )
    discovered_columns = materialize(_discover_columns(crawler), "columns")
    return _handle_schema_drift(crawler, catalog, tables, discovered_columns, behavior)


def handle_missing_tables(
    crawler: Crawler, catalog: StoredCatalog, behavior: DeleteBehavior | str
) -> DataFrame:
    """Log, delete or deprecate the crawler's tables that no longer have any data files.

    The deprecation marker is cleared if the data reappears. Returns ``has_data`` for every table.
    """
    behavior = DeleteBehavior(behavior)
    has_data = col("has_data")
    is_owned = is_written_by_crawler(crawler.name)
    observation = Observation()
    tables = (
        catalog.tables()
        .withColumn("folder", data_folder())
        .join(
            crawler.folders_with_data().withColumn("has_data", lit(True)),
            "folder",
            "left",
        )
        .fillna(False, ["has_data"])
        .observe(observation, count_if(is_owned & ~has_data).alias("gone"))
    )
    tables = materialize(tables, "tables")
    log.info(
        "%s found %d of its tables without data", crawler.name, observation.get["gone"]
    )

    if behavior == DeleteBehavior.DELETE_FROM_DATABASE:
        missing_tables = tables.where(is_owned & ~has_data)
        # Delete partitions first, because a retry can only find them through their table.
        catalog.change(
            delete_partitions=catalog.partitions().join(
                missing_tables, TABLE_KEY, "left_semi"
            )
        )
        catalog.change(delete_tables=missing_tables)
    elif behavior == DeleteBehavior.DEPRECATE_IN_DATABASE:
        base_params = map_filter("params", lambda key, _: key != DEPRECATED_PARAM)
        deprecation_marker = create_map(
            lit(DEPRECATED_PARAM), _current_epoch_millis().cast("string")
        )
        params = when(has_data, base_params).otherwise(
            map_concat(base_params, deprecation_marker)
        )
        outdated = tables.where(is_owned & (has_data == is_deprecated()))
        catalog.change(
            put_tables=outdated.withColumns(
                {"params": params, "update_time": _current_epoch_millis()}
            )
        )
    return tables.select(*TABLE_KEY, "has_data")


def is_deprecated() -> Column:
    """Check whether a table has the deprecation marker set by ``handle_missing_tables``."""
    return col("params")[DEPRECATED_PARAM].isNotNull()


def _discover_columns(crawler: Crawler) -> DataFrame:
    """Infer the columns of JSON tables in one scan, and read file schemas for other formats.

    The latter needs a small job per table, as Spark reads one table's schema at a time.
    """
    json_columns = crawler.find_columns(keep_keyless=True).select(
        *TABLE_KEY, "col_name", "col_type"
    )
    json_columns = json_columns.withColumn("found_at", lit(0))
    if set(crawler.formats) == {"json"}:
        return json_columns
    tables = materialize(crawler.find_tables(), "tables")
    params = crawler.table_params()

    def read_declared_columns(table: Row) -> list[tuple]:
        files = crawler.store.listing().where(
            is_file_of(table.folder, table.file_format, params)
        )
        fields = scan_files(crawler.store, files, table.file_format).schema
        table_key = table.db_name, table.table_name
        return [
            (*table_key, field.name, declared_type(field), position)
            for position, field in enumerate(fields)
        ]

    non_json_tables = tables.where(
        "file_format != 'json' AND total_bytes > 0"
    ).collect()
    columns_per_table = run_concurrently(
        tables.sparkSession,
        *(partial(read_declared_columns, table) for table in non_json_tables),
    )
    json_columns = json_columns.join(
        tables.where("file_format = 'json'"), TABLE_KEY, "left_semi"
    )
    schema = json_columns.schema.toNullable()
    return json_columns.union(
        create_small_frame(tables.sparkSession, [*chain(*columns_per_table)], schema)
    )


def _handle_schema_drift(
    crawler: Crawler,
    catalog: StoredCatalog,
    tables: DataFrame,
    discovered_columns: DataFrame,
    behavior: UpdateBehavior,
) -> DataFrame:
    discovered_columns = discovered_columns.join(tables, TABLE_KEY, "left_semi")
    schema_diff = _compare_columns(
        keep_matching(tables, discovered_columns, TABLE_KEY), discovered_columns
    )
    schema_diff = materialize(schema_diff, "drift")
    drifted_columns = schema_diff.where(col("drift").isNotNull()).drop(
        "position", "found_at"
    )
    log.info(
        "%s found %d columns that differ from the catalog",
        crawler.name,
        drifted_columns.count(),
    )
    if behavior == UpdateBehavior.UPDATE_IN_DATABASE:
        catalog.change(put_tables=_apply_discovered_columns(tables, schema_diff))
    return drifted_columns


def _compare_columns(tables: DataFrame, discovered_columns: DataFrame) -> DataFrame:
    """Return each catalog or discovered column with its catalog ``position`` and any ``drift``."""
    exploded_columns = explode_with_index(
        col("storage_descriptor.cols"), "position", "col"
    )
    catalog_columns = (
        tables.select(*TABLE_KEY, exploded_columns)
        .groupBy(*TABLE_KEY, "col.col_name")
        .agg(
            F.min("position").alias("position"),
            min_by("col.col_type", "position").alias("catalog_type"),
        )
    )
    discovered_columns = discovered_columns.select(
        *TABLE_KEY, "col_name", col("col_type").alias("found_type"), "found_at"
    )
    found_type = col("found_type")
    drift = (
        when(col("position").isNull(), "added")
        .when(found_type.isNull(), "removed")
        .when(
            (found_type != "null") & ~found_type.eqNullSafe(col("catalog_type")),
            "retyped",
        )
    )
    joined = catalog_columns.join(discovered_columns, [*TABLE_KEY, "col_name"], "full")
    return joined.dropna(subset="col_name").withColumn("drift", drift)


def _apply_discovered_columns(tables: DataFrame, schema_diff: DataFrame) -> DataFrame:
    """Return updated definitions of drifted tables, keeping column order with new columns last."""
    drift = col("drift")
    col_type = when(drift.isNull(), col("catalog_type")).otherwise(col("found_type"))
    entry = struct(
        col("position").isNull().alias("is_new"),
        "position",
        "found_at",
        struct("col_name", col_type.alias("col_type")).alias("col"),
    )
    retained_columns = collect_list(when(col("found_type").isNotNull(), entry))
    table_schemas = schema_diff.groupBy(*TABLE_KEY).agg(
        sort_array(retained_columns)["col"].alias("cols"), count(drift).alias("changes")
    )
    old_descriptor = col("storage_descriptor")
    descriptor = _build_storage_descriptor(
        old_descriptor["folder"], old_descriptor["file_format"], col("cols")
    )
    changed_tables = tables.join(table_schemas.where("changes > 0"), TABLE_KEY)
    return changed_tables.withColumns(
        {"storage_descriptor": descriptor, "update_time": _current_epoch_millis()}
    )


def _build_storage_descriptor(
    folder: Column, file_format: Column, cols: Column | None = None
) -> Column:
    schema = as_schema(DESCRIPTOR_SCHEMA)
    return named_struct(schema, folder=folder, file_format=file_format, cols=lit(cols))


def _current_epoch_millis() -> Column:
    """Return the current time in epoch milliseconds as a literal column."""
    return lit(time.time_ns() // 1_000_000)
