"""Backup, restore and rollback plans for the telemetry database's catalog metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, lit, struct, when

from tableferry.jobs import snapshots
from tableferry.operators import envelopes
from tableferry.operators.collection import stack_frames
from tableferry.operators.keyed import versions_as_of
from tableferry.plans.sql_fragments import UPDATED_BY_NIGHTLY
from tableferry.plans.tables import load
from tableferry.plans.workbench import RunContext
from tableferry.sources.definitions import CRAWLER_PARAM, TABLE_KEY, StoredCatalog
from tableferry.sources.files import write_files

DATABASE = "telemetry"
CRAWLER = "nightly"
CUTOFF = 1_708_387_200_000  # 2024-02-20 00:00:00 UTC

_ENTITY = ["entity_type", "table_name", "partition_name"]
_FOLDER = "storage_descriptor.folder"

_TELEMETRY_CTES = f"""
    tabs AS (SELECT * FROM catalog_tables WHERE db_name = 'telemetry'),
    parts AS (SELECT * FROM catalog_partitions WHERE db_name = 'telemetry'),
    own_tabs AS (SELECT * FROM tabs WHERE {UPDATED_BY_NIGHTLY}),
    own_versions AS (SELECT * FROM catalog_versions WHERE db_name = 'telemetry' AND {UPDATED_BY_NIGHTLY})"""


def _column_count() -> Column:
    return array_size("storage_descriptor.cols").alias("column_count")


def _get_current_entities(catalog: StoredCatalog) -> DataFrame:
    """Return the database's current tables and partitions as a single DataFrame."""
    dfs_by_type = {"table": catalog.tables(), "partition": catalog.partitions()}
    return stack_frames(dfs_by_type, "entity_type").where(col("db_name") == DATABASE)


def snapshot_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the nightly crawler's tables and partitions, and list the backed-up entities."""
    ctx = RunContext(spark, data_dir, "backup")
    catalog = ctx.catalog()
    backup_dir = ctx.folder("backup")
    snapshots.back_up(catalog, DATABASE, CRAWLER, backup_dir)
    entities = envelopes.explode_entities(snapshots.read_backup(catalog, backup_dir))
    envelope_cols = ["entity_type", "db_name", "parent_name"]
    fields = ["table_name", "partition_name", "create_time", "update_time", _FOLDER]
    return entities.select(*envelope_cols, "entity.*").select(
        *envelope_cols, *fields, _column_count()
    )


BACKED_UP_ENTITIES_SQL = f"""
    WITH {_TELEMETRY_CTES}
    SELECT 'table' AS entity_type, db_name, 'empty' AS parent_name, table_name,
           NULL AS partition_name, create_time, update_time, storage_descriptor.folder,
           len(storage_descriptor.cols)::INT AS column_count
    FROM own_tabs
    UNION ALL
    SELECT 'partition', db_name, table_name, table_name, partition_name, create_time, NULL,
           storage_descriptor.folder, len(storage_descriptor.cols)::INT
    FROM parts SEMI JOIN own_tabs USING (table_name)"""


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore an older, hand-edited backup and flag the database entities restored from it."""
    ctx = RunContext(spark, data_dir, "restore")
    catalog = ctx.catalog()
    backup_dir = ctx.folder("backup")
    write_files(ctx.load("catalog_backup"), backup_dir, "json")
    restored = snapshots.restore(catalog, DATABASE, backup_dir)

    join_key = struct(*_ENTITY).alias("identity")
    flags = restored.select(join_key, lit(True).alias("restored"))
    flagged = (
        _get_current_entities(catalog)
        .select("*", join_key)
        .join(flags, "identity", "left")
    )
    return flagged.select(
        *_ENTITY, "create_time", "update_time", _FOLDER, "restored"
    ).fillna(False)


RESTORED_DATABASE_SQL = f"""
    WITH {_TELEMETRY_CTES},
    items AS (
        SELECT envelope_id, entity_type, unnest(entities) AS e,
               generate_subscripts(entities, 1) AS place
        FROM catalog_backup WHERE db_name = 'telemetry'),
    events AS (
        SELECT 'table' AS entity_type, table_name, NULL AS partition_name, create_time, update_time,
               storage_descriptor.folder, 0 AS phase, 0 AS envelope_id, 0 AS place
        FROM tabs
        UNION ALL
        SELECT 'partition', table_name, partition_name, create_time, NULL,
               storage_descriptor.folder, 0, 0, 0
        FROM parts
        UNION ALL
        SELECT 'table', e.table_name, NULL, e.create_time, e.update_time,
               e.storage_descriptor.folder, if(entity_type = 'table', 1, 2), envelope_id, place
        FROM items WHERE entity_type IN ('table', 'tableToDelete') AND e.table_name IS NOT NULL
        UNION ALL
        SELECT 'partition', e.table_name, e.partition_name, e.create_time, NULL,
               e.storage_descriptor.folder, if(entity_type = 'partition', 1, 2), envelope_id, place
        FROM items
        WHERE entity_type IN ('partition', 'partitionToDelete')
          AND e.table_name IS NOT NULL AND e.partition_name IS NOT NULL)
    SELECT * EXCLUDE (phase, envelope_id, place), phase = 1 AS restored FROM events
    QUALIFY phase < 2 AND 1 = row_number() OVER (
        PARTITION BY entity_type, table_name, partition_name
        ORDER BY phase DESC, envelope_id DESC, place DESC)"""


def snapshot_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the nightly crawler's changes since the cutoff, and list the actions taken."""
    ctx = RunContext(spark, data_dir, "rollback")
    versions = ctx.load("catalog_versions")
    backup_dir = ctx.folder("backup")
    result = snapshots.roll_back(
        ctx.catalog(), versions, DATABASE, CRAWLER, CUTOFF, backup_dir
    )
    actions = {
        "restore_table": result.restores.select(
            "table_name", "version_id", "update_time"
        ),
        "delete_table": result.table_deletes.select("table_name"),
        "delete_partition": result.partition_deletes.select(
            "table_name", "partition_name"
        ),
    }
    return stack_frames(actions, "rollback_action")


ROLLBACK_ACTIONS_SQL = f"""
    WITH {_TELEMETRY_CTES}
    SELECT 'restore_table' AS rollback_action, table_name, version_id, update_time,
           NULL AS partition_name
    FROM own_versions WHERE update_time <= {CUTOFF}
    QUALIFY rank() OVER (PARTITION BY table_name ORDER BY update_time DESC) = 1
    UNION ALL
    SELECT 'delete_table', table_name, NULL, NULL, NULL
    FROM (SELECT table_name FROM own_versions
          EXCEPT SELECT table_name FROM own_versions WHERE update_time <= {CUTOFF})
    UNION ALL
    SELECT 'delete_partition', table_name, NULL, NULL, partition_name
    FROM parts SEMI JOIN own_versions USING (table_name) WHERE create_time > {CUTOFF}"""


def snapshot_undo_redo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the crawler's changes, restore them from backup, and report entities by stage."""
    ctx = RunContext(spark, data_dir, "undo_redo")
    catalog = ctx.catalog()
    backup_dir = ctx.folder("backup")
    stages = {"before": _get_current_entities(catalog)}
    snapshots.roll_back(
        catalog, ctx.load("catalog_versions"), DATABASE, CRAWLER, CUTOFF, backup_dir
    )
    stages["after_undo"] = _get_current_entities(catalog)
    snapshots.restore(catalog, DATABASE, backup_dir)
    stages["after_redo"] = _get_current_entities(catalog)

    stage = col("stage")
    presence_flags = [
        bool_or(stage == name).alias(f"present_{name}") for name in stages
    ]
    update_times = [
        F.max(when(stage == name, col("update_time"))).alias(f"update_time_{name}")
        for name in ("after_undo", "after_redo")
    ]
    return (
        stack_frames(stages, "stage")
        .groupBy(*_ENTITY)
        .agg(*presence_flags, *update_times)
    )


ENTITIES_BY_STAGE_SQL = f"""
    WITH {_TELEMETRY_CTES},
    undone AS (
        SELECT table_name, true AS touched, max(update_time) FILTER (update_time <= {CUTOFF}) AS old
        FROM own_versions GROUP BY table_name),
    table_times AS (
        SELECT table_name, update_time AS first_time, if(touched, old, update_time) AS undo_time,
               if({UPDATED_BY_NIGHTLY}, update_time, undo_time) AS redo_time
        FROM tabs FULL JOIN undone USING (table_name))
    SELECT 'table' AS entity_type, table_name, NULL AS partition_name,
           first_time IS NOT NULL AS present_before, undo_time IS NOT NULL AS present_after_undo,
           redo_time IS NOT NULL AS present_after_redo, undo_time AS update_time_after_undo,
           redo_time AS update_time_after_redo
    FROM table_times WHERE coalesce(first_time, undo_time) IS NOT NULL
    UNION ALL
    SELECT 'partition', table_name, partition_name, true,
           (touched AND create_time > {CUTOFF}) IS NOT TRUE AS kept,
           kept OR table_name IN (SELECT table_name FROM own_tabs), NULL, NULL
    FROM parts LEFT JOIN undone USING (table_name)"""


def version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's version as of the cutoff, across all databases and writers."""
    versions = load(spark, data_dir, "catalog_versions")
    crawler = col("params")[CRAWLER_PARAM].alias("crawler")
    summaries = versions.select(
        "version_id", *TABLE_KEY, "update_time", crawler, _column_count()
    )
    return versions_as_of(summaries, TABLE_KEY, "update_time", CUTOFF)


VERSIONS_AT_CUTOFF_SQL = f"""
    SELECT version_id, db_name, table_name, update_time, params['UPDATED_BY_CRAWLER'] AS crawler,
           len(storage_descriptor.cols)::INT AS column_count
    FROM catalog_versions WHERE update_time <= {CUTOFF}
    QUALIFY rank() OVER (PARTITION BY db_name, table_name ORDER BY update_time DESC) = 1"""


def unpack_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode a backup's envelopes into one DataFrame per entity type and union the results."""
    backup = load(spark, data_dir, "catalog_backup")
    dfs_by_type = envelopes.unpack_entities(backup, snapshots.ENTITY_TYPES)
    fields = [
        "table_name",
        "partition_name",
        "description",
        "create_time",
        "update_time",
        _FOLDER,
    ]
    envelope_cols = ["envelope_id", "item_index", "entity_type", "db_name"]
    return stack_frames(dfs_by_type).select(
        *envelope_cols, *(f"entity.{name}" for name in fields)
    )


UNPACKED_ENTITIES_SQL = """
    SELECT envelope_id, (place - 1)::INT AS item_index, entity_type, db_name, e.table_name,
           e.partition_name, e.description, e.create_time, e.update_time,
           e.storage_descriptor.folder
    FROM (SELECT *, unnest(entities) AS e, generate_subscripts(entities, 1) AS place
          FROM catalog_backup)
    WHERE entity_type IN (
        'database', 'table', 'tableVersion', 'partition', 'tableToDelete', 'partitionToDelete')"""


def nest_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's partitions into one envelope, sorted by name."""
    partitions = load(spark, data_dir, "catalog_partitions")
    entity = struct("partition_name", "create_time", _FOLDER)
    nested = envelopes.nest_grouped(partitions, TABLE_KEY, entity, "partition")
    return nested.withColumnRenamed("table_name", "parent_name")


PARTITION_ENVELOPES_SQL = """
    SELECT db_name, table_name AS parent_name, 'partition' AS entity_type,
           list(struct_pack(partition_name, create_time, folder := storage_descriptor.folder)
                ORDER BY partition_name) AS entities
    FROM catalog_partitions GROUP BY db_name, table_name"""


def nest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each database's tables, sorted by name, into envelopes of up to 100."""
    tables = load(spark, data_dir, "catalog_tables")
    entity = struct("table_name", "update_time", _FOLDER)
    return envelopes.nest_ordered(
        tables, "db_name", "table_name", entity, "table", size=100
    )


TABLE_ENVELOPES_SQL = """
    SELECT db_name, envelope_no, 'table' AS entity_type,
           list(struct_pack(table_name, update_time, folder := storage_descriptor.folder)
                ORDER BY table_name) AS entities
    FROM (SELECT *, (row_number() OVER (PARTITION BY db_name ORDER BY table_name) - 1) // 100
                    AS envelope_no
          FROM catalog_tables)
    GROUP BY db_name, envelope_no"""
