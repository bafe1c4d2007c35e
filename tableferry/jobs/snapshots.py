"""Back up, restore and roll back a crawler's changes to a catalog database.

A backup is a folder of JSON envelopes, each with an ``entity_type``, a ``db_name``, a
``parent_name`` and a list of ``entities``.
"""

from __future__ import annotations

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import ArrayType, StructType

from tableferry.functions.arrays import named_struct
from tableferry.functions.choices import merge_schemas
from tableferry.functions.types import as_schema
from tableferry.operators.envelopes import (
    ENTITIES,
    ENTITY_TYPE,
    explode_entities,
    nest_bounded,
)
from tableferry.operators.keyed import (
    has_non_null_keys,
    latest_per_key,
    build_lookup_table,
    versions_as_of,
)
from tableferry.session import materialize, run_concurrently
from tableferry.sources.definitions import (
    PARTITION_KEY,
    TABLE_KEY,
    StoredCatalog,
    is_written_by_crawler,
)
from tableferry.sources.files import read_files, write_files
from tableferry.sources.filesystem import Folder

# Entity types in the backup format, and the placeholder parent name for top-level envelopes.
ENTITY_TYPES = (
    "database",
    "table",
    "tableVersion",
    "partition",
    "tableToDelete",
    "partitionToDelete",
)
NO_PARENT = "empty"

_ROLLBACK_METADATA_FILE = "_rollback.json"


class RollbackPlan(NamedTuple):
    """The versions to restore and the tables and partitions to delete in a crawler rollback."""

    restores: DataFrame
    table_deletes: DataFrame
    partition_deletes: DataFrame


def back_up(catalog: StoredCatalog, database: str, crawler: str, folder: str) -> None:
    """Write the full definitions of a crawler's tables and their partitions to a new folder.

    Envelope size is bounded, so a table with many partitions may span several envelopes.
    """
    in_database = col("db_name") == database
    tables = catalog.tables().where(in_database & is_written_by_crawler(crawler))
    partitions = (
        catalog.partitions().where(in_database).join(tables, TABLE_KEY, "left_semi")
    )
    schema = _entity_schema(catalog)

    def build_envelopes(
        df: DataFrame, entity_type: str, parent: Column, id_column: str
    ) -> DataFrame:
        entity = named_struct(
            schema, **{n: col(n) for n in df.columns if n in schema.names}
        )
        df = df.withColumn("parent_name", parent)
        return nest_bounded(
            df, ["db_name", "parent_name"], id_column, entity, entity_type
        )

    backup = build_envelopes(tables, "table", lit(NO_PARENT), "table_name").union(
        build_envelopes(partitions, "partition", col("table_name"), "partition_name")
    )
    write_files(
        backup.select(ENTITY_TYPE, "db_name", "parent_name", ENTITIES), folder, "json"
    )


def read_backup(catalog: StoredCatalog, folder: str) -> DataFrame:
    """Read a backup's envelopes, failing on malformed records to avoid a silent partial restore."""
    schema = as_schema(
        "envelope_id bigint, entity_type string, db_name string, parent_name string"
    )
    schema = schema.add(ENTITIES, ArrayType(_entity_schema(catalog)))
    return read_files(catalog.spark, folder, "json", schema, {"mode": "FAILFAST"})


def restore(catalog: StoredCatalog, database: str, folder: str) -> DataFrame:
    """Replay a backup into a database and return the replayed entities.

    Applies table upserts, table deletes, partition upserts, then partition deletes. Entities with
    null keys are skipped. Duplicates are resolved by highest ``envelope_id``, then by last position
    in the envelope.
    """
    envelopes = read_backup(catalog, folder).where(col("db_name") == database)
    entities = (
        explode_entities(envelopes)
        .select("*", "entity.*")
        .drop("entity", "parent_name")
    )
    is_table = col(ENTITY_TYPE).isin("table", "tableToDelete")
    is_partition = col(ENTITY_TYPE).isin("partition", "partitionToDelete")
    valid_df = entities.where(
        is_table & has_non_null_keys(TABLE_KEY)
        | is_partition & has_non_null_keys(PARTITION_KEY)
    )
    valid_df = valid_df.withColumn(
        "partition_name", when(is_partition, col("partition_name"))
    )
    latest_df = latest_per_key(
        valid_df, [ENTITY_TYPE, *PARTITION_KEY], "envelope_id", "item_index"
    )
    replay_df = materialize(latest_df.drop("envelope_id", "item_index"), "restore")

    def filter_by_type(entity_type: str) -> DataFrame:
        return replay_df.where(col(ENTITY_TYPE) == entity_type)

    catalog.change(
        put_tables=filter_by_type("table"),
        delete_tables=filter_by_type("tableToDelete"),
        put_partitions=filter_by_type("partition"),
        delete_partitions=filter_by_type("partitionToDelete"),
    )
    return replay_df


def plan_rollback(
    versions: DataFrame, partitions: DataFrame, database: str, crawler: str, cutoff: int
) -> RollbackPlan:
    """Plan the rollback of a crawler's database changes after ``cutoff`` (epoch milliseconds).

    Each of its tables reverts to the crawler's latest version at or before the cutoff (all ties are
    included), or is deleted if there is none. Their partitions created after the cutoff are deleted.
    The version history doesn't record drops, so previously dropped tables are also restored.
    """
    crawler_versions = versions.where(
        (col("db_name") == database) & is_written_by_crawler(crawler)
    )
    tables = build_lookup_table(
        crawler_versions, TABLE_KEY, first_written=F.min("update_time")
    )
    new_partitions = partitions.where(
        (col("db_name") == database) & (col("create_time") > cutoff)
    )
    return RollbackPlan(
        restores=versions_as_of(crawler_versions, TABLE_KEY, "update_time", cutoff),
        table_deletes=tables.where(col("first_written") > cutoff).select(*TABLE_KEY),
        partition_deletes=new_partitions.join(tables, TABLE_KEY, "left_semi").select(
            *PARTITION_KEY
        ),
    )


def roll_back(
    catalog: StoredCatalog,
    versions: DataFrame,
    database: str,
    crawler: str,
    cutoff: int,
    backup_folder: str | None = None,
) -> RollbackPlan:
    """Apply ``plan_rollback``, optionally taking a backup first so ``restore`` can undo it.

    Ties between versions are broken by highest ``version_id``. An interrupted rollback can be
    retried with the same arguments. The retry reuses the original backup as long as nothing else
    has modified the catalog since; any other existing backup folder is rejected.
    """
    job = json.dumps(["rollback", database, crawler, cutoff])
    plan = plan_rollback(versions, catalog.partitions(), database, crawler, cutoff)
    setup_tasks = [
        partial(materialize, df, name) for name, df in plan._asdict().items()
    ]
    if backup_folder is not None:
        setup_tasks.append(
            partial(
                _create_backup_if_absent, catalog, database, crawler, backup_folder, job
            )
        )
    plan = RollbackPlan(*run_concurrently(catalog.spark, *setup_tasks)[: len(plan)])
    catalog.change(
        put_tables=latest_per_key(plan.restores, TABLE_KEY, "version_id"),
        delete_tables=plan.table_deletes,
        delete_partitions=plan.partition_deletes,
        job=job,
    )
    return plan


def _create_backup_if_absent(
    catalog: StoredCatalog, database: str, crawler: str, folder: str, job: str
) -> None:
    backup = Folder(catalog.spark, folder)
    metadata = json.dumps([job, catalog.position(job)])
    if (
        backup.exists(_ROLLBACK_METADATA_FILE)
        and backup.read(_ROLLBACK_METADATA_FILE) == metadata
    ):
        return

    def write_backup(staging_path: str) -> None:
        back_up(catalog, database, crawler, staging_path)
        Folder(catalog.spark, staging_path).create(_ROLLBACK_METADATA_FILE, metadata)

    parent, _, name = backup.path.rpartition("/")
    Folder(catalog.spark, f"{parent}/").create_folder(name, write_backup)


def _entity_schema(catalog: StoredCatalog) -> StructType:
    """Merge the table and partition schemas, omitting ``db_name``, which the envelope stores."""
    tables = catalog.tables().drop("db_name")
    partitions = catalog.partitions().drop("db_name")
    return merge_schemas(tables.schema, partitions.schema)
