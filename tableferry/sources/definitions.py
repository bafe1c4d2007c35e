"""Data catalog table and partition definitions, stored as tables so that jobs can join them.

Timestamps are epoch milliseconds. Each definition's ``storage_descriptor`` holds its location,
file format and columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.functions.object_keys import ensure_trailing_slash
from tableferry.operators.keyed import latest_per_key
from tableferry.session import run_concurrently
from tableferry.sources.stored_table import StoredTable

TABLE_KEY = ["db_name", "table_name"]
PARTITION_KEY = [*TABLE_KEY, "partition_name"]

# The ``params`` key for the name of the crawler that wrote a definition.
CRAWLER_PARAM = "UPDATED_BY_CRAWLER"

# The ``params`` keys that locate a table's data: either an object store, a crawled path and a JSON
# list of exclusion globs, or a named connection.
STORE_PARAM = "store"
PATH_PARAM = "crawled_path"
EXCLUSIONS_PARAM = "exclusions"
CONNECTION_PARAM = "connection"

DESCRIPTOR_SCHEMA = (
    "struct<folder: string, file_format: string,"
    " cols: array<struct<col_name: string, col_type: string>>>"
)
TABLE_SCHEMA = (
    "table_name string, db_name string, description string, owner_name string,"
    f" create_time bigint, update_time bigint, storage_descriptor {DESCRIPTOR_SCHEMA},"
    " partition_keys array<string>, params map<string, string>"
)
PARTITION_SCHEMA = (
    "table_name string, db_name string, partition_name string, part_values array<string>,"
    f" create_time bigint, storage_descriptor {DESCRIPTOR_SCHEMA}"
)


class StoredCatalog:
    """Catalog definitions stored under one directory. A new directory is an empty catalog."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._tables = StoredTable(spark, f"{path}/tables")
        self._partitions = StoredTable(spark, f"{path}/partitions")
        self._superseded = StoredTable(spark, f"{path}/superseded")

    @classmethod
    def copy_of(
        cls, spark: SparkSession, tables_path: str, partitions_path: str, path: str
    ) -> StoredCatalog:
        """Create a working copy of Parquet exports in ``TABLE_SCHEMA`` and ``PARTITION_SCHEMA``."""
        StoredTable.copy_of(spark, tables_path, f"{path}/tables", TABLE_SCHEMA)
        StoredTable.copy_of(
            spark, partitions_path, f"{path}/partitions", PARTITION_SCHEMA
        )
        return cls(spark, path)

    def tables(self) -> DataFrame:
        """Return the current table definitions."""
        return self._tables.read(TABLE_SCHEMA)

    def partitions(self) -> DataFrame:
        """Return the current partition definitions."""
        return self._partitions.read(PARTITION_SCHEMA)

    def versions(self) -> DataFrame:
        """Return all table definition versions. ``version_id`` is the last commit to hold each."""
        current_df = self._numbered(self.tables())
        history_df = current_df.unionByName(self._superseded.read(current_df.schema))
        return latest_per_key(history_df, [*TABLE_KEY, "update_time"], "version_id")

    def position(self, before_job: str | None = None) -> list[int]:
        """Return the table and partition versions, ignoring trailing commits by ``before_job``."""
        return [
            _get_version_number(table, before_job)
            for table in (self._tables, self._partitions)
        ]

    def change(
        self,
        *,
        put_tables: DataFrame | None = None,
        delete_tables: DataFrame | None = None,
        put_partitions: DataFrame | None = None,
        delete_partitions: DataFrame | None = None,
        job: str | None = None,
    ) -> None:
        """Apply upserts and deletes in argument order, skipping empty DataFrames.

        A put upserts the whole definition, setting missing fields to null. Keys must be unique in
        each DataFrame. A partition can exist without its table. All files are staged before the
        first commit, so a failure while computing the changes leaves the catalog unchanged.
        """
        changes = put_tables, delete_tables, put_partitions, delete_partitions
        changes = run_concurrently(
            self.spark, *(partial(_none_if_empty, df) for df in changes)
        )
        # Commit superseded definitions first so a failure between commits can't lose history.
        pending_commits = run_concurrently(
            self.spark,
            partial(
                self._stage_superseded, [df for df in changes[:2] if df is not None]
            ),
            partial(
                _stage_changes,
                self._tables,
                self.tables(),
                TABLE_KEY,
                *changes[:2],
                job,
            ),
            partial(
                _stage_changes,
                self._partitions,
                self.partitions(),
                PARTITION_KEY,
                *changes[2:],
                job,
            ),
        )
        for commit in filter(None, pending_commits):
            commit()

    def _numbered(self, definitions_df: DataFrame) -> DataFrame:
        version_id = lit(self._tables.version.number).cast("bigint")
        return definitions_df.select(version_id.alias("version_id"), "*")

    def _stage_superseded(self, changes: list[DataFrame]) -> Callable[[], None] | None:
        if not changes or not self._tables.exists:
            return None
        changed_keys_df = reduce(
            DataFrame.union, (df.select(*TABLE_KEY) for df in changes)
        )
        superseded_df = self._numbered(
            self.tables().join(changed_keys_df, TABLE_KEY, "left_semi")
        )
        folders = [
            *self._superseded.version.folders,
            self._superseded.stage(superseded_df),
        ]
        return partial(self._superseded.commit, folders, superseded_df.schema)


def is_written_by_crawler(crawler_name: str) -> Column:
    """Return a predicate for table definitions written by the crawler with this exact name."""
    return col("params")[CRAWLER_PARAM].eqNullSafe(crawler_name)


def data_folder() -> Column:
    """Return a definition's data location with a trailing ``/``."""
    return ensure_trailing_slash(col("storage_descriptor.folder"))


def _stage_changes(
    table: StoredTable,
    rows: DataFrame,
    key: list[str],
    put: DataFrame | None,
    delete: DataFrame | None,
    job: str | None,
) -> Callable[[], None] | None:
    """Stage the updated table and return a commit callback, or None if there are no changes."""
    if put is None and delete is None:
        return None
    schema = rows.schema
    if put is not None:
        rows = rows.join(put, key, "left_anti").unionByName(put.to(schema))
    if delete is not None:
        rows = rows.join(delete, key, "left_anti")
    state = {"last_job": job, "before_last_job": _get_version_number(table, job)}
    return partial(table.commit, [table.stage(rows, "replace")], schema, state)


def _get_version_number(table: StoredTable, before_job: str | None) -> int:
    if before_job and table.state.get("last_job") == before_job:
        return table.state["before_last_job"]
    return table.version.number


def _none_if_empty(frame: DataFrame | None) -> DataFrame | None:
    return None if frame is None or frame.isEmpty() else frame
