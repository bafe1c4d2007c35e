"""A versioned Parquet table with atomic appends and overwrites.

Each write goes to a new folder under ``data/`` and is committed by a manifest under ``versions/``
that lists the table's current folders. A job that fails before committing leaves the table
unchanged. DataFrames stay pinned to the snapshot they were read from, so a job can overwrite the
table it is reading. Nothing is deleted; ``unused_folders`` lists what can be cleaned up.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tableferry.functions.object_keys import parent_folder
from tableferry.functions.paths import as_list, columns
from tableferry.functions.types import as_schema
from tableferry.operators.keyed import build_lookup_table
from tableferry.session import materialize, create_small_frame, unique_name
from tableferry.sources.files import rebalance_for_write, read_files
from tableferry.sources.filesystem import Folder, literal_path


class BatchId(NamedTuple):
    """Identifies a batch from a writer with increasing batch numbers, such as a stream."""

    writer: str
    number: int

    def as_state(self) -> dict[str, int]:
        """Return the state entry to commit with this batch so that ``has_batch`` can detect it."""
        return {f"batch:{self.writer}": self.number}


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. ``state`` holds job progress committed with the data."""

    number: int = 0
    folders: Sequence[str] = ()
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    state: Mapping[str, Any] = field(default_factory=dict)


class RewritePlan(NamedTuple):
    """A copy-on-write plan: the rows to rewrite, the unchanged folders and the changes to apply."""

    rows: DataFrame
    spared: Sequence[str]
    changes: DataFrame


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after it was opened."""


class StoredTable:
    """A table handle that sees the version it was opened at, plus its own writes."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._versions = Folder(spark, f"{path}/versions")
        self.path = self._versions.path.removesuffix("/versions")
        latest = self._latest_number()
        self.version = (
            self._load(latest) if latest else Version(partition_by=tuple(partition_by))
        )

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        source_path: str,
        path: str,
        schema: StructType | str | None = None,
    ) -> StoredTable:
        """Create a table as a shallow clone of unpartitioned Parquet data.

        Tables never modify data files, so the clone references the source files without copying
        them. The source files must not change until the table's contents have been replaced.
        """
        table = cls(spark, path)
        if table.exists:
            raise FileExistsError(f"there is a table at {path} already")
        source_df = read_files(spark, source_path, "parquet", schema)
        table.commit([Folder(spark, source_path).path], source_df.schema)
        return table

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version.number > 0

    @property
    def state(self) -> Mapping[str, Any]:
        """The job progress state committed with the current version."""
        return self.version.state

    def read(self, default_schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. A new table reads as empty if ``default_schema`` is given."""
        schema = self.version.schema or default_schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(self.version.folders, as_schema(schema))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders using the table's schema."""
        return self._scan(folders, self.version.schema)

    def affected_by(
        self, changes_df: DataFrame, keys: str | Iterable[str]
    ) -> RewritePlan:
        """Find the partitions and appended folders that contain any key in ``changes_df``.

        Only the table's key columns are scanned. Callers must merge the changes in the returned
        plan, which are materialized before the lookup so that a live source can't introduce keys
        that weren't checked.
        """
        keys = as_list(keys)
        folders = self._partition_folders(self.version.folders)
        if len(folders) < 2:
            return RewritePlan(self.read(changes_df.schema), (), changes_df)
        changes_df = materialize(changes_df, "changes")
        folder_col = parent_folder(col("_metadata.file_path")).alias("_folder")
        keys_df = self.read().select(*columns(keys), folder_col)
        matched_df = (
            keys_df.join(build_lookup_table(changes_df, keys), keys, "left_semi")
            .select("_folder")
            .distinct()
        )
        matched_paths = {
            _strip_scheme_and_host(unquote(uri)) for (uri,) in matched_df.collect()
        }
        # A shallow clone's source may be a single file, which is matched by its parent folder.
        affected_folders = [
            f
            for f in folders
            if {_strip_scheme_and_host(f), _strip_scheme_and_host(f"{f}/..")}
            & matched_paths
        ]
        unchanged_folders = sorted({*folders} - {*affected_folders})
        return RewritePlan(
            self.read_folders(affected_folders), unchanged_folders, changes_df
        )

    def append(
        self, df: DataFrame, state: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as read back from storage."""
        folder = self.stage(df)
        self.commit(
            [*self.version.folders, folder], self.version.schema or df.schema, state
        )
        return self._scan([folder], self.version.schema)

    def append_once(self, df: DataFrame, batch: BatchId) -> None:
        """Append a batch idempotently, skipping it if it has already been committed."""
        if not self.has_batch(batch):
            folders = [*self.version.folders, self.stage(df)]
            self.commit(folders, self.version.schema or df.schema, batch.as_state())

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return all(
            self.state.get(key, -1) >= number
            for key, number in batch.as_state().items()
        )

    def replace(
        self,
        df: DataFrame,
        state: Mapping[str, Any] | None = None,
        audit_columns: Sequence[str] = (),
        spared: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table, except for the ``spared`` folders, and read back the written rows.

        ``audit_columns`` are written and returned, but excluded from the table schema.
        """
        folder = self._write(df, "replace")
        self.commit([*spared, folder], df.drop(*audit_columns).schema, state)
        return self._scan([folder], df.schema)

    def stage(self, df: DataFrame, label: str = "append") -> str:
        """Write rows, matching columns by name, and return their folder for a later ``commit``."""
        schema = self.version.schema
        return self._write(df if schema is None else align_to_schema(df, schema), label)

    def commit(
        self,
        folders: Sequence[str],
        schema: StructType | None,
        state: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit ``folders`` as a new version, merging ``state`` into the existing state."""
        number = self.version.number + 1
        manifest = {
            "folders": [self.relative(folder) for folder in folders],
            "schema": schema and schema.toNullable().jsonValue(),
            "partition_by": list(self.version.partition_by),
            "state": {**self.state, **(state or {})},
        }
        try:
            self._versions.create(_version_file_name(number), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has a version {number} already"
            ) from error
        self.version = self._version(number, manifest)

    def state_at(self, number: int) -> Mapping[str, Any]:
        """Return the job progress state as of the given version number."""
        return self._load(number).state

    def unused_folders(self) -> list[str]:
        """List the data folders that are no longer referenced or were orphaned by a failed job.

        They can be deleted once no job is writing to the table or reading an earlier version.
        """
        data_folders = Folder(self.spark, f"{self.path}/data").subfolders(1)
        active_folders = self._partition_folders(self.version.folders)
        return sorted({*self._partition_folders(data_folders)} - {*active_folders})

    def relative(self, folder: str) -> str:
        """Make a path under the table root relative, so it stays valid if the table is moved."""
        return folder.removeprefix(f"{self.path}/")

    def absolute(self, folder: str) -> str:
        """Resolve a path returned by ``relative`` to a fully qualified path."""
        return folder if urlsplit(folder).scheme else f"{self.path}/{folder}"

    def _folder(self, name: str) -> str:
        """Return a partition-style path, so that partitions can be read together across writes."""
        return f"{self.path}/data/_write={name}"

    def _partition_folders(self, folders: Sequence[str]) -> list[str]:
        """Expand write or partition folders into the leaf folders that contain the data files."""
        depth, leaves = len(self.version.partition_by), []
        for folder in folders:
            is_write_root = depth and posixpath.dirname(folder) == f"{self.path}/data"
            leaves += (
                Folder(self.spark, folder).subfolders(depth)
                if is_write_root
                else [folder]
            )
        return leaves

    def _write(self, df: DataFrame, label: str) -> str:
        folder = self._folder(unique_name(label))
        partition_cols = self.version.partition_by
        rebalance_for_write(df, partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(folder)
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_frame(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        folders = map(literal_path, folders)
        if not self.version.partition_by:
            return reader.parquet(*folders)
        df = reader.option("basePath", f"{self.path}/data").parquet(*folders)
        return df.select(*columns(schema.names))

    def _latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Version numbers are contiguous, so a binary search avoids listing a long history.
        """
        low, high = 0, 1
        while self._versions.exists(_version_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._versions.exists(_version_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def _load(self, number: int) -> Version:
        return self._version(
            number, json.loads(self._versions.read(_version_file_name(number)))
        )

    def _version(self, number: int, manifest: dict[str, Any]) -> Version:
        folders = [self.absolute(folder) for folder in manifest["folders"]]
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        return Version(
            number, folders, schema, manifest["partition_by"], manifest["state"]
        )


def require_separate_quarantine(target: StoredTable, quarantine: StoredTable) -> None:
    """Raise if both tables share a path, since rejected rows would overwrite the target's data."""
    if target.path == quarantine.path:
        raise ValueError(f"{target.path} can't be both a target and its quarantine")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``. Raises ``ValueError`` on missing or extra columns."""
    unmatched_cols = sorted(set(df.columns) ^ set(schema.names))
    if unmatched_cols:
        raise ValueError(
            f"the rows and their target differ in the columns {unmatched_cols}"
        )
    return df.to(schema.toNullable())


def _strip_scheme_and_host(path: str) -> str:
    """Normalize a path and strip its scheme and host, which can vary for the same location."""
    return posixpath.normpath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path))


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
