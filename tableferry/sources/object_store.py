"""Object stores: binary content by key, with metadata that can be listed without reading it."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from tableferry.functions.times import utc_now
from tableferry.operators.layout import with_partition_hints
from tableferry.sources.stored_table import BatchId, StoredTable

KEY = "object_key"
CONTENT = "content_bytes"
CHECKSUM = "checksum"
LISTING_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp_ntz, storage_class string,"
    " legal_hold boolean"
)
OBJECT_SCHEMA = f"{LISTING_SCHEMA}, {CONTENT} binary"


class ObjectStore(Protocol):
    """The object store interface used by jobs.

    Object keys are unique. If the store refuses to read an object, its content is null; any other
    read error is raised. ``predicate`` filters the listing so that the store can skip unnecessary
    reads. ``keys_df`` further restricts the result to a set of distinct keys; missing keys produce
    no rows.
    """

    @property
    def address(self) -> str:
        """An address string that can be used to reopen the store."""

    def listing(self) -> DataFrame:
        """Return one metadata row per object, following ``LISTING_SCHEMA``."""

    def readable(self, predicate: Column, except_keys: DataFrame) -> DataFrame:
        """Return the ``object_key`` of each readable object that is not in ``except_keys``."""

    def read(self, predicate: Column, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the ``object_key`` and full ``content_bytes`` of each matching object."""

    def read_text(
        self, predicate: Column, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but large objects may be split into multiple rows at line boundaries."""

    def checksums(self, keys_df: DataFrame, predicate: Column) -> DataFrame:
        """Return ``object_key`` and ``checksum`` (``size`` and ``sha256``, or null if unreadable).

        Every object in ``keys_df`` must satisfy ``predicate``.
        """

    def copy_from(
        self, source: ObjectStore, keys_df: DataFrame, predicate: Column, prefix: str
    ) -> None:
        """Copy the readable objects in ``keys_df`` under ``prefix``, writing each atomically."""


class ObjectTable:
    """A Parquet-backed store with one row per object, suited to large numbers of small objects.

    ``min_partitions`` is a partition hint for ``read_text``, whose output is parsed downstream.
    """

    SCHEME = "table"

    def __init__(
        self, spark: SparkSession, path: str, min_partitions: int | None = None
    ):
        self._table = StoredTable(spark, path)
        self._min_partitions = min_partitions

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        parquet_path: str,
        path: str,
        min_partitions: int | None = None,
    ) -> ObjectTable:
        """Create a store as a shallow clone of Parquet data that matches ``OBJECT_SCHEMA``."""
        StoredTable.copy_of(spark, parquet_path, path, OBJECT_SCHEMA)
        return cls(spark, path, min_partitions)

    @property
    def address(self) -> str:
        return f"{self.SCHEME}:{self._table.path}"

    def listing(self) -> DataFrame:
        return self._objects().drop(CONTENT)

    def readable(self, predicate: Column, except_keys: DataFrame) -> DataFrame:
        keys_df = (
            self._objects().where(predicate & col(CONTENT).isNotNull()).select(KEY)
        )
        return keys_df.join(except_keys, KEY, "left_anti")

    def read(self, predicate: Column, keys_df: DataFrame | None = None) -> DataFrame:
        return filter_by_keys(self._objects().where(predicate), keys_df).select(
            KEY, CONTENT
        )

    def read_text(
        self, predicate: Column, keys_df: DataFrame | None = None
    ) -> DataFrame:
        return filter_by_keys(
            with_partition_hints(self.read(predicate), self._min_partitions), keys_df
        )

    def checksums(self, keys_df: DataFrame, predicate: Column) -> DataFrame:
        size = octet_length(CONTENT).cast("bigint")
        digest = sha2(CONTENT, 256)
        checksum = when(
            size.isNotNull(), struct(size.alias("size"), digest.alias("sha256"))
        )
        return self.read(predicate, keys_df).select(KEY, checksum.alias(CHECKSUM))

    def copy_from(
        self, source: ObjectStore, keys_df: DataFrame, predicate: Column, prefix: str
    ) -> None:
        """Copy readable objects in a single commit, overwriting existing destination keys."""
        readable_df = source.read(predicate, keys_df).where(col(CONTENT).isNotNull())
        copies_df = readable_df.select(
            concat(lit(prefix), KEY).alias(KEY),
            octet_length(CONTENT).cast("bigint").alias("size_bytes"),
            utc_now().alias("modified_at"),
            lit("standard").alias("storage_class"),
            lit(False).alias("legal_hold"),
            CONTENT,
        )
        staged_folder = self._table.stage(copies_df)
        folders = self._table.version.folders
        if folders:
            new_keys_df = self._table.read_folders([staged_folder]).select(KEY)
            if not filter_by_keys(self.listing(), new_keys_df).isEmpty():
                affected_df, unchanged_folders, _ = self._table.affected_by(
                    new_keys_df, KEY
                )
                folders = [
                    *unchanged_folders,
                    self._table.stage(affected_df.join(new_keys_df, KEY, "left_anti")),
                ]
        self._table.commit([*folders, staged_folder], copies_df.schema)

    def remove(self, keys_df: DataFrame, batch: BatchId) -> None:
        """Remove the objects in ``keys_df`` from the store, including their content."""
        affected_df, unchanged_folders, keys_df = self._affected_by(keys_df)
        self._table.replace(
            affected_df.join(keys_df, KEY, "left_anti"),
            batch.as_state(),
            spared=unchanged_folders,
        )

    def set_storage_class(
        self, keys_df: DataFrame, storage_class: str, batch: BatchId
    ) -> None:
        """Update only the storage class of the objects in ``keys_df``. Keys must be distinct."""
        affected_df, unchanged_folders, keys_df = self._affected_by(keys_df)
        updated_df = affected_df.join(
            keys_df.withColumn("_class", lit(storage_class)), KEY, "left"
        )
        updated_df = updated_df.withColumn(
            "storage_class", coalesce("_class", "storage_class")
        )
        self._table.replace(
            updated_df.drop("_class"), batch.as_state(), spared=unchanged_folders
        )

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether this batch of removals or storage class changes has been committed."""
        return self._table.has_batch(batch)

    def _affected_by(self, keys_df: DataFrame) -> tuple:
        if not self._table.exists:
            raise FileNotFoundError(f"there are no objects at {self._table.path}")
        return self._table.affected_by(keys_df.select(KEY), KEY)

    def _objects(self) -> DataFrame:
        return self._table.read(OBJECT_SCHEMA)


def filter_by_keys(objects_df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Filter objects to the distinct keys in ``keys_df``, or return all objects if it is None."""
    return (
        objects_df
        if keys_df is None
        else objects_df.join(keys_df.select(KEY), KEY, "left_semi")
    )
