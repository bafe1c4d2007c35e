"""Run context that provides a plan's input tables and a workspace for its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans.tables import SCHEMAS, load, table_path
from tableferry.session import create_workspace, unique_name
from tableferry.sources.catalog import create_database
from tableferry.sources.definitions import StoredCatalog
from tableferry.sources.object_store import ObjectTable
from tableferry.sources.stored_table import StoredTable


class RunContext:
    """Access to the inputs for a single run, with working copies of those it modifies."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.spark, self.data_dir = spark, data_dir
        self._root = create_workspace(spark, label)

    def folder(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self._root}/{name}"

    def load(self, name: str) -> DataFrame:
        """Load an input table."""
        return load(self.spark, self.data_dir, name)

    def table(self, name: str) -> StoredTable:
        """Open a table in the workspace. The table is empty on first use."""
        return StoredTable(self.spark, self.folder(name))

    def copy_of(self, name: str) -> StoredTable:
        """Create a working copy of an input table."""
        source_path = table_path(self.data_dir, name)
        return StoredTable.copy_of(
            self.spark, source_path, self.folder(name), SCHEMAS[name]
        )

    def store(self, for_all_cores: bool = False) -> ObjectTable:
        """Create a working copy of the object store, optionally parsed across all cores."""
        objects_path = table_path(self.data_dir, "stored_objects")
        parallelism = (
            self.spark.sparkContext.defaultParallelism if for_all_cores else None
        )
        return ObjectTable.copy_of(
            self.spark, objects_path, self.folder("store"), parallelism
        )

    def catalog(self) -> StoredCatalog:
        """Create a working copy of the data lake's table and partition definitions."""
        paths = (
            table_path(self.data_dir, f"catalog_{kind}")
            for kind in ("tables", "partitions")
        )
        return StoredCatalog.copy_of(self.spark, *paths, self.folder("catalog"))

    def new_database(self) -> str:
        """Create a database in the Spark catalog and return its name."""
        name = unique_name("work")
        create_database(self.spark, name, self.folder(name))
        return name
