"""Access to Spark catalog tables and crawled tables by database and table name."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.paths import quote
from tableferry.operators.layout import with_partition_hints
from tableferry.session import unique_name
from tableferry.sources.crawled import CrawledTable
from tableferry.sources.definitions import StoredCatalog
from tableferry.sources.files import rebalance_for_write, table_options, write_files
from tableferry.sources.stored_table import align_to_schema

# Config key for the path of a stored catalog, the fallback for tables not in the Spark catalog.
CATALOG_SETTING = "spark.tableferry.catalog"


def qualified_table_name(database: str | None, table: str | None) -> str:
    """Return the quoted ``database.table`` identifier for Spark SQL. Both parts are required."""
    if not database or not table:
        raise ValueError("both a database and a table name are required")
    return f"{quote(database)}.{quote(table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at the given location if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {_quote_literal(location)}"
    )


def find_crawled_table(
    spark: SparkSession,
    database: str | None,
    table: str | None,
    catalog: StoredCatalog | None,
) -> CrawledTable | None:
    """Resolve a name to a crawled table, or return None to defer to the Spark catalog.

    Uses ``catalog`` if given. Otherwise checks the Spark catalog first, then falls back to the
    stored catalog configured by ``CATALOG_SETTING``.
    """
    name = qualified_table_name(database, table)
    path = spark.conf.get(CATALOG_SETTING, None)
    if catalog is None and path and not spark.catalog.tableExists(name):
        catalog = StoredCatalog(spark, path)
    return catalog and CrawledTable(catalog, database, table)


def read_table(
    spark: SparkSession,
    database: str,
    table: str,
    predicate: str | Column | None = None,
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
    target_partitions: int | None = None,
    catalog: StoredCatalog | None = None,
) -> DataFrame:
    """Read a table, pruning partitions that don't match the predicate.

    See ``find_crawled_table`` for name resolution and ``with_partition_hints`` for the hints.
    """
    if crawled_table := find_crawled_table(spark, database, table, catalog):
        df = crawled_table.read(predicate)
    else:
        df = spark.read.options(**(options or {})).table(
            qualified_table_name(database, table)
        )
        df = df if predicate is None else df.where(predicate)
    return with_partition_hints(df, min_partitions, target_partitions)


def table_schema(
    spark: SparkSession,
    database: str | None,
    table: str | None,
    catalog: StoredCatalog | None = None,
) -> StructType:
    """Return a table's schema from catalog metadata only. Names resolve as in ``read_table``."""
    crawled_table = find_crawled_table(spark, database, table, catalog)
    return (
        crawled_table.schema
        if crawled_table
        else spark.table(qualified_table_name(database, table)).schema
    )


def table_properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """Return a table's ``TBLPROPERTIES``."""
    return dict(
        spark.sql(
            f"SHOW TBLPROPERTIES {qualified_table_name(database, table)}"
        ).collect()
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    file_format: str = "parquet",
    partition_keys: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register a directory as an external table. Partitions are not visible until added."""
    clauses = [
        f"CREATE TABLE {qualified_table_name(database, table)} ({schema.toNullable().toDDL()})"
    ]
    clauses += [f"USING {quote(file_format)}", f"LOCATION {_quote_literal(location)}"]
    if options := table_options(file_format):
        clauses.append(f"OPTIONS ({_format_properties(options)})")
    if partition_keys:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quote, partition_keys))})")
    if properties:
        clauses.append(f"TBLPROPERTIES ({_format_properties(properties)})")
    spark.sql(" ".join(clauses))


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    file_format: str = "parquet",
    partition_keys: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write to a new directory under ``location`` and register the table and its partitions.

    The table is fully built under a staging name before it replaces any existing external table,
    whose files are kept. Managed tables are rejected because dropping one would delete its data.
    """
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    exists = spark.catalog.tableExists(name)
    if exists and _describe_table(spark, name)["type"] != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    path = f"{location}/{unique_name('load')}"
    write_files(df, path, file_format, partition_by=partition_keys)
    staging_table = unique_name("draft")
    register_table(
        spark,
        database,
        staging_table,
        df.schema,
        path,
        file_format,
        partition_keys,
        properties,
    )
    if partition_keys:
        spark.catalog.recoverPartitions(qualified_table_name(database, staging_table))
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"ALTER TABLE {qualified_table_name(database, staging_table)} RENAME TO {name}"
    )


def append_to_table(df: DataFrame, database: str, table: str) -> None:
    """Append rows by column name, using the location and format defined in the catalog."""
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    aligned_df = align_to_schema(df, table_schema(spark, database, table))
    partition_keys = _describe_table(spark, name).get("partition_columns", [])
    rebalance_for_write(aligned_df, partition_keys).write.insertInto(name)


def add_partition_once(
    df: DataFrame, database: str, table: str, key: str, value: str
) -> None:
    """Write rows as a new table partition, unless the partition already exists.

    The rows become visible atomically when the partition is registered, so retries are idempotent.
    """
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    partition_spec = f"PARTITION ({quote(key)} = {_quote_literal(value)})"
    if spark.sql(f"SHOW PARTITIONS {name} {partition_spec}").collect():
        return
    metadata = _describe_table(spark, name)
    data_schema = StructType(
        [f for f in table_schema(spark, database, table) if f.name != key]
    )
    path = f"{metadata['location']}/{unique_name('part')}"
    options = metadata.get("storage_properties", {})
    write_files(align_to_schema(df, data_schema), path, metadata["provider"], options)
    spark.sql(
        f"ALTER TABLE {name} ADD {partition_spec} LOCATION {_quote_literal(path)}"
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(entries: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in entries.items()
    )
