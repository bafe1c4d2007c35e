"""Audit queries on the data lake's catalog metadata, for use before a rollback or cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tableferry.operators.joins import keep_matching
from tableferry.plans.sql_fragments import UPDATED_BY_NIGHTLY
from tableferry.plans.tables import load
from tableferry.sources.definitions import (
    CRAWLER_PARAM,
    PARTITION_KEY,
    TABLE_KEY,
    is_written_by_crawler,
)


def crawler_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partitions of tables written by the nightly crawler, which its backup would include."""
    tables_df = load(spark, data_dir, "catalog_tables").where(
        is_written_by_crawler("nightly")
    )
    partitions_df = load(spark, data_dir, "catalog_partitions").select(
        *PARTITION_KEY, "create_time"
    )
    return keep_matching(partitions_df, tables_df, TABLE_KEY)


CRAWLER_PARTITIONS_SQL = f"""
    SELECT db_name, table_name, partition_name, create_time FROM catalog_partitions
    SEMI JOIN (SELECT * FROM catalog_tables WHERE {UPDATED_BY_NIGHTLY}) USING (db_name, table_name)"""


def last_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count and latest update time for each table."""
    versions_by_table = load(spark, data_dir, "catalog_versions").groupBy(*TABLE_KEY)
    return versions_by_table.agg(
        count("*").alias("versions"), F.max("update_time").alias("last_update")
    )


LAST_UPDATES_SQL = """
    SELECT db_name, table_name, count(*) AS versions, max(update_time) AS last_update
    FROM catalog_versions GROUP BY ALL"""


def table_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct crawlers that have written each table. Null indicates a manual edit."""
    crawler = col("params")[CRAWLER_PARAM].alias("crawler")
    return (
        load(spark, data_dir, "catalog_versions").select(*TABLE_KEY, crawler).distinct()
    )


TABLE_WRITERS_SQL = """
    SELECT DISTINCT db_name, table_name, params['UPDATED_BY_CRAWLER'] AS crawler
    FROM catalog_versions"""


def dropped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables dropped from the catalog but still referenced by versions or partitions."""
    versions_df, partitions_df, tables_df = (
        load(spark, data_dir, f"catalog_{kind}").select(*TABLE_KEY)
        for kind in ("versions", "partitions", "tables")
    )
    return versions_df.union(partitions_df).subtract(tables_df)


DROPPED_TABLES_SQL = """
    (SELECT db_name, table_name FROM catalog_versions
     UNION ALL SELECT db_name, table_name FROM catalog_partitions)
    EXCEPT SELECT db_name, table_name FROM catalog_tables"""
