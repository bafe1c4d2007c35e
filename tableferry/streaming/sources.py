"""Streaming sources. Use ``Connection.read_stream`` for other sources, such as message brokers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.catalog import find_crawled_table, qualified_table_name
from tableferry.sources.connections import Connection
from tableferry.sources.definitions import StoredCatalog


def stream_table(
    spark: SparkSession,
    database: str,
    table: str,
    catalog: StoredCatalog | None = None,
    **options: object,
) -> DataFrame:
    """Stream a catalog or crawled table using its registered schema, format and location."""
    if crawled_table := find_crawled_table(spark, database, table, catalog):
        return crawled_table.stream(**options)
    return spark.readStream.options(**options).table(
        qualified_table_name(database, table)
    )


def replay(
    df: DataFrame, staging_dir: str, num_batches: int, files_per_batch: int = 1
) -> DataFrame:
    """Replay a static DataFrame as a stream, to backfill or test a streaming job.

    Rows are staged as files in a new directory and arrive unordered in evenly sized batches.
    """
    staging = Connection("parquet", {"path": staging_dir})
    staging.write(df.repartition(num_batches * files_per_batch))
    return staging.read_stream(
        df.sparkSession, df.schema, maxFilesPerTrigger=files_per_batch
    )
