"""Retention plans that purge and archive expired object store files, as of 2 March 2024."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from tableferry.jobs import retention
from tableferry.plans.sql_fragments import FOLDER
from tableferry.plans.workbench import RunContext
from tableferry.sources.object_store import KEY

POLICY = retention.RetentionPolicy(
    datetime(2024, 3, 2), hours=168, excluded_classes=["archive"]
)

_EXPIRED = "modified_at < '2024-02-24' AND storage_class IS DISTINCT FROM 'archive'"


def retention_purge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired files from telemetry partitions before 15 February and drop any left empty."""
    ctx = RunContext(spark, data_dir, "purge_tables")
    purged = retention.purge_tables(
        ctx.store(),
        ctx.catalog(),
        tables=col("db_name") == "telemetry",
        policy=POLICY,
        manifests=ctx.folder("manifests"),
        partition_predicate=get("part_values", 0) < "2024-02-15",
    )
    file_cols = [KEY, "size_bytes", "outcome"]
    return purged.select(
        "table_name", "partition_name", *file_cols, "partition_dropped"
    )


PURGED_PARTITION_FILES_SQL = f"""
    SELECT table_name, partition_name, object_key, size_bytes,
           if(legal_hold, 'failed', 'purged') AS outcome,
           bool_and({_EXPIRED} AND legal_hold IS NOT TRUE)
               OVER (PARTITION BY table_name, partition_name) AS partition_dropped
    FROM catalog_partitions JOIN stored_objects ON starts_with(object_key, {FOLDER})
    WHERE db_name = 'telemetry' AND part_values[1] < '2024-02-15'
    QUALIFY {_EXPIRED}"""


def retention_purge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired clips and return the retention outcome for every clip."""
    ctx = RunContext(spark, data_dir, "purge_path")
    store = ctx.store()
    manifest_dir = ctx.folder("manifests")
    return retention.purge_path(store, "data-collection/", POLICY, manifest_dir)


CLIP_PURGE_OUTCOMES_SQL = """
    SELECT object_key, size_bytes,
           CASE WHEN modified_at >= '2024-02-24' THEN 'retained'
                WHEN storage_class = 'archive' THEN 'excluded'
                WHEN legal_hold THEN 'failed' ELSE 'purged' END AS outcome
    FROM stored_objects WHERE starts_with(object_key, 'data-collection/')"""


def retention_transition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the expired files of all catalog tables, and report the totals per table."""
    ctx = RunContext(spark, data_dir, "transition_tables")
    return retention.transition_tables(
        ctx.store(),
        ctx.catalog(),
        lit(True),
        "archive",
        POLICY,
        ctx.folder("manifests"),
    )


ARCHIVED_PER_TABLE_SQL = f"""
    SELECT db_name, table_name, count(object_key) AS file_count,
           count(*) FILTER ({_EXPIRED} AND legal_hold IS NOT TRUE) AS moved_count,
           count(*) FILTER ({_EXPIRED} AND legal_hold) AS failed_count,
           coalesce(sum(size_bytes) FILTER ({_EXPIRED} AND legal_hold IS NOT TRUE), 0)::BIGINT
               AS moved_bytes
    FROM catalog_tables LEFT JOIN stored_objects ON starts_with(object_key, {FOLDER})
    GROUP BY db_name, table_name"""


def retention_transition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition expired lake files to the ``infrequent`` storage class, then list all objects."""
    ctx = RunContext(spark, data_dir, "transition_path")
    store = ctx.store()
    manifest_dir = ctx.folder("manifests")
    outcomes = retention.transition_path(
        store, "lake/", "infrequent", POLICY, manifest_dir
    )
    attempted = outcomes.where(col("outcome").isin(retention.MOVED, retention.FAILED))
    listing = store.listing().join(attempted.select(KEY, "outcome"), KEY, "left")
    outcome = coalesce("outcome", lit("untouched")).alias("outcome")
    return listing.select(KEY, "size_bytes", outcome, "storage_class")


LISTING_AFTER_TRANSITION_SQL = f"""
    SELECT object_key, size_bytes, outcome,
           if(outcome = 'moved', 'infrequent', storage_class) AS storage_class
    FROM (SELECT *, CASE WHEN starts_with(object_key, 'lake/') AND {_EXPIRED}
                          AND storage_class IS DISTINCT FROM 'infrequent'
                         THEN if(legal_hold, 'failed', 'moved') ELSE 'untouched' END AS outcome
          FROM stored_objects)"""
