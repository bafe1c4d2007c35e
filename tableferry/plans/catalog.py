"""Plans that write, register and read Spark catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date

from tableferry.plans.sql_fragments import RECORD_COLUMNS_SQL
from tableferry.plans.tables import RECORD_COLUMNS
from tableferry.plans.workbench import RunContext
from tableferry.sources.catalog import (
    append_to_table,
    read_table,
    table_properties,
    write_table,
)


def scan_catalog_pushdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages partitioned by date, then read one week using partition pruning."""
    ctx = RunContext(spark, data_dir, "pushdown")
    database = ctx.new_database()
    location = ctx.folder("messages")
    messages_df = ctx.load("device_messages").withColumn(
        "received_date", to_date("received_at")
    )
    write_table(
        messages_df, database, "messages", location, partition_keys=["received_date"]
    )
    last_week_filter = "received_date BETWEEN DATE '2024-02-24' AND DATE '2024-03-01'"
    return read_table(spark, database, "messages", predicate=last_week_filter)


LAST_WEEK_OF_MESSAGES_SQL = """
    SELECT *, received_at::DATE AS received_date FROM device_messages
    WHERE received_date BETWEEN '2024-02-24' AND '2024-03-01'"""


def sink_register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the change log as a table partitioned by day, and summarize each partition."""
    ctx = RunContext(spark, data_dir, "register")
    database = ctx.new_database()
    write_table(
        ctx.load("record_changes").withColumn("commit_date", to_date("committed_at")),
        database,
        "changes",
        ctx.folder("changes"),
        partition_keys=["commit_date"],
        properties={"classification": "parquet"},
    )
    classification = table_properties(spark, database, "changes")["classification"]
    changes_by_day = read_table(spark, database, "changes").groupBy("commit_date")
    return changes_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("record_count"),
        F.min("change_seq").alias("first_seq"),
        F.max("change_seq").alias("last_seq"),
        lit(classification).alias("classification"),
    )


CHANGES_PER_DAY_SQL = """
    SELECT committed_at::DATE AS commit_date, count(*) AS row_count,
           count(DISTINCT record_id) AS record_count, min(change_seq) AS first_seq,
           max(change_seq) AS last_seq, 'parquet' AS classification
    FROM record_changes GROUP BY commit_date"""


def sink_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append master records to a table with a different column order, using only the table name."""
    ctx = RunContext(spark, data_dir, "append")
    database = ctx.new_database()
    write_table(ctx.load("replica_records"), database, "cases", ctx.folder("cases"))
    append_to_table(ctx.load("master_records"), database, "cases")
    return read_table(spark, database, "cases").select(*RECORD_COLUMNS)


REPLICA_AND_MASTER_SQL = f"""
    SELECT {RECORD_COLUMNS_SQL} FROM replica_records UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM master_records"""
