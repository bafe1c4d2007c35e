"""Joining, merging and splitting case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tableferry.operators import fields, joins, sets
from tableferry.operators.collection import (
    flat_map_frames,
    map_frames,
    select_frame,
    stack_frames,
)
from tableferry.plans.sql_fragments import RECORD_COLUMNS_SQL
from tableferry.plans.tables import RECORD_COLUMNS, load
from tableferry.plans.workbench import RunContext
from tableferry.sources.files import write_collection


def join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join change records to master records on ``record_id`` and ``org_id``."""
    common_columns = ["record_id", "org_id", "case_status", "amount"]
    changes = load(spark, data_dir, "record_changes").select(
        "change_seq", "op", *common_columns
    )
    master = load(spark, data_dir, "master_records").select(*common_columns)
    joined = joins.join_equi(changes, master, ["record_id", "org_id"])
    return joined.drop("record_id_right", "org_id_right")


CHANGES_WITH_MASTER_SQL = """
    SELECT change_seq, op, record_id, org_id, c.case_status, c.amount,
           m.case_status AS case_status_right, m.amount AS amount_right
    FROM record_changes c JOIN master_records m USING (record_id, org_id)"""


def merge_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert master records into the replica by ``record_id``, preserving duplicates."""
    source = load(spark, data_dir, "replica_records").withColumn(
        "origin", lit("source")
    )
    staged = load(spark, data_dir, "master_records").withColumn("origin", lit("staged"))
    return joins.merge_frames(source, staged, "record_id").select(
        *RECORD_COLUMNS, "origin"
    )


MERGED_CASES_SQL = f"""
    SELECT {RECORD_COLUMNS_SQL}, 'staged' AS origin FROM master_records
    UNION ALL
    SELECT {RECORD_COLUMNS_SQL}, 'source' FROM replica_records ANTI JOIN master_records USING (record_id)"""


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the master records into non-closed, moderate-risk cases and all other cases."""
    comparisons = {"risk_score": {">": 10, "<": 20}, "case_status": {"!=": "closed"}}
    master = load(spark, data_dir, "master_records").select(*RECORD_COLUMNS)
    return stack_frames(sets.split_rows(master, comparisons))


CASES_SPLIT_BY_ROWS_SQL = f"""
    SELECT if(risk_score > 10 AND risk_score < 20 AND case_status <> 'closed', 'frame1', 'frame2')
               AS frame_name, {RECORD_COLUMNS_SQL}
    FROM master_records"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``record_id`` and ``note`` from the remaining columns of the master table."""
    master = load(spark, data_dir, "master_records")
    names = ("master_records1", "master_records2")
    splits = fields.split_fields(master, ["record_id", "note"], names)
    return stack_frames(splits).select("frame_name", *RECORD_COLUMNS)


CASES_SPLIT_BY_FIELDS_SQL = f"""
    SELECT frame_name, {RECORD_COLUMNS_SQL} FROM (
        SELECT 'master_records1' AS frame_name, record_id, note FROM master_records
        UNION ALL BY NAME
        SELECT 'master_records2' AS frame_name, * EXCLUDE (record_id, note) FROM master_records)"""


def collection_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split master and replica into closed and other cases, then write and aggregate each split."""
    ctx = RunContext(spark, data_dir, "fan_out")

    def split_by_status(cases: DataFrame, name: str) -> dict[str, DataFrame]:
        names = f"{name}_closed", f"{name}_rest"
        return sets.split_rows(cases, {"case_status": {"=": "closed"}}, names)

    def compute_totals(cases: DataFrame) -> DataFrame:
        return cases.agg(
            count("*").alias("row_count"), F.sum("amount").alias("total_amount")
        )

    tables = {name: ctx.load(f"{name}_records") for name in ("master", "replica")}
    projected = map_frames(
        tables, lambda df: df.select("record_id", "case_status", "amount")
    )
    stored = write_collection(
        flat_map_frames(projected, split_by_status), ctx.folder("cases")
    )
    names = [
        "master_closed",
        "master_rest",
        "replica_closed",
        "replica_rest",
        "unknown",
    ]
    selected = {
        name: select_frame(stored, name, projected["master"].schema) for name in names
    }
    return stack_frames(map_frames(selected, compute_totals))


TOTALS_PER_FRAME_SQL = """
    WITH cases AS (
        SELECT name || if(case_status = 'closed', '_closed', '_rest') AS frame_name, name, amount
        FROM (SELECT 'master' AS name, case_status, amount FROM master_records
              UNION ALL SELECT 'replica', case_status, amount FROM replica_records)),
    picked AS (
        SELECT unnest(['master_closed', 'master_rest', 'replica_closed', 'replica_rest', 'unknown'])
            AS frame_name)
    SELECT frame_name, count(name) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM picked LEFT JOIN cases USING (frame_name) GROUP BY frame_name"""
