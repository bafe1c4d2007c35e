"""Reshaping the nested trial reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tableferry.functions.arrays import (
    explode_with_index,
    named_struct,
    replace_element,
)
from tableferry.functions.times import utc_literal
from tableferry.operators import fields, flatten, mapping
from tableferry.operators.collection import stack_frames
from tableferry.plans.tables import load
from tableferry.plans.workbench import RunContext
from tableferry.session import materialize
from tableferry.sources.files import write_collection, write_files


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each report's ID, tags, model and build, preserving the nested structure."""
    paths = ["report_id", "rig.model", "rig.os.build", "tag_list"]
    return fields.select_fields(load(spark, data_dir, "trial_reports"), paths)


SELECTED_FIELDS_SQL = """
    SELECT report_id,
           CASE WHEN rig NOTNULL THEN {
               model: rig.model, os: CASE WHEN rig.os NOTNULL THEN {build: rig.os.build} END
           } END AS rig,
           tag_list
    FROM trial_reports"""


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop personal data and large fields, including those nested in ``rig`` and ``phases``."""
    top_level = ["reviewer", "tag_list", "attrs", "sensor_frame"]
    nested = ["rig.serial_no", "rig.os.build", "phases.remark", "phases.marks"]
    return fields.drop_fields(
        load(spark, data_dir, "trial_reports"), top_level + nested
    )


REMAINING_FIELDS_SQL = """
    SELECT report_id, trial_id, device_id, finished_at,
           CASE WHEN rig NOTNULL THEN {
               model: rig.model, lang: rig.lang,
               os: CASE WHEN rig.os NOTNULL THEN {os_name: rig.os.os_name} END
           } END AS rig,
           [CASE WHEN p NOTNULL THEN {
               phase_name: p.phase_name, duration_ms: p.duration_ms, passed: p.passed
            } END FOR p IN phases] AS phases
    FROM trial_reports"""


def rename_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename a column and a nested field, and move the OS name to a top-level column."""
    return (
        load(spark, data_dir, "trial_reports")
        .transform(fields.rename_field, "finished_at", "ended_at")
        .transform(fields.rename_field, "rig.lang", "rig.locale")
        .transform(fields.rename_field, "rig.os.os_name", "platform")
        .select("report_id", "ended_at", "platform", "rig")
    )


RENAMED_FIELDS_SQL = """
    SELECT report_id, finished_at AS ended_at, r.rig.os.os_name AS platform,
           CASE WHEN rig NOTNULL THEN {
               model: rig.model, locale: rig.lang, serial_no: rig.serial_no,
               os: CASE WHEN rig.os NOTNULL THEN {build: rig.os.build} END
           } END AS rig
    FROM trial_reports r"""


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the reports to a target schema by renaming, casting and restructuring fields."""
    mappings = [
        ("REPORT_ID", "report_key"),
        ("trial_id", "trial_ref", "string"),
        ("finished_at", "finished_on", "date"),
        ("Rig.Model", "device.model"),
        ("rig.os.build", "string", "device.build", "int"),
        ("rig.colour", "colour", "string"),
    ]
    return mapping.apply_mapping(load(spark, data_dir, "trial_reports"), mappings)


MAPPED_REPORTS_SQL = r"""
    SELECT report_id AS report_key, trial_id::VARCHAR AS trial_ref,
           finished_at::DATE AS finished_on,
           {model: rig.model,
            build: TRY_CAST(regexp_extract(rig.os.build, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)
           } AS device,
           NULL::VARCHAR AS colour
    FROM trial_reports"""


def drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports without their all-null fields and return each field's non-null count."""
    ctx = RunContext(spark, data_dir, "drop_nulls")
    reports = ctx.load("trial_reports")
    counts = materialize(fields.count_non_null_values(reports), "value_counts")
    pruned = fields.drop_null_fields(reports, counts)
    if (
        pruned.columns
    ):  # Empty input drops every column, and Parquet requires at least one.
        write_files(pruned, ctx.folder("reports"), "parquet")
    return counts.withColumn("dropped", col("non_null_count") == 0)


VALUES_PER_FIELD_SQL = """
    WITH plain AS (
        SELECT * EXCLUDE (rig, phases), rig.model AS "rig.model", rig.lang AS "rig.lang",
               rig.serial_no AS "rig.serial_no", rig.os.os_name AS "rig.os.os_name",
               rig.os.build AS "rig.os.build"
        FROM trial_reports),
    elements AS (SELECT p.* FROM (SELECT unnest(phases) AS p FROM trial_reports)),
    counts AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM plain) ON COLUMNS(*)
        UNION ALL
        SELECT 'phases.' || name, value
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM elements) ON COLUMNS(*)))
    SELECT name AS field_path, value AS non_null_count, value = 0 AS dropped FROM counts"""


def unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``rig`` struct into top-level columns, leaving array columns unchanged."""
    return flatten.unnest(
        load(spark, data_dir, "trial_reports").drop("attrs", "sensor_frame")
    )


FLAT_REPORTS_SQL = """
    SELECT * EXCLUDE (rig, phases, tag_list, attrs, sensor_frame), rig.model AS rig_model,
           rig.lang AS rig_lang, rig.serial_no AS rig_serial_no, rig.os.os_name AS rig_os_os_name,
           rig.os.build AS rig_os_build, phases, tag_list
    FROM trial_reports"""


def relationalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports as a root table plus one child table per array, and return their union."""
    ctx = RunContext(spark, data_dir, "relationalize")
    tables = flatten.relationalize(ctx.load("trial_reports"), "report_id")
    stored = write_collection(tables, ctx.folder("tables"))
    index_expr = "index AS item_index"
    phase_columns = ["phase_name", "duration_ms", "passed"]
    projections = {
        "roottable": ["rig_model AS model"],
        "roottable_phases": [
            index_expr,
            *(f"val_{name} AS {name}" for name in phase_columns),
        ],
        "roottable_phases_marks": [
            index_expr,
            "index_1 AS parent_index",
            "val AS mark",
        ],
        "roottable_tag_list": [index_expr, "val AS tag"],
    }
    frames = {
        name: stored[name].selectExpr("report_id", *projections[name])
        for name in projections
    }
    key_columns = ["frame_name", "report_id", "parent_index", "item_index"]
    return stack_frames(frames).select(
        *key_columns, "model", *phase_columns, "mark", "tag"
    )


LINKED_TABLES_SQL = """
    WITH phase_rows AS (
        SELECT report_id, unnest(phases) AS p, (generate_subscripts(phases, 1) - 1)::INT AS place
        FROM trial_reports)
    SELECT 'roottable' AS frame_name, report_id, NULL::INT AS parent_index, NULL::INT AS item_index,
           rig.model
    FROM trial_reports
    UNION ALL BY NAME
    SELECT 'roottable_phases' AS frame_name, report_id, place AS item_index, p.phase_name,
           p.duration_ms, p.passed
    FROM phase_rows
    UNION ALL BY NAME
    SELECT 'roottable_phases_marks' AS frame_name, report_id, place AS parent_index,
           (generate_subscripts(p.marks, 1) - 1)::INT AS item_index, unnest(p.marks) AS mark
    FROM phase_rows
    UNION ALL BY NAME
    SELECT 'roottable_tag_list' AS frame_name, report_id,
           (generate_subscripts(tag_list, 1) - 1)::INT AS item_index, unnest(tag_list) AS tag
    FROM trial_reports"""


def replace_array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each report's second phase except its duration, then explode phases with indexes."""
    reports = load(spark, data_dir, "trial_reports")
    phases = col("phases")
    phase_schema = reports.schema["phases"].dataType.elementType
    duration = get(phases, 1)["duration_ms"]
    redacted = named_struct(
        phase_schema, phase_name=lit("redacted"), duration_ms=duration
    )
    exploded = explode_with_index(
        replace_element(phases, 1, redacted), "item_index", "phase"
    )
    phase_columns = ["phase.phase_name", "phase.duration_ms", "phase.passed"]
    return reports.select("report_id", exploded).select(
        "report_id", "item_index", *phase_columns
    )


REDACTED_PHASES_SQL = """
    SELECT report_id, item_index, if(item_index = 1, 'redacted', p.phase_name) AS phase_name,
           p.duration_ms, if(item_index = 1, NULL, p.passed) AS passed
    FROM (SELECT report_id, unnest(phases) AS p,
                 (generate_subscripts(phases, 1) - 1)::INT AS item_index
          FROM trial_reports)"""


def filter_and_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OS and microphone gain of English-language lab trials finished by 2024-03-01."""
    attrs = col("attrs")
    within_cutoff = col("finished_at") <= utc_literal(datetime(2024, 3, 1))
    return (
        load(spark, data_dir, "trial_reports")
        .where((attrs["site"] == "lab") & (col("rig.lang") == "en") & within_cutoff)
        .select(
            col("report_id").alias("report_key"),
            "rig.os.*",
            attrs["mic.gain"].alias("mic_gain"),
            lit("trial_reports").alias("source_name"),
        )
    )


LAB_REPORTS_SQL = """
    SELECT report_id AS report_key, rig.os.os_name, rig.os.build, attrs['mic.gain'] AS mic_gain,
           'trial_reports' AS source_name
    FROM trial_reports
    WHERE attrs['site'] = 'lab' AND rig.lang = 'en' AND finished_at <= '2024-03-01'"""
