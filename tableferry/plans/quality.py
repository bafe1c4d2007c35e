"""Data quality plans: error collection, error thresholds and record sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.functions import variants
from tableferry.operators import errors, taps
from tableferry.operators.errors import Step
from tableferry.operators.unbox import unbox_json
from tableferry.plans.sql_fragments import MESSAGES_CTES, number
from tableferry.plans.tables import RECORD_COLUMNS, load, load_with_partition_hint
from tableferry.plans.workbench import RunContext
from tableferry.session import create_small_frame
from tableferry.sources.files import read_files

_LIMITS = {"stage_limit": 1_000, "total_limit": 2_000}
UNBOX = Step("unbox", "parse payload", **_LIMITS)
LEVEL = Step("level", "read level", **_LIMITS)
DEVICE = Step("device", "need device", **_LIMITS)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Flag messages with an unparseable payload, no numeric level or a null ``device_id``."""
    level = variants.project(variants.get_member(col("body"), "level"), "double")
    return (
        messages.transform(unbox_json, "payload", into="body", step=UNBOX)
        .transform(errors.require, level.isNotNull(), LEVEL, "level is not a number")
        .transform(
            errors.require, col("device_id").isNotNull(), DEVICE, "device_id is null"
        )
        .drop("body")
    )


_VALIDATION_CTES = f"""{MESSAGES_CTES},
    steps(step_no, step_name, info, error_message) AS (VALUES
        (1, 'unbox', 'parse payload', 'payload is not one JSON object with distinct keys'),
        (2, 'level', 'read level', 'level is not a number'),
        (3, 'device', 'need device', 'device_id is null')),
    checked AS (
        SELECT *, CASE WHEN doc IS NULL THEN 1 WHEN {number("doc->'$.level'")} IS NULL THEN 2
                       WHEN device_id IS NULL THEN 3 ELSE 4 END AS fails_at
        FROM parsed)"""


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error record per invalid message, with the failed step and the nested input."""
    validated = validate_messages(
        load_with_partition_hint(spark, data_dir, "device_messages")
    )
    _, failed = errors.split_errors(validated, ["message_id", "device_id", "payload"])
    return failed.select("step_name", "info", "error_message", "input_record")


FAILED_MESSAGES_SQL = f"""
    WITH {_VALIDATION_CTES}
    SELECT step_name, info, error_message,
           struct_pack(message_id, device_id, payload) AS input_record
    FROM checked JOIN steps ON fails_at = step_no"""


def error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages unless an error limit is exceeded. Always return per-step counts."""
    ctx = RunContext(spark, data_dir, "guarded")
    validated = validate_messages(
        load_with_partition_hint(spark, data_dir, "device_messages")
    )
    output = ctx.table("messages")
    try:
        counts = errors.write_with_error_limits(
            validated, [UNBOX, LEVEL, DEVICE], output.append
        )
    except errors.ErrorLimitExceeded as exc:
        counts = exc.counts
    report = create_small_frame(spark, counts, errors.STEP_COUNTS_SCHEMA)
    return report.withColumn("output_written", lit(output.exists))


ERRORS_PER_STEP_SQL = f"""
    WITH {_VALIDATION_CTES},
    counts AS (
        SELECT step_no, step_name,
               (SELECT count(*) FROM checked WHERE fails_at >= step_no) AS rows_in,
               (SELECT count(*) FROM checked WHERE fails_at = step_no) AS stage_errors,
               (SELECT count(*) FROM checked WHERE fails_at <= step_no) AS total_errors
        FROM steps)
    SELECT *, stage_errors > 1000 OR total_errors > 2000 AS over_limit,
           NOT bool_or(over_limit) OVER () AS output_written
    FROM counts"""


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 partner lines, ordered by ``line_id``."""
    return taps.preview(load(spark, data_dir, "partner_lines"), order_by="line_id")


FIRST_LINES_SQL = "SELECT * FROM partner_lines ORDER BY line_id LIMIT 20"


def tap_first_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100 partner lines to a side output and return all lines, flagging those."""
    ctx = RunContext(spark, data_dir, "tap_first")
    tap_dir = ctx.folder("tap")
    lines = taps.tap_first(ctx.load("partner_lines"), tap_dir, 100, order_by="line_id")
    return _flag_tapped(lines, tap_dir, "line_id").drop("received_at")


FIRST_LINES_FLAGGED_SQL = """
    SELECT * EXCLUDE (received_at), row_number() OVER (ORDER BY line_id) <= 100 AS tapped
    FROM partner_lines"""


def tap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write about 5% of replica rows to a side output and return all rows, flagging the sample."""
    ctx = RunContext(spark, data_dir, "tap_sample")
    cases = ctx.load("replica_records").select(*RECORD_COLUMNS)
    tap_dir = ctx.folder("tap")
    return _flag_tapped(taps.tap_sample(cases, tap_dir, 0.05), tap_dir, "record_id")


def _flag_tapped(df: DataFrame, tap_dir: str, join_key: str) -> DataFrame:
    tapped = read_files(df.sparkSession, tap_dir, "json", df.schema)
    flags = tapped.select(join_key, lit(True).alias("tapped"))
    return df.join(flags, join_key, "left").fillna(False, ["tapped"])
