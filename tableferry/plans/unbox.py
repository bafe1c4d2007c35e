"""Plans that parse JSON, delimited text and Avro columns."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline_outer

from tableferry.functions.delimited import DelimitedFormat
from tableferry.operators import unbox
from tableferry.operators.errors import ERROR_COLUMN
from tableferry.operators.flatten import extract_scalars
from tableferry.plans.sql_fragments import (
    MESSAGES_CTES,
    PARTNER_FIELDS_CTE,
    number,
    text,
    long_or_null,
)
from tableferry.plans.tables import load_with_partition_hint
from tableferry.session import materialize

PAYLOAD_SCHEMA = (
    "kind string, uptime bigint, device struct<model: string, os: struct<name: string>>,"
    " tags array<variant>"
)
PARTNER_TEXT_FORMAT = DelimitedFormat(
    "record_id string, updated_at string, case_status string, amount string, note string",
    separator="|",
)
SENSOR_FRAME_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "SensorFrame",
        "fields": [
            {"name": "ticks", "type": "long"},
            {"name": "channel", "type": "string"},
            {"name": "gain", "type": ["null", "double"]},
        ],
    }
)


def _is_error() -> Column:
    return col(ERROR_COLUMN).isNotNull().alias("is_error")


def unbox_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse message payloads with an explicit schema, flagging malformed payloads as errors."""
    messages_df = load_with_partition_hint(spark, data_dir, "device_messages")
    return unbox.unbox_json(messages_df, "payload", PAYLOAD_SCHEMA).select(
        "message_id",
        _is_error(),
        "payload.kind",
        "payload.uptime",
        "payload.device.model",
        col("payload.device.os.name").alias("os_name"),
        array_size("payload.tags").alias("tag_count"),
    )


PAYLOAD_FIELDS_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, doc IS NULL AS is_error, {text("doc->'$.kind'")} AS kind,
           {long_or_null("doc->'$.uptime'")} AS uptime, {text("doc->'$.device.model'")} AS model,
           {text("doc->'$.device.os.name'")} AS os_name,
           if(json_type(doc->'$.tags') = 'ARRAY', json_array_length(doc->'$.tags'), NULL)::INT
               AS tag_count
    FROM parsed"""


def unbox_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize payloads as nested columns with an inferred schema and extract their scalars."""
    messages_df = load_with_partition_hint(spark, data_dir, "device_messages")
    typed_df = materialize(
        unbox.unbox_json_inferred(messages_df, "payload"), "typed_messages"
    )
    scalars = extract_scalars(col("payload"), typed_df.schema["payload"].dataType)
    return typed_df.select("message_id", _is_error(), inline_outer(scalars))


PAYLOAD_SCALARS_SQL = f"""
    WITH RECURSIVE {MESSAGES_CTES},
    places AS (
        SELECT doc_no, id, kind, ['.' || key] AS steps FROM nodes WHERE parent = 0
        UNION ALL
        SELECT n.doc_no, n.id, n.kind, list_append(steps, if(p.kind = 'array', '[]', '.' || n.key))
        FROM places p JOIN nodes n ON n.doc_no = p.doc_no AND n.parent = p.id),
    named AS MATERIALIZED (
        SELECT *, steps[-1] || if(count(DISTINCT kind) OVER (PARTITION BY steps) > 1,
                                  ':' || kind, '') AS step
        FROM places JOIN nodes USING (doc_no, id, kind) WHERE kind <> 'null'),
    paths AS (
        SELECT doc_no, id, kind, value, step[2:] AS path, []::VARCHAR[] AS indexes
        FROM named WHERE parent = 0
        UNION ALL
        SELECT n.doc_no, n.id, n.kind, n.value, path || step,
               if(p.kind = 'array', list_append(indexes, n.key), indexes)
        FROM paths p JOIN named n ON n.doc_no = p.doc_no AND n.parent = p.id)
    SELECT message_id, doc IS NULL AS is_error, path AS column_path,
           if(path IS NULL, NULL, coalesce(array_to_string(indexes, '.'), '')) AS positions,
           {long_or_null("value")} AS long_value,
           if(kind = 'double', {number("value")}, NULL) AS double_value,
           {text("value")} AS string_value,
           if(kind = 'boolean', value::VARCHAR = 'true', NULL) AS boolean_value
    FROM parsed
    LEFT JOIN (SELECT * FROM paths WHERE kind NOT IN ('struct', 'array')) USING (doc_no)"""


def unbox_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each partner line into five string fields, flagging malformed lines as errors."""
    lines_df = load_with_partition_hint(spark, data_dir, "partner_lines").where(
        col("line_no") != 1
    )
    parsed_df = unbox.unbox_csv(lines_df, "line_text", PARTNER_TEXT_FORMAT)
    return parsed_df.select("line_id", _is_error(), "line_text.*")


PARTNER_TEXT_FIELDS_SQL = f"""
    WITH {PARTNER_FIELDS_CTE}
    SELECT line_id, f IS NULL AS is_error, f[1] AS record_id, f[2] AS updated_at,
           f[3] AS case_status, f[4] AS amount, f[5] AS note
    FROM partner_fields"""


def unbox_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report's Avro sensor frame, flagging corrupt frames as errors."""
    reports_df = load_with_partition_hint(spark, data_dir, "trial_reports")
    sensor_frames_df = reports_df.select("report_id", "sensor_frame")
    decoded_df = unbox.unbox_avro(sensor_frames_df, "sensor_frame", SENSOR_FRAME_SCHEMA)
    return decoded_df.select("report_id", _is_error(), "sensor_frame.*")
