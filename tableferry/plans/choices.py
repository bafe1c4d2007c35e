"""Schema profiling and choice (mixed-type) resolution for device messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, when

from tableferry.functions import variants
from tableferry.functions.types import as_schema
from tableferry.operators import flatten, profile
from tableferry.operators.resolve import (
    make_struct_from_raw_json,
    resolve_choice,
    resolve_values,
)
from tableferry.operators.unbox import json_objects
from tableferry.plans.sql_fragments import (
    DISTINCT_MESSAGES_CTES,
    MESSAGES_CTES,
    kind,
    number,
    text,
    long_or_null,
)
from tableferry.plans.tables import load, load_with_partition_hint, load_valid_messages
from tableferry.plans.workbench import RunContext
from tableferry.sources.catalog import register_table, table_schema
from tableferry.sources.files import write_stacked_tables

SAMPLE_RATIO = 0.1
SAMPLE_SEED = 1

_LEVEL = "doc->'$.level'"


def _fields(spark: SparkSession, data_dir: str, **paths: str) -> DataFrame:
    """Select each valid message's ID and the given payload fields as variant columns."""
    body = col("body")
    columns = {
        name: variants.get_member(body, *path.split("."))
        for name, path in paths.items()
    }
    return (
        load_valid_messages(spark, data_dir)
        .withColumns(columns)
        .select("message_id", *columns)
    )


def _to_integer(value: str, sql_type: str) -> str:
    return rf"""CASE {kind(value)}
        WHEN 'long' THEN TRY_CAST({long_or_null(value)} AS {sql_type})
        WHEN 'double' THEN TRY_CAST(trunc({number(value)}) AS {sql_type})
        WHEN 'boolean' THEN (({value})::VARCHAR = 'true')::{sql_type}
        ELSE TRY_CAST(regexp_extract({text(value)}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS {sql_type})
        END"""


def _to_double(value: str) -> str:
    number_pattern = r"'^[\s\v]*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)[\s\v]*$'"
    return f"""CASE {kind(value)}
        WHEN 'boolean' THEN (({value})::VARCHAR = 'true')::DOUBLE
        WHEN 'string' THEN TRY_CAST(regexp_extract({text(value)}, {number_pattern}, 1) AS DOUBLE)
        ELSE {number(value)} END"""


def resolve_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``level`` to long, regardless of its source type."""
    return resolve_choice(
        _fields(spark, data_dir, level="level"), [("level", "cast:long")]
    )


CAST_LEVELS_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, {_to_integer(_LEVEL, "BIGINT")} AS level FROM parsed WHERE doc IS NOT NULL"""


def resolve_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ``level`` to long and ``build`` to string; values of other types become null."""
    messages = _fields(spark, data_dir, level="level", build="device.os.build")
    return resolve_choice(
        messages, [("level", "project:long"), ("build", "project:string")]
    )


PROJECTED_FIELDS_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, {long_or_null(_LEVEL)} AS level, {text("doc->'$.device.os.build'")} AS build
    FROM parsed WHERE doc IS NOT NULL"""


def resolve_make_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``level`` into one column per source type, without casting its values."""
    messages = load_with_partition_hint(spark, data_dir, "device_messages")
    resolved = make_struct_from_raw_json(messages, "payload", "level", into="level")
    level = col("level")
    branches = resolved.schema["level"].dataType.names
    return resolved.select(
        "message_id",
        coalesce(*(when(level[name].isNotNull(), name) for name in branches)).alias(
            "branch"
        ),
        *(level[name].alias(f"level_{name}") for name in branches),
    )


def resolve_match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payload fields to the types declared in a catalog table's schema."""
    ctx = RunContext(spark, data_dir, "match_catalog")
    database = ctx.new_database()
    table = "device_health"
    schema = as_schema("uptime bigint, battery int, level double")
    register_table(spark, database, table, schema, ctx.folder(table))

    field_names = table_schema(spark, database, table).names
    messages = _fields(spark, data_dir, **{name: name for name in field_names})
    return resolve_choice(
        messages, default="match_catalog", database=database, table=table
    )


DEVICE_HEALTH_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, {_to_integer("doc->'$.uptime'", "BIGINT")} AS uptime,
           {_to_integer("doc->'$.battery'", "INT")} AS battery, {_to_double(_LEVEL)} AS level
    FROM parsed WHERE doc IS NOT NULL"""


def resolve_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all payload paths with mixed types and cast their values to double."""
    messages = load_valid_messages(spark, data_dir)
    return resolve_values(messages, "body", default="cast:double", keep=["message_id"])


RESOLVED_VALUES_SQL = f"""
    WITH RECURSIVE {MESSAGES_CTES},
    paths AS (
        SELECT doc_no, id, kind, value, key AS path FROM nodes WHERE parent = 0
        UNION ALL
        SELECT n.doc_no, n.id, n.kind, n.value, p.path || '.' || n.key
        FROM paths p JOIN nodes n ON n.doc_no = p.doc_no AND n.parent = p.id
        WHERE p.kind = 'struct')
    SELECT message_id, path AS field_path, kind AS source_type, {_to_double("value")} AS resolved
    FROM paths JOIN parsed USING (doc_no) WHERE kind <> 'null'
    QUALIFY count(DISTINCT kind) OVER (PARTITION BY path) > 1"""


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed types and their counts for every payload path, at any depth."""
    return profile.profile_schema(load_valid_messages(spark, data_dir), "body")


PAYLOAD_PROFILE_SQL = f"""
    WITH RECURSIVE {MESSAGES_CTES},
    steps AS (
        SELECT *, if(regexp_full_match(key, '[A-Za-z0-9_]+'), key,
                     '`' || replace(key, '`', '``') || '`') AS step
        FROM nodes),
    paths AS (
        SELECT doc_no, id, kind, step AS path FROM steps WHERE parent = 0
        UNION ALL
        SELECT n.doc_no, n.id, n.kind, p.path || if(p.kind = 'array', '[]', '.' || n.step)
        FROM paths p JOIN steps n ON n.doc_no = p.doc_no AND n.parent = p.id)
    SELECT path AS field_path, kind AS field_type, count(*) AS value_count,
           count(DISTINCT doc_no) AS record_count,
           count(*) FILTER (kind <> 'null') OVER (PARTITION BY path) > 1 AS is_choice
    FROM paths GROUP BY path, kind"""


def infer_schema_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer payload fields and types from a 10% random sample of the messages."""
    sample = load(spark, data_dir, "device_messages").sample(SAMPLE_RATIO, SAMPLE_SEED)
    return profile.estimate_fields(
        json_objects(sample, "payload"), "payload", SAMPLE_RATIO
    )


def relationalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one child table per payload array and return the array elements."""
    ctx = RunContext(spark, data_dir, "json_tables")
    messages = ctx.load("device_messages").select("message_id", "payload")
    records = json_objects(messages.distinct(), "payload")
    tables = flatten.relationalize_json(records, "payload", "message_id")
    stored = write_stacked_tables(tables, "frame_name", ctx.folder("tables"))
    return stored.where(col("frame_name") != flatten.ROOT_NAME).select(
        "frame_name",
        "message_id",
        array_join(col("positions").cast("array<string>"), ".").alias("positions"),
        col("val_type").alias("element_type"),
        variants.project(col("val"), "double").alias("number_value"),
        variants.project(col("val"), "string").alias("text_value"),
        "field_count",
    )


ARRAY_ELEMENTS_SQL = f"""
    WITH RECURSIVE {DISTINCT_MESSAGES_CTES},
    places AS (
        SELECT doc_no, id, kind, value, 'roottable_' || key AS name, []::VARCHAR[] AS indexes,
               false AS is_element
        FROM nodes WHERE parent = 0
        UNION ALL
        SELECT n.doc_no, n.id, n.kind, n.value,
               p.name || if(p.kind = 'struct', '_' || n.key, if(p.is_element, '_val', '')),
               if(p.kind = 'array', list_append(p.indexes, n.key), p.indexes), p.kind = 'array'
        FROM places p JOIN nodes n ON n.doc_no = p.doc_no AND n.parent = p.id)
    SELECT name AS frame_name, message_id, array_to_string(indexes, '.') AS positions,
           kind AS element_type, {number("value")} AS number_value, {text("value")} AS text_value,
           if(kind = 'struct', len(json_keys(value)), NULL)::INT AS field_count
    FROM places JOIN parsed USING (doc_no) WHERE is_element"""
