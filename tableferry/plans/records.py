"""Plans that apply user-defined Python functions to records."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.functions import variants
from tableferry.operators import records
from tableferry.operators.errors import ERROR_COLUMN
from tableferry.operators.records import Record
from tableferry.plans.sql_fragments import MESSAGES_CTES, number
from tableferry.plans.tables import load_with_partition_hint, load_valid_messages

CHECKSUM_SCHEMA = "object_key string, content_sha256 string, partition_index int, row_in_partition bigint"


def amount_per_risk_point(case: Record) -> Record | None:
    """Add ``per_point`` and set ``note`` to null. Return None if the case has no status."""
    if case["case_status"] is None:
        return None
    return case | {
        "per_point": float(case["amount"]) / case["risk_score"],
        "note": None,
    }


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's amount per risk point in Python, keeping failures as error records."""
    columns = ["record_id", "case_status", "risk_score", "amount", "note"]
    cases = load_with_partition_hint(spark, data_dir, "master_records").select(*columns)
    schema = f"{cases.schema.toDDL()}, per_point double"
    rated = records.map_records(cases, amount_per_risk_point, schema)
    return rated.select(*columns, "per_point", f"{ERROR_COLUMN}.error_kind")


RATED_CASES_SQL = """
    SELECT record_id, case_status, risk_score, amount, if(failure IS NULL, NULL, note) AS note,
           if(failure IS NULL, amount::DOUBLE / risk_score, NULL) AS per_point,
           failure AS error_kind
    FROM (SELECT *, CASE WHEN case_status IS NULL THEN 'empty'
                         WHEN amount IS NULL OR coalesce(risk_score, 0) = 0 THEN 'raised'
                    END AS failure
          FROM master_records)"""


def is_low_level(message: Record) -> bool:
    """Return whether ``100 / level`` is greater than 5."""
    if isinstance(message["level"], bool):
        raise TypeError("a level is a number")
    return 100 / message["level"] > 5


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter for low ``level`` values with a Python predicate. Zero produces an error record."""
    level = variants.get_member(col("body"), "level").alias("level")
    messages = load_valid_messages(spark, data_dir).select("message_id", level)
    return records.filter_records(messages, is_low_level).select(
        "message_id",
        variants.project(col("level"), "double").alias("level"),
        col(ERROR_COLUMN).isNotNull().alias("is_error"),
    )


LOW_LEVELS_SQL = f"""
    WITH {MESSAGES_CTES}
    SELECT message_id, {number("doc->'$.level'")} AS level, level = 0 AS is_error
    FROM parsed WHERE level >= 0 AND level < 20"""


def checksums(partition_index: int, objects: Iterable[Record]) -> Iterator[Record]:
    """Yield each object's SHA-256 checksum and its position in the partition."""
    for position, record in enumerate(objects):
        content = record["content_bytes"]
        yield {
            "object_key": record["object_key"],
            "content_sha256": (
                None if content is None else hashlib.sha256(content).hexdigest()
            ),
            "partition_index": partition_index,
            "row_in_partition": position,
        }


def map_partitions_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum the stored objects with a Python function that runs once per partition."""
    objects = load_with_partition_hint(spark, data_dir, "stored_objects")
    objects = objects.select("object_key", "content_bytes")
    return records.map_partitions(objects, checksums, CHECKSUM_SCHEMA, with_index=True)


def split_uris(trials: Iterable[Record]) -> Iterator[Record]:
    """Yield the scheme and host of each trial's clip URI, skipping trials with no remote clip."""
    uri_pattern = re.compile(r"([a-z0-9]+)://([^/]*)")
    for trial in trials:
        if match := uri_pattern.match(trial["video_file"] or ""):
            yield {"id": trial["id"], "scheme": match[1], "host": match[2]}


def clip_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each clip's URI scheme and host, compiling the regex once per partition."""
    trials = load_with_partition_hint(spark, data_dir, "trial_assets").select(
        "id", "video_file"
    )
    return records.map_partitions(
        trials, split_uris, "id bigint, scheme string, host string"
    )


CLIP_HOSTS_SQL = """
    SELECT id, split_part(video_file, ':', 1) AS scheme, split_part(video_file, '/', 3) AS host
    FROM trial_assets WHERE regexp_matches(video_file, '^[a-z0-9]+://')"""


def case_label(
    prefix: str,
    record_id: int | None,
    created_at: datetime | None,
    updated_at: datetime | None,
) -> str:
    """Build a label such as ``case:17:2023-05-01:edited``, using ``?`` for a null ID or date."""
    is_edited = (
        created_at is not None and updated_at is not None and updated_at > created_at
    )
    case_id = "?" if record_id is None else record_id
    created_date = "?" if created_at is None else created_at.date()
    return f"{prefix}:{case_id}:{created_date}:{'edited' if is_edited else 'original'}"


def label_cases(cases: DataFrame, prefix: str) -> DataFrame:
    """Add a ``row_label`` column."""
    input_cols = ["record_id", "created_at", "updated_at"]
    return records.derive_column(
        cases, "row_label", partial(case_label, prefix), input_cols
    )


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the cases with a parameterised, user-defined transform."""
    cases = load_with_partition_hint(spark, data_dir, "master_records")
    cases = cases.select("record_id", "created_at", "updated_at")
    return records.apply_steps(cases, partial(label_cases, prefix="case"))


LABELLED_CASES_SQL = """
    SELECT record_id, created_at, updated_at,
           concat_ws(':', 'case', coalesce(record_id::VARCHAR, '?'),
                     coalesce(created_at::DATE::VARCHAR, '?'),
                     if(updated_at > created_at, 'edited', 'original')) AS row_label
    FROM master_records"""
