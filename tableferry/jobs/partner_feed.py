"""Merge delimited partner files into the replica of the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.functions.delimited import TIME_PATTERN, DATE_PATTERN, DelimitedFormat
from tableferry.functions.types import as_schema
from tableferry.jobs.sync import ACTION, upsert_rows, with_retained
from tableferry.operators.keyed import latest_per_key
from tableferry.session import run_concurrently
from tableferry.sources.stored_table import StoredTable, require_separate_quarantine
from tableferry.sources.text_files import parse_delimited_lines

SOURCE_LINE_COLUMN = "source_line_id"

PARTNER_FORMAT = DelimitedFormat(
    schema=(
        "record_id bigint NOT NULL, updated_at timestamp_ntz, case_status string,"
        " amount decimal(10,2), note string"
    ),
    separator="|",
    header=True,
    patterns={
        "record_id": "[0-9]{1,18}",
        "updated_at": f"{DATE_PATTERN} {TIME_PATTERN}",
    },
)


def merge_feed(
    lines: DataFrame,
    target: StoredTable,
    quarantine: StoredTable,
    feed_format: DelimitedFormat = PARTNER_FORMAT,
    key: str = "record_id",
) -> DataFrame:
    """Upsert the latest valid line per key, ordered by ``received_at`` and then ``line_id``.

    Columns in the feed format are overwritten, even with nulls; other columns are preserved. The
    quarantine is overwritten with the rejected lines, each with its file, line number and reason.
    Returns the stored target with ``sync_action`` and the ``source_line_id`` that wrote each row.
    """
    require_separate_quarantine(target, quarantine)
    accepted, rejected = parse_delimited_lines(lines, feed_format, parse_once=True)
    fields = as_schema(feed_format.schema).names
    updates = accepted.select(
        *fields, "received_at", col("line_id").alias(SOURCE_LINE_COLUMN)
    )
    latest = latest_per_key(updates, key, "received_at", SOURCE_LINE_COLUMN).drop(
        "received_at"
    )
    if not target.exists:
        raise FileNotFoundError(f"there is no table at {target.path}")
    affected_rows, unaffected_partitions, latest = target.affected_by(latest, key)
    merged = upsert_rows(affected_rows, latest, key, [SOURCE_LINE_COLUMN])
    stored, _ = run_concurrently(
        target.spark,
        lambda: target.replace(
            merged,
            audit_columns=[SOURCE_LINE_COLUMN, ACTION],
            spared=unaffected_partitions,
        ),
        lambda: quarantine.replace(rejected),
    )
    return with_retained(stored, target, unaffected_partitions)
