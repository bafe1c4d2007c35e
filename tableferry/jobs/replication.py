"""Table replication using full loads and change data capture (CDC).

A change record has ``change_seq`` (its position in the log), ``committed_at``, ``captured_at``, an
``op`` of I, U or D, and the row's after image. The highest ``change_seq`` per key takes precedence.
The target stores it as ``last_seq`` and keeps tombstones for deleted keys, so changes may be late,
duplicated or out of order, and a stale change never restores a deleted row.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sha2, struct, to_json, when

from tableferry.functions.paths import as_list
from tableferry.functions.times import utc_literal
from tableferry.operators.joins import keep_missing
from tableferry.operators.keyed import has_non_null_keys, latest_per_key
from tableferry.session import run_concurrently
from tableferry.sources.stored_table import (
    BatchId,
    StoredTable,
    require_separate_quarantine,
)

log = logging.getLogger(__name__)

LOG_COLUMNS = ("change_seq", "committed_at", "captured_at", "op")
OPERATIONS = ("I", "U", "D")
LAST_SEQ_COLUMN = "last_seq"
RUN_COLUMN = "written_by_run"

_DELETED_COLUMN = "_deleted"
_TASK_KEY = "replication:task"


class StartType(StrEnum):
    """The start mode of a replication task run."""

    START = "start-replication"
    RESUME = "resume-processing"
    RELOAD = "reload-target"


class Replica:
    """A stored table that CDC changes are merged into by key.

    Only partitions that contain a changed key are rewritten, so partition a large replica by a
    column that clusters recent changes, such as the creation month.
    """

    def __init__(self, table: StoredTable, keys: str | Iterable[str]):
        self.table, self.keys = table, as_list(keys)

    def read(self) -> DataFrame:
        """Return non-deleted rows with ``last_seq``, which is null for rows that never changed."""
        return (
            _with_tracking_columns(self.table.read())
            .where(~col(_DELETED_COLUMN).eqNullSafe(True))
            .drop(_DELETED_COLUMN)
        )

    def screen(self, change_log: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the change log into valid changes and rejected ones with a ``reject_reason``."""
        has_keys = has_non_null_keys([*self.keys, "change_seq"])
        has_commit_time = (
            isnotnull("committed_at")
            if "committed_at" in change_log.columns
            else lit(True)
        )
        is_valid = (
            has_keys
            & has_commit_time
            & col("op").isNotNull()
            & col("op").isin(*OPERATIONS)
        )
        tracking_columns = {
            LAST_SEQ_COLUMN: col("change_seq").cast("bigint"),
            _DELETED_COLUMN: col("op") == "D",
        }
        reason = (
            when(~has_keys, "null_key")
            .when(~has_commit_time, "null_time")
            .otherwise("unknown_op")
        )
        return (
            change_log.where(is_valid).withColumns(tracking_columns).drop(*LOG_COLUMNS),
            change_log.where(~is_valid).withColumn("reject_reason", reason),
        )

    def apply(
        self,
        changes: DataFrame,
        state: Mapping[str, Any] | None = None,
        full_load: DataFrame | None = None,
    ) -> None:
        """Apply validated changes to the table's rows, or to a full load that replaces them."""
        if full_load is None:
            base_rows, unaffected_partitions, changes = self.table.affected_by(
                changes, self.keys
            )
        else:
            base_rows, unaffected_partitions = full_load, ()
        self.table.replace(
            self._merge(_with_tracking_columns(base_rows), changes),
            state,
            spared=unaffected_partitions,
        )

    def apply_batch(self, changes: DataFrame, batch: BatchId) -> None:
        """Apply a batch of validated changes, skipping it if it was already applied."""
        if not self.table.has_batch(batch):
            self.apply(changes, batch.as_state())

    def _merge(self, base_rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes into the base rows, keeping the highest sequence number per key.

        Rows that never changed may have duplicate keys, so they are only anti-joined against the
        changed keys and are not deduplicated.
        """
        is_unmodified = col(LAST_SEQ_COLUMN).isNull()
        # Prefer the stored row when sequence numbers tie, so replaying a change is a no-op.
        candidates = base_rows.where(~is_unmodified).withColumn("_stored", lit(True))
        candidates = candidates.unionByName(changes, allowMissingColumns=True)
        latest_rows = latest_per_key(
            candidates, self.keys, LAST_SEQ_COLUMN, "_stored"
        ).drop("_stored")
        unchanged_rows = keep_missing(
            base_rows.where(is_unmodified), changes, self.keys
        )
        return unchanged_rows.unionByName(latest_rows, allowMissingColumns=True)


def apply_change_log(
    change_log: DataFrame,
    target: Replica,
    start_time: datetime,
    quarantine: StoredTable,
) -> None:
    """Apply the changes committed at or after ``start_time``.

    The quarantine is overwritten with the rejected changes.
    """
    require_separate_quarantine(target.table, quarantine)
    changes, rejected = target.screen(_filter_committed_since(change_log, start_time))
    run_concurrently(
        quarantine.spark,
        lambda: target.apply(changes),
        lambda: quarantine.replace(rejected),
    )


def run_full_load(
    source: DataFrame, target: StoredTable, start_type: StartType | str
) -> None:
    """Run a full load without CDC, atomically overwriting the target with the source rows.

    Resuming loads only if no previous load completed.
    """
    start_type, previous_state = _validate_start_type(start_type, target)
    if start_type != StartType.RESUME or not previous_state:
        target.replace(source, {_TASK_KEY: _next_run_state(previous_state)})


def run_task(
    start_type: StartType | str,
    target: Replica,
    change_log: DataFrame,
    quarantine: StoredTable,
    source: DataFrame | None = None,
    start_time: datetime | None = None,
    captured_before: datetime | None = None,
) -> None:
    """Run a replication task that performs a full load followed by CDC.

    Starting or reloading requires ``source`` and ``start_time``; earlier changes are assumed to be
    in the full load. Resuming requires neither, as the checkpoint is committed atomically with the
    rows, and it reads only the changes captured since. ``captured_before`` stops a run early.
    """
    require_separate_quarantine(target.table, quarantine)
    start_type, previous_state = _validate_start_type(start_type, target.table)
    state = _next_run_state(previous_state)
    if start_type == StartType.RESUME:
        if "start_time" not in previous_state:
            raise ValueError(
                f"no task has started to follow a change log into {target.table.path}"
            )
        state, source = previous_state | state, None
    elif source is None or start_time is None:
        raise ValueError(f"{start_type} needs a source and a start time")
    else:
        state["start_time"] = start_time.isoformat()

    captured_at = col("captured_at")
    pending = _filter_committed_since(
        change_log, datetime.fromisoformat(state["start_time"])
    )
    if "resume_at" in state:
        pending = pending.where(
            captured_at >= utc_literal(datetime.fromisoformat(state["resume_at"]))
        )
    if captured_before is not None:
        pending = pending.where(captured_at < utc_literal(captured_before))
    # The next run rereads the watermark, since more changes may arrive with the same timestamp.
    if high_watermark := pending.agg(F.max(captured_at).cast("timestamp_ntz")).first()[
        0
    ]:
        state["resume_at"] = high_watermark.isoformat()

    changes, rejected = target.screen(pending)
    _append_new_rejects(rejected, quarantine)
    run_number = lit(state["run"])
    full_load = (
        None
        if source is None
        else _with_tracking_columns(source).withColumn(RUN_COLUMN, run_number)
    )
    target.apply(
        changes.withColumn(RUN_COLUMN, run_number), {_TASK_KEY: state}, full_load
    )
    log.info("replication into %s: %s", target.table.path, state)


def _validate_start_type(
    start_type: StartType | str, target: StoredTable
) -> tuple[StartType, dict]:
    """Validate the start type and return it with the target's previous task state."""
    start_type = StartType(start_type)
    previous_state = target.state.get(_TASK_KEY, {})
    if start_type == StartType.START and previous_state:
        raise ValueError(f"{target.path} has been loaded before; resume or reload it")
    return start_type, previous_state


def _next_run_state(previous_state: Mapping[str, Any]) -> dict[str, Any]:
    return {"run": previous_state.get("run", 0) + 1}


def _filter_committed_since(change_log: DataFrame, start_time: datetime) -> DataFrame:
    """Filter changes by commit time, keeping null timestamps so they can be quarantined."""
    committed_at = col("committed_at")
    return change_log.where(
        committed_at.isNull() | (committed_at >= utc_literal(start_time))
    )


def _append_new_rejects(rejected: DataFrame, quarantine: StoredTable) -> None:
    """Append rejected rows not yet quarantined, matching on a row hash since keys may be null."""
    row_hash = sha2(to_json(struct("*")), 256)
    existing_hashes = quarantine.read(rejected.schema).select(row_hash.alias("_digest"))
    new_rejects = keep_missing(
        rejected.withColumn("_digest", row_hash), existing_hashes, "_digest"
    )
    quarantine.append(new_rejects.drop("_digest"))


def _with_tracking_columns(df: DataFrame) -> DataFrame:
    """Add the CDC tracking columns if missing, as in a table that was never a replication target."""
    if _DELETED_COLUMN in df.columns:
        return df
    null_literal = lit(None)
    return df.withColumns(
        {
            LAST_SEQ_COLUMN: null_literal.cast("bigint"),
            _DELETED_COLUMN: null_literal.cast("boolean"),
        }
    )
