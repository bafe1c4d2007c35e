"""Row-level error handling: rejected rows are marked in the DataFrame instead of failing the job.

Errors are stored in the struct column ``_error``, which is null for valid rows. A failed row keeps
its values and its first error, and later steps skip it. Split out the errors before joins,
aggregations and writes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.functions.paths import columns

log = logging.getLogger(__name__)

ERROR_COLUMN = "_error"
ERROR_FIELDS = ("step_name", "info", "error_kind", "error_message", "refused_value")
ERROR_TYPE = StructType([StructField(name, StringType()) for name in ERROR_FIELDS])
STEP_COUNTS_SCHEMA = (
    "step_no int, step_name string, rows_in bigint, stage_errors bigint, total_errors bigint,"
    " over_limit boolean"
)


@dataclass(frozen=True)
class Step:
    """A pipeline step that may reject rows.

    Attributes:
        info: A label included in the step's error records.
        stage_limit: Maximum number of rows that may fail in this step, or None for no limit.
        total_limit: Maximum number of rows that may fail up to and including this step, or None.
    """

    name: str
    info: str = ""
    stage_limit: int | None = None
    total_limit: int | None = None


class StepCounts(NamedTuple):
    """A step's counts of valid input rows, errors in the step, and cumulative errors."""

    step_no: int
    step_name: str
    rows_in: int
    stage_errors: int
    total_errors: int
    over_limit: bool


class ErrorLimitExceeded(RuntimeError):
    """Raised when a step exceeds an error limit. ``counts`` holds the counts for all steps."""

    def __init__(self, counts: Sequence[StepCounts]):
        failed_step = next(step for step in counts if step.over_limit)
        super().__init__(
            f"step {failed_step.step_name!r} is over its error limit: {failed_step.stage_errors} rows failed "
            f"in it, {failed_step.total_errors} so far"
        )
        self.counts = list(counts)


def data_columns(frame: DataFrame) -> list[str]:
    """Return the column names, excluding the error column."""
    return [name for name in frame.columns if name != ERROR_COLUMN]


def get_error_column(frame: DataFrame) -> Column:
    """Return the error column, or a typed null if the DataFrame doesn't have one yet."""
    return (
        col(ERROR_COLUMN)
        if ERROR_COLUMN in frame.columns
        else lit(None).cast(ERROR_TYPE)
    )


def mark_errors(
    frame: DataFrame,
    step: Step,
    message: Column,
    refused_value: Column | None = None,
    kind: str = "invalid",
) -> DataFrame:
    """Mark valid rows as failed where ``message`` is not null.

    A step that overwrites a field passes the original text as ``refused_value``. Existing errors
    without a value are backfilled with it, so the original is preserved for those rows too.
    """
    value = lit(None) if refused_value is None else refused_value
    error = struct(lit(step.name), lit(step.info), lit(kind), message, value)
    new_error = when(message.isNotNull(), error.cast(ERROR_TYPE))
    existing_error = get_error_column(frame)
    if refused_value is not None and ERROR_COLUMN in frame.columns:
        existing_error = existing_error.withField(
            "refused_value", coalesce(existing_error["refused_value"], value)
        )
    return frame.withColumn(ERROR_COLUMN, coalesce(existing_error, new_error))


def require(frame: DataFrame, condition: Column, step: Step, message: str) -> DataFrame:
    """Mark valid rows as failed where ``condition`` is false or null."""
    return mark_errors(frame, step, when(~condition.eqNullSafe(True), message))


def split_errors(
    frame: DataFrame, input_columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and error records, each holding its failed row as ``input_record``."""
    error = get_error_column(frame)
    record = struct(*columns(input_columns or data_columns(frame))).alias(
        "input_record"
    )
    error_fields = [error[name].alias(name) for name in ERROR_FIELDS]
    valid_rows = frame.where(error.isNull()).drop(ERROR_COLUMN)
    return valid_rows, frame.where(error.isNotNull()).select(*error_fields, record)


def count_errors(frame: DataFrame, steps: Sequence[Step]) -> list[StepCounts]:
    """Count errors per step in a single pass. ``steps`` must list every applied step in order."""
    counts_by_step = dict(
        frame.groupBy(get_error_column(frame)["step_name"]).count().collect()
    )
    names = [step.name for step in steps]
    if len(set(names)) != len(names) or set(counts_by_step) - {None, *names}:
        raise ValueError(
            f"list each step once; errors came from {set(counts_by_step) - {None}}"
        )
    row_count = sum(counts_by_step.values())
    total_errors = 0
    counts = []
    for step_no, step in enumerate(steps, start=1):
        rows_in = row_count - total_errors
        stage_errors = counts_by_step.get(step.name, 0)
        total_errors += stage_errors
        over_limit = _exceeds_limit(stage_errors, step.stage_limit) or _exceeds_limit(
            total_errors, step.total_limit
        )
        counts.append(
            StepCounts(
                step_no, step.name, rows_in, stage_errors, total_errors, over_limit
            )
        )
    return counts


def check_limits(frame: DataFrame, steps: Sequence[Step]) -> list[StepCounts]:
    """Return error counts per step, raising ``ErrorLimitExceeded`` if any step exceeds a limit."""
    counts = count_errors(frame, steps)
    log.info(
        "errors per step: %s", {step.step_name: step.stage_errors for step in counts}
    )
    if any(step.over_limit for step in counts):
        raise ErrorLimitExceeded(counts)
    return counts


def write_with_error_limits(
    frame: DataFrame, steps: Sequence[Step], write: Callable[[DataFrame], object]
) -> list[StepCounts]:
    """Write the valid rows, or raise ``ErrorLimitExceeded`` before anything is written.

    The DataFrame is evaluated twice, to count and to write. Materialize it first if that is
    expensive or if its steps are non-deterministic.
    """
    counts = check_limits(frame, steps)
    valid_rows, _ = split_errors(frame)
    write(valid_rows)
    return counts


def _exceeds_limit(count: int, limit: int | None) -> bool:
    return limit is not None and count > limit
