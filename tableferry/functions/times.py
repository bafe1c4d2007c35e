"""Timestamp helpers independent of the session time zone. ``timestamp_ntz`` values are UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    dayofmonth,
    hour,
    lit,
    minute,
    month,
    second,
    timestamp_add,
    to_date,
    unix_date,
    unix_micros,
    year,
)

SECONDS_PER_DAY = 86_400

_INGESTION_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
}


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), utc_literal(datetime(1970, 1, 1))
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return to_utc_ntz(current_timestamp())


def day_bounds(start_date: date, end_date: date) -> tuple[datetime, datetime]:
    """Return the half-open ``[start, end)`` datetime bounds of an inclusive date range."""
    return datetime.combine(start_date, time()), datetime.combine(
        end_date + timedelta(1), time()
    )


def within_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on the raw column to allow predicate pushdown."""
    start, end = day_bounds(start_date, end_date)
    return (timestamp >= utc_literal(start)) & (timestamp < utc_literal(end))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    days = unix_date(to_date(timestamp)).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def ingestion_columns(
    granularity: str, timestamp: Column | None = None
) -> dict[str, Column]:
    """Build ``ingest_year``, ``ingest_month``, etc. down to ``granularity``, for ``withColumns``.

    ``timestamp`` defaults to the current time. Pass a column from the data to keep the result
    deterministic when a batch is reprocessed.
    """
    units = list(_INGESTION_PARTS)
    if granularity not in units:
        raise ValueError(f"granularity must be one of {units}, got {granularity!r}")
    timestamp = utc_now() if timestamp is None else timestamp
    selected_units = units[: units.index(granularity) + 1]
    return {
        f"ingest_{unit}": _INGESTION_PARTS[unit](timestamp) for unit in selected_units
    }
