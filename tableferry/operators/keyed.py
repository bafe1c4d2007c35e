"""Deduplicate and select rows by key.

These operators use aggregations rather than window functions, so skewed keys are partially
aggregated within each task before the shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, lit, max_by, struct

from tableferry.functions.paths import as_list, column, columns


def has_non_null_keys(keys: str | Iterable[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    keys = as_list(keys)
    if not keys:
        raise ValueError("need at least one key column")
    return reduce(operator.and_, (column(key).isNotNull() for key in keys))


def build_lookup_table(
    frame: DataFrame, keys: str | Iterable[str], /, **values: Column
) -> DataFrame:
    """Aggregate to one row per fully non-null key, for use as the lookup side of a skewed join.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and an
    aggregate on the join keys would reuse its existing partitioning. Grouping by a struct of the
    keys forces the join to reshuffle this side, which is cheap after aggregation.
    """
    keys = as_list(keys)
    key_struct = struct(*columns(keys)).alias("_key")
    rows = frame.where(has_non_null_keys(keys))
    if not values:
        return rows.select(key_struct).distinct().select("_key.*")
    aggregates = [value.alias(name) for name, value in values.items()]
    return rows.groupBy(key_struct).agg(*aggregates).select("_key.*", *columns(values))


def latest_per_key(
    frame: DataFrame, keys: str | Iterable[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``, ascending with nulls first."""
    keys = as_list(keys)
    sort_key = struct(
        *(column(col) if isinstance(col, str) else col for col in order_by)
    )
    latest = max_by(_non_key_struct(frame, keys), sort_key).alias("_row")
    rows = frame.groupBy(*columns(keys)).agg(latest)
    return rows.select(*columns(keys), "_row.*").select(*columns(frame.columns))


def split_by_key_uniqueness(
    frame: DataFrame, keys: str | Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique, fully non-null key and the rest, with a ``reject_reason``."""
    keys = as_list(keys)
    any_row = first(_non_key_struct(frame, keys)).alias("_row")
    groups = frame.where(has_non_null_keys(keys)).groupBy(*columns(keys))
    key_counts = groups.agg(count("*").alias("_n"), any_row)
    unique_rows = key_counts.where("_n = 1").select(*columns(keys), "_row.*")

    duplicate_keys = build_lookup_table(frame, keys, _n=count("*")).where("_n > 1")
    duplicate_rows = frame.join(duplicate_keys, keys, "left_semi")
    rejected_rows = frame.where(~has_non_null_keys(keys)).withColumn(
        "reject_reason", lit("null_key")
    )
    rejected_rows = rejected_rows.unionByName(
        duplicate_rows.withColumn("reject_reason", lit("repeated_key"))
    )
    return unique_rows.select(*columns(frame.columns)), rejected_rows


def versions_as_of(
    versions: DataFrame,
    keys: str | Iterable[str],
    time_column: str,
    cutoff: Column | int,
) -> DataFrame:
    """Return each key's latest versions at or before ``cutoff``, including ties."""
    keys = as_list(keys)
    candidates = versions.where(column(time_column) <= cutoff)
    latest_times = build_lookup_table(
        candidates, keys, **{time_column: F.max(column(time_column))}
    )
    return candidates.join(latest_times, [*keys, time_column], "left_semi").select(
        *columns(versions.columns)
    )


def _non_key_struct(frame: DataFrame, keys: list[str]) -> Column:
    return struct(*columns(name for name in frame.columns if name not in keys))
