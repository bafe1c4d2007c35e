"""Operators for inspecting intermediate records without changing a job's output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tableferry.functions.paths import as_list, columns
from tableferry.sources.files import write_files


def preview(
    df: DataFrame, num_rows: int = 20, order_by: str | Iterable[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows, optionally sorted. Each task keeps only its top rows."""
    sort_cols = columns(as_list(order_by))
    return (df.orderBy(*sort_cols) if sort_cols else df).limit(num_rows)


def tap_first(
    df: DataFrame, path: str, num_rows: int, order_by: str | Iterable[str] = ()
) -> DataFrame:
    """Write the first ``num_rows`` rows to a new directory as JSON and return ``df`` unchanged."""
    write_files(preview(df, num_rows, order_by), path, "json")
    return df


def tap_sample(
    df: DataFrame, path: str, probability: float, seed: int = 0
) -> DataFrame:
    """Write a random sample of rows to a new directory as JSON and return ``df`` unchanged."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, got {probability}")
    write_files(df.sample(fraction=float(probability), seed=seed), path, "json")
    return df
