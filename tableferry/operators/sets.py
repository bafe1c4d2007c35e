"""Row-level set operations: union, symmetric difference and split."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NullType, TimestampType

from tableferry.functions.choices import merge_schemas, widen_value
from tableferry.functions.paths import column, columns
from tableferry.functions.times import to_utc_ntz, utc_literal

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def union_frames(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames, matching fields by name at every nesting level.

    Missing fields are filled with null. Fields with conflicting types become choices, so no values
    are coerced.
    """
    dfs = [first, *others]
    merged_schema = reduce(merge_schemas, (df.schema for df in dfs))

    def align_schema(df: DataFrame) -> DataFrame:
        fields = {f.name: (column(f.name), f.dataType) for f in df.schema.toNullable()}
        null_field = (lit(None), NullType())
        return df.select(
            *(
                widen_value(*fields.get(f.name, null_field), f.dataType).alias(f.name)
                for f in merged_schema
            )
        )

    return reduce(lambda left, right: left.union(right), map(align_schema, dfs))


def symmetric_difference(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows found in exactly one DataFrame, with its name in ``only_in``.

    Columns match by name, nulls compare equal, and variants must be resolved first. One aggregation
    covers both directions, whereas two ``subtract`` calls would scan and shuffle each input twice.
    """
    tagged_df = left.withColumn("_side", lit(0)).unionByName(
        right.withColumn("_side", lit(1))
    )
    data_cols = columns(left.columns)
    grouped_df = tagged_df.groupBy(*data_cols).agg(
        F.min("_side").alias("_min"), F.max("_side").alias("_max")
    )
    only_in = when(col("_min") == 0, names[0]).otherwise(names[1]).alias("only_in")
    return grouped_df.where("_min = _max").select(only_in, *data_cols)


def split_rows(
    df: DataFrame,
    comparisons: Mapping[str, Mapping[str, Any]],
    names: tuple[str, str] = ("frame1", "frame2"),
) -> dict[str, DataFrame]:
    """Split rows into two named DataFrames: those that satisfy every comparison, and the rest.

    Comparisons are keyed by field path, e.g. ``{"a.size": {">": 10, "<": 20}}``. Rows for which a
    comparison is null go to the second DataFrame.
    """
    conditions = []
    for path, bounds in comparisons.items():
        for symbol, value in bounds.items():
            if symbol not in _COMPARISONS:
                raise ValueError(
                    f"comparison must be one of {list(_COMPARISONS)}, got {symbol!r}"
                )
            conditions.append(
                _COMPARISONS[symbol](*_comparison_operands(df, path, value))
            )
    predicate = reduce(operator.and_, conditions, lit(True))
    return {
        names[0]: df.where(predicate),
        names[1]: df.where(~predicate.eqNullSafe(True)),
    }


def _comparison_operands(df: DataFrame, path: str, value: Any) -> tuple[Column, Column]:
    """Return the field and literal to compare, with timestamps normalized to UTC."""
    field = col(path)
    if not isinstance(value, datetime):
        return field, lit(value)
    is_tz_aware = isinstance(df.select(field).schema[0].dataType, TimestampType)
    return to_utc_ntz(field) if is_tz_aware else field, utc_literal(value)
