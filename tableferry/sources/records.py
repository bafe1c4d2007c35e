"""Create DataFrames from Python records, for sources that require a custom reader."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial, reduce
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.choices import MAX_DECIMAL_DIGITS, is_choice_type, merge_types
from tableferry.functions.types import type_name
from tableferry.operators.errors import ERROR_COLUMN, ERROR_TYPE, Step
from tableferry.operators.records import Record

FROM_RECORDS = Step("from_records", "fit the inferred schema")

_PRIMITIVE_TYPES = {
    type(None): NullType(),
    bool: BooleanType(),
    float: DoubleType(),
    str: StringType(),
    (bytes, bytearray): BinaryType(),
    date: DateType(),
    timedelta: DayTimeIntervalType(),
}


def from_records(
    spark: SparkSession,
    records: RDD[Record] | Iterable[Record],
    schema: StructType | str | None = None,
    sample_ratio: float = 1.0,
) -> DataFrame:
    """Create a DataFrame from dicts, using the given schema or inferring one from a sample.

    Value types are preserved, including decimals, timestamps, bytes and NaN. A field with mixed
    types becomes a choice type, where Spark's own inference would fail. A record with a field or
    type not seen in the sample is marked as an error, with the full record preserved as text.
    """
    if schema is not None:
        return spark.createDataFrame(records, schema)
    if not 0 < sample_ratio <= 1:
        raise ValueError(
            f"the sample ratio must be above 0 and at most 1, got {sample_ratio}"
        )
    if not isinstance(records, RDD):
        records = spark.sparkContext.parallelize(records)
    types_rdd = records.sample(False, sample_ratio, 0).map(_infer_type)
    data_schema = types_rdd.treeAggregate(
        StructType(), _merge_if_different, _merge_if_different
    )
    output_schema = StructType([*data_schema, StructField(ERROR_COLUMN, ERROR_TYPE)])
    return spark.createDataFrame(
        records.map(partial(_row, data_schema)), output_schema, verifySchema=False
    )


def _infer_type(value: Any) -> DataType:
    if isinstance(value, Mapping):
        return StructType(
            [StructField(key, _infer_type(item)) for key, item in value.items()]
        )
    if isinstance(value, list | tuple):
        return ArrayType(
            reduce(_merge_if_different, map(_infer_type, value), NullType())
        )
    if isinstance(value, datetime):
        return TimestampType() if value.tzinfo else TimestampNTZType()
    for python_type, spark_type in _PRIMITIVE_TYPES.items():
        if isinstance(value, python_type):
            return spark_type
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return LongType()
    if isinstance(value, int | Decimal) and Decimal(value).is_finite():
        _, digits, exponent = Decimal(value).as_tuple()
        if (
            precision := max(len(digits) + max(exponent, 0), -exponent)
        ) <= MAX_DECIMAL_DIGITS:
            return DecimalType(precision, max(-exponent, 0))
    raise TypeError(f"no type of Spark's holds {value!r}")


def _merge_if_different(known: DataType, found: DataType) -> DataType:
    return known if known == found else merge_types(known, found)


def _row(schema: StructType, record: Record) -> tuple:
    try:
        return (*_coerce_to_type(record, schema), None)
    except TypeError as exc:
        error = FROM_RECORDS.name, FROM_RECORDS.info, "invalid", str(exc), repr(record)
        return (*[None] * len(schema), error)


def _coerce_to_type(value: Any, target: DataType) -> Any:
    """Coerce a value to the target type. Raises ``TypeError`` if the conversion would be lossy."""
    if value is None:
        return None
    if is_choice_type(target):
        return _coerce_to_type(
            {type_name(_infer_type(value)): value}, _strip_field_metadata(target)
        )
    if isinstance(value, Mapping) and isinstance(target, StructType):
        if unknown_fields := value.keys() - target.names:
            raise TypeError(f"the sample lacked {sorted(map(str, unknown_fields))}")
        return tuple(
            _coerce_to_type(value.get(field.name), field.dataType) for field in target
        )
    if isinstance(value, list | tuple) and isinstance(target, ArrayType):
        return [_coerce_to_type(item, target.elementType) for item in value]
    actual = _infer_type(value)
    if isinstance(actual, DecimalType) and isinstance(target, DecimalType):
        if 0 <= target.scale - actual.scale <= target.precision - actual.precision:
            return Decimal(value)
    elif actual == target:
        return value
    raise TypeError(
        f"the sample lacked {actual.simpleString()} in place of {target.simpleString()}"
    )


def _strip_field_metadata(choice_type: StructType) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in choice_type]
    )
