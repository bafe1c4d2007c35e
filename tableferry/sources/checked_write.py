"""Validated writes to a target with a stricter schema than the source, returning rejected rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, coalesce, col, lit, when
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tableferry.functions.choices import cast_any, is_choice
from tableferry.functions.paths import column
from tableferry.functions.types import as_schema, as_type, cast_text, to_comparable


def write_with_rejects(
    df: DataFrame,
    name: str,
    target: StructType | str,
    write_fn: Callable[[DataFrame], object],
) -> dict[str, DataFrame]:
    """Write rows that conform to the target schema and return the rest as ``<name>_errors``.

    A value conforms if it satisfies ``NOT NULL`` and ``varchar`` length constraints and casts
    losslessly to the target type. Rejected rows keep their original values, with ``error_column``
    set to the first target column that failed validation.
    """
    target = StructType([_restore_declared_type(field) for field in as_schema(target)])
    dtypes = {field.name: field.dataType for field in df.schema}
    unmatched_cols = sorted(set(dtypes) ^ set(target.names))
    if unmatched_cols:
        raise ValueError(
            f"{name} and its target differ in the columns {unmatched_cols}"
        )

    violations = (
        when(~_conforms_to_field(column(f.name), dtypes[f.name], f), f.name)
        for f in target
    )
    validated_df = df.withColumn("error_column", coalesce(*violations))
    cast_cols = [
        _stored(column(f.name), dtypes[f.name], f.dataType).alias(f.name)
        for f in target
    ]
    write_fn(validated_df.where(col("error_column").isNull()).select(*cast_cols))
    return {f"{name}_errors": validated_df.where(col("error_column").isNotNull())}


def _restore_declared_type(field: StructField) -> StructField:
    """Restore a ``char`` or ``varchar`` type from metadata, as the catalog reports it as string."""
    declared_type = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
    if declared_type and isinstance(field.dataType, StringType):
        return StructField(field.name, as_type(declared_type), field.nullable)
    return field


def _stored(value: Column, source_type: DataType, target: DataType) -> Column:
    if isinstance(target, CharType | VarcharType):
        target = StringType()
    return cast_any(value, source_type, target)


def _conforms_to_field(
    value: Column, source_type: DataType, target: StructField
) -> Column:
    cast_value = _stored(value, source_type, target.dataType)
    if isinstance(target.dataType, CharType | VarcharType):
        is_valid = char_length(cast_value) <= target.dataType.length
    elif source_type == target.dataType:
        is_valid = lit(True)
    elif isinstance(source_type, StringType) and isinstance(
        target.dataType, DecimalType
    ):
        is_valid = cast_value.cast("double") == cast_text(value, DoubleType())
    elif isinstance(source_type, StringType) or is_choice(source_type):
        is_valid = cast_value.isNotNull()
    else:
        round_tripped = cast_any(cast_value, target.dataType, source_type)
        is_valid = to_comparable(round_tripped, source_type) == to_comparable(
            value, source_type
        )
    return when(value.isNull(), target.nullable).otherwise(is_valid.eqNullSafe(True))
