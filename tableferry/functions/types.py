"""Data type helpers and safe casts that return null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

# Extra type names accepted by mappings and resolve actions. A bare decimal defaults to scale 2.
_TYPE_ALIASES = {
    "decimal": DecimalType(10, 2),
    "null": NullType(),
    "enum": StringType(),
}

_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
_NUMBER_PATTERN = r"\s*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*"


def as_type(data_type: DataType | str) -> DataType:
    """Parse a DDL string or type alias into a Spark type. A ``DataType`` is returned as is."""
    if isinstance(data_type, DataType):
        return data_type
    return _TYPE_ALIASES.get(data_type.strip().lower()) or DataType.fromDDL(data_type)


def as_schema(schema: StructType | str) -> StructType:
    """Return a schema from a ``StructType`` or a DDL string such as ``id bigint, name string``."""
    parsed = as_type(schema)
    if not isinstance(parsed, StructType):
        raise ValueError(
            f"expected a list of fields, got the type {parsed.simpleString()}"
        )
    return parsed


def type_name(data_type: DataType) -> str:
    """Return the type name without parameters, as used for the branches of a choice type."""
    return "int" if isinstance(data_type, IntegerType) else data_type.typeName()


def type_family(data_type: DataType) -> str:
    """Return ``type_name``, with ``timestamp_ntz`` normalized to ``timestamp``."""
    return type_name(data_type).removesuffix("_ntz")


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_text(text: Column, target: DataType) -> Column:
    """Cast a string column to the target type, returning null for invalid values.

    Numbers must be plain decimals, optionally surrounded by whitespace. Spark's built-in cast also
    accepts ``1d``, ``0x1p3`` and ``inf``, which in dirty data are codes rather than numbers.
    """
    if isinstance(target, IntegralType):
        text = when(regexp_full_match(text, _INTEGER_PATTERN), text)
    elif isinstance(target, FractionalType):
        text = when(regexp_full_match(text, _NUMBER_PATTERN), text)
    return text.try_cast(target)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize a value for equality comparison, which maps and variants don't support."""
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, MapType):
        entries = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(entries))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: to_comparable(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
