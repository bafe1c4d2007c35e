"""Helpers for semi-structured values stored in Spark's variant type.

A value has one of the types ``long`` (a number without fraction or exponent that fits 64 bits),
``double`` (any other number), ``string``, ``boolean``, ``struct``, ``array`` and ``null``.
"""

from __future__ import annotations

import operator
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    forall,
    is_variant_null,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StructType,
    VariantType,
)

from tableferry.functions.paths import UNQUOTED_NAME_PATTERN
from tableferry.functions.types import as_type, cast_text

VALUE_TYPES = ("array", "boolean", "double", "long", "string", "struct")

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Maps the first three letters of the schema_of_variant result to a type name.
_TYPE_NAMES = (
    "map('BIG', 'long', 'STR', 'string', 'OBJ', 'struct', 'DEC', 'double',"
    " 'ARR', 'array', 'VOI', 'null', 'BOO', 'boolean', 'DOU', 'double')"
)


def json_type(value: Column) -> Column:
    """Return a variant's type name: ``'null'`` for JSON null, and SQL null for a missing value.

    Objects and arrays are checked first to avoid inferring the schema of all their contents.
    """
    has_element = try_variant_get(value, "$[0]", "variant").isNotNull()
    return (
        when(is_object(value), "struct")
        .when(has_element, "array")
        .otherwise(leaf_type(value))
    )


def leaf_type(value: Column) -> Column:
    """Compute ``json_type`` in a single step, which is faster when most values are scalars."""
    return expr(_TYPE_NAMES)[substring(schema_of_variant(value), 1, 3)]


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def get_member(value: Column, *keys: str) -> Column:
    """Return the value at a case-sensitive key path, or null if the path doesn't exist."""
    if all(re.fullmatch(UNQUOTED_NAME_PATTERN, key) for key in keys):
        return try_variant_get(value, ".".join(["$", *keys]), "variant")
    return reduce(lambda parent, key: members(parent)[key], keys, value)


def get_raw_member_json(document: Column, *keys: str) -> Column:
    """Extract the JSON at a key path of a valid JSON string, preserving numeric literals.

    A variant would serialize 12.0 as 12 and 1e400 as infinity, so numbers are temporarily quoted.
    """
    marker = uuid.uuid4().hex
    next_number_pattern = rf'\G((?:{JSON_STRING_PATTERN}|[^"0-9-]++)*+)([-+.0-9eE]++)'
    quoted_variant = try_parse_json(
        regexp_replace(document, next_number_pattern, f'$1"{marker}$2"')
    )
    return regexp_replace(
        to_json(get_member(quoted_variant, *keys)), f'"{marker}([^"]*)"', "$1"
    )


def members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def member_count(value: Column) -> Column:
    """Return the number of keys in a JSON object, or null if the value is not an object."""
    return array_size(map_keys(members(value)))


def project(value: Column, target: DataType | str) -> Column:
    """Read a variant as the target type without coercion: the string ``"7"`` is not a number.

    Integer types accept longs, other numeric types accept any number, and dates and timestamps
    accept strings. Within structs, arrays and maps, only the mismatched value becomes null.
    """
    return _read_as_type(value, as_type(target), _project_scalar)


def convert_variant(value: Column, target: DataType | str) -> Column:
    """Coerce a variant to the target type, returning null if it can't be converted.

    Numbers are truncated toward zero for integer types, booleans convert to 1 and 0, and strings
    follow ``cast_text``.
    """
    return _read_as_type(value, as_type(target), _convert_scalar)


def conforms_to_type(value: Column, target: DataType) -> Column:
    """Check whether ``project`` preserves every value the type declares. Null matches any type."""
    if isinstance(target, StructType):
        field_checks = (
            conforms_to_type(get_member(value, field.name), field.dataType)
            for field in target.fields
        )
        conforms = reduce(operator.and_, field_checks, is_object(value))
    elif isinstance(target, ArrayType):
        conforms = forall(
            get_array_elements(value),
            lambda item: conforms_to_type(item, target.elementType),
        )
    elif isinstance(target, MapType):
        conforms = forall(
            map_values(members(value)),
            lambda item: conforms_to_type(item, target.valueType),
        )
    else:
        conforms = project(value, target).isNotNull()
    return value.isNull() | is_variant_null(value) | coalesce(conforms, lit(False))


def _read_as_type(
    value: Column, target: DataType, read_scalar: Callable[[Column, DataType], Column]
) -> Column:
    if isinstance(target, VariantType):
        return value
    if isinstance(target, StructType):
        fields = [
            _read_as_type(get_member(value, f.name), f.dataType, read_scalar).alias(
                f.name
            )
            for f in target
        ]
        return when(is_object(value), struct(*fields))
    if isinstance(target, ArrayType):
        if isinstance(target.elementType, VariantType):
            return get_array_elements(value)
        return transform(
            get_array_elements(value),
            lambda item: _read_as_type(item, target.elementType, read_scalar),
        )
    if isinstance(target, MapType):
        return transform_values(
            members(value), lambda _, v: _read_as_type(v, target.valueType, read_scalar)
        )
    return read_scalar(value, target)


def _project_scalar(value: Column, target: DataType) -> Column:
    if isinstance(target, IntegralType):
        accepted_types = ["long"]
    elif isinstance(target, FractionalType):
        accepted_types = ["long", "double"]
    elif isinstance(target, BooleanType):
        accepted_types = ["boolean"]
    else:
        accepted_types = ["string"]
    return when(leaf_type(value).isin(accepted_types), value.try_cast(target))


def _convert_scalar(value: Column, target: DataType) -> Column:
    converted = when(
        leaf_type(value) == "string", cast_text(value.cast("string"), target)
    )
    if isinstance(target, LongType):
        # Spark casts the double 2^63 to the maximum long (2^63 - 1) instead of overflowing.
        is_overflow_boundary = value.try_cast("double") == 2.0**63
        converted = converted.when(
            is_overflow_boundary & (schema_of_variant(value) == "DOUBLE"), None
        )
    return converted.otherwise(value.try_cast(target))
