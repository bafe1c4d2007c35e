"""Choice types: fields whose data type varies between records.

In JSON data, a choice is stored as a variant. A choice between Spark types, such as one produced by
a DataFrame union, is a struct with one field per type and at most one non-null field. A variant
can't be used there because it doesn't distinguish int from long. The struct's fields are tagged as
branches in their metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    to_variant_object,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tableferry.functions import variants
from tableferry.functions.arrays import named_struct
from tableferry.functions.types import cast_text, type_name

BRANCH_METADATA = {"choice_branch": True}
JSON_KEY_METADATA_KEY = "json_key"
MAX_DECIMAL_DIGITS = 38

JSON_SCALARS = {
    "long": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
}
_NESTED_TYPES = (StructType, ArrayType, MapType)


def build_choice_type(branches: Iterable[DataType]) -> StructType:
    """Build the struct type that represents a choice between the given types."""
    return StructType(
        [StructField(type_name(t), t, metadata=BRANCH_METADATA) for t in branches]
    )


def is_choice_type(data_type: DataType) -> bool:
    """Return whether the type is a choice struct."""
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return bool(fields) and all(field.metadata == BRANCH_METADATA for field in fields)


def is_choice(data_type: DataType) -> bool:
    """Return whether the type is a variant or a choice struct."""
    return isinstance(data_type, VariantType) or is_choice_type(data_type)


def build_struct_type(
    types_by_key: Mapping[str, DataType], reserved_names: Iterable[str] = ()
) -> StructType:
    """Build a struct type with one field per JSON object key.

    Field names are case-insensitive in Spark and its file formats. When keys differ only in case,
    the first in lowercase-first order keeps its name and the rest get a numeric suffix, as do keys
    in ``reserved_names``. Use ``json_key`` to recover the original key.
    """
    used_names = {name.lower() for name in reserved_names}
    lowercase_keys = {key.lower() for key in types_by_key}
    fields = {}
    for key in sorted(types_by_key, key=str.swapcase):
        name = key
        if not key or key.lower() in used_names:
            candidates = (f"{key}_{suffix}" for suffix in count(2))
            name = next(
                name
                for name in candidates
                if name.lower() not in used_names | lowercase_keys
            )
        used_names.add(name.lower())
        fields[key] = StructField(
            name,
            types_by_key[key],
            metadata={JSON_KEY_METADATA_KEY: key} if name != key else {},
        )
    return StructType([fields[key] for key in types_by_key])


def json_key(field: StructField) -> str:
    """Return the original JSON key of a field created by ``build_struct_type``."""
    return field.metadata.get(JSON_KEY_METADATA_KEY, field.name)


def from_variant(value: Column, target: DataType) -> Column:
    """Read a variant as ``target`` without type coercion. Supports choices and renamed keys."""
    if isinstance(target, ArrayType):
        return transform(
            variants.get_array_elements(value),
            lambda v: from_variant(v, target.elementType),
        )
    if not isinstance(target, StructType):
        return keep_one(value, VariantType(), target)
    if is_choice_type(target):
        is_present = ~is_variant_null(value) & value.isNotNull()
        field_values = [value] * len(target)
    else:
        is_present = variants.is_object(value)
        field_values = [variants.get_member(value, json_key(field)) for field in target]

    def read_field(field_value: Column, field: StructField) -> Column:
        if field.metadata == BRANCH_METADATA and isinstance(
            field.dataType, VariantType
        ):
            field_value = when(
                variants.json_type(field_value) == field.name, field_value
            )
        return from_variant(field_value, field.dataType).alias(
            field.name, metadata=field.metadata
        )

    return when(is_present, F.struct(*map(read_field, field_values, target)))


def merge_types(left: DataType, right: DataType) -> DataType:
    """Return a type that can hold values of both types without coercion.

    ``NullType`` resolves to the other type. Structs merge by field name, arrays by element type and
    maps by value type, and decimals widen to fit both. Any other pair of distinct types becomes a
    choice, including int and long.
    """
    if isinstance(left, NullType) or isinstance(right, NullType):
        return right if isinstance(left, NullType) else left
    if (
        is_choice_type(left)
        or is_choice_type(right)
        or type_name(left) != type_name(right)
    ):
        return build_choice_type(
            _merge_by_name(_branch_types(left), _branch_types(right)).values()
        )
    if isinstance(left, StructType):
        return merge_schemas(left, right)
    if isinstance(left, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType))
    if isinstance(left, MapType):
        if left.keyType != right.keyType:
            raise ValueError(
                f"can't merge {left.simpleString()} with {right.simpleString()}"
            )
        return MapType(left.keyType, merge_types(left.valueType, right.valueType))
    if isinstance(left, DecimalType):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        if precision > MAX_DECIMAL_DIGITS:
            raise ValueError(
                f"no decimal holds {left.simpleString()} and {right.simpleString()}"
            )
        return DecimalType(precision, scale)
    return left


def merge_schemas(left: StructType, right: StructType) -> StructType:
    """Merge two schemas by field name, keeping the left order and appending right-only fields."""
    merged = _merge_by_name(_field_types(left), _field_types(right))
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


def widen_value(value: Column, source: DataType, target: DataType) -> Column:
    """Widen a value to a ``target`` type that ``merge_types`` derived from ``source``."""
    if source == target:
        return value
    if isinstance(source, NullType) or not isinstance(target, _NESTED_TYPES):
        return value.cast(target)
    if isinstance(target, ArrayType):
        return transform(
            value,
            lambda item: widen_value(item, source.elementType, target.elementType),
        )
    if isinstance(target, MapType):
        return transform_values(
            value, lambda _, v: widen_value(v, source.valueType, target.valueType)
        )
    is_single_branch = is_choice_type(target) and not is_choice_type(source)
    source_fields = (
        {type_name(source): (value, source)}
        if is_single_branch
        else _fields(value, source)
    )
    null_field = (lit(None), NullType())
    fields = [
        widen_value(*source_fields.get(f.name, null_field), f.dataType).alias(
            f.name, metadata=f.metadata
        )
        for f in target.fields
    ]
    return when(value.isNotNull(), F.struct(*fields))


def get_branches(
    value: Column, data_type: DataType
) -> dict[str, tuple[Column, DataType]]:
    """Map each branch name to its value and type. A non-choice value has a single branch."""
    if is_choice_type(data_type):
        return _fields(value, data_type)
    if not isinstance(data_type, VariantType):
        return {type_name(data_type): (value, data_type)}
    branch_types = JSON_SCALARS | {"struct": data_type, "array": data_type}
    actual_type = variants.leaf_type(value)
    return {
        name: (when(actual_type == name, value.try_cast(t)), t)
        for name, t in branch_types.items()
    }


def keep_all(value: Column, data_type: DataType) -> Column:
    """Resolve a choice losslessly into a plain struct with one field per branch."""
    is_present = value.isNotNull()
    if isinstance(data_type, VariantType):
        is_present &= ~is_variant_null(value)
    branches = get_branches(value, data_type)
    struct_type = StructType(
        [StructField(name, branch_type) for name, (_, branch_type) in branches.items()]
    )
    values = {name: branch for name, (branch, _) in branches.items()}
    return when(is_present, named_struct(struct_type, **values))


def keep_one(value: Column, data_type: DataType, kept: DataType) -> Column:
    """Resolve a choice by projecting it to the ``kept`` type. Values of other types become null."""
    if isinstance(data_type, VariantType) and type_name(kept) not in JSON_SCALARS:
        return variants.project(value, kept)
    branch = get_branches(value, data_type).get(type_name(kept))
    return lit(None).cast(kept) if branch is None else branch[0]


def cast_any(value: Column, data_type: DataType, target: DataType) -> Column:
    """Cast a value, or every branch of a choice, to ``target``. Failed casts return null.

    Struct fields are matched by name, unlike Spark's built-in cast, which matches by position.
    """
    if data_type == target:
        return value
    if isinstance(data_type, VariantType):
        return variants.convert_variant(value, target)
    if is_choice_type(data_type):
        branches = get_branches(value, data_type).values()
        return coalesce(
            *(
                _cast_branch(branch, branch_type, target)
                for branch, branch_type in branches
            )
        )
    if isinstance(data_type, StringType):
        return cast_text(value, target)
    match data_type, target:
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return transform(value, lambda item: cast_any(item, from_type, to_type))
        case MapType(valueType=from_type), MapType(valueType=to_type):
            return transform_values(
                value, lambda _, v: cast_any(v, from_type, to_type)
            ).try_cast(target)
        case StructType(), StructType():
            return _cast_struct(value, data_type, target)
    return value.try_cast(target)


def _cast_struct(value: Column, source: StructType, target: StructType) -> Column:
    fields_by_name = _fields(value, source)
    fields_by_lower_name = {
        name.lower(): source_field for name, source_field in fields_by_name.items()
    }

    def cast_field(field: StructField) -> Column:
        source_field = fields_by_name.get(field.name) or fields_by_lower_name.get(
            field.name.lower(), (lit(None), NullType())
        )
        return cast_any(*source_field, field.dataType).alias(field.name)

    return when(value.isNotNull(), F.struct(*map(cast_field, target.fields)))


def _cast_branch(value: Column, data_type: DataType, target: DataType) -> Column:
    """Cast a branch via a variant, so unsupported casts return null instead of failing analysis."""
    if type_name(data_type) == type_name(target):
        return cast_any(value, data_type, target)
    variant = (
        to_variant_object(value)
        if isinstance(data_type, _NESTED_TYPES)
        else value.cast("variant")
    )
    return variants.convert_variant(variant, target)


def _fields(value: Column, struct: StructType) -> dict[str, tuple[Column, DataType]]:
    return {field.name: (value[field.name], field.dataType) for field in struct.fields}


def _field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct.fields}


def _branch_types(data_type: DataType) -> dict[str, DataType]:
    return (
        _field_types(data_type)
        if is_choice_type(data_type)
        else {type_name(data_type): data_type}
    )


def _merge_by_name(
    left: dict[str, DataType], right: dict[str, DataType]
) -> dict[str, DataType]:
    null_type = NullType()
    return {
        key: merge_types(left.get(key, null_type), right.get(key, null_type))
        for key in left | right
    }
