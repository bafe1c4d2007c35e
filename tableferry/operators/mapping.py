"""Rename, cast and restructure fields using declarative mappings."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from tableferry.functions import choices, variants
from tableferry.functions.paths import FieldPath, columns, parse_path
from tableferry.functions.types import as_type
from tableferry.operators.errors import ERROR_COLUMN


class FieldMapping(NamedTuple):
    """A source-to-target field mapping with optional data types."""

    source: str
    source_type: DataType | None
    target: str
    target_type: DataType | None

    @classmethod
    def of(cls, spec: tuple) -> FieldMapping:
        """Create a mapping from any tuple form that ``apply_mapping`` accepts."""
        match spec:
            case (source, target):
                return cls(source, None, target, None)
            case (source, target, target_type):
                return cls(source, None, target, as_type(target_type))
            case (source, source_type, target, target_type):
                return cls(source, as_type(source_type), target, as_type(target_type))
        raise ValueError(f"a mapping has two, three or four items, got {spec!r}")


def apply_mapping(
    frame: DataFrame, mappings: Iterable[tuple], case_sensitive: bool = False
) -> DataFrame:
    """Return a DataFrame with only the mapped fields, plus the error column if present.

    A mapping is ``(source, target)``, ``(source, target, target type)`` or ``(source, source type,
    target, target type)``. Sources and targets are paths, and targets with a common parent form a
    struct. The source type selects a choice branch; in JSON, ``double`` matches any number. A
    source that traverses an array yields an array, with the types applied to its elements. A
    missing source or a failed cast yields null; incompatible types raise an error.
    Map and variant keys are data and are always case-sensitive. To access an array inside a
    variant, map the array itself with a source type that declares its element type.
    """
    row = struct(*columns(frame.columns))
    targets = []
    for mapping in map(FieldMapping.of, mappings):
        value = _extract_source_field(
            row, frame.schema, parse_path(mapping.source), mapping, case_sensitive
        )
        targets.append((parse_path(mapping.target), value))
    return frame.select(
        *_build_nested_columns(targets),
        *([ERROR_COLUMN] if ERROR_COLUMN in frame.columns else []),
    )


def _extract_source_field(
    value: Column,
    data_type: DataType,
    path: FieldPath,
    mapping: FieldMapping,
    case_sensitive: bool,
) -> Column:
    if not path:
        return _cast_to_target_type(value, data_type, mapping)
    if isinstance(data_type, VariantType):
        return _cast_to_target_type(
            variants.get_member(value, *path), data_type, mapping
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda e: _extract_source_field(
                e, data_type.elementType, path, mapping, case_sensitive
            ),
        )
    if isinstance(data_type, MapType):
        return _extract_source_field(
            value[path[0]], data_type.valueType, path[1:], mapping, case_sensitive
        )
    name = (
        _find_field_name(path[0], data_type.names, case_sensitive)
        if isinstance(data_type, StructType)
        else None
    )
    if name is None:
        return lit(None).cast(mapping.target_type or NullType())
    return _extract_source_field(
        value[name], data_type[name].dataType, path[1:], mapping, case_sensitive
    )


def _find_field_name(
    field_name: str, names: list[str], case_sensitive: bool
) -> str | None:
    if field_name in names:
        return field_name
    return next(
        (
            name
            for name in names
            if not case_sensitive and name.lower() == field_name.lower()
        ),
        None,
    )


def _cast_to_target_type(
    value: Column, data_type: DataType, mapping: FieldMapping
) -> Column:
    source_type = mapping.source_type
    if source_type is not None and isinstance(data_type, VariantType):
        value = variants.project(value, source_type)
        data_type = source_type
    elif source_type is not None and choices.is_choice_type(data_type):
        value = choices.keep_one(value, data_type, source_type)
        data_type = source_type
    if mapping.target_type is None:
        return value
    return choices.cast_any(value, data_type, mapping.target_type)


def _build_nested_columns(targets: list[tuple[FieldPath, Column]]) -> list[Column]:
    nested_columns = []
    for name in dict.fromkeys(path[0] for path, _ in targets):
        child_targets = [
            (path[1:], value) for path, value in targets if path[0] == name
        ]
        if all(path for path, _ in child_targets):
            nested_columns.append(
                struct(*_build_nested_columns(child_targets)).alias(name)
            )
        elif len(child_targets) == 1:
            nested_columns.append(child_targets[0][1].alias(name))
        else:
            raise ValueError(f"several mappings write to {name!r}")
    return nested_columns
