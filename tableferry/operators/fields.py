"""Select, drop, rename and update fields of nested records.

Paths traverse structs and arrays of structs, but not maps, and are case-sensitive. A null parent
stays null and a non-null parent stays a struct. Each operator is a single projection, so column
pruning limits scans to the remaining fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tableferry.functions.paths import (
    FieldPath,
    as_list,
    column,
    format_path,
    parse_path,
)
from tableferry.operators.errors import ERROR_COLUMN


class Field(NamedTuple):
    """A field's value and its original data type, which is None for a new field."""

    value: Column
    type: DataType | None = None


Record = dict[str, Field]


def select_fields(frame: DataFrame, paths: str | Iterable[str]) -> DataFrame:
    """Select the given paths, preserving nesting and field order. Missing paths are ignored."""
    paths_to_keep = {parse_path(path) for path in as_list(paths)} | {(ERROR_COLUMN,)}
    return frame.select(
        _to_columns(_prune(_get_top_level_fields(frame), paths_to_keep, keep=True))
    )


def drop_fields(frame: DataFrame, paths: str | Iterable[str]) -> DataFrame:
    """Drop the given paths, along with any struct left with no fields."""
    paths_to_drop = {parse_path(path) for path in as_list(paths)}
    return frame.select(
        _to_columns(_prune(_get_top_level_fields(frame), paths_to_drop, keep=False))
    )


def split_fields(
    frame: DataFrame,
    paths: str | Iterable[str],
    names: tuple[str, str] = ("frame1", "frame2"),
) -> dict[str, DataFrame]:
    """Split into two named DataFrames with all rows: the given paths and the remaining fields."""
    paths = as_list(paths)
    return {names[0]: select_fields(frame, paths), names[1]: drop_fields(frame, paths)}


def rename_field(frame: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a field in place, or move it to the end of another parent, created if needed.

    A field can't move into or out of an array. This is a no-op if the field doesn't exist.
    """
    source, target = parse_path(old), parse_path(new)
    if source == target or get_field_type(frame.schema, source) is None:
        return frame
    if get_field_type(frame.schema, target) is not None:
        raise ValueError(f"can't rename {old} to {new}, which exists")
    common_parent = commonprefix([source[:-1], target[:-1]])
    source, target = source[len(common_parent) :], target[len(common_parent) :]

    def move_field(record: Record) -> Record:
        if len(source) == len(target) == 1:
            return {
                target[0] if name == source[0] else name: f
                for name, f in record.items()
            }
        return _set_field(
            _prune(record, {source}, keep=False), target, _get_field(record, source)
        )

    return frame.select(
        _to_columns(
            _update_at_path(_get_top_level_fields(frame), common_parent, move_field)
        )
    )


def get_field(frame: DataFrame, path: str) -> Column:
    """Return the value at ``path``, which must not traverse an array."""
    return _get_field(_get_top_level_fields(frame), parse_path(path)).value


def set_field(frame: DataFrame, path: str, value: Column) -> DataFrame:
    """Add or replace the field at ``path``, which must not traverse an array."""
    return frame.select(
        _to_columns(
            _set_field(_get_top_level_fields(frame), parse_path(path), Field(value))
        )
    )


def update_fields(
    frame: DataFrame, updates: dict[FieldPath, Callable[[Column, DataType], Column]]
) -> DataFrame:
    """Transform fields with a function of their value and type, element-wise inside arrays."""
    missing = [
        format_path(path)
        for path in updates
        if get_field_type(frame.schema, path) is None
    ]
    if missing:
        raise ValueError(f"no such fields: {missing}")

    def update_record(record: Record, parent_path: FieldPath) -> Record:
        return {
            name: update_field(field, (*parent_path, name))
            for name, field in record.items()
        }

    def update_field(field: Field, path: FieldPath) -> Field:
        if path in updates:
            return Field(updates[path](*field), field.type)
        if any(_has_path_prefix(update_path, [path]) for update_path in updates):
            return _transform_struct(field, lambda record: update_record(record, path))
        return field

    return frame.select(_to_columns(update_record(_get_top_level_fields(frame), ())))


def count_non_null_values(frame: DataFrame) -> DataFrame:
    """Return a row of ``field_path`` and ``non_null_count`` per leaf field, in a single pass."""

    def count_at_path(value: Column, data_type: DataType, path: FieldPath) -> Column:
        if not path:
            return value.isNotNull().cast("bigint")
        if isinstance(data_type, StructType):
            return count_at_path(value[path[0]], data_type[path[0]].dataType, path[1:])
        zero = lit(0).cast("bigint")
        total = aggregate(
            value,
            zero,
            lambda acc, e: acc + count_at_path(e, data_type.elementType, path),
        )
        return coalesce(total, zero)

    record = _get_top_level_fields(frame)
    counts = [
        struct(
            lit(format_path(path)).alias("field_path"),
            zeroifnull(F.sum(count_at_path(*record[path[0]], path[1:]))).alias(
                "non_null_count"
            ),
        )
        for path, _ in iter_leaf_fields(frame.drop(ERROR_COLUMN).schema)
    ]
    return frame.agg(array(*counts).alias("counts")).select(inline("counts"))


def drop_null_fields(frame: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Drop all-null leaf fields. Pass ``counts`` to reuse a ``count_non_null_values`` result."""
    counts = count_non_null_values(frame) if counts is None else counts
    null_fields = counts.where(col("non_null_count") == 0).collect()
    return drop_fields(frame, [leaf.field_path for leaf in null_fields])


def iter_leaf_fields(
    schema: StructType, stop_at: Callable[[DataType], bool] = lambda _: False
) -> Iterator[tuple[FieldPath, DataType]]:
    """Yield the path and type of each leaf field, recursing into structs and arrays of structs."""
    for field in schema.fields:
        inner_type = element_type(field.dataType)
        if isinstance(inner_type, StructType) and not stop_at(inner_type):
            yield from (
                ((field.name, *path), leaf_type)
                for path, leaf_type in iter_leaf_fields(inner_type, stop_at)
            )
        else:
            yield (field.name,), field.dataType


def element_type(data_type: DataType) -> DataType:
    """Return an array's innermost element type, or the type itself if it isn't an array."""
    return (
        element_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )


def get_field_type(data_type: DataType, path: FieldPath) -> DataType | None:
    """Return the type of the field at ``path``, or None if there is no such field."""
    for name in path:
        parent_type = element_type(data_type)
        if not isinstance(parent_type, StructType) or name not in parent_type.names:
            return None
        data_type = parent_type[name].dataType
    return data_type


def _get_top_level_fields(frame: DataFrame) -> Record:
    return {f.name: Field(column(f.name), f.dataType) for f in frame.schema.fields}


def _children(field: Field) -> Record:
    if not isinstance(field.type, StructType):
        raise ValueError(
            f"the path must lead through structs, not {field.type.simpleString()}"
        )
    return {f.name: Field(field.value[f.name], f.dataType) for f in field.type.fields}


def _to_columns(record: Record) -> list[Column]:
    return [field.value.alias(name) for name, field in record.items()]


def _transform_struct(field: Field, transform: Callable[[Record], Record]) -> Field:
    """Apply ``transform`` to the fields of a struct, or of every struct in an array."""
    if isinstance(field.type, ArrayType):
        item_type = field.type.elementType
        value = F.transform(
            field.value,
            lambda item: _transform_struct(Field(item, item_type), transform).value,
        )
    else:
        value = when(
            field.value.isNotNull(), struct(*_to_columns(transform(_children(field))))
        )
    return Field(value, field.type)


def _update_at_path(
    record: Record, parent_path: FieldPath, transform: Callable[[Record], Record]
) -> Record:
    if not parent_path:
        return transform(record)
    name, subpath = parent_path[0], parent_path[1:]
    return record | {
        name: _transform_struct(
            record[name], lambda child: _update_at_path(child, subpath, transform)
        )
    }


def _prune(record: Record, paths: set[FieldPath], keep: bool) -> Record:
    """Keep only the leaf fields under ``paths``, or drop them if ``keep`` is false.

    A field is unchanged if all its leaves are kept, dropped if none are, and rebuilt otherwise.
    """
    pruned = {}
    for name, field in record.items():
        subpaths = {path[1:] for path in paths if path[0] == name}
        keep_mask = [
            _has_path_prefix(leaf, subpaths) == keep for leaf in _leaf_paths(field.type)
        ]
        if all(keep_mask):
            pruned[name] = field
        elif any(keep_mask):
            pruned[name] = _transform_struct(
                field, partial(_prune, paths=subpaths, keep=keep)
            )
    return pruned


def _leaf_paths(data_type: DataType) -> list[FieldPath]:
    """Return the relative paths of a field's leaves, or just the empty path if it is a leaf."""
    inner_type = element_type(data_type)
    paths = (
        [path for path, _ in iter_leaf_fields(inner_type)]
        if isinstance(inner_type, StructType)
        else []
    )
    return paths or [()]


def _has_path_prefix(path: FieldPath, prefixes: Iterable[FieldPath]) -> bool:
    return any(path[: len(prefix)] == prefix for prefix in prefixes)


def _get_field(record: Record, path: FieldPath) -> Field:
    if path[0] not in record:
        raise ValueError(f"no field {path[0]!r} among {list(record)}")
    return (
        _get_field(_children(record[path[0]]), path[1:])
        if path[1:]
        else record[path[0]]
    )


def _set_field(record: Record, path: FieldPath, field: Field) -> Record:
    """Set a field. A null or missing parent is populated only where the new value is non-null."""
    name, subpath = path[0], path[1:]
    if not subpath:
        return record | {name: field}
    parent = record.get(name, Field(lit(None), StructType()))
    updated_struct = struct(*_to_columns(_set_field(_children(parent), subpath, field)))
    value = when(parent.value.isNotNull() | field.value.isNotNull(), updated_struct)
    return record | {name: Field(value, parent.type)}
