"""Flatten nested records into relational tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tableferry.functions import variants
from tableferry.functions.arrays import explode_with_index
from tableferry.functions.choices import JSON_SCALARS, is_choice_type, json_key
from tableferry.functions.paths import as_list, column, columns, quote_name_column
from tableferry.functions.walk import DocumentWalker, node
from tableferry.operators.errors import ERROR_COLUMN

ROOT_NAME = "roottable"


def unnest(frame: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten struct fields into top-level columns named by path. Arrays and maps are unchanged.

    Raises if two names would collide, ignoring case when the session is case-insensitive.
    """

    def flatten(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType) and name != ERROR_COLUMN:
            for field in data_type.fields:
                yield from flatten(
                    name + separator + field.name, value[field.name], field.dataType
                )
        else:
            yield name, value

    flat_columns = [
        leaf
        for f in frame.schema
        for leaf in flatten(f.name, column(f.name), f.dataType)
    ]
    case_sensitive = (
        frame.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    _check_name_collisions(
        (name if case_sensitive else name.lower() for name, _ in flat_columns),
        "flattened names",
    )
    return frame.select(*(value.alias(name) for name, value in flat_columns))


def relationalize(
    frame: DataFrame,
    keys: str | Iterable[str],
    root: str = ROOT_NAME,
    separator: str = "_",
) -> dict[str, DataFrame]:
    """Split records into a flat root table and one table per array, nested arrays included.

    A child table is named after its parent and the array. Its rows have the root's keys, the
    positions of the enclosing elements as ``index_1``, ``index_2`` and so on, their own position
    as ``index``, and the flattened element as ``val``. Unlike generated IDs, keys and positions
    are deterministic across recomputations, regardless of evaluation order.
    """
    keys = as_list(keys)

    def iter_tables(
        name: str, rows: DataFrame, join_keys: list[Column]
    ) -> Iterator[tuple[str, DataFrame]]:
        flattened = unnest(rows, separator)
        array_names = [
            field.name
            for field in flattened.schema
            if isinstance(field.dataType, ArrayType)
        ]
        yield name, flattened.drop(*array_names)
        for array_name in array_names:
            child = flattened.select(*join_keys, explode_with_index(column(array_name)))
            parent_keys = columns(child.columns[:-2])
            position = col("index").alias(f"index_{len(parent_keys) - len(keys) + 1}")
            suffix = (
                array_name
                if name == root
                else array_name.removeprefix("val" + separator)
            )
            yield from iter_tables(
                name + separator + suffix, child, [*parent_keys, position]
            )

    tables = list(iter_tables(root, frame, columns(keys)))
    _check_name_collisions((name for name, _ in tables), "table names")
    return dict(tables)


def relationalize_json(
    frame: DataFrame,
    variant_column: str,
    keys: str | Iterable[str],
    root: str = ROOT_NAME,
) -> DataFrame:
    """Split a variant column into a root table and a table per array found in the data.

    The number of tables depends on the data, so they are returned in one DataFrame, built in a
    single pass without a shuffle. Each record and each array element produces a row with:

    - ``frame_name``: the root's name, then ``_`` and each key on the path to the array, with
      ``_val`` for an array directly inside an array. Arrays that get the same name share a table.
    - The keys, and ``positions``, the array indexes from outermost to innermost.
    - ``val``: the element, unless it is an object or an array; ``val_type`` names its type.
    - ``fields``: for an object, its values outside arrays by path; ``field_count`` counts its keys.
    """
    keys, row = columns(as_list(keys)), col("_row")
    value_type, value = row["type"], row["value"]
    root_node = node(
        _place(lit(root), array().cast("array<int>"), is_row=True),
        column(variant_column),
    )
    walker = DocumentWalker(
        _member_location,
        _element_location,
        emit=lambda json_node: _singleton_array_if(
            json_node["place"]["is_row"], json_node
        ),
        visits=lambda member: variants.json_type(member).isin("struct", "array"),
    )
    return (
        frame.select(*keys, root_node.alias("_row"))
        .select(*keys, explode(walker.results(row)).alias("_row"))
        .select(
            row["place"]["name"].alias("frame_name"),
            *keys,
            row["place"]["at"].alias("positions"),
            value_type.alias("val_type"),
            when(_is_scalar(row), value).alias("val"),
            when(value_type == "struct", _flatten_scalar_fields(value)).alias("fields"),
            variants.member_count(value).alias("field_count"),
        )
    )


def extract_scalars(value: Column, schema: StructType) -> Column:
    """Return an array of the non-null scalars in a JSON-typed struct, with their locations.

    ``column_path`` joins the keys with dots, using ``[]`` for an element and ``:`` plus the type
    for a choice branch. ``positions`` joins the indexes of the enclosing elements. The value is
    in ``long_value``, ``double_value``, ``string_value`` or ``boolean_value``.
    """
    value_fields_ddl = ", ".join(f"{name}_value: {name}" for name in JSON_SCALARS)
    empty_array = array().cast(
        f"array<struct<column_path: string, positions: string, {value_fields_ddl}>>"
    )

    def extract(
        value: Column, data_type: DataType, path: str | None, indexes: list[Column]
    ) -> Column:
        if isinstance(data_type, ArrayType):
            element_args = data_type.elementType, f"{path}[]"
            scalars = F.flatten(
                transform(value, lambda v, i: extract(v, *element_args, [*indexes, i]))
            )
        elif isinstance(data_type, StructType):
            prefix = (
                ""
                if path is None
                else path + (":" if is_choice_type(data_type) else ".")
            )
            children = (
                (value[f.name], f.dataType, prefix + json_key(f)) for f in data_type
            )
            scalars = concat(
                empty_array, *(extract(*child, indexes) for child in children)
            )
        elif data_type in JSON_SCALARS.values():
            value_columns = [
                (
                    value if scalar_type == data_type else lit(None).cast(scalar_type)
                ).alias(f"{name}_value")
                for name, scalar_type in JSON_SCALARS.items()
            ]
            positions = concat_ws(
                ".", *(index.cast("string") for index in indexes)
            ).alias("positions")
            scalars = array(
                struct(lit(path).alias("column_path"), positions, *value_columns)
            )
        else:
            return empty_array
        return when(value.isNotNull(), scalars).otherwise(empty_array)

    return extract(value, schema, None, [])


def _place(table_name: Column, positions: Column, is_row: bool) -> Column:
    return struct(
        table_name.alias("name"), positions.alias("at"), lit(is_row).alias("is_row")
    )


def _member_location(parent: Column, key: Column) -> Column:
    return _place(concat(parent["name"], lit("_"), key), parent["at"], is_row=False)


def _element_location(parent: Column, index: Column) -> Column:
    table_name = concat(parent["name"], when(parent["is_row"], "_val").otherwise(""))
    return _place(table_name, concat(parent["at"], array(index)), is_row=True)


def _flatten_scalar_fields(value: Column) -> Column:
    """Return a map from field path to value for an object's scalars, excluding those in arrays."""

    def append_key(path: Column, key: Column) -> Column:
        is_simple_key = (key != "") & ~key.contains(".") & ~key.contains("`")
        return concat_ws(
            ".", path, when(is_simple_key, key).otherwise(quote_name_column(key))
        )

    def emit_map_entry(json_node: Column) -> Column:
        return _singleton_array_if(
            _is_scalar(json_node), struct(json_node["place"], json_node["value"])
        )

    root_node = node(lit(None).cast("string"), value)
    return map_from_entries(
        DocumentWalker(append_key, emit=emit_map_entry).results(root_node)
    )


def _is_scalar(json_node: Column) -> Column:
    return ~json_node["type"].isin("struct", "array")


def _singleton_array_if(condition: Column, value: Column) -> Column:
    return when(condition, array(value)).otherwise(array())


def _check_name_collisions(names: Iterable[str], label: str) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"{label} collide: {duplicates}; choose another separator")
