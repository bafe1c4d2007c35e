"""Helpers for building structs and manipulating arrays. Indexes are zero-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, posexplode, struct, transform, when
from pyspark.sql.types import StructType


def named_struct(shape: StructType, /, **values: Column) -> Column:
    """Build a struct with the given schema and field values. Omitted fields are null."""
    unknown_fields = sorted(set(values) - set(shape.names))
    if unknown_fields:
        raise ValueError(f"the struct has no fields {unknown_fields}")
    return struct(
        *(
            values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in shape.fields
        )
    )


def replace_element(array: Column, index: int | Column, value: Column) -> Column:
    """Replace the element at ``index``. An out-of-range index leaves the array unchanged."""
    return transform(
        array, lambda element, i: when(i == index, value).otherwise(element)
    )


def explode_with_index(
    array: Column, index_alias: str = "index", value_alias: str = "val"
) -> Column:
    """Explode an array into (index, value) rows. Null and empty arrays produce no rows."""
    return posexplode(array).alias(index_alias, value_alias)
