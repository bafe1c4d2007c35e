"""Resolving choices, the fields whose type differs from record to record.

The actions are:

- ``cast:<type>`` converts every branch to one type.
- ``project:<type>`` keeps one branch and empties the others.
- ``make_struct`` keeps all branches, as the fields of a struct.
- ``match_catalog`` casts to the type that a catalog table declares for the field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, transform, when
from pyspark.sql.types import ArrayType, DataType, VariantType

from tableferry.functions import choices, variants
from tableferry.functions.paths import (
    FieldPath,
    column,
    columns,
    format_path,
    parse_path,
)
from tableferry.functions.types import as_type
from tableferry.operators.fields import (
    element_type,
    iter_leaf_fields,
    get_field_type,
    update_fields,
)
from tableferry.operators.profile import nested_fields
from tableferry.operators.unbox import json_objects
from tableferry.session import materialize
from tableferry.sources.catalog import table_schema

MATCH_CATALOG = "match_catalog"

Specs = Sequence[tuple[str, str]]
Resolver = Callable[[Column, DataType], Column]


def resolve_choice(
    frame: DataFrame,
    specs: Specs | None = None,
    default: str | None = None,
    *,
    database: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Resolve choices in place: those of ``specs``, pairs of path and action, or all by default.

    A choice inside an array is resolved in each element. ``match_catalog`` needs a database and a
    table; as a default it leaves alone the fields that the table doesn't declare.
    """
    _require_specs_or_default(specs, default)
    actions = {parse_path(path): action for path, action in specs or ()}
    if default:
        actions = dict.fromkeys(choice_paths(frame), default)
    declared = None
    if MATCH_CATALOG in (
        action.lower() for action in [default or "", *actions.values()]
    ):
        declared = table_schema(frame.sparkSession, database, table)

    updates = {}
    for path, action in actions.items():
        if action.lower() != MATCH_CATALOG:
            updates[path] = partial(_resolve_elements, _get_resolver(action))
        elif (target := get_field_type(declared, path)) is not None:
            updates[path] = partial(_cast_to_declared, target)
        elif specs:
            raise ValueError(f"{database}.{table} doesn't declare {format_path(path)}")
    return update_fields(frame, updates)


def resolve_values(
    frame: DataFrame,
    record: str,
    specs: Specs | None = None,
    default: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Resolve the choices inside a variant column, giving a row per value instead of a column.

    No schema is built, so the records may have any number of paths. With a default action the
    choices are found from the data. The result has the columns to keep, ``field_path``,
    ``source_type`` and ``resolved``, so all actions must give types that one column can hold.
    """
    _require_specs_or_default(specs, default)
    path = col("field_path")
    value = col("field_value")
    values = nested_fields(frame, record, keep).where(col("field_type") != "null")
    if default:
        types = values.select(path, "field_type").distinct()
        mixed = types.groupBy(path).count().where("count > 1")
        # Stored, the list of paths has a known size, so that the values needn't be shuffled to it.
        values = values.join(materialize(mixed, "choices"), "field_path", "left_semi")
        resolved = _get_resolver(default)(value, VariantType())
    else:
        values = values.where(path.isin([listed for listed, _ in specs]))
        resolved = coalesce(
            *(
                when(path == p, _get_resolver(action)(value, VariantType()))
                for p, action in specs
            )
        )
    source_type = col("field_type").alias("source_type")
    return values.select(*columns(keep), path, source_type, resolved.alias("resolved"))


def make_struct_from_raw_json(
    frame: DataFrame, document: str, path: str, into: str
) -> DataFrame:
    """The rows whose JSON text is valid, with a field of it as a struct of one branch per type.

    The branches for objects and arrays are JSON text in which no number has lost a digit.
    """
    keys = parse_path(path)
    parsed = json_objects(frame, document, into="_document")
    resolved = choices.keep_all(
        variants.get_member(col("_document"), *keys), VariantType()
    )
    parsed = parsed.withColumn("_document", resolved)
    value = col("_document")
    written = variants.get_raw_member_json(column(document), *keys)
    for branch in ("struct", "array"):
        value = value.withField(
            branch, when(col("_document")[branch].isNotNull(), written)
        )
    return parsed.withColumn(into, value).drop("_document")


def choice_paths(frame: DataFrame) -> list[FieldPath]:
    """The paths of a frame's choices."""
    ends = iter_leaf_fields(frame.schema, stop_at=choices.is_choice)
    return [
        path for path, data_type in ends if choices.is_choice(element_type(data_type))
    ]


def _require_specs_or_default(specs: Specs | None, default: str | None) -> None:
    if bool(specs) == bool(default):
        raise ValueError(
            "give either paths with actions or a default action, and not both"
        )


def _get_resolver(action: str) -> Resolver:
    verb, _, target = action.partition(":")
    match verb.lower(), target:
        case "make_struct", "":
            return choices.keep_all
        case "cast", name if name:
            return partial(choices.cast_any, target=as_type(name))
        case "project", name if name:
            return partial(choices.keep_one, kept=as_type(name))
    raise ValueError(f"unknown action {action!r}")


def _resolve_elements(resolve: Resolver, value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda e: _resolve_elements(resolve, e, data_type.elementType)
        )
    return resolve(value, data_type)


def _cast_to_declared(target: DataType, value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda e: _cast_to_declared(target.elementType, e, data_type.elementType),
        )
    return choices.cast_any(value, data_type, target)
