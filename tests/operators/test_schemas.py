"""Tests for profiling, choice type resolution and flattening of semi-structured records."""

import json
import re
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import example, given
from pyspark.sql.functions import to_json, transform_values

from tableferry.functions.types import as_schema
from tableferry.operators import flatten
from tableferry.operators.resolve import choice_paths, resolve_choice, resolve_values
from tableferry.operators.sets import union_frames
from tableferry.operators.unbox import json_objects, unbox_json
from tableferry.sources.catalog import register_table
from tests.brute_force import DOCUMENTS, walk_json, json_type_name
from tests.support import assert_rows, create_df, get_physical_plan, settings

DEEPLY_NESTED_DOC = json.loads('{"a":[[' * 40 + '"]}"' + "]]}" * 40)


def texts(*documents):
    return create_df("id int, doc string", *enumerate(map(json.dumps, documents)))


def parse_json_records(*documents):
    return json_objects(texts(*documents), "doc")


def format_path(segments):
    def format_segment(segment):
        if isinstance(segment, int):
            return "[]"
        is_simple_name = re.fullmatch(r"\w+", segment, re.ASCII)
        return "." + (segment if is_simple_name else f"`{segment.replace('`', '``')}`")

    return "".join(map(format_segment, segments))[1:]


def table_name(segments):
    name = "roottable"
    for previous, segment in zip(("", *segments), segments):
        if isinstance(segment, str):
            name += f"_{segment}"
        elif isinstance(previous, int):
            name += "_val"
    return name


@given(DOCUMENTS)
def test_default_action_applies_to_all_choice_values(documents):
    values = [
        (
            doc_id,
            ".".join(segments),
            json_type_name(value),
            value if json_type_name(value) == "long" else None,
        )
        for doc_id, document in enumerate(documents)
        for segments, value in walk_json(document)
        if value is not None and all(isinstance(segment, str) for segment in segments)
    ]
    type_counts = Counter(path for path, _ in {row[1:3] for row in values})
    resolved_df = resolve_values(
        parse_json_records(*documents), "doc", default="project:long", keep=["id"]
    )
    assert_rows(resolved_df, *(row for row in values if type_counts[row[1]] > 1))


@given(DOCUMENTS)
@example([DEEPLY_NESTED_DOC, {}])
def test_relationalize_json_emits_one_child_row_per_array_element(documents):
    expected = [("roottable", doc_id, [], "struct") for doc_id in range(len(documents))]
    for doc_id, document in enumerate(documents):
        for segments, value in walk_json(document):
            if isinstance(segments[-1], int):
                indexes = [segment for segment in segments if isinstance(segment, int)]
                expected.append(
                    (table_name(segments), doc_id, indexes, json_type_name(value))
                )
    tables_df = flatten.relationalize_json(parse_json_records(*documents), "doc", "id")
    assert_rows(
        tables_df.select("frame_name", "id", "positions", "val_type"), *expected
    )


def test_relationalize_json_flattens_non_array_fields_without_shuffle():
    document = {
        "a": {"b": 1, "": {"c": None}},
        "a.b": "2",
        "l": [{"c": {"d": True}, "m": [3]}],
    }
    tables_df = flatten.relationalize_json(
        parse_json_records(document), "doc", "id", root="r"
    )
    assert_rows(
        tables_df.select(
            "frame_name",
            transform_values("fields", lambda _, v: to_json(v)),
            to_json("val"),
        ),
        ("r", {"a.b": "1", "a.``.c": "null", "`a.b`": '"2"'}, None),
        ("r_l", {"c.d": "true"}, None),
        ("r_l_m", None, "3"),
    )
    assert "Exchange" not in get_physical_plan(tables_df)


def test_resolves_explicit_paths_even_without_type_conflicts():
    specs = [("a.b", "cast:double"), ("c", "project:double")]
    resolved_df = resolve_values(
        parse_json_records({"a": {"b": "1e1"}, "c": "2", "d": 3}), "doc", specs
    )
    assert_rows(resolved_df, ("a.b", "string", 10.0), ("c", "string", None))


@pytest.fixture
def mixed():
    """Return a DataFrame with a choice column of int, string, array, decimal and null values."""
    values_by_type = {
        "int": 1,
        "string": " 2",
        "array<int>": [3],
        "decimal(3,1)": Decimal("4.5"),
        "long": None,
    }
    return union_frames(
        *(create_df(f"v {dtype}", value) for dtype, value in values_by_type.items())
    )


def test_resolve_choice_applies_actions_to_mixed_spark_types(mixed):
    assert_rows(resolve_choice(mixed, [("v", "cast:long")]), 1, 2, None, 4, None)
    assert_rows(
        resolve_choice(mixed, [("v", "project:string")]), None, " 2", None, None, None
    )
    assert_rows(resolve_choice(mixed, [("v", "project:date")]), *[None] * 5)
    struct_df = resolve_choice(mixed, default="make_struct")
    assert struct_df.schema["v"].dataType.names == [
        "int",
        "string",
        "array",
        "decimal",
        "long",
    ]
    assert choice_paths(struct_df) == []


def test_write_and_read_preserves_choice_type(mixed, table):
    assert choice_paths(table("mixed", mixed).read()) == [("v",)]


def test_match_catalog_casts_choices_to_catalog_types(spark, database, tmp_path):
    register_table(
        spark, database, "t", as_schema("a int, l array<double>"), str(tmp_path / "t")
    )
    parsed_df = unbox_json(
        texts({"a": "7", "l": [True], "z": 1}),
        "doc",
        "a variant, l array<variant>, z variant",
    )
    resolved_df = resolve_choice(
        parsed_df.select("doc.*"), default="MATCH_CATALOG", database=database, table="t"
    )
    assert resolved_df.dtypes == [
        ("a", "int"),
        ("l", "array<double>"),
        ("z", "variant"),
    ]
    assert_rows(resolved_df.drop("z"), (7, [1.0]))


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"specs": [("v", "make_struct")], "default": "make_struct"},
        {"default": "match_catalog", "table": "t"},
        {"default": "cast"},
        {"specs": [("nowhere", "make_struct")]},
    ],
)
def test_resolve_choice_rejects_invalid_arguments(mixed, arguments):
    with pytest.raises(ValueError):
        resolve_choice(mixed, **arguments)


def test_unnest_rejects_column_name_collisions():
    df = create_df("a struct<b: int>, A_B int", ((1,), 2))
    with pytest.raises(ValueError, match="collide"):
        flatten.unnest(df)
    assert flatten.unnest(df, ".").columns == ["a.b", "A_B"]


def test_relationalize_preserves_array_elements_and_positions():
    schema = "k int, s struct<grid: array<array<int>>>, l array<struct<n: int, m: array<string>>>"
    df = create_df(
        schema, (1, ([[7, None], None, [8]],), [None, (5, ["x", "x"])]), (2, None, [])
    )
    tables = flatten.relationalize(df, "k", root="r")

    assert list(tables) == ["r", "r_s_grid", "r_s_grid_val", "r_l", "r_l_m"]
    assert tables["r_l_m"].columns == ["k", "index_1", "index", "val"]
    assert_rows(tables["r"], 1, 2)
    assert_rows(tables["r_s_grid"], (1, 0), (1, 1), (1, 2))
    assert_rows(tables["r_s_grid_val"], (1, 0, 0, 7), (1, 0, 1, None), (1, 2, 0, 8))
    assert_rows(tables["r_l"], (1, 0, None), (1, 1, 5))
    assert_rows(tables["r_l_m"], (1, 1, 0, "x"), (1, 1, 1, "x"))
