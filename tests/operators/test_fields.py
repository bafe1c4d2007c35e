"""Tests for selecting, dropping, renaming and mapping nested fields."""

import pytest
from pyspark.sql.functions import array, col, lit, parse_json

from tableferry.operators import fields
from tableferry.operators.errors import Step, require
from tableferry.operators.mapping import apply_mapping
from tableferry.operators.sets import union_frames
from tests.support import assert_rows, create_df, get_physical_plan

SCHEMA = "`a.b` int, s struct<x: int, t: struct<y: int, z: int>>, l array<struct<p: int, q: int>>"


@pytest.fixture
def nested():
    return create_df(
        SCHEMA,
        (1, (2, (3, None)), [(5, None), None]),
        (2, (None, None), []),
        (None, None, None),
    )


def test_select_fields_preserves_nesting_and_null_parents(nested):
    selected_df = fields.select_fields(
        nested, ["l.p", "s.t.y", "`a.b`", "nowhere", "s.x.deeper"]
    )
    assert_rows(
        selected_df, (1, ((3,),), [(5,), None]), (2, (None,), []), (None, None, None)
    )


def test_drop_fields_removes_empty_structs(nested):
    pruned_df = fields.drop_fields(nested, ["s.t.y", "s.t.z", "l.p", "l.q", "a.b"])
    assert pruned_df.schema.simpleString() == "struct<a.b:int,s:struct<x:int>>"
    assert_rows(pruned_df, (1, (2,)), (2, (None,)), (None, None))


def test_split_fields_assigns_each_leaf_to_exactly_one_output(nested):
    splits = fields.split_fields(nested, ["s.t", "l.q"], ("some", "rest"))
    selected, remaining = (
        {path for path, _ in fields.iter_leaf_fields(splits[n].schema)}
        for n in ("some", "rest")
    )
    assert selected == {("s", "t", "y"), ("s", "t", "z"), ("l", "q")}
    assert remaining == {("a.b",), ("s", "x"), ("l", "p")}


def test_select_fields_prunes_nested_columns_in_scan(table, nested):
    selected_df = fields.select_fields(table("nested", nested).read(), "s.t.y")
    assert "ReadSchema: struct<s:struct<t:struct<y:int>>>" in get_physical_plan(
        selected_df
    )


def test_rename_within_array_preserves_field_order(nested):
    renamed_df = fields.rename_field(nested, "l.p", "l.first")
    assert renamed_df.schema["l"].dataType.elementType.names == ["first", "q"]
    assert_rows(renamed_df, *nested.collect())


def test_moving_field_creates_parent_only_for_non_null_values(nested):
    moved_df = fields.rename_field(nested, "`a.b`", "s.t.w").select("s")
    assert_rows(moved_df, ((2, (3, None, 1)),), ((None, (None, None, 2)),), None)
    new_parent_df = fields.rename_field(nested, "s.t", "new.t").select("s", "new")
    assert_rows(new_parent_df, ((2,), ((3, None),)), ((None,), None), (None, None))


@pytest.mark.parametrize(("old", "new"), [("l.p", "p"), ("s.x", "l.x"), ("s.x", "s.t")])
def test_rejects_invalid_renames(nested, old, new):
    with pytest.raises(ValueError):
        fields.rename_field(nested, old, new)


def test_drops_all_null_fields(nested):
    df = nested.withColumns({"void": lit(None), "nulls": array(lit(None).cast("int"))})
    expected_counts = {
        "`a.b`": 2,
        "s.x": 1,
        "s.t.y": 1,
        "s.t.z": 0,
        "l.p": 1,
        "l.q": 0,
        "void": 0,
        "nulls": 3,
    }
    assert_rows(fields.count_non_null_values(df), *expected_counts.items())
    remaining = {
        ".".join(path)
        for path, _ in fields.iter_leaf_fields(fields.drop_null_fields(df).schema)
    }
    assert remaining == {"a.b", "s.x", "s.t.y", "l.p", "nulls"}


def test_mappings_rename_cast_and_nest(nested):
    mappings = [
        ("S.X", "out.x"),
        ("l.p", "ps", "string"),
        ("gone", "int", "out.gone", "date"),
    ]
    mapped_df = apply_mapping(nested, mappings)
    assert mapped_df.dtypes == [
        ("out", "struct<x:int,gone:date>"),
        ("ps", "array<string>"),
    ]
    assert_rows(
        mapped_df, ((2, None), ["5", None]), ((None, None), []), ((None, None), None)
    )
    assert_rows(
        apply_mapping(nested, [("S.X", "x", "int")], case_sensitive=True),
        None,
        None,
        None,
    )


def test_casts_structs_by_field_name_and_choice_arrays_by_element():
    location_df = create_df("p struct<lon: int, LAT: string>", ((1, "2"),))
    mapped_df = apply_mapping(
        location_df, [("p", "p", "struct<lat: int, lon: int, height: int>")]
    )
    assert_rows(mapped_df, ((2, 1, None),))

    arrays_df = union_frames(
        create_df("l array<int>", [1]), create_df("l array<string>", ["x"])
    )
    assert_rows(apply_mapping(arrays_df, [("l", "l", "array<string>")]), ["1"], ["x"])


def test_source_type_selects_choice_branch():
    df = create_df("text string", '{"n": 1}', '{"n": "2"}').select(
        parse_json("text").alias("v")
    )
    mappings = [("v.n", "string", "from_text", "int"), ("v.n", "from_any", "int")]
    assert_rows(apply_mapping(df, mappings), (None, 1), (2, 2))

    typed_df = union_frames(
        create_df("v map<string, int>", {"n": 1}),
        create_df("v map<string, string>", {"n": "2"}),
    )
    assert_rows(apply_mapping(typed_df, mappings), (None, 1), (2, 2))


@pytest.mark.parametrize(
    "mappings", [[("s",)], ["ab"], [tuple("abcde")], [("s", "a"), ("l", "a.b")]]
)
def test_rejects_malformed_or_conflicting_mappings(nested, mappings):
    with pytest.raises(ValueError):
        apply_mapping(nested, mappings)


def test_projections_preserve_error_column(nested):
    validated_df = require(nested, col("s").isNotNull(), Step("check"), "no s")
    for projected_df in (
        fields.select_fields(validated_df, "l.p"),
        apply_mapping(validated_df, [("l", "list")]),
    ):
        assert_rows(projected_df.select("_error.step_name"), None, None, "check")
