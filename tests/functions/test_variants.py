"""Tests for variant type handling and for merging Spark types into choice types."""

import pytest
from pyspark.sql.functions import parse_json

from tableferry.functions import variants
from tableferry.functions.choices import is_choice_type, merge_types
from tableferry.functions.types import as_type
from tests.support import assert_rows, create_df


def value():
    return parse_json("text")


def assert_variant_results(expression, cases):
    """Assert that an expression on ``value()`` maps each JSON string in ``cases`` to its value."""
    assert_rows(
        create_df("text string", *cases).select("text", expression), *cases.items()
    )


def test_json_type_is_long_only_for_64_bit_integer_literals():
    longs = dict.fromkeys(
        ["0", "-0", "9223372036854775807", "-9223372036854775808"], "long"
    )
    doubles = dict.fromkeys(
        ["12.0", "1e3", "9223372036854775808", "1" + "0" * 50], "double"
    )
    others = {
        '"7"': "string",
        "true": "boolean",
        "{}": "struct",
        "[]": "array",
        "null": "null",
    }
    assert_variant_results(
        variants.json_type(value()), longs | doubles | others | {None: None}
    )


@pytest.mark.parametrize("key", ["a", "a.b", "", "it's", "[0]", "1"])
def test_get_member_supports_special_keys_and_is_case_sensitive(key):
    member = variants.project(variants.get_member(value(), key, key), "long")
    assert_variant_results(
        member,
        {f'{{"{key}": {{"{key}": 1}}}}': 1, '{"A": {"A": 1}}': None, "[[2]]": None},
    )


def test_project_does_not_coerce_mismatched_types():
    assert_variant_results(
        variants.project(value(), "long"),
        {"12": 12, '"12"': None, "12.0": None, "true": None},
    )
    assert_variant_results(
        variants.project(value(), "double"), {"12": 12.0, "1.5": 1.5, '"1.5"': None}
    )
    assert_variant_results(
        variants.project(value(), "string"),
        {"412": None, '" a\\n"': " a\n", "null": None},
    )


def test_project_nulls_only_mismatched_nested_values():
    schema = as_type("struct<a: array<struct<n: int>>, m: map<string, boolean>>")
    mismatched = '{"a": [{"n": 1}, {"n": "x"}, 5], "m": {"k": 0}}'
    conforming = '{"a": [null, {}], "m": {"k": true}, "extra": 1}'
    expected = {
        mismatched: ([(1,), (None,), None], {"k": None}),
        conforming: ([None, (None,)], {"k": True}),
    }
    assert_variant_results(variants.project(value(), schema), expected | {"[]": None})
    assert_variant_results(
        variants.conforms_to_type(value(), schema),
        {mismatched: False, conforming: True, "[]": False},
    )


def test_convert_to_long_truncates_toward_zero_and_preserves_integer_precision():
    numbers = {"-2.9": -2, "1e3": 1000, "9007199254740993": 9007199254740993}
    numbers |= {"9223372036854775807.5": 2**63 - 1, "-9223372036854775808": -(2**63)}
    others = {"true": 1, "false": 0, '" 007 "': 7}
    overflows = [
        "1e30",
        "9223372036854775808",
        "9.223372036854775808e18",
        '"9223372036854775808"',
    ]
    invalid = ['"12.5"', '""', "{}", "[1]", "null"]
    expected = numbers | others | dict.fromkeys(overflows + invalid)
    assert_variant_results(variants.convert_variant(value(), "long"), expected)


def test_convert_to_int_returns_null_on_overflow():
    cases = {
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "-2147483648.5": -(2**31),
        "3e9": None,
    }
    assert_variant_results(variants.convert_variant(value(), "int"), cases)


@pytest.mark.parametrize(
    ("left", "right", "merged", "is_choice"),
    [
        ("null", "int", "int", False),
        ("int", "long", "struct<int:int,long:bigint>", True),
        ("decimal(10,2)", "decimal(5,4)", "decimal(12,4)", False),
        ("struct<b:int>", "struct<a:int,b:void>", "struct<b:int,a:int>", False),
        ("array<int>", "array<string>", "array<struct<int:int,string:string>>", False),
        ("struct<int:int>", "int", "struct<struct:struct<int:int>,int:int>", True),
    ],
)
def test_merge_types(left, right, merged, is_choice):
    result = merge_types(as_type(left), as_type(right))
    assert (result.simpleString(), is_choice_type(result)) == (merged, is_choice)


def test_choice_types_merge_without_nesting():
    choice = merge_types(as_type("int"), as_type("struct<a:int>"))
    merged = merge_types(choice, merge_types(as_type("struct<b:int>"), as_type("date")))
    assert (
        merged.simpleString() == "struct<int:int,struct:struct<a:int,b:int>,date:date>"
    )
