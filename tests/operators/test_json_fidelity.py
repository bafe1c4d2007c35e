"""Tests for JSON parser limits, numeric literal preservation and schema inference."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, inline, isnull

from tableferry.operators import unbox
from tableferry.operators.flatten import extract_scalars
from tableferry.operators.resolve import make_struct_from_raw_json
from tableferry.session import materialize
from tests.support import assert_rows, create_df, settings

JSON_EXCEEDING_LIMITS = {
    "deep": '{"a":' * 1_200 + "1" + "}" * 1_200,
    "barely too deep": '{"a":' + "[" * 999 + "]" * 999 + "}",
    "long number": '{"a": ' + "1" * 1_100 + "}",
    "long key": '{"' + "k" * 60_000 + '" : 1}',
}


@pytest.mark.parametrize(
    "text", JSON_EXCEEDING_LIMITS.values(), ids=JSON_EXCEEDING_LIMITS
)
def test_valid_json_exceeding_parser_limits_raises_unless_in_mark_mode(spark, text):
    for operator in (unbox.unbox_json, unbox.json_objects):
        with pytest.raises(PySparkException, match="beyond the JSON parser's limits"):
            operator(create_df("doc string", text), "doc").collect()
    with settings(spark, {unbox.OVER_LIMIT_SETTING: "mark"}):
        assert unbox.unbox_json(create_df("doc string", text), "doc").first()["_error"]


def test_large_json_within_limits_is_parsed_or_flagged_as_malformed():
    long_array = "[" + '{"b": [1]},' * 2_000 + "0]"
    max_depth_json = '{"a":' + "[" * 998 + "]" * 998 + "}"
    long_string = '"' + "[9" * 60_000 + '"'
    # Simulate malformed input with duplicate keys and a truncated document.
    malformed = [
        f'{{"a": {long_array}, "a": {long_string}}}',
        JSON_EXCEEDING_LIMITS["deep"][:-1],
    ]
    parsed_df = unbox.unbox_json(
        create_df("doc string", max_depth_json, *malformed), "doc"
    )
    assert_rows(parsed_df.select(isnull("_error")), True, False, False)


def test_preserves_numeric_literals_in_objects_and_arrays():
    array = '[1e400,12.0,-0.12345678901234567890123,"7 \\" 8"]'
    struct = '{"1":2E+3}'
    texts = [f'{{"n": 5, "v": {value}}}' for value in (array, struct, "1.5")]
    resolved_df = make_struct_from_raw_json(
        create_df("doc string", *texts, "{"), "doc", "v", into="v"
    )
    actual_df = resolved_df.select("v.array", "v.struct", "v.double")
    assert_rows(actual_df, (array, None, None), (None, struct, None), (None, None, 1.5))


def test_inferred_schema_is_writable_and_keeps_keys_and_types_distinct():
    document = {
        "k": 1,
        "K": "x",
        "k_2": True,
        "a.b": [[1], {"c": 2.5}],
        "": None,
        "e": {},
    }
    texts = [json.dumps(document), '{"k": "1", "a.b": []}', "{}", "["]
    typed_df = materialize(
        unbox.unbox_json_inferred(create_df("doc string", *texts), "doc"), "test"
    )
    schema = typed_df.schema["doc"].dataType
    assert "variant" not in schema.simpleString()
    assert_rows(typed_df.select("doc.k"), ((1, None),), ((None, "1"),), None, None)
    assert_rows(
        typed_df.select(inline(extract_scalars(col("doc"), schema))),
        ("k:long", "", 1, None, None, None),
        ("k:string", "", None, None, "1", None),
        ("K", "", None, None, "x", None),
        ("k_2", "", None, None, None, True),
        ("a.b[]:array[]", "0.0", 1, None, None, None),
        ("a.b[]:struct.c", "1", None, 2.5, None, None),
    )
