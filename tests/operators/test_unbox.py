"""Tests for JSON, delimited text and Avro parsing. All malformed inputs are synthetic."""

import json
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json

from tableferry.functions.delimited import DelimitedFormat, Quoting
from tableferry.jobs.partner_feed import PARTNER_FORMAT
from tableferry.operators.errors import Step, require
from tableferry.operators.unbox import (
    json_objects,
    unbox_avro,
    unbox_csv,
    unbox_csv_by_header,
    unbox_json,
)
from tableferry.plans.unbox import SENSOR_FRAME_SCHEMA
from tests.brute_force import (
    DOCUMENTS,
    avro_long,
    encode_avro_string,
    sensor_frame,
    parse_strict_object,
)
from tests.support import assert_rows, create_df, get_physical_plan

TWO_COLUMN_FORMAT = DelimitedFormat("a string, b string", separator="|")


def is_error():
    return col("_error").isNotNull()


def test_json_accepts_only_a_single_strict_object():
    valid = ["{}", ' \t{"a": 1, "A": 2}\r\n', '{"a": "\\u0000]"}']
    trailing = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1},0]',
        '{"a":1}\0',
    ]
    nonstandard = [
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        "\ufeff{}",
        "{}//",
    ]
    duplicate_keys = ['{"a":1,"a":1}', '{"a":[{"b":1,"\\u0062":2}]}']
    non_objects = ["[{}]", "null", '"{}"', "", " ", None, '{"a":']
    invalid = trailing + nonstandard + duplicate_keys + non_objects
    parsed_df = unbox_json(
        create_df("text string", *valid, *invalid), "text", into="value"
    )
    expected = [(text, False) for text in valid] + [(text, True) for text in invalid]
    assert_rows(parsed_df.select("text", is_error()), *expected)


@given(DOCUMENTS, st.randoms())
def test_json_validation_matches_strict_parser_on_fuzzed_input(documents, rng):
    texts = [json.dumps(document, ensure_ascii=False) for document in documents]
    for text in texts * 8:
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos] + rng.choice('{}[]",:0e- ') + text[pos + rng.randrange(2) :]
        )
    valid_df = json_objects(
        create_df("text string", *texts), "text", into="value"
    ).select("text")
    assert_rows(
        valid_df, *(text for text in texts if parse_strict_object(text) is not None)
    )


def test_json_parses_nested_field_in_place_and_keeps_raw_text_on_error():
    df = create_df(
        "outer struct<n: int, text: string>", ((1, '{"a": 2}'),), ((2, "{"),), (None,)
    )
    parsed_df = unbox_json(df, "outer.text", "a int").select(
        "outer", "_error.refused_value"
    )
    assert_rows(parsed_df, ((1, (2,)), None), ((2, None), "{"), (None, None))


def test_json_keeps_raw_text_of_previously_rejected_row():
    rejected_df = require(
        create_df("text string", "{}"), lit(False), Step("first"), "never"
    )
    errors_df = unbox_json(rejected_df, "text").select(
        "_error.step_name", "_error.refused_value"
    )
    assert_rows(errors_df, ("first", "{}"))


def test_json_is_parsed_once_when_referenced_multiple_times(spark):
    df = spark.range(3).select(to_json(F.struct("id")).alias("text"))
    filtered_df = unbox_json(df, "text", "id long, b long").where(
        "text.id > 0 AND _error IS NULL"
    )
    assert get_physical_plan(filtered_df).count("parseJson") == 1


def test_csv_fields_must_be_unquoted_or_fully_quoted():
    valid = {
        "a|b": ("a", "b"),
        '"a|b"|"say ""hi"""': ("a|b", 'say "hi"'),
        '|""': (None, None),
        " a |b\\": (" a ", "b\\"),
        '""""|"x\ny"': ('"', "x\ny"),
        "a|b\n": ("a", "b\n"),
    }
    invalid = dict.fromkeys(
        ["a", "a|b|", '"a|b', 'a"|b', '"a"x|b', ' "a"|b', '"a"|"b"\n', "", None]
    )
    parsed_df = unbox_csv(
        create_df("line string", *valid, *invalid),
        "line",
        TWO_COLUMN_FORMAT,
        into="fields",
    )
    expected = [
        (line, fields, fields is None) for line, fields in (valid | invalid).items()
    ]
    assert_rows(parsed_df.select("line", "fields", is_error()), *expected)


@given(st.lists(st.tuples(*[st.text('a"|\\\n 🧭', max_size=6)] * 2), min_size=50))
def test_csv_quoted_fields_round_trip(pairs):
    lines = [
        "|".join('"' + text.replace('"', '""') + '"' for text in pair) for pair in pairs
    ]
    parsed_df = unbox_csv(
        create_df("line string", *lines), "line", TWO_COLUMN_FORMAT
    ).select("line.*")
    assert_rows(parsed_df, *((a or None, b or None) for a, b in pairs))


def test_csv_long_quoted_field_is_not_truncated():
    line = 'a|"' + 'x""|' * 200_000 + '"'
    parsed_df = unbox_csv(create_df("line string", line), "line", TWO_COLUMN_FORMAT)
    assert_rows(parsed_df.select(F.length("line.b")), 600_000)


def test_csv_handles_escape_character_and_skips_header():
    csv_format = DelimitedFormat(
        "a string, b int", separator="\t", quote="'", escape="\\"
    )
    df = create_df("line string", "a\tb\n'it\\'s \\\\'\t-3")
    assert_rows(
        unbox_csv(df, "line", csv_format, skip_first_line=True).select("line.*"),
        ("it's \\", -3),
    )


def test_csv_by_header_reads_field_names_from_each_value():
    invalid = ["a,a\n1,2", "a,\n1,2", "a,b\n1", "a", 'a\n"', None]
    df = create_df("text string", 'a,"b,c"\r\n,"x\ny"', "d\n1\n", *invalid)
    parsed_df = unbox_csv_by_header(df, "text", Quoting()).select("text", is_error())
    expected_valid = [({"a": None, "b,c": "x\ny"}, False), ({"d": "1"}, False)]
    assert_rows(parsed_df, *expected_valid, *[(None, True)] * len(invalid))


def test_csv_casts_strictly_and_reports_first_invalid_field():
    expected_errors = {
        "|||x|": "bad record_id",
        "-1||||": "bad record_id",
        f"{'1' * 19}||||": "bad record_id",
        "1|2023-02-29 00:00:00|||": "bad updated_at",
        "1|2024-01-01 24:00:00|||": "bad updated_at",
        "1|2024-01-01 23:59:60|||": "bad updated_at",
        "1|2024-01-01T00:00:00|||": "bad updated_at",
        "1|||1.234|": "bad amount",
        "1|||123456789|": "bad amount",
        "1||| 1|": "bad amount",
        "1|||1\n|": "bad amount",
        "1|||": "not 5 well-formed fields",
    }
    valid_line = '"007"|2024-03-10 02:30:00||-0.5|'
    parsed_df = unbox_csv(
        create_df("line string", valid_line, *expected_errors), "line", PARTNER_FORMAT
    )
    assert_rows(
        parsed_df.where(is_error()).select(
            "_error.refused_value", "_error.error_message"
        ),
        *expected_errors.items(),
    )
    expected = (7, datetime(2024, 3, 10, 2, 30), None, Decimal("-0.50"), None)
    assert_rows(parsed_df.where(~is_error()).select("line.*"), expected)


def test_csv_rejects_partial_dates_and_timestamps():
    df = create_df(
        "line string", "2024-02-29,2024-02-29T01:02:03.4", "2024,", ",2024-02-29"
    )
    parsed_df = unbox_csv(df, "line", DelimitedFormat("day date, at timestamp_ntz"))
    expected = (date(2024, 2, 29), datetime(2024, 2, 29, 1, 2, 3, 400_000))
    result_df = parsed_df.select("line", "_error.error_message")
    assert_rows(result_df, (expected, None), (None, "bad day"), (None, "bad at"))


def test_separator_must_differ_from_quote_character():
    with pytest.raises(ValueError):
        DelimitedFormat("a string", separator='"')


@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.text(),
            st.none() | st.floats(allow_nan=False),
        ),
        min_size=20,
    )
)
def test_avro_round_trips_and_rejects_truncated_input(records):
    encoded = [sensor_frame(*record) for record in records]
    truncated = [data[:length] for data in encoded for length in range(len(data))]
    df = create_df("data binary", *(data + b"\xff" for data in encoded), *truncated)
    decoded_df = unbox_avro(df, "data", SENSOR_FRAME_SCHEMA).select("data", is_error())
    assert_rows(
        decoded_df,
        *((record, False) for record in records),
        *[(None, True)] * len(truncated),
    )


def test_avro_rejects_corrupt_input_and_allows_null():
    overlong_varints = [b"\x80" * 10 + b"\0\0\0", b"\xff" * 9 + b"\x02\0\0"]
    negative_length = b"\0\x01\0"
    huge_length = b"\0" + avro_long(2**62)
    invalid_utf8 = b"\0\x02\xff\0"
    invalid_unions = [b"\0\0\x04", b"\0\0\x01" + bytes(8)]
    corrupt = [
        *overlong_varints,
        negative_length,
        huge_length,
        invalid_utf8,
        *invalid_unions,
    ]
    decoded_df = unbox_avro(
        create_df("data binary", None, *corrupt), "data", SENSOR_FRAME_SCHEMA
    )
    assert_rows(
        decoded_df.select("data", is_error()),
        (None, False),
        *[(None, True)] * len(corrupt),
    )


def test_avro_decodes_complex_types():
    types = {
        "list": {"type": "array", "items": "int"},
        "map": {"type": "map", "values": ["boolean", "null"]},
        "kind": {"type": "enum", "name": "Kind", "symbols": ["low", "high"]},
        "tag": {"type": "fixed", "name": "Tag", "size": 2},
        "ratio": "float",
    }
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    two_block_array = b"".join(map(avro_long, [1, 5, -2, 2, 6, 7, 0]))
    single_entry_map = avro_long(1) + encode_avro_string("k") + b"\0\x01\0"
    data = (
        two_block_array
        + single_entry_map
        + avro_long(1)
        + b"ab"
        + struct.pack("<f", 0.5)
    )
    schema = json.dumps({"type": "record", "name": "All", "fields": fields})
    decoded_df = unbox_avro(create_df("data binary", data), "data", schema).select(
        "data.*"
    )
    assert_rows(decoded_df, ([5, 6, 7], {"k": True}, "high", b"ab", 0.5))
