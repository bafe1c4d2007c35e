"""Tests for path, cast, timestamp, array and object key functions."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from tableferry.functions import arrays, object_keys, times
from tableferry.functions.paths import format_path, parse_path
from tableferry.functions.types import as_schema, as_type, cast_text
from tests.support import assert_rows, create_df


def x():
    return col("x")


def assert_expression_results(input_type, expression, cases):
    """Assert that an expression on column ``x`` maps each key in ``cases`` to its value."""
    result_df = create_df(f"x {input_type}", *((key,) for key in cases)).select(
        x(), expression
    )
    assert_rows(result_df, *cases.items())


@pytest.mark.parametrize(
    "names", [("a",), ("a", "b"), ("a.b", "c"), ("`", ""), ("x y", "é")]
)
def test_path_format_and_parse_round_trip(names):
    assert parse_path(format_path(names)) == names


@pytest.mark.parametrize("path", ["", "a..b", "a.", "`a", "a`b`"])
def test_parse_path_rejects_malformed_paths(path):
    with pytest.raises(ValueError):
        parse_path(path)


def test_decimal_defaults_to_precision_10_scale_2():
    assert as_type("decimal").simpleString() == "decimal(10,2)"


def test_cast_text_to_int_accepts_only_plain_integers():
    valid = {"0417": 417, " +12\t": 12, "-2147483648": -(2**31)}
    invalid = ["4.10", "2147483648", "", "1e3", "\x0012", "١٢", "12\u00a0", None]
    assert_expression_results(
        "string", cast_text(x(), as_type("int")), valid | dict.fromkeys(invalid)
    )


def test_cast_text_to_double_accepts_only_decimal_numbers():
    valid = {"-1.5e2": -150.0, " 7\n": 7.0}
    invalid = ["1d", "0x1p3", "NaN", "inf", "1,5", "-"]
    assert_expression_results(
        "string", cast_text(x(), as_type("double")), valid | dict.fromkeys(invalid)
    )


def test_epoch_seconds_truncates_fraction_and_ignores_session_time_zone():
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    cases = {dst_gap_timestamp: 1_710_037_800, datetime(1970, 1, 1): 0, None: None}
    assert_expression_results("timestamp_ntz", times.epoch_seconds(x()), cases)


def test_within_days_includes_full_start_and_end_dates():
    start = datetime(2024, 2, 29)
    end = datetime(2024, 3, 2)
    epsilon = timedelta(microseconds=1)
    cases = {start - epsilon: False, start: True, end - epsilon: True, end: False}
    assert_expression_results(
        "timestamp_ntz",
        times.within_days(x(), date(2024, 2, 29), date(2024, 3, 1)),
        cases,
    )


def test_utc_literal_converts_aware_datetime_to_utc(spark):
    timestamp = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert_rows(
        spark.range(1).select(times.utc_literal(timestamp)), datetime(2023, 12, 31, 23)
    )


def test_ingestion_columns_respect_granularity():
    df = create_df("x timestamp_ntz", datetime(2024, 3, 10, 2, 30))
    result_df = df.withColumns(times.ingestion_columns("hour", x())).drop("x")
    assert result_df.columns == [
        "ingest_year",
        "ingest_month",
        "ingest_day",
        "ingest_hour",
    ]
    assert_rows(result_df, (2024, 3, 10, 2))
    with pytest.raises(ValueError):
        times.ingestion_columns("second")


def test_utc_now_returns_current_utc_time(spark):
    (now,) = spark.range(1).select(times.utc_now()).first()
    assert abs(now - datetime.now(UTC).replace(tzinfo=None)) < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("index", "expected"), [(1, [1, 9]), (2, [1, None]), (-1, [1, None])]
)
def test_replace_element_preserves_array_length(index, expected):
    df = create_df("x array<int>", [1, None], [], None)
    assert_rows(
        df.select(arrays.replace_element(x(), index, lit(9))), expected, [], None
    )


def test_named_struct_fills_missing_fields_with_null(spark):
    schema = as_schema("a int, shape string")
    assert_rows(
        spark.range(1).select(arrays.named_struct(schema, shape=lit(5))), ((None, "5"),)
    )
    with pytest.raises(ValueError):
        arrays.named_struct(schema, c=lit(1))


def test_key_from_marker_requires_exactly_one_occurrence():
    cases = {"s3://b/m.d/é 1 ": "m.d/é 1 ", "m.d": "m.d", "mxd/a": None, "M.D/a": None}
    cases |= {"m.d/m.d/a": None, "": None, None: None}
    assert_expression_results("string", object_keys.key_from_marker(x(), "m.d"), cases)


def test_ancestor_folders_returns_all_slash_terminated_prefixes():
    cases = {"a/b/c": ["a/", "a/b/"], "c": [], "/a//": ["/", "/a/", "/a//"], "": []}
    assert_expression_results("string", object_keys.ancestor_folders(x()), cases)


def test_is_under_matches_only_whole_path_segments():
    cases = {"a/b/c": True, "a/bc": False, "a/b": False, "z/": True}
    assert_expression_results("string", object_keys.is_under(x(), ["a/b", "z/"]), cases)


def test_glob_matches_across_directories_only_with_double_star():
    cases = {
        "a.tmp": True,
        "d/a.tmp": False,
        "axtmp": False,
        "_x": True,
        "d/e\n/_x/y": True,
    }
    assert_expression_results(
        "string",
        object_keys.matches_glob(x(), ["*.tmp", "**/_**"]),
        cases | {"d/x_": False},
    )
