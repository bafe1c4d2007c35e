"""Tests for user-defined functions, error records, error limits and taps."""

import json

import pytest
from pyspark.sql.functions import (
    col,
    length,
    lit,
    parse_json,
    schema_of_variant,
    to_json,
)

from tableferry.operators import errors, records, taps
from tableferry.operators.errors import Step
from tableferry.sources.files import read_files
from tests.support import assert_rows, create_df, settings

POSITIVE = Step("positive", "need a sign", stage_limit=2)
EVEN = Step("even", total_limit=3)


def validate_numbers(*numbers):
    validated_df = errors.require(
        create_df("n int", *numbers), col("n") > 0, POSITIVE, "not positive"
    )
    return errors.require(validated_df, col("n") % 2 == 0, EVEN, "odd")


def test_row_retains_first_error():
    valid_df, errors_df = errors.split_errors(validate_numbers(2, 3, -1, None))
    assert_rows(valid_df, 2)
    assert_rows(
        errors_df.select("step_name", "info", "error_message", "input_record.n"),
        ("even", "", "odd", 3),
        ("positive", "need a sign", "not positive", -1),
        ("positive", "need a sign", "not positive", None),
    )


def test_write_succeeds_within_error_limits(table):
    output = table("output")
    counts = errors.write_with_error_limits(
        validate_numbers(2, 3, -1, None), [POSITIVE, EVEN], output.append
    )
    assert counts == [(1, "positive", 4, 2, 2, False), (2, "even", 2, 1, 3, False)]
    assert_rows(output.read(), 2)


@pytest.mark.parametrize(
    ("numbers", "step"), [((0, 0, 0), "positive"), ((0, 0, 1, 1), "even")]
)
def test_exceeding_error_limit_fails_before_writing(table, tmp_path, numbers, step):
    with pytest.raises(errors.ErrorLimitExceeded, match=step):
        errors.write_with_error_limits(
            validate_numbers(2, *numbers), [POSITIVE, EVEN], table("output").append
        )
    assert not (tmp_path / "output").exists()


def test_count_errors_raises_on_errors_from_unlisted_step():
    with pytest.raises(ValueError, match="even"):
        errors.count_errors(validate_numbers(3), [POSITIVE])


def test_map_records_preserves_input_values_on_failure():
    def transform_record(record):
        number, record["note"] = record["n"], "changed"
        return {
            1: record,
            2: None,
            3: {},
            5: {"n": "five"},
            6: "text",
            7: {"n": 2**40},
        }[number]

    mapped_df = records.map_records(
        create_df("n int, note string", *((n, "old") for n in range(1, 8))),
        transform_record,
    )
    error_kinds = {
        2: "empty",
        3: "empty",
        4: "raised",
        5: "invalid",
        6: "raised",
        7: "invalid",
    }
    expected_errors = [
        (number, "old", kind, True) for number, kind in error_kinds.items()
    ]
    actual_df = mapped_df.select(
        "n", "note", "_error.error_kind", length("_error.error_message") > 0
    )
    assert_rows(actual_df, (1, "changed", None, None), *expected_errors)


def test_map_records_skips_error_rows_and_captures_inputs_missing_from_schema():
    mapped_df = records.map_records(
        validate_numbers(2, 3, 4), lambda r: {"q": 8 // (r["n"] - 2)}, "q int"
    )
    actual_df = mapped_df.select("q", "_error.step_name", "_error.refused_value")
    assert_rows(
        actual_df, (4, None, None), (None, "even", None), (None, "map", '{"n": 2}')
    )


def test_map_records_passes_variants_and_maps_as_python_values():
    df = create_df(
        "v string, m map<string, int>", ('{"a": [1, "x"]}', {"k": 2}), (None, None)
    )
    df = df.withColumn("v", parse_json("v"))
    mapped_df = records.map_records(
        df, lambda r: r | {"v": r["v"] and r["v"]["a"] + [r["m"]["k"]]}
    )
    assert_rows(
        mapped_df.select(to_json("v"), "m"), ('[1,"x",2]', {"k": 2}), (None, None)
    )


def test_map_records_preserves_type_and_precision_of_unmodified_numbers():
    text = '{"a": 10.0, "b": [0.12345678901234567890123, 1e400, 7, 92233720368547758080], "c": "é"}'
    df = create_df("v string", text, "10.0").select(parse_json("v").alias("v"))
    comparison_cols = schema_of_variant("v"), to_json("v")
    mapped_df = records.map_records(df, lambda record: record)
    assert_rows(
        mapped_df.select(*comparison_cols), *df.select(*comparison_cols).collect()
    )


def test_filter_records_drops_missing_or_mistyped_values_and_flags_other_errors():
    documents = [{"n": 1}, {"n": 50}, {"n": 0}, {"n": "1"}, {"n": None}, {}]
    df = create_df("v string", *map(json.dumps, documents)).select(
        parse_json("v").alias("v")
    )
    filtered_df = records.filter_records(df, lambda record: 100 / record["v"]["n"] > 5)
    assert_rows(
        filtered_df.select(to_json("v"), "_error.error_kind"),
        ('{"n":1}', None),
        ('{"n":0}', "raised"),
    )


@pytest.mark.parametrize("in_python", [True, False])
def test_filter_records_preserves_upstream_errors(in_python):
    predicate = (lambda record: record["n"] > 2) if in_python else col("n") > 2
    filtered_df = records.filter_records(validate_numbers(1, 2, 4), predicate)
    assert_rows(filtered_df.select("n", "_error.step_name"), (1, "even"), (4, None))


def test_map_partitions_runs_once_per_partition_across_arrow_batches(spark):
    def count_rows(partition_index, rows):
        yield {"id": partition_index * 1000 + sum(1 for _ in rows)}

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        mapped_df = records.map_partitions(
            spark.range(100, numPartitions=2), count_rows, with_index=True
        )
        assert_rows(mapped_df, 50, 1050)


def test_derive_column_passes_nulls_as_none_and_preserves_integer_precision():
    df = create_df("a bigint, b string", (2**60 + 1, None), (None, "x"))
    derived_df = records.derive_column(df, "c", lambda a, b: f"{a}/{b}", ["a", "b"])
    assert_rows(derived_df.select("c"), f"{2**60 + 1}/None", "None/x")


def test_derive_column_skips_error_rows_and_passes_parsed_variants():
    df = validate_numbers(2, None).withColumn("v", parse_json(lit('{"a": 1}')))
    derived_df = records.derive_column(
        df, "sum", lambda n, v: n + v["a"], ["n", "v"], "int"
    )
    assert_rows(derived_df.select("sum"), 3, None)


def test_map_records_handles_failure_with_variant_input_and_string_output():
    df = create_df("v string", "[1]").select(parse_json("v").alias("v"))
    mapped_df = records.map_records(df, lambda _: None, "v string")
    assert_rows(mapped_df.select("v", "_error.refused_value"), (None, '{"v": [1]}'))


def test_taps_write_side_output_and_return_input_dataframe(spark, tmp_path):
    df = spark.range(50).select((49 - col("id")).alias("n"))
    assert taps.preview(df).count() == 20
    assert taps.tap_first(df, f"{tmp_path}/first", 2, order_by="n") is df
    assert_rows(read_files(spark, f"{tmp_path}/first", "json"), 0, 1)
    assert taps.tap_sample(df, f"{tmp_path}/all", 1) is df
    assert read_files(spark, f"{tmp_path}/all", "json").count() == 50
    with pytest.raises(ValueError):
        taps.tap_sample(df, f"{tmp_path}/never", 1.5)
