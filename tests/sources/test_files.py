"""Tests for file I/O, connections, records and object stores. All malformed lines are synthetic."""

import math
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit

from tableferry.functions.delimited import DelimitedFormat
from tableferry.operators.resolve import resolve_choice
from tableferry.session import unique_name
from tableferry.sources import files, text_files
from tableferry.sources.connections import Connection
from tableferry.sources.object_store import ObjectTable
from tableferry.sources.records import from_records
from tableferry.sources.stored_table import BatchId
from tests.support import assert_rows, create_df, create_object_table

TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(' \t\r\n",\\#\0\ufeffa🧭'), max_size=5
)


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet", "orc"])
@given(pairs=st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=150))
@example(
    pairs=[
        (None, None),
        ("", "NULL"),
        ("null", "\\N"),
        ("a\r\nb", "x" * 100_000),
        ('""', "\r"),
    ]
)
def test_arbitrary_strings_round_trip(spark, tmp_path, file_format, pairs):
    df = create_df("a string, b string", *pairs)
    output_dir = f"{tmp_path}/{unique_name('out')}"
    files.write_files(df, output_dir, file_format)
    stored_df = files.read_files(spark, output_dir, file_format, df.schema)
    assert_rows(stored_df, *pairs)
    assert_rows(stored_df.select("b"), *(b for _, b in pairs))
    assert stored_df.count() == len(pairs)


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet", "orc"])
def test_timestamps_and_decimals_round_trip(spark, tmp_path, file_format):
    naive_timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ]
    utc_timestamp = datetime(2024, 11, 3, 4, 0, 0, 999_999, tzinfo=UTC)
    schema = "plain timestamp_ntz, zoned timestamp, amount decimal(10,2)"
    df = create_df(
        schema, *((ts, utc_timestamp, Decimal("-0.10")) for ts in naive_timestamps)
    )
    files.write_files(df, f"{tmp_path}/out", file_format)
    assert_rows(
        files.read_files(spark, f"{tmp_path}/out", file_format, schema), *df.collect()
    )


def test_csv_supports_void_columns_and_never_drops_rows_as_blank_lines(spark, tmp_path):
    files.write_files(
        spark.range(1).withColumn("void", lit(None)), f"{tmp_path}/void", "csv"
    )
    assert_rows(files.read_files(spark, f"{tmp_path}/void", "csv"), ("0", None))

    blank_df = create_df("text string", "", " ", None)
    with pytest.raises(PySparkException, match="nullValue"):
        files.write_files(blank_df, f"{tmp_path}/blank", "csv")
    collection = files.write_collection(
        {"texts": blank_df}, str(tmp_path), "csv", {"nullValue": "NULL"}
    )
    assert_rows(collection["texts"], "", " ", None)


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    files.write_files(spark.range(1), f"{tmp_path}/out", "json")
    with pytest.raises(AnalysisException):
        files.write_files(spark.range(2), f"{tmp_path}/out", "json")


def test_data_derived_names_are_preserved_without_path_traversal(tmp_path):
    names = ["plain", "Plain", "../up", "a.b", "ab", "é" * 300, "n" * 300, ""]
    stored_df = files.write_stacked_tables(
        create_df("name string", *names), "name", f"{tmp_path}/out"
    )
    assert_rows(stored_df, *names)
    assert len(list(tmp_path.glob("out/by_name=*"))) == len(names)

    collection = files.write_collection(
        {"../up": create_df("n int", 1)}, f"{tmp_path}/frames"
    )
    assert_rows(collection["../up"], 1)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["frames", "out"]


def test_write_resized_returns_file_count(spark, tmp_path):
    assert files.write_resized(spark.range(100), f"{tmp_path}/out", 3) == 3
    assert len(list(tmp_path.glob("out/*.parquet"))) == 3


def test_named_connection_forwards_options_and_hides_them_from_repr(spark, tmp_path):
    # The password is a dummy test value.
    options = {"path": f"{tmp_path}/out", "sep": ";", "password": "not-a-secret"}
    Connection("csv", options).save_as(spark, "outside")
    connection = Connection.named(spark, "outside")
    connection.write(create_df("a int, b int", (1, 2)))
    assert_rows(connection.read(spark, "line string", sep="|"), "1;2")
    assert "not-a-secret" not in repr(connection)
    with pytest.raises(KeyError):
        Connection.named(spark, "nowhere")


def test_from_records_infers_choice_type_for_mixed_types(spark):
    df = from_records(spark, [{"id": 1, "v": 2}, {"id": 2, "v": "x"}, {"id": 3}])
    assert df.dtypes[:2] == [
        ("id", "bigint"),
        ("v", "struct<long:bigint,string:string>"),
    ]
    resolved_df = resolve_choice(df, default="cast:string")
    assert_rows(resolved_df, (1, "2", None), (2, "x", None), (3, None, None))
    assert from_records(spark, [{"id": 1}], "id int").dtypes == [("id", "int")]


def test_from_records_preserves_python_types(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    large_int = 2**70
    record = {
        "sum": Decimal("0.10"),
        "at": timestamp,
        "raw": b"a\xff",
        "in": [{"n": large_int}],
    }
    records = [record | {"x": math.nan}, {"sum": Decimal("123")}]
    first, second = from_records(spark, records).collect()
    assert first[:4] == (
        Decimal("0.10"),
        timestamp,
        b"a\xff",
        [(large_int,)],
    ) and math.isnan(first.x)
    assert second["sum"] == 123 and first["_error"] is second["_error"] is None


def test_from_records_rejects_fields_and_types_missing_from_sampled_schema(spark):
    outliers = [{"v": "x"}, {"v": {"n": 1}, "w": 2}, {"v": {"n": 1, "m": 2}}]
    records_rdd = spark.sparkContext.parallelize(
        [{"v": {"n": 1}}] * 999 + outliers, numSlices=2
    )
    df = from_records(spark, records_rdd, sample_ratio=0.02)
    assert_rows(
        df.where("v IS NULL").select("_error.refused_value"), *map(repr, outliers)
    )


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'n|s\r\n1|"open\r\n2| "x"\r\n3|"a|b"\r\nn|s\r\n4| \\ \r\n'
    )
    csv_format = DelimitedFormat("n int, s string", separator="|", header=True)
    valid_df, rejected_df = text_files.read_delimited_files(
        spark, str(tmp_path), csv_format
    )
    assert_rows(valid_df.drop("file_name"), (3, "a|b"), (4, " \\ "))
    assert_rows(rejected_df.select("line_text"), '1|"open', '2| "x"', "n|s")
    assert rejected_df.first().file_name.endswith("/a.csv")


def test_deleted_object_can_be_recreated_with_new_content(spark, table, tmp_path):
    store = ObjectTable(spark, f"{tmp_path}/store")
    keys_df = create_df("object_key string", "k")
    store.copy_from(
        create_object_table(tmp_path, {"k": b"old"}), keys_df, lit(True), ""
    )
    store.remove(keys_df, BatchId("job", 1))
    assert table("store").read().isEmpty()
    for content in (b"newer", b"newest"):
        store.copy_from(
            create_object_table(tmp_path, {"k": content}), keys_df, lit(True), ""
        )
        assert_rows(table("store").read().select("content_bytes"), content)
