"""Helpers for creating test DataFrames and comparing them with expected rows or SQL results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.session import create_small_frame, unique_name
from tableferry.sources.object_store import OBJECT_SCHEMA, ObjectTable


def create_df(schema, *rows):
    """Create a DataFrame from row tuples. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_small_frame(SparkSession.active(), rows, schema)


def create_object_table(base_dir, objects):
    """Create an ``ObjectTable`` under ``base_dir``.

    ``objects`` maps each object key to its content or to a dict of column values.
    """
    rows = []
    for key, spec in objects.items():
        fields = spec if isinstance(spec, dict) else {"content": spec}
        content = fields.get("content", b"x")
        modified_at = fields.get("at", datetime(2020, 1, 1))
        metadata = fields.get("storage_class"), fields.get("legal_hold")
        rows.append((key, len(content or b""), modified_at, *metadata, content))
    path = f"{base_dir}/{unique_name('store')}"
    create_df(OBJECT_SCHEMA, *rows).write.parquet(f"{path}/export")
    return ObjectTable.copy_of(SparkSession.active(), f"{path}/export", path)


def frozen(value):
    """Make a value hashable by recursively converting structs, lists and maps to tuples."""
    if isinstance(value, dict):
        return tuple(sorted((key, frozen(item)) for key, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_items(actual, expected):
    """Assert that two collections contain the same items with the same counts, ignoring order."""
    actual = Counter(map(frozen, actual))
    expected = Counter(map(frozen, expected))
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_rows(df, *expected):
    """Assert that ``df`` has exactly the expected rows (in ``create_df`` format), in any order."""
    assert_same_items(
        df.collect(), [row if isinstance(row, tuple) else (row,) for row in expected]
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_items(df.toArrow().to_pylist(), expected.to_pylist())


def get_physical_plan(df):
    """Return the physical plan as text. After ``df`` is collected, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
