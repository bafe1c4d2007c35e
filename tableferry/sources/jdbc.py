"""Read from and write to relational databases over JDBC.

Data is transferred in parallel and in bulk, never with one statement per row. Changes to an
existing table are loaded into a staging table, then applied atomically in a single statement.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from tableferry.functions.paths import as_list, column, quote
from tableferry.functions.times import day_bounds
from tableferry.session import materialize, run_concurrently, unique_name
from tableferry.sources.connections import Connection
from tableferry.sources.sql_dialects import dialect_for

log = logging.getLogger(__name__)

DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
DEFAULT_READ_PARTITIONS = 5
DEFAULT_WRITE_PARTITIONS = 16
MAX_LOAD_ATTEMPTS = 3
MIN_TEXT_KEY_LENGTH = 768
HISTOGRAM_BUCKETS = 256
HISTOGRAM_PASSES = 8


class KeyBucket(NamedTuple):
    """A histogram bucket with its lowest and highest observed keys and its row count."""

    low: int
    high: int
    rows: int


class Database:
    """A JDBC database accessed through a named connection.

    The connection's ``numPartitions`` option limits the number of concurrent write tasks.
    """

    def __init__(self, spark: SparkSession, connection_name: str):
        self.spark = spark
        self._options = DEFAULT_OPTIONS | dict(
            Connection.named(spark, connection_name).options
        )
        self._url = self._options.pop("url")
        self.dialect = dialect_for(self._url)

    def select(self, table: str, columns: Sequence[str] = ()) -> str:
        """Build a SELECT for the given columns (all by default), quoted for this database."""
        return f"SELECT {self.dialect.names(columns) or '*'} FROM {self.dialect.table(table)}"

    def read(self, query: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a query with one partition per predicate. Each row must match exactly one."""
        return self.spark.read.jdbc(
            self._url, f"({query}) q", predicates=predicates, properties=self._options
        )

    def read_key_ranges(
        self,
        query: str,
        key: str,
        num_ranges: int = DEFAULT_READ_PARTITIONS,
        bounds: Sequence | None = None,
    ) -> DataFrame:
        """Read a query in parallel, partitioned into key ranges with similar row counts.

        The key may be a number, date, timestamp or string. Pass ascending ``bounds`` to skip the
        queries that compute them. The outer ranges are unbounded and the first includes null keys,
        so every row is read exactly once, even if the table changes after the bounds are computed.
        """
        if num_ranges < 1:
            raise ValueError(f"need at least one range, got {num_ranges}")
        key_sql = self.dialect.name(key)
        bounds = self.key_bounds(query, key, num_ranges) if bounds is None else bounds
        bounds = [self._literal(bound) for bound in bounds]
        if not bounds:
            return self.read(query)
        inner = [
            f"{key_sql} >= {low} AND {key_sql} < {high}"
            for low, high in pairwise(bounds)
        ]
        first = f"({key_sql} < {bounds[0]} OR {key_sql} IS NULL)"
        last = f"{key_sql} >= {bounds[-1]}"
        return self.read(query, [first, *inner, last])

    def key_bounds(self, query: str, key: str, num_ranges: int) -> list:
        """Compute the key boundaries that split a query into ranges with similar row counts.

        Equal-width ranges would be mostly empty when IDs are sparse. Instead, the database builds
        a histogram of the keys and repeatedly subdivides oversized buckets. Non-integer keys use
        quantiles in the database's sort order.
        """
        key_sql = self.dialect.name(key)
        if not _is_integral_type(self.read(query).schema[key].dataType):
            return self._quantiles(query, key_sql, num_ranges)
        aggs = f"MIN({key_sql}) AS low_key, MAX({key_sql}) AS high_key, COUNT({key_sql}) AS key_rows"

        def fetch_buckets(statement: str) -> list[KeyBucket]:
            return [
                KeyBucket(*map(int, row))
                for row in self.read(statement).collect()
                if row[2]
            ]

        def build_histogram_query(bucket: KeyBucket) -> str:
            width = (bucket.high - bucket.low) // HISTOGRAM_BUCKETS + 1
            bucket_expr = self.dialect.whole_division(key_sql, width)
            predicate = f"{key_sql} BETWEEN {bucket.low} AND {bucket.high}"
            subquery = f"SELECT {key_sql}, {bucket_expr} AS slot FROM ({query}) q WHERE {predicate}"
            return f"SELECT {aggs} FROM ({subquery}) s GROUP BY slot"

        buckets = (
            fetch_buckets(f"SELECT {aggs} FROM ({query}) q") if num_ranges > 1 else []
        )
        target_rows = sum(bucket.rows for bucket in buckets) / num_ranges
        for _ in range(HISTOGRAM_PASSES):
            oversized = {
                b for b in buckets if b.rows > target_rows / 2 and b.low < b.high
            }
            if not oversized:
                break
            sub_buckets = fetch_buckets(
                " UNION ALL ".join(map(build_histogram_query, oversized))
            )
            buckets = sorted({*buckets} - oversized | {*sub_buckets})

        bounds, running_total = [], 0
        for bucket in buckets:
            if running_total and running_total + bucket.rows / 2 >= target_rows * (
                len(bounds) + 1
            ):
                bounds.append(bucket.low)
            running_total += bucket.rows
        return bounds

    def read_days(
        self,
        query: str,
        time_column: str,
        first_day: date,
        last_day: date,
        num_ranges: int,
    ) -> DataFrame:
        """Read an inclusive date range in parallel, partitioned on whole-second boundaries.

        The predicates compare the column directly so that the database can use an index on it.
        """
        if num_ranges < 1 or last_day < first_day:
            raise ValueError("need at least one range and one day")
        start, end = day_bounds(first_day, last_day)
        seconds = int((end - start).total_seconds())
        bounds = sorted(
            {
                start + timedelta(seconds=seconds * i // num_ranges)
                for i in range(num_ranges + 1)
            }
        )
        column_sql = self.dialect.name(time_column)
        intervals = pairwise(map(self._literal, bounds))
        predicates = [
            f"{column_sql} >= {low} AND {column_sql} < {high}"
            for low, high in intervals
        ]
        return self.read(query, predicates)

    def create(
        self, df: DataFrame, table: str, primary_key: str | Iterable[str] = ()
    ) -> None:
        """Create a table from a DataFrame. The table must not already exist."""
        keys = as_list(primary_key)
        self._load(df, table, keys)
        if keys:
            self.execute(*self.dialect.add_primary_key(table, keys))

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows to a table, matching columns by name, and return the inserted row count."""
        with self._staged(df, table) as staging:
            return self.execute(self.dialect.insert(table, staging, df.columns))

    def upsert(self, df: DataFrame, table: str, keys: str | Iterable[str]) -> None:
        """Insert new rows and update existing rows by key. Keys must be unique in ``df``."""
        keys, value_cols = _split_key_value_columns(df, keys)
        with self._staged(df, table, keys) as staging:
            self.execute(self.dialect.upsert(table, staging, keys, value_cols))

    def update(self, df: DataFrame, table: str, keys: str | Iterable[str]) -> None:
        """Update existing rows by key without inserting any. Keys must be unique in ``df``."""
        keys, value_cols = _split_key_value_columns(df, keys)
        with self._staged(df, table, keys) as staging:
            self.execute(self.dialect.update(table, staging, keys, value_cols))

    def execute(self, *statements: str) -> int:
        """Execute statements in a single transaction and return the number of affected rows.

        On failure, the transaction is rolled back and the exception is re-raised.
        """
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                row_count = sum(
                    map(connection.createStatement().executeLargeUpdate, statements)
                )
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
        return row_count

    def table_names(self, schema: str) -> list[str]:
        """List the base tables in a schema, excluding views and system tables."""
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(None, None, "%", None)
            names = []
            while tables.next():
                namespace = tables.getString("TABLE_SCHEM") or tables.getString(
                    "TABLE_CAT"
                )
                if namespace == schema and tables.getString("TABLE_TYPE") in (
                    "TABLE",
                    "BASE TABLE",
                ):
                    names.append(tables.getString("TABLE_NAME"))
        return names

    def _connect(self) -> Any:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key in self._options.keys() - {*DEFAULT_OPTIONS, "numPartitions"}:
            properties.setProperty(key, self._options[key])
        return jvm.java.sql.DriverManager.getConnection(self._url, properties)

    def _quantiles(self, query: str, key_sql: str, num_ranges: int) -> list:
        (row_count,) = self.read(
            f"SELECT COUNT({key_sql}) AS key_rows FROM ({query}) q"
        ).first()
        ordered = f"SELECT {key_sql} FROM ({query}) q WHERE {key_sql} IS NOT NULL ORDER BY {key_sql}"
        offsets = {int(row_count) * i // num_ranges for i in range(num_ranges)} - {0}
        if not offsets:
            return []
        queries = (
            f"SELECT * FROM ({self.dialect.nth_row(ordered, n)}) p" for n in offsets
        )
        # Rank the bounds in the database, since its collation may differ from Spark's.
        union = f"({' UNION '.join(queries)})"
        self_join = f"{union} a JOIN {union} b ON b.{key_sql} <= a.{key_sql} GROUP BY a.{key_sql}"
        ranked = self.read(
            f"SELECT COUNT(*) AS place, a.{key_sql} FROM {self_join}"
        ).collect()
        return [bound for _, bound in sorted(ranked)]

    def _literal(self, value: Any) -> str:
        if isinstance(value, str):
            return self.dialect.text(value)
        if isinstance(value, datetime):
            return self._time_literal(value)
        return (
            f"{{d '{value}'}}"
            if isinstance(value, date)
            else f"{Decimal(str(value)):f}"
        )

    def _time_literal(self, timestamp: datetime) -> str:
        """Format a timestamp literal using the same conversion as Spark's JDBC reads and writes."""
        jvm = self.spark._jvm
        jdbc_dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        local_datetime = jvm.java.time.LocalDateTime.parse(timestamp.isoformat())
        return f"{{ts '{jdbc_dialect.convertTimestampNTZToJavaTimestamp(local_datetime)}'}}"

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> Iterator[str]:
        """Load a staging table in the target's schema, yield its name, and drop it on exit."""
        staging = ".".join([*table.split(".")[:-1], unique_name("staging")])
        # Materialize first so the rows are computed at full parallelism, not by the few write
        # tasks, and so lost shuffle output can't rerun write tasks that have already committed.
        self._load(materialize(df, "staging"), staging, keys)
        try:
            yield staging
        finally:
            self.execute(f"DROP TABLE {self.dialect.table(staging)}")

    def _load(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create a table and load each row exactly once, dropping the table if the load fails.

        A task that is lost after committing is retried and writes duplicates. If the row counts
        don't match, the table created by this call is dropped and the load is retried.
        """
        table_sql = self.dialect.table(table)
        options = {"numPartitions": str(DEFAULT_WRITE_PARTITIONS)} | self._options
        # Spark maps strings to CLOB/TEXT columns, which some databases can't compare or index.
        if text_keys := [
            key for key in keys if df.schema[key].dataType == StringType()
        ]:
            max_sizes = df.agg(
                *(F.max(octet_length(column(key))) for key in text_keys)
            ).first()
            sizes = (max(size or 0, MIN_TEXT_KEY_LENGTH) for size in max_sizes)
            column_types = (
                f"{quote(key)} VARCHAR({size})" for key, size in zip(text_keys, sizes)
            )
            options["createTableColumnTypes"] = ", ".join(column_types)
        write_rows = partial(df.write.jdbc, self._url, table_sql, "append", options)
        for _ in range(MAX_LOAD_ATTEMPTS):
            df.where(lit(False)).write.jdbc(
                self._url, table_sql, "errorifexists", options
            )
            with ExitStack() as cleanup:
                cleanup.callback(self.execute, f"DROP TABLE {table_sql}")
                expected, _ = run_concurrently(self.spark, df.count, write_rows)
                (loaded,) = self.read(
                    f"SELECT COUNT(*) AS row_count FROM {table_sql}"
                ).first()
                if loaded == expected:
                    cleanup.pop_all()
                    return
            log.warning("%s got %d rows instead of %d", table, loaded, expected)
        raise RuntimeError(f"{table} could not be loaded with exactly {expected} rows")


def _is_integral_type(data_type: DataType) -> bool:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    return is_integral_decimal or isinstance(data_type, IntegralType)


def _split_key_value_columns(
    df: DataFrame, keys: str | Iterable[str]
) -> tuple[list[str], list[str]]:
    keys = as_list(keys)
    value_cols = [name for name in df.columns if name not in keys]
    if not keys or not value_cols or len(keys) + len(value_cols) != len(df.columns):
        raise ValueError(
            f"need the keys {keys} and at least one other column in {df.columns}"
        )
    return keys, value_cols
