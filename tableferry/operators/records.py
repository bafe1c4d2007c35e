"""Operators that apply user-defined Python functions to records.

Rows are transferred to Python in Arrow batches and passed to the function as dicts. Variant columns
are decoded to JSON values, whose numbers keep their type and precision unless the function changes
them. This is the slow path: select only the columns that the function needs, and prefer column
expressions where possible.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, parse_json, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from tableferry.functions.json_values import from_binary, to_exact_json
from tableferry.functions.paths import column, columns
from tableferry.functions.types import as_schema, as_type
from tableferry.operators.errors import (
    ERROR_COLUMN,
    ERROR_FIELDS,
    ERROR_TYPE,
    Step,
    get_error_column,
    mark_errors,
)
from tableferry.operators.layout import with_column_evaluated_once

Record = dict[str, Any]

MAP = Step("map")
FILTER = Step("filter")
OUTPUT_BATCH_ROWS = 1_000

# Raised by a predicate when a field is missing or has an unexpected type.
_PREDICATE_ERRORS = (KeyError, TypeError, ValueError)
# Raised by Arrow when a value can't be encoded as the target type.
_ENCODING_ERRORS = (pa.ArrowException, OverflowError, TypeError, ValueError)


def map_records(
    df: DataFrame,
    func: Callable[[Record], Record | None],
    schema: StructType | str | None = None,
    step: Step = MAP,
) -> DataFrame:
    """Apply a function to each record. The output schema defaults to the input schema.

    A record is marked as an error, and keeps its input values, if the function raises (kind
    ``raised``), returns nothing (``empty``) or returns a result incompatible with the schema
    (``invalid``). As in a cast, a float returned for an integer field is truncated toward zero.
    """
    input_schema = df.drop(ERROR_COLUMN).schema
    output_schema = input_schema if schema is None else as_schema(schema)
    marked_df = df.withColumn(ERROR_COLUMN, get_error_column(df))
    result_schema = StructType([*output_schema, StructField(ERROR_COLUMN, ERROR_TYPE)])
    mapper = _RecordMapper(
        func, step, _ArrowCodec(marked_df.schema), _ArrowCodec(result_schema)
    )
    return _map_batches(marked_df, partial(map, mapper.map_batch), result_schema)


def filter_records(
    df: DataFrame, predicate: Callable[[Record], Any] | Column, step: Step = FILTER
) -> DataFrame:
    """Keep records that satisfy the predicate, along with existing error records.

    If a Python predicate raises ``KeyError``, ``TypeError`` or ``ValueError``, the record can't be
    evaluated and is dropped. On any other exception it is kept and marked as an error.
    """
    if isinstance(predicate, Column):
        return df.where(get_error_column(df).isNotNull() | predicate)
    codec = _ArrowCodec(df.schema)
    result_type = as_schema("keep boolean, message string")
    arrow_type = to_arrow_type(result_type)

    def evaluate_record(record: Record) -> tuple[bool, str | None]:
        try:
            return bool(record.pop(ERROR_COLUMN, None) or predicate(record)), None
        except _PREDICATE_ERRORS:
            return False, None
        except Exception as error:
            return True, _format_error(error)

    def evaluate_batch(records: pa.Array) -> pa.Array:
        return pa.array(map(evaluate_record, codec.decode(records)), arrow_type)

    # Only the predicate results are returned from Python. The rows stay in the JVM, unchanged.
    result = arrow_udf(evaluate_batch, result_type)(struct(*columns(df.columns)))
    filtered_df = with_column_evaluated_once(df, "_verdict", result).where(
        "_verdict.keep"
    )
    return mark_errors(filtered_df, step, col("_verdict.message"), kind="raised").drop(
        "_verdict"
    )


def map_partitions(
    df: DataFrame,
    func: Callable[..., Iterable[Record]],
    schema: StructType | str | None = None,
    with_index: bool = False,
) -> DataFrame:
    """Call ``func(records)``, or ``func(index, records)``, once per partition.

    Records are streamed, so a partition is never fully held in memory. An exception fails the task.
    """
    output_schema = df.schema if schema is None else as_schema(schema)
    decode = _ArrowCodec(df.schema).decode
    encode = _ArrowCodec(output_schema).encode

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(map(decode, batches))
        index_args = [TaskContext.get().partitionId()] if with_index else []
        return map(encode, batched(func(*index_args, records), OUTPUT_BATCH_ROWS))

    return _map_batches(df, process_partition, output_schema)


def derive_column(
    df: DataFrame,
    name: str,
    func: Callable[..., Any],
    input_cols: Iterable[str],
    return_type: DataType | str = "string",
) -> DataFrame:
    """Add a column computed by a Python function of the input columns, passing nulls as None.

    The function may run more than once per row, so it must have no side effects. It isn't called
    for error rows, which get null.
    """
    return_type = as_type(return_type)
    arrow_type = to_arrow_type(return_type)
    input_schema = df.select(*columns(input_cols)).schema
    codec = _ArrowCodec(input_schema)

    def compute_batch(valid_mask: pa.Array, rows: pa.Array) -> pa.Array:
        pairs = zip(valid_mask.to_pylist(), codec.decode(rows), strict=True)
        results = [func(*row.values()) if is_valid else None for is_valid, row in pairs]
        return pa.array(results, arrow_type)

    row = struct(*columns(input_schema.names))
    return df.withColumn(
        name, arrow_udf(compute_batch, return_type)(get_error_column(df).isNull(), row)
    )


def apply_steps(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply transformations in order, composing them into a single query plan."""
    for step in steps:
        df = df.transform(step)
    return df


class _ArrowCodec:
    """Converts between Arrow batches and records for a schema. Variants are encoded as JSON."""

    def __init__(self, schema: StructType):
        self.arrow_schema = to_arrow_schema(_to_transport_schema(schema))
        self.variants = _variant_column_names(schema)

    def decode(self, batch: pa.RecordBatch | pa.Array) -> list[Record]:
        records = batch.to_pylist(maps_as_pydicts="strict")
        for name in self.variants:
            for record in records:
                record[name] = record[name] and from_binary(**record[name])
        return records

    def encode(self, records: Iterable[Record]) -> pa.RecordBatch:
        rows = map(self._with_json, records) if self.variants else records
        return pa.RecordBatch.from_pylist(list(rows), self.arrow_schema)

    def shared_with(self, other: _ArrowCodec) -> list[str]:
        """Return the names of fields that have the same type in both schemas."""
        variant_mismatches = set(self.variants) ^ set(other.variants)
        arrow_matches = (
            field.name for field in self.arrow_schema if field in other.arrow_schema
        )
        return [name for name in arrow_matches if name not in variant_mismatches]

    def _with_json(self, record: Record) -> Record:
        non_null_variants = (
            name for name in self.variants if record.get(name) is not None
        )
        return record | {
            name: to_exact_json(record[name]) for name in non_null_variants
        }


class _RecordFailure(NamedTuple):
    """The reason a record could not be mapped."""

    kind: str
    message: str


@dataclass(frozen=True)
class _RecordMapper:
    """Executor-side implementation of ``map_records``."""

    function: Callable[[Record], Record | None]
    step: Step
    inputs: _ArrowCodec
    outputs: _ArrowCodec

    def map_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        results = [self._call(record) for record in self.inputs.decode(batch)]
        try:
            return self._assemble(batch, results)
        except _ENCODING_ERRORS:
            # Per-record validation is expensive, so only run it when the batch fails to encode.
            return self._assemble(batch, [self._check(result) for result in results])

    def _call(self, record: Record) -> Record | _RecordFailure:
        if record.pop(ERROR_COLUMN):
            return _RecordFailure("skipped", "an earlier step refused the record")
        try:
            result = self.function(record)
            return (
                dict(result)
                if result
                else _RecordFailure("empty", "the function returned nothing")
            )
        except Exception as error:
            return _RecordFailure("raised", _format_error(error))

    def _check(self, result: Record | _RecordFailure) -> Record | _RecordFailure:
        if isinstance(result, _RecordFailure):
            return result
        try:
            self.outputs.encode([result])
        except _ENCODING_ERRORS as error:
            return _RecordFailure("invalid", _format_error(error))
        return result

    def _assemble(
        self, batch: pa.RecordBatch, results: list[Record | _RecordFailure]
    ) -> pa.RecordBatch:
        failed_indices = [
            index
            for index, result in enumerate(results)
            if isinstance(result, _RecordFailure)
        ]
        # Decode failed records again, as the function may have mutated them before it failed.
        original_records = self.inputs.decode(
            batch.take(pa.array(failed_indices, pa.int64()))
        )
        shared_fields = self.outputs.shared_with(self.inputs)
        rows = list(results)
        for index, record in zip(failed_indices, original_records, strict=True):
            error = record.pop(ERROR_COLUMN) or self._error(results[index], record)
            rows[index] = {name: record.get(name) for name in shared_fields} | {
                ERROR_COLUMN: error
            }
        return self.outputs.encode(rows)

    def _error(self, failure: _RecordFailure, record: Record) -> Record:
        record_json = json.dumps(record, default=str, skipkeys=True)
        details = (self.step.name, self.step.info, *failure, record_json)
        return dict(zip(ERROR_FIELDS, details, strict=True))


def _map_batches(df: DataFrame, func: Callable, output_schema: StructType) -> DataFrame:
    # mapInArrow parses column names as paths, so use positional names for the transfer.
    names = df.columns
    positional_df = df.toDF(*map(str, range(len(names))))
    mapped_df = positional_df.mapInArrow(
        lambda batches: func(batch.rename_columns(names) for batch in batches),
        _to_transport_schema(output_schema),
    )
    variant_cols = {
        name: parse_json(column(name)) for name in _variant_column_names(output_schema)
    }
    return mapped_df.withColumns(variant_cols)


def _to_transport_schema(schema: StructType) -> StructType:
    """Return the schema for results from Python: all nullable, with variants as JSON strings."""
    variant_names = _variant_column_names(schema)
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in variant_names else f
            for f in schema.toNullable()
        ]
    )


def _variant_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, VariantType)]


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
