"""Readers for untrusted JSON Lines and delimited files that isolate malformed lines.

Files from a filesystem or an object store are split into lines first. Each line is then parsed
independently, so a malformed line cannot affect other records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    explode,
    is_valid_utf8,
    split,
    when,
)
from pyspark.sql.types import StructType

from tableferry.functions import variants
from tableferry.functions.delimited import DelimitedFormat
from tableferry.functions.object_keys import is_under, is_visible
from tableferry.functions.paths import as_list, columns
from tableferry.functions.types import as_schema
from tableferry.operators.errors import ERROR_COLUMN, Step
from tableferry.operators.unbox import unbox_csv, unbox_json
from tableferry.session import materialize
from tableferry.sources.object_store import CONTENT, KEY, ObjectStore

READ = Step("read", "parse line")

_LATIN_1 = "ISO-8859-1"
_NON_BLANK_PATTERN = r"[^ \t\r]"


def read_json_files(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Parse the files under ``paths`` with ``parse_json_lines``. Large files span several tasks."""
    text_df = spark.read.text(as_list(paths), lineSep="\n", recursiveFileLookup=True)
    lines_df = _with_file_name(text_df).where(
        col("line_text").rlike(_NON_BLANK_PATTERN)
    )
    return parse_json_lines(lines_df, schema)


def read_json_objects(
    store: ObjectStore,
    paths: str | Iterable[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Parse the non-hidden ``.json`` objects under ``paths`` with ``parse_json_lines``."""
    key = col(KEY)
    objects_df = store.read_text(
        is_under(key, paths) & key.endswith(".json") & is_visible(key)
    )
    return parse_json_lines(explode_object_lines(objects_df), schema)


def read_delimited_files(
    spark: SparkSession, paths: str | Iterable[str], layout: DelimitedFormat
) -> tuple[DataFrame, DataFrame]:
    """Parse the files under ``paths`` with ``parse_delimited_lines``, skipping blank lines."""
    # With quoting disabled and a separator that never occurs, the CSV reader returns whole lines.
    # Unlike the text reader, it can skip each file's header.
    csv_options = {"sep": uuid.uuid4().hex, "quote": "", "recursiveFileLookup": True}
    text_df = spark.read.csv(
        as_list(paths), "value string", header=layout.header, **csv_options
    )
    return parse_delimited_lines(
        _with_file_name(text_df), replace(layout, header=False)
    )


def explode_object_lines(objects_df: DataFrame) -> DataFrame:
    """Replace ``content_bytes`` with ``line_text``, producing one row per non-blank line."""
    # Splitting a string repairs invalid UTF-8, which would mask corrupt lines. Split those files as
    # Latin-1, which maps every byte to a character, to preserve each line's original bytes.
    text = col(CONTENT).cast("string")
    is_utf8 = col("_is_text")
    line = col("line_text")
    decoded = when(is_utf8, text).otherwise(decode(CONTENT, _LATIN_1))
    original_line = when(is_utf8, line).otherwise(encode(line, _LATIN_1).cast("string"))
    return (
        objects_df.withColumn("_is_text", is_valid_utf8(text))
        .withColumn("line_text", explode(split(decoded, "\n")))
        .where(line.rlike(_NON_BLANK_PATTERN))
        .withColumn("line_text", original_line)
        .drop(CONTENT, "_is_text")
    )


def parse_json_lines(
    lines_df: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Replace ``line_text`` with ``record`` and ``read_state``, without a schema inference pass.

    If no schema is given, ``record`` is a variant. A line that is not a single JSON object has the
    state ``corrupt`` and is flagged as an error. The state is ``mismatch`` if a declared field is
    set to null because it has the wrong type, and ``clean`` otherwise.
    """
    parsed_df = unbox_json(lines_df, "line_text", into="record", step=READ).drop(
        "line_text"
    )
    record = col("record")
    state = when(record.isNull(), "corrupt")
    if schema is not None:
        state = state.when(
            ~variants.conforms_to_type(record, as_schema(schema)), "mismatch"
        )
        record = variants.project(record, as_schema(schema))
    return parsed_df.withColumns(
        {"read_state": state.otherwise("clean"), "record": record}
    )


def parse_delimited_lines(
    lines_df: DataFrame, layout: DelimitedFormat, parse_once: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse delimited lines and return the valid rows and the rejected lines.

    Valid rows have typed columns in place of ``line_text``. Rejected lines keep their original
    columns and gain a ``reason``. If the format has a header, lines with ``line_no`` 1 are skipped.
    Set ``parse_once`` to materialize the parsed lines when a job uses both results.
    """
    if layout.header:
        lines_df = lines_df.where(col("line_no") != 1)
    parsed_df = unbox_csv(lines_df, "line_text", layout, into="_fields", step=READ)
    error = col(ERROR_COLUMN)
    if parse_once:
        rejected_text = when(error.isNotNull(), col("line_text"))
        parsed_df = materialize(
            parsed_df.withColumn("line_text", rejected_text), "parsed_lines"
        )
    valid_df = parsed_df.where(error.isNull()).select("*", "_fields.*")
    reason = error["error_message"].alias("reason")
    rejected_df = parsed_df.where(error.isNotNull()).select(
        *columns(lines_df.columns), reason
    )
    return valid_df.drop("line_text", "_fields", ERROR_COLUMN), rejected_df


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")
