"""Readers and writers for JSON, CSV, Parquet and ORC files, configured for lossless round trips."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    lit,
    md5,
    raise_error,
    regexp_replace,
    size,
    spark_partition_id,
    substring,
    when,
)
from pyspark.sql.types import NullType, StructType

from tableferry.functions.paths import as_list, column, columns
from tableferry.operators.collection import for_each_frame
from tableferry.operators.layout import resize, with_partition_hints

log = logging.getLogger(__name__)

MAX_FOLDER_NAME = 200

# Spark's text format defaults truncate timestamps to milliseconds, trim whitespace and drop NULs.
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"json": _EXACT_TIMES, "csv": _EXACT_TIMES | _CSV}

# CSV encodes null as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is non-empty, so use a random sentinel that won't appear in the data.
_READ_OPTIONS = {
    "csv": _CSV | {"multiLine": "true", "nullValue": f"null-{uuid.uuid4().hex}"}
}


def read_files(
    spark: SparkSession,
    paths: str | Iterable[str],
    file_format: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    predicate: str | None = None,
    min_partitions: int | None = None,
    target_partitions: int | None = None,
) -> DataFrame:
    """Read files or directories. A schema skips inference; a predicate prunes partitions.

    CSV values may contain newlines, so CSV files are not splittable. For very large files without
    embedded newlines, set ``multiLine`` to false. See ``with_partition_hints`` for the hints.
    """
    options = _READ_OPTIONS.get(file_format, {}) | dict(options or {})
    frame = spark.read.load(as_list(paths), file_format, schema, **options)
    frame = frame.where(predicate) if predicate else frame
    return with_partition_hints(frame, min_partitions, target_partitions)


def write_files(
    frame: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write a DataFrame to ``path``. Fails if the path already exists, unless ``append`` is set."""
    options = _WRITE_OPTIONS.get(file_format, {}) | dict(options or {})
    if file_format == "csv":
        frame = _prepare_for_csv(frame, options, partition_by)
    mode = "append" if append else "errorifexists"
    writer = rebalance_for_write(frame, partition_by).write
    writer.save(path, file_format, mode, list(partition_by), **options)


def write_collection(
    frames: Mapping[str, DataFrame],
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write DataFrames concurrently, one subdirectory per name, and read them back."""

    def write_and_reload(frame: DataFrame, name: str) -> DataFrame:
        output_path = f"{path}/{quote(name, safe='')}"
        write_files(frame, output_path, file_format, options)
        return read_files(
            frame.sparkSession, output_path, file_format, frame.schema, options
        )

    return for_each_frame(frames, write_and_reload)


def write_stacked_tables(frame: DataFrame, name_column: str, path: str) -> DataFrame:
    """Write a multi-table DataFrame as Parquet, partitioned by table name, and read it back.

    Names come from ``name_column``. Those too long or unsafe for a directory are sanitized,
    truncated and suffixed with a hash. The original name is preserved in ``name_column``.
    """
    name = column(name_column)
    slug = substring(regexp_replace(name, r"\W", ""), 1, MAX_FOLDER_NAME)
    dir_name = when(slug == name, name).otherwise(concat(slug, lit("-"), md5(name)))
    key = f"by_{name_column}"
    write_files(
        frame.select("*", dir_name.alias(key)), path, "parquet", partition_by=[key]
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path).drop(key)


def write_resized(
    frame: DataFrame,
    path: str,
    partitions: int,
    shuffle: bool = True,
    file_format: str = "parquet",
) -> int:
    """Apply ``resize``, write one file per non-empty partition and return their count."""
    observation = Observation()
    resized_df = resize(frame, partitions, shuffle).withColumn(
        "_partition", spark_partition_id()
    )
    observed_df = resized_df.observe(
        observation, size(collect_set("_partition")).alias("filled")
    )
    write_files(observed_df.drop("_partition"), path, file_format)
    log.info(
        "wrote %s from %d of %d partitions", path, observation.get["filled"], partitions
    )
    return observation.get["filled"]


def rebalance_for_write(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid writing a small file per task per partition.

    Unlike repartitioning, rebalancing splits skewed partitions that are too large for one task.
    """
    return frame.hint("rebalance", *columns(partition_by)) if partition_by else frame


def table_options(file_format: str) -> dict[str, str]:
    """Merge the lossless read and write options, since a catalog table uses one set for both."""
    return _WRITE_OPTIONS.get(file_format, {}) | _READ_OPTIONS.get(file_format, {})


def _prepare_for_csv(
    frame: DataFrame, options: Mapping[str, str], partition_by: Sequence[str]
) -> DataFrame:
    """Cast ``NullType`` columns to string and fail on rows that would be lost as blank lines."""
    null_type_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, NullType)
    ]
    frame = frame.withColumns(
        {name: column(name).cast("string") for name in null_type_cols}
    )
    data_cols = [name for name in frame.columns if name not in partition_by]
    if len(data_cols) > 1 or options.get("nullValue"):
        return frame
    null_error = raise_error(
        "a null in the only column of a CSV file needs the option nullValue"
    )
    return frame.withColumns(
        {name: coalesce(column(name), null_error) for name in data_cols}
    )
