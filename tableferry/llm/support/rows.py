"""Row keys for corpus documents, and salted joins for skewed groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tableferry.functions.paths import column
from tableferry.session import unique_name

SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key for documents whose ids may be null or duplicated.

    Keys sort by id with nulls last, then by a hash of the text. They are never null, and the ``id``
    field holds the original id. Rows with the same id and text have the same key.
    """
    identifier = column(id_column)
    return struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        xxhash64(column(text_column)).alias("text_hash"),
    )


def select_rows_by_key(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by key and return the rows whose key is in single-column ``kept``."""
    key_column = unique_name("key")
    rank_column = unique_name("copy")
    keyed = docs.withColumn(key_column, key)
    keyed = keyed.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return (
        keyed.where(col(rank_column) == 1)
        .join(kept.toDF(key_column), key_column, "left_semi")
        .drop(key_column, rank_column)
    )


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str], salt_by: str | Column
) -> DataFrame:
    """Join each row to its group's single row, salting large groups across several tasks.

    ``groups`` is a materialized table with each group's row count in ``n_rows``. A group with more
    than a quarter of the average rows per task is salted with a hash of ``salt_by``. There are
    fewer than four such groups per task, so their keys are safe to broadcast.
    """
    join_keys = list(join_keys)
    n_salts_column = unique_name("slices")
    salt_column = unique_name("slice")
    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = math.ceil(
        total_rows / (SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    groups = groups.withColumn(
        n_salts_column, ceil(col("n_rows") / max(rows_per_salt, MIN_SLICE_ROWS))
    )
    skewed_keys = groups.where(col(n_salts_column) > 1).select(
        *join_keys, n_salts_column
    )

    df = df.join(broadcast(skewed_keys), join_keys, "left")
    df = df.withColumn(
        salt_column, pmod(xxhash64(salt_by), coalesce(n_salts_column, lit(1)))
    )
    groups = groups.where(col("n_rows") > 0)
    groups = groups.withColumn(
        salt_column, explode(sequence(lit(0), col(n_salts_column) - 1))
    )
    return (
        df.drop(n_salts_column)
        .join(groups.drop(n_salts_column, "n_rows"), [*join_keys, salt_column])
        .drop(salt_column)
    )
