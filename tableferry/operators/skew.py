"""Key salting for skewed joins that would produce too many row pairs in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
)
from pyspark.sql.types import AtomicType, VariantType

from tableferry.functions.paths import columns
from tableferry.session import materialize

# Bounds on the target number of row pairs per task. They affect partitioning, not the join result.
MIN_PAIRS_PER_TASK = 10_000
MAX_PAIRS_PER_TASK = 20_000_000
MAX_BROADCAST_KEYS = 100_000


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    pairs_per_task: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys and return both sides and the join keys for an equivalent inner join.

    Spark's built-in skew handling uses partition input size, so it misses keys that are only
    moderately frequent on each side but produce a huge number of row pairs. This function counts
    every key. Keys that exceed the per-task target are split into as many salt buckets as needed
    on each side, so each pair of buckets can be joined in a separate task.
    """
    buckets_df = materialize(
        _plan_salt_buckets(left, right, join_keys, pairs_per_task), "hot_keys"
    )
    hot_key_count = buckets_df.count()
    if not hot_key_count:
        return left, right, join_keys
    if hot_key_count <= MAX_BROADCAST_KEYS:
        buckets_df = broadcast(buckets_df)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(_row_hash(df), coalesce(salt_col, lit(1)))
        other_salts = explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1))
        df = df.join(buckets_df, join_keys, "left")
        return df.withColumn(salt_col, salt).withColumn(other_salt_col, other_salts)

    return (
        add_salt(left, "_i", "_j"),
        add_salt(right, "_j", "_i"),
        [*join_keys, "_i", "_j"],
    )


def _plan_salt_buckets(
    left: DataFrame, right: DataFrame, join_keys: list[str], pairs_per_task: int | None
) -> DataFrame:
    """Return each hot key with its number of left and right salt buckets."""
    keys_df = left.select(*columns(join_keys), lit(True).alias("_is_left"))
    keys_df = keys_df.union(right.select(*columns(join_keys), lit(False)))
    if pairs_per_task is None:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Target a fraction of the average task size, as several buckets may hash to the same task.
        target_pairs = keys_df.count() / (4 * num_partitions)
        pairs_per_task = min(max(target_pairs, MIN_PAIRS_PER_TASK), MAX_PAIRS_PER_TASK)

    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    bucket_pairs = ceil(left_count / pairs_per_task * right_count).alias("_cells")
    ratio = try_divide(left_count, right_count).alias("_ratio")
    counts_df = keys_df.groupBy(*columns(join_keys)).agg(bucket_pairs, ratio)
    # Equal-sized buckets on both sides minimize row replication.
    left_buckets = least(ceil(sqrt(col("_cells") * col("_ratio"))), "_cells")
    right_buckets = ceil(col("_cells") / left_buckets)
    return counts_df.where("_cells > 1").select(
        *columns(join_keys), left_buckets.alias("_i"), right_buckets.alias("_j")
    )


def _row_hash(df: DataFrame) -> Column:
    # Unlike a random salt, a hash of the row and its partition ID is stable across task retries.
    atomic_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    hashable_cols = columns(
        field.name for field in atomic_fields if field.dataType != VariantType()
    )
    return F.hash(spark_partition_id(), *hashable_cols)
