"""Control partitioning and where expensive columns are evaluated in the query plan."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

PARTITION_BYTES = 128 * 2**20


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans but unreliable after joins."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in a DataFrame."""
    return frame.rdd.getNumPartitions()


def estimate_partition_count(
    frame: DataFrame, partition_bytes: int = PARTITION_BYTES
) -> int:
    """Estimate how many partitions of ``partition_bytes`` a scanned DataFrame needs."""
    return max(1, math.ceil(estimate_size_bytes(frame) / partition_bytes))


def resize(frame: DataFrame, num_partitions: int, shuffle: bool = True) -> DataFrame:
    """Change the number of partitions, and therefore the number of output files.

    With a shuffle, rows are distributed evenly regardless of key. Without one, partitions are
    coalesced, which avoids moving data but can only reduce the partition count.
    """
    if num_partitions < 1:
        raise ValueError(f"need at least one partition, got {num_partitions}")
    return (
        frame.repartition(num_partitions) if shuffle else frame.coalesce(num_partitions)
    )


def with_partition_hints(
    scan: DataFrame,
    min_partitions: int | None = None,
    target_partitions: int | None = None,
) -> DataFrame:
    """Repartition a scan to ``target_partitions`` if fewer than ``min_partitions`` are non-empty.

    Parquet row groups and compressed files aren't splittable, so an input with only a few leaves
    most cores idle downstream. If only one hint is given, it is used for both. No shuffle occurs
    if there are no hints or the input already has enough partitions.
    """
    hints = [hint for hint in (min_partitions, target_partitions) if hint is not None]
    if not hints:
        return scan
    minimum, target = hints[0], max(hints)
    if min(hints) < 1:
        raise ValueError(f"partition hints must be positive, got {hints}")
    return (
        scan
        if _has_min_nonempty_partitions(scan, minimum)
        else scan.repartition(target)
    )


def with_column_evaluated_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    The optimizer inlines a column's expression into every filter on that column, which multiplies
    the cost of parsing or a Python UDF. It never inlines the output of a generator.
    """
    return frame.withColumn(name, explode(array(value)))


def _has_min_nonempty_partitions(scan: DataFrame, min_count: int) -> bool:
    """Check for at least ``min_count`` non-empty partitions, scanning only as many as needed."""
    marker_rdd = scan.select(lit(True)).rdd
    if marker_rdd.getNumPartitions() < min_count:
        return False
    return (
        len(marker_rdd.mapPartitions(lambda rows: islice(rows, 1)).take(min_count))
        == min_count
    )
