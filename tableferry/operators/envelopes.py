"""Nest entities into envelopes: rows with a type tag and an entity array, for backups and APIs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tableferry.functions.arrays import explode_with_index
from tableferry.functions.paths import as_list, columns
from tableferry.operators.keyed import build_lookup_table
from tableferry.session import materialize

ENTITY_TYPE = "entity_type"
ENTITIES = "entities"
ENVELOPE_SIZE = 100


def nest_grouped(
    frame: DataFrame, parent: str | Iterable[str], entity: Column, entity_type: str
) -> DataFrame:
    """Build exactly one envelope per parent, with entities sorted by their fields in order.

    All entities of a parent are collected into one row. If they might not fit in a single row,
    use ``nest_bounded`` or ``nest_ordered``.
    """
    parent = columns(as_list(parent))
    nested = frame.groupBy(*parent).agg(
        sort_array(collect_list(entity)).alias(ENTITIES)
    )
    return nested.select(*parent, lit(entity_type).alias(ENTITY_TYPE), ENTITIES)


def nest_bounded(
    frame: DataFrame,
    parent: str | Iterable[str],
    identity: str | Iterable[str],
    entity: Column,
    entity_type: str,
    size: int = ENVELOPE_SIZE,
) -> DataFrame:
    """Split each parent's entities into unordered envelopes of about ``size`` entities.

    Entities are bucketed by a hash of ``identity``, the columns that uniquely identify them.
    """
    rows = frame.select(
        struct(*columns(as_list(parent))).alias("parent"),
        xxhash64(*columns(as_list(identity))).alias("hash"),
        entity.alias("entity"),
    )
    bucket_counts = build_lookup_table(
        rows, "parent", needed=ceil(count("*") / size)
    ).where("needed > 1")
    # Group by a single struct of parent and bucket to force a new shuffle. Grouping by two columns
    # would reuse the join's partitioning, which puts all of a parent's rows in one partition.
    bucket = pmod("hash", coalesce("needed", lit(1)))
    return (
        rows.join(bucket_counts, "parent", "left")
        .groupBy(struct("parent", bucket).alias("envelope"))
        .agg(collect_list("entity").alias(ENTITIES))
        .select("envelope.parent.*", lit(entity_type).alias(ENTITY_TYPE), ENTITIES)
    )


def nest_ordered(
    frame: DataFrame,
    parent: str | Iterable[str],
    order: str | Iterable[str],
    entity: Column,
    entity_type: str,
    size: int = ENVELOPE_SIZE,
) -> DataFrame:
    """Split each parent's sorted entities into envelopes of ``size``, numbered from zero."""
    rows = frame.select(
        struct(*columns(as_list(parent))).alias("parent"),
        struct(*columns(as_list(order))).alias("order"),
        entity.alias("entity"),
    )
    entries = collect_list(struct("position", "entity"))
    sorted_entries = array_sort(
        entries, lambda a, b: (a["position"] - b["position"]).cast("int")
    )
    return (
        _add_row_positions(rows)
        .groupBy("parent", floor(col("position") / size).alias("envelope_no"))
        .agg(sorted_entries["entity"].alias(ENTITIES))
        .select(
            "parent.*", "envelope_no", lit(entity_type).alias(ENTITY_TYPE), ENTITIES
        )
    )


def _add_row_positions(rows: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``parent``, sorted by ``order``.

    A window partitioned by parent would sort a large parent in a single task. Instead, rows are
    range-partitioned, numbered within each range, and offset by the row count of preceding ranges.
    """
    # Range boundaries are sampled, so materialize the assignment before using it twice.
    partitioned = rows.repartitionByRange("parent", "order").withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_window = Window.partitionBy("parent").orderBy("range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a range's first parent can start in an earlier range, so each has at most one offset row.
    offsets = (
        partitioned.groupBy("parent", "range")
        .count()
        .select("parent", "range", F.sum("count").over(preceding_ranges).alias("shift"))
        .where("shift > 0")
    )
    index_in_range = (
        row_number().over(Window.partitionBy("parent", "range").orderBy("order")) - 1
    )
    with_offsets = partitioned.join(broadcast(offsets), ["parent", "range"], "left")
    return with_offsets.withColumn("position", zeroifnull("shift") + index_in_range)


def explode_entities(envelopes: DataFrame) -> DataFrame:
    """Return one row per entity, with the envelope's columns, ``item_index`` and ``entity``."""
    envelope_columns = columns(name for name in envelopes.columns if name != ENTITIES)
    return envelopes.select(
        *envelope_columns, explode_with_index(col(ENTITIES), "item_index", "entity")
    )


def unpack_entities(
    envelopes: DataFrame, entity_types: Iterable[str]
) -> dict[str, DataFrame]:
    """Explode envelopes into one DataFrame per entity type, empty if the type doesn't occur."""
    rows = explode_entities(envelopes)
    return {name: rows.where(col(ENTITY_TYPE) == name) for name in entity_types}
