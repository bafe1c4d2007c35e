"""Best-fit bin packing of documents into training sequences, keeping related documents apart."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tableferry.functions.paths import column
from tableferry.llm.support.storage import materialize_result

BINS_PER_GROUP = 2**32


class _Piece(NamedTuple):
    row: int
    bin_id: int
    bin_offset: int
    token_start: int
    n_tokens: int


class _Bin(NamedTuple):
    """An open bin, ordered by remaining capacity, with bitmaps of its sources and clusters."""

    room: int
    bin_id: int
    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    docs: DataFrame,
    length: Column | str,
    capacity: int = 2048,
    source: Column | str | None = None,
    cluster: Column | str | None = None,
    id_column: str = "doc_id",
    group_size: int = 4096,
) -> DataFrame:
    """Pack documents into bins using best-fit decreasing.

    Returns one row per document piece, with the document ID, ``bin_id``, ``bin_offset``,
    ``token_start`` and ``n_tokens``.

    A bin holds at most ``capacity`` tokens, and never two documents with the same ``source`` or
    duplicate ``cluster``. Longer documents are split into full bins and only the remainder is
    packed, so every token is assigned exactly once. Pieces are assigned, longest first, to the
    fullest bin with enough capacity and no conflict. Ties are broken by smallest document ID and
    oldest bin, so the result is independent of input partitioning.

    Documents are hash-partitioned into groups of about ``group_size``, which are packed
    independently. This spreads a large source or cluster evenly across all groups.

    A null source or cluster never conflicts. A null, zero or negative length produces one row
    with zero tokens and a null bin. Null IDs are packed like any other, and duplicate rows are
    packed once per occurrence. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("the capacity and the group size must be positive")
    null_label = lit(None).cast("string")
    labels = [null_label if label is None else label for label in (source, cluster)]
    items = docs.select(column(id_column), length, *labels).toDF(
        "id", "size", "source", "cluster"
    )
    items = items.withColumn("size", greatest(col("size").cast("bigint"), lit(0)))
    items = materialize_result(items.groupBy(*items.columns).count(), "packing")
    n_groups = max(
        1, math.ceil((items.agg(F.sum("count")).first()[0] or 0) / group_size)
    )
    items = items.withColumn("count", explode(sequence(lit(1), "count")))
    items = items.withColumn("group", pmod(xxhash64(*items.columns), lit(n_groups)))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("id", "size", "source", "cluster")]
        )
        bitmaps = (
            _build_label_bitmaps(group[name].to_pylist())
            for name in ("source", "cluster")
        )
        bin_ids = count(group["group"][0].as_py() * BINS_PER_GROUP)
        pieces = _best_fit(group["size"].to_pylist(), *bitmaps, capacity, bin_ids)
        rows, *fields = (
            pa.array(field, pa.int64()) for field in zip(*pieces, strict=True)
        )
        return pa.table([group["id"].take(rows), *fields], ["id", *_Piece._fields[1:]])

    fields = [StructField(name, LongType()) for name in _Piece._fields[1:]]
    schema = StructType([items.schema["id"], *fields])
    pieces = items.groupBy("group").applyInArrow(pack_group, schema)
    return pieces.withColumnRenamed("id", id_column)


def build_packed_sequences(
    pieces: DataFrame, tokens: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``(bin_id, ids, doc_ids, boundaries)``: each bin's tokens and piece start offsets.

    ``tokens`` must have one row per document ID, with the token array in ``ids``. Pieces with no
    matching row in ``tokens`` are dropped.
    """
    ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    piece = struct("bin_offset", column(id_column).alias("id"), ids.alias("ids"))
    joined = pieces.where("bin_id IS NOT NULL").join(
        tokens.select(id_column, "ids"), id_column
    )
    bins = joined.groupBy("bin_id").agg(sort_array(collect_list(piece)).alias("parts"))
    return bins.select(
        "bin_id",
        flatten("parts.ids").alias("ids"),
        col("parts.id").alias("doc_ids"),
        col("parts.bin_offset").alias("boundaries"),
    )


def _build_label_bitmaps(labels: Iterable[Hashable]) -> list[int]:
    """Encode a group's labels as bitmaps, with one bit per distinct label and 0 for null."""
    bits = {}
    return [
        0 if label is None else bits.setdefault(label, 1 << len(bits))
        for label in labels
    ]


def _best_fit(
    sizes: list[int],
    sources: list[int],
    clusters: list[int],
    capacity: int,
    bin_ids: Iterator[int],
) -> Iterator[_Piece]:
    open_bins: list[_Bin] = []
    for row in sorted(range(len(sizes)), key=lambda row: -(sizes[row] % capacity)):
        size = sizes[row]
        source = sources[row]
        cluster = clusters[row]
        remainder = size % capacity
        if size == 0:
            yield _Piece(row, None, None, 0, 0)
        for start in range(0, size - remainder, capacity):
            yield _Piece(row, next(bin_ids), 0, start, capacity)
        if remainder:
            index = _find_best_fit_bin(open_bins, remainder, source, cluster)
            old = (
                _Bin(capacity, next(bin_ids)) if index is None else open_bins.pop(index)
            )
            yield _Piece(
                row, old.bin_id, capacity - old.room, size - remainder, remainder
            )
            new = _Bin(
                old.room - remainder,
                old.bin_id,
                old.sources | source,
                old.clusters | cluster,
            )
            if new.room:
                insort(open_bins, new)


def _find_best_fit_bin(
    open_bins: list[_Bin], size: int, source: int, cluster: int
) -> int | None:
    """Return the index of the fullest bin that fits ``size`` without a conflict, or None."""
    start = bisect_left(open_bins, (size,))
    for index, (_, _, sources, clusters) in enumerate(
        islice(open_bins, start, None), start
    ):
        if not (sources & source or clusters & cluster):
            return index
    return None
