"""Compute exact Jaccard similarity within candidate groups using block matrix multiplication.

A candidate group is a pivot plus every set that shares a bucket with it, so each set is shuffled
once per group rather than once per candidate pair. Groups of any size are split into blocks of
bounded weight. A task computes a tile: the product of the incidence matrices of two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tableferry.llm.support.arrays import RaggedArray, is_repeated, run_starts
from tableferry.llm.support.components import (
    LINK_SCHEMA,
    connected_components,
    union_find,
)
from tableferry.llm.support.rows import join_skewed_groups
from tableferry.llm.support.storage import ScratchSpace

# A set's weight is max(size, MIN_WEIGHT), which limits a block to about a thousand sets.
BLOCK_WEIGHT = 2**19
MIN_WEIGHT = 2**9
SLAB_COLUMNS = 1024
OUTPUT_ROWS = 50_000

# Most tiles have only two or three sets, so they are batched into one block-diagonal product.
SETS_PER_PRODUCT = 32

# The side of a tile that a set is assigned to: its rows, its columns, or both.
_LEFT, _BOTH, _RIGHT = range(3)
_TILE_KEY = ["pivot", "left_block", "right_block"]


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its intended decimal value so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity threshold must be in (0, 1], got {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class SetMatcher:
    """Finds the sets in a candidate group whose Jaccard similarity meets a threshold.

    ``items`` is a materialized table ``(node, size, payload)``. ``sets_of`` maps each row of a
    batch to a pair: the distinct elements that may occur in other sets, and the full set size.
    """

    items: DataFrame
    sets_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, int]]]
    threshold: Fraction
    scratch: ScratchSpace
    block_weight: int = BLOCK_WEIGHT

    def components(self, candidates: DataFrame) -> DataFrame:
        """Return connected components ``(node, root)`` of the matches in ``(pivot, node, size)``.

        Each block is first compared with itself and its pivot, which resolves a group of near
        duplicates in linear time. Only nodes left outside their pivot's component (flagged
        ``stray``) are then compared with the rest of their group. Each tile emits only spanning
        links, so it outputs fewer links than it has sets.
        """
        members, group_stats = self._weigh(candidates)
        large_groups = group_stats.where("n_blocks > 1")
        joined = join_skewed_groups(members, group_stats, ["pivot"], "node")
        assignments = joined.select(
            "pivot", _assign_block("n_blocks").alias("block"), "node"
        ).union(
            large_groups.select(
                "pivot", _explode_blocks("n_blocks"), col("pivot").alias("node")
            )
        )
        assignments = assignments.select("pivot", "block", "block", lit(_BOTH), "node")
        roots = connected_components(self._spanning_links(assignments), self.scratch)
        if large_groups.isEmpty():
            return roots

        # Merge groups whose pivots are connected, since they mostly have the same members.
        large_groups = self.scratch.table(
            _with_root(large_groups, roots, "pivot", "home")
        )
        members = _with_root(
            join_skewed_groups(members, large_groups, ["pivot"], "node"),
            roots,
            "node",
            "own",
        )
        is_unmatched = (col("own") != col("home")).alias("stray")
        members = members.select(
            col("home").alias("pivot"), "node", "size", is_unmatched
        )
        extra_links = self._spanning_links(self._seat_strays(members))
        if extra_links.isEmpty():
            return roots
        return connected_components(roots.union(extra_links), self.scratch)

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return every link ``(node, other, overlap)`` within the groups, with ``node < other``."""
        assignments = self._seat_strays(candidates.withColumn("stray", lit(True)))
        links = self._multiply(
            assignments,
            _OverlapResult.links,
            "node bigint, other bigint, overlap bigint",
        )
        return links.distinct()

    def _weigh(
        self, candidates: DataFrame, *extra_aggs: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated members and each group's row and block counts."""
        members = self.scratch.table(candidates.distinct())
        aggs = count("*").alias("n_rows"), self._blocks(lit(True)).alias("n_blocks")
        return members, self.scratch.table(
            members.groupBy("pivot").agg(*aggs, *extra_aggs)
        )

    def _blocks(self, condition: Column) -> Column:
        weight = when(condition, greatest("size", lit(MIN_WEIGHT)))
        return least(ceil(F.sum(weight) / self.block_weight), count(weight))

    def _seat_strays(self, candidates: DataFrame) -> DataFrame:
        """Assign nodes to tiles pairing each block of unmatched nodes with each of its group's."""
        members, group_stats = self._weigh(
            candidates, self._blocks(col("stray")).alias("stray_blocks")
        )
        members = join_skewed_groups(members, group_stats, ["pivot"], "node").where(
            "stray_blocks > 0"
        )
        left = (
            "pivot",
            _assign_block("stray_blocks"),
            _explode_blocks("n_blocks"),
            lit(_LEFT),
            "node",
        )
        right = (
            "pivot",
            _explode_blocks("stray_blocks"),
            _assign_block("n_blocks"),
            lit(_RIGHT),
            "node",
        )
        return members.where("stray").select(*left).union(members.select(*right))

    def _spanning_links(self, assignments: DataFrame) -> DataFrame:
        return self.scratch.table(
            self._multiply(assignments, _OverlapResult.spanning_links, LINK_SCHEMA)
        )

    def _multiply(
        self, assignments: DataFrame, extract_links: Callable, schema: str
    ) -> DataFrame:
        """Shuffle the sets to their assigned tiles and apply ``extract_links`` to each product."""
        extract_sets = self.sets_of
        threshold = self.threshold
        names = [field.split()[0] for field in schema.split(",")]

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_rows = [], 0
            for tile_group in _iter_tile_groups(
                _iter_tiled_sets(batches, extract_sets)
            ):
                buffer.append(
                    extract_links(
                        _compute_tile_overlaps(
                            *zip(*tile_group, strict=True), threshold
                        )
                    )
                )
                if (n_rows := n_rows + 1 + len(buffer[-1][0])) >= OUTPUT_ROWS:
                    yield _to_record_batch(buffer, names)
                    buffer, n_rows = [], 0
            if buffer:
                yield _to_record_batch(buffer, names)

        assignments = assignments.toDF(*_TILE_KEY, "side", "node").join(
            self.items, "node"
        )
        tiles = assignments.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY, "side"
        )
        return tiles.mapInArrow(multiply_tiles, schema)


class _OverlapResult(NamedTuple):
    """Pairwise overlap counts, with a mask of the pairs that meet the minimum for their sizes."""

    left: np.ndarray
    right: np.ndarray
    overlaps: np.ndarray
    linked: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, col_idx = np.nonzero(self.linked & (self.left[:, None] < self.right))
        return self.left[row_idx], self.right[col_idx], self.overlaps[row_idx, col_idx]

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a spanning forest. Each node's first match inherits the node's other links."""
        matched_rows = np.flatnonzero(self.linked.any(axis=1))
        first_match = self.linked.argmax(axis=1)
        inherited = np.zeros((len(self.right), len(self.right)), bool)
        for row in matched_rows:
            inherited[first_match[row]] |= self.linked[row]
        row_idx, col_idx = np.nonzero(inherited)
        neighbors = self.right[np.concatenate([first_match[matched_rows], row_idx])]
        return union_find(
            np.concatenate([self.left[matched_rows], self.right[col_idx]]), neighbors
        )


def overlap_counts(sets: RaggedArray, left: slice, right: slice) -> np.ndarray:
    """Compute ``A[left] @ A[right].T``, where ``A`` is the sets' sparse incidence matrix.

    Columns with a single entry can't contribute to an overlap between sets and are skipped, so a
    set's overlap with itself excludes its unshared elements. The remaining columns are multiplied
    in dense chunks and the counts accumulated.
    """
    order = np.argsort(sets.values)
    order = order[is_repeated(sets.values[order])]
    rows = sets.owners[order]
    columns = np.cumsum(run_starts(sets.values[order])) - 1
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for offset in range(0, n_columns, SLAB_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + SLAB_COLUMNS])
        chunk = np.zeros(
            (len(sets.offsets) - 1, min(SLAB_COLUMNS, n_columns - offset)), np.float32
        )
        chunk[rows[start:end], columns[start:end] - offset] = 1
        counts += (chunk[left] @ chunk[right].T).astype(np.int32)
    return counts


def _iter_tile_groups(tiled_sets: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield a list of ``(tile_id, side, node, set)`` per tile or batch of small diagonal tiles."""
    buffer = []
    for tile_id, (_, rows) in enumerate(groupby(tiled_sets, itemgetter(0))):
        tile = [(tile_id, *row[1:]) for row in rows]
        if tile[0][1] != _BOTH or len(tile) >= SETS_PER_PRODUCT:
            yield tile
        elif len(buffer := buffer + tile) >= SETS_PER_PRODUCT:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _compute_tile_overlaps(
    tile_ids: Sequence[int],
    sides: Sequence[int],
    nodes: Sequence[int],
    sets: Sequence[tuple],
    threshold: Fraction,
) -> _OverlapResult:
    elements, sizes = zip(*sets, strict=True)
    elements = RaggedArray.of(elements)
    nodes = np.array(nodes)
    # Elements are hashes, so offsetting them by the tile id gives each tile its own columns.
    shifted = RaggedArray(
        elements.values + np.repeat(tile_ids, elements.lengths), elements.offsets
    )
    left = slice(0, len(sides) - sides.count(_RIGHT))
    right = slice(sides.count(_LEFT), len(sides))
    counts = overlap_counts(shifted, left, right)
    # overlap / (a + b - overlap) >= p / q is the same as overlap * (p + q) >= (a + b) * p.
    scaled_sizes = np.array(sizes, np.int64) * threshold.numerator
    bound = scaled_sizes[left, None] + scaled_sizes[right]
    linked = counts * (threshold.numerator + threshold.denominator) >= bound
    return _OverlapResult(nodes[left], nodes[right], counts, linked)


def _iter_tiled_sets(
    batches: Iterator[pa.RecordBatch], extract_sets: Callable
) -> Iterator[tuple]:
    for batch in batches:
        *tile_key, sides, nodes = (
            batch[name].to_numpy().tolist() for name in (*_TILE_KEY, "side", "node")
        )
        yield from zip(
            zip(*tile_key, strict=True), sides, nodes, extract_sets(batch), strict=True
        )


def _to_record_batch(chunks: list, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(field) for field in zip(*chunks, strict=True)], names
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_column: str, into: str
) -> DataFrame:
    df = df.join(roots.toDF(node_column, into), node_column, "left")
    return df.withColumn(into, coalesce(into, node_column))


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _explode_blocks(block_count_column: str) -> Column:
    return explode(sequence(lit(0), col(block_count_column) - 1))
