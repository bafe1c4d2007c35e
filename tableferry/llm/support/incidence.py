"""Reduce a very large sparse binary matrix to the columns that occur in more than one row.

A row is identified by a 64-bit fingerprint and a size, and a column by a 64-bit hash. Entries are
shuffled as binary packets: they are first partitioned into column blocks for counting, and the
entries in shared columns are then repartitioned into row blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode

from tableferry.llm.support.arrays import (
    RaggedArray,
    is_repeated,
    run_offsets,
    run_starts,
    mix64,
)
from tableferry.llm.support.rows import get_shuffle_partitions
from tableferry.llm.support.storage import ScratchSpace, broadcast_with_code

ENTRIES_PER_BLOCK = 1_200_000

# The entries add up to several times the size of the source, so columns are counted in multiple
# passes (waves). Each pass rereads the source and frees its shuffle files before the next starts.
TASK_WAVES = 2

# One in PROBE_RATE entries is sampled as a probe. The sample only affects partitioning and column
# order; every entry is still counted.
PROBE_RATE = 256
MIN_PROBES = 4
MAX_FREQUENT_COLUMNS = 2**20

# Row keys are run-length encoded within a packet, with each run length stored in one byte.
_RUN_FIELDS = {"fingerprint": np.int64, "size": np.int32}
_ENTRY_FIELDS = {"column": np.int64, "rank": np.uint8}
_ENTRY_PACKET_SCHEMA = (
    "block int, run binary, fingerprint binary, size binary, column binary"
)


class MatrixEntries(NamedTuple):
    """A batch of matrix entries, which may contain duplicates."""

    fingerprint: np.ndarray
    size: np.ndarray
    column: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, sizes: np.ndarray, columns: RaggedArray
    ) -> MatrixEntries:
        """Flatten complete rows into individual entries."""
        lengths = columns.lengths
        sizes = sizes.astype(np.int32)
        return cls(
            np.repeat(fingerprints, lengths), np.repeat(sizes, lengths), columns.values
        )


def select_probe_columns(columns: RaggedArray) -> pa.Array:
    """Return a deterministic sample of each row's columns, used to detect frequent columns."""
    seeds = np.zeros(len(columns.values) + 1, np.int64)
    np.cumsum(columns.values, out=seeds[1:])
    seeds = np.repeat(np.diff(seeds[columns.offsets]), columns.lengths)
    return columns.where(mix64(columns.values + seeds) % PROBE_RATE == 0).to_lists()


def find_shared_columns(
    source: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[MatrixEntries]],
    probes: DataFrame,
    scratch: ScratchSpace,
    min_shared_fraction: Fraction = Fraction(0),
) -> DataFrame:
    """Return ``(fingerprint, size, columns)`` for each row that may share a column with another.

    All shared columns are listed in the same global order, rarest first. Rows whose list is shorter
    than ``min_shared_fraction`` of their size are dropped. ``probes`` has a single column holding
    the output of ``select_probe_columns``. Columns that are frequent in this sample are salted
    across all blocks, so block size stays bounded even if every row has the same column.
    """
    spark = source.sparkSession
    n_entries, frequent = _find_frequent_columns(probes.toDF("probes"))
    n_tasks = get_shuffle_partitions(spark)
    n_blocks = n_tasks * max(
        1, math.ceil(n_entries / (TASK_WAVES * n_tasks * ENTRIES_PER_BLOCK))
    )
    frequent = broadcast_with_code(spark, frequent)

    def partition_entries(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries in extract_entries(batches):
            wave_indices = np.flatnonzero((entries.column >> 32) % TASK_WAVES == wave)
            entries = MatrixEntries(*(field[wave_indices] for field in entries))
            salt = np.where(
                frequent.value.rows_of(entries.column) > 0, entries.fingerprint, 0
            )
            yield _pack_entries((entries.column ^ salt) % n_blocks, entries._asdict())

    def count_block(packets: pa.Table) -> pa.Table:
        shared = _count_columns(
            MatrixEntries(**_unpack_entries(packets)), frequent.value
        )
        return pa.table(_pack_entries(shared["fingerprint"] % n_blocks, shared))

    def build_rows(packets: pa.Table) -> pa.Table:
        return _gather_rows(min_shared_fraction, **_unpack_entries(packets))

    def map_blocks(packets: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            packets.repartitionById(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(func, schema)
        )

    def count_wave(wave: int) -> DataFrame:
        packets = source.mapInArrow(
            partial(partition_entries, wave), _ENTRY_PACKET_SCHEMA
        )
        return scratch.table(
            map_blocks(packets, count_block, f"{_ENTRY_PACKET_SCHEMA}, rank binary")
        )

    packets = reduce(DataFrame.union, map(count_wave, range(TASK_WAVES)))
    return map_blocks(
        packets, build_rows, "fingerprint bigint, size int, columns array<bigint>"
    )


class _FrequentColumns(NamedTuple):
    """Sorted high-frequency columns and their estimated row counts."""

    columns: np.ndarray
    rows: np.ndarray

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        """Return each column's estimated row count, or zero if it isn't frequent."""
        if not len(self.columns):
            return np.zeros(len(columns), np.int32)
        idx = np.minimum(np.searchsorted(self.columns, columns), len(self.columns) - 1)
        return np.where(self.columns[idx] == columns, self.rows[idx], 0)


def _find_frequent_columns(probes: DataFrame) -> tuple[int, _FrequentColumns]:
    """Return the estimated entry count and up to ``MAX_FREQUENT_COLUMNS`` frequent columns."""
    n_probes = probes.agg(F.sum(array_size("probes"))).first()[0] or 0
    counts = probes.select(explode("probes").alias("column")).groupBy("column").count()
    frequent = counts.where(
        col("count") >= max(MIN_PROBES, n_probes / MAX_FREQUENT_COLUMNS)
    )
    frequent = frequent.toArrow().sort_by("column")
    n_rows = np.minimum(
        frequent["count"].to_numpy() * PROBE_RATE, np.iinfo(np.int32).max
    )
    return n_probes * PROBE_RATE, _FrequentColumns(
        frequent["column"].to_numpy(), n_rows.astype(np.int32)
    )


def _count_columns(
    entries: MatrixEntries, frequent: _FrequentColumns
) -> dict[str, np.ndarray]:
    """Return a block's distinct entries in shared columns, ranked by log column frequency."""
    order = np.argsort(entries.column)
    sorted_columns = entries.column[order]
    order = order[is_repeated(sorted_columns) | (frequent.rows_of(sorted_columns) > 0)]
    order = order[np.lexsort([field[order] for field in entries])]
    order = order[run_starts(*(field[order] for field in entries))]

    sorted_columns = entries.column[order]
    lengths = np.diff(run_offsets(sorted_columns))
    estimates = frequent.rows_of(sorted_columns)
    n_rows = np.where(estimates > 0, estimates, np.repeat(lengths, lengths))
    ranks = np.zeros(len(entries.column), np.uint8)
    ranks[order] = 8 * np.log2(n_rows)
    shared = np.flatnonzero(ranks)
    return {
        name: field[shared]
        for name, field in (entries._asdict() | {"rank": ranks}).items()
    }


def _gather_rows(
    min_shared_fraction: Fraction,
    fingerprint: np.ndarray,
    size: np.ndarray,
    column: np.ndarray,
    rank: np.ndarray,
) -> pa.Table:
    order = np.lexsort([size, fingerprint])
    rows = RaggedArray(order, run_offsets(fingerprint[order], size[order]))
    first_entries = order[rows.offsets[:-1]]
    scaled_minimum = (
        size[first_entries].astype(np.int64) * min_shared_fraction.numerator
    )
    eligible = np.flatnonzero(
        rows.lengths * min_shared_fraction.denominator >= scaled_minimum
    )
    lists = [
        column[idx][np.lexsort([column[idx], rank[idx]])]
        for idx in rows.take(eligible).split()
    ]
    return pa.table(
        {
            "fingerprint": fingerprint[first_entries[eligible]],
            "size": size[first_entries[eligible]],
            "columns": RaggedArray.of(lists).to_lists(),
        }
    )


def _pack_entries(blocks: np.ndarray, fields: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Serialize entries into one packet per block. A stable sort keeps a row's entries together."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    blocks, fields = blocks[order], {
        name: values[order] for name, values in fields.items()
    }
    runs = run_offsets(
        blocks, np.arange(len(order)) // 255, *map(fields.get, _RUN_FIELDS)
    )
    packet_offsets = run_offsets(blocks[runs[:-1]])
    packed = {"run": RaggedArray(np.diff(runs).astype(np.uint8), packet_offsets)}
    for name, values in fields.items():
        if name in _RUN_FIELDS:
            packed[name] = RaggedArray(values[runs[:-1]], packet_offsets)
        else:
            packed[name] = RaggedArray(values, runs[packet_offsets])
    packed = {name: values.to_binary() for name, values in packed.items()}
    return pa.record_batch(
        {"block": blocks[runs[packet_offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack_entries(packets: pa.Table) -> dict[str, np.ndarray]:
    def decode(name: str, dtype: type) -> np.ndarray:
        return RaggedArray.from_binary(packets[name], dtype).values

    runs = decode("run", np.uint8)
    names = packets.column_names
    row_keys = {
        name: np.repeat(decode(name, dtype), runs)
        for name, dtype in _RUN_FIELDS.items()
    }
    return row_keys | {
        name: decode(name, _ENTRY_FIELDS[name]) for name in _ENTRY_FIELDS.keys() & names
    }
