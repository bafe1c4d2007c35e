"""Vectorised NumPy helpers for batches of variable-length sequences."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier: the odd integer nearest 2^64 / golden ratio, which mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Sequences stored in a flat array. Sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray], dtype: type = np.int64) -> RaggedArray:
        """Build a ragged array by concatenating ``sequences``."""
        values = np.concatenate([np.empty(0, dtype), *sequences])
        return cls(
            values, lengths_to_offsets([len(sequence) for sequence in sequences])
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def split(self) -> list[np.ndarray]:
        """Return each sequence as a view into ``values``."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each sequence by a boolean mask."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the sequences at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence in double precision."""
        return np.bincount(self.owners, self.values, len(self.offsets) - 1).astype(
            np.float64
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Serialise each sequence to binary, which Spark transfers much faster than a list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
    ) -> RaggedArray:
        """Deserialise an Arrow binary array. This is the inverse of ``to_binary``."""
        blobs = array.to_pylist()
        values = np.frombuffer(b"".join(blobs), dtype)
        return cls(
            values, lengths_to_offsets([len(blob) for blob in blobs]) // values.itemsize
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value in a sorted array."""
    is_duplicate = ~run_starts(sorted_values)
    is_duplicate[:-1] |= is_duplicate[1:]
    return is_duplicate


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which each output bit depends on all input bits."""
    mixed = values.view(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shingles(symbols: RaggedArray, width: int) -> RaggedArray:
    """Compute a 64-bit hash of each sliding window of ``width`` symbols.

    Symbols must be non-zero. A non-empty sequence shorter than ``width`` produces one shingle.
    """
    lengths = symbols.lengths
    padded = np.insert(symbols.values, np.repeat(symbols.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:n_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : n_windows + offset]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    run_lengths = np.column_stack([counts, lengths + width - 1 - counts]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(counts)), run_lengths)[:n_windows]
    return RaggedArray(
        mix64(hashes[is_valid]).view(np.int64), lengths_to_offsets(counts)
    )
