"""Process a text column within a task in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tableferry.llm.support.arrays import RaggedArray, lengths_to_offsets, run_offsets

SLICE_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into the distinct words."""

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> TokenizedTexts:
        """Split texts on whitespace. The distinct words are stored as UTF-8 bytes."""
        texts = texts.fill_null("")
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        words = word_lists.flatten().cast(pa.binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Replace each word with its value in ``lookup``, which has one entry per distinct word."""
        return RaggedArray(lookup[self.codes.values], self.codes.offsets)

    def hashed(self) -> RaggedArray:
        """Replace each word with its 64-bit hash."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return self.mapped(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = run_offsets(starts // max_bytes).tolist()
    return [slice(start, end) for start, end in pairwise(bounds)] or [slice(0, 0)]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that runs in chunks. Its first argument is the text column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns)) for chunk in slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
