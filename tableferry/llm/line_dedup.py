"""Remove duplicate and near-duplicate lines across a corpus using MinHash LSH."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    inline,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tableferry.functions.paths import column
from tableferry.llm.support.arrays import (
    RaggedArray,
    distinct,
    lengths_to_offsets,
    mix64,
    shingles,
)
from tableferry.llm.support.incidence import (
    MatrixEntries,
    select_probe_columns,
    find_shared_columns,
)
from tableferry.llm.support.overlaps import BLOCK_WEIGHT, SetMatcher, as_fraction
from tableferry.llm.support.rows import join_skewed_groups, row_key
from tableferry.llm.support.storage import ScratchSpace, materialize_result
from tableferry.llm.support.texts import slices, build_struct_array, make_text_udf
from tableferry.session import unique_name

# Hashing makes about a dozen passes over the text, so use chunks that fit in a core's CPU cache.
CACHED_BYTES = 2**16

_EMPTY_BIN = np.uint32(2**32 - 1)
_LINE_KEY = ["fingerprint", "size"]


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures over ``width``-character shingles, split into ``bands`` of ``rows`` values.

    Lines are trimmed and lowercased first, and a line shorter than ``width`` is a single shingle.
    Uses one permutation hashing: each shingle is hashed once into a signature bin, and each bin
    keeps its minimum hash (Li et al., 2012). With the defaults, a pair becomes a candidate with
    probability about 0.98 at similarity 0.75, and 0.998 at similarity 0.8.
    """

    width: int = 5
    bands: int = 20
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two lines with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, lines: pa.Array) -> RaggedArray:
        """Return a 64-bit hash for each shingle of each line."""
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines)).cast(pa.binary())
        texts = [
            line.decode(errors="replace")
            for line in normalized.to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), "<u4"
        ) + np.uint32(1)
        return shingles(
            RaggedArray(code_points, lengths_to_offsets([len(text) for text in texts])),
            self.width,
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one row of 64-bit LSH band keys per line. Lines must not be blank."""
        min_hashes = [
            self._least_hashes(lines[chunk]) for chunk in slices(lines, CACHED_BYTES)
        ]
        signatures = _densify_signatures(np.concatenate(min_hashes)).reshape(
            -1, self.bands, self.rows
        )
        weights = mix64(np.arange(1, self.bands * self.rows + 1)).reshape(
            self.bands, self.rows
        )
        return mix64(np.einsum("lbr,br->lb", signatures, weights, order="C")).view(
            np.int64
        )

    def _least_hashes(self, lines: pa.Array) -> np.ndarray:
        hashes = self.shingles(lines)
        n_bins = self.bands * self.rows
        hash_halves = hashes.values.view(np.uint32)
        bin_indices = (
            hash_halves[1::2].astype(np.intp) * n_bins >> 32
        ) + hashes.owners * n_bins
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, bin_indices, hash_halves[::2] >> 1)
        return min_hashes.reshape(-1, n_bins)


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Remove duplicate lines from each row's text, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. LSH candidates match if the exact Jaccard similarity of their
    shingles is at least ``threshold``; identical lines always match. Only the first line of each
    connected component is kept, ordered by id (nulls last) and then by position in the document.

    Blank lines are always kept. A null or empty text is unchanged and has no lines, and a text
    with all of its lines removed becomes empty. Rows with the same id and text get the same result.
    Other columns pass through, except that existing ``n_lines`` and ``n_removed`` columns are
    overwritten. Empty input produces an empty result.
    """
    key = row_key(id_column, text_column)
    text = column(text_column)
    texts = docs.select(key.alias("key"), text.alias("text"))
    with ScratchSpace(docs.sparkSession, "line_dedup") as scratch:
        lines = scratch.table(_distinct_lines(texts, minhash))
        candidates = _find_candidates(lines, scratch)
        matcher = SetMatcher(
            scratch.table(_with_text(candidates, texts)),
            lambda batch: _iter_shingle_sets(batch["payload"], minhash),
            as_fraction(threshold),
            scratch,
            block_weight,
        )
        roots = matcher.components(_families(candidates, scratch))
        components = candidates.join(roots, "node", "left").groupBy(
            coalesce("root", "node")
        )
        representatives = components.agg(F.min("first").alias("first")).select(
            "first.*"
        )
        singletons = lines.join(candidates, "node", "left_anti").select("first.*")
        lines_to_keep = (
            representatives.union(singletons).groupBy("key").agg(collect_list("place"))
        )
        lines_to_keep = materialize_result(lines_to_keep, "kept_lines")
    return _rebuild_documents(docs, key, text_column, lines_to_keep)


def _densify_signatures(signatures: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence (Shrivastava, 2017)."""
    n_bins = signatures.shape[1]
    sparse = signatures.ravel()
    probe_sequences = np.argsort(
        mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins), axis=0
    )
    dense = sparse.copy()
    empty_indices = np.flatnonzero(sparse == _EMPTY_BIN)
    bin_ids = empty_indices % n_bins
    for offsets in probe_sequences - np.arange(n_bins):
        dense[empty_indices] = probed_values = sparse[empty_indices + offsets[bin_ids]]
        still_empty = np.flatnonzero(probed_values == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bin_ids = bin_ids[still_empty]
    return dense.reshape(signatures.shape)


def _is_non_blank(line: Column) -> Column:
    """Check whether a line is non-blank. Testing the first character usually avoids the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"[^\x20\x09-\x0D]")


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _distinct_lines(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per distinct non-blank line, with its node id, first occurrence and band keys."""

    def compute_signatures(lines: pa.Array) -> pa.Array:
        encoded = lines.dictionary_encode()
        keys = minhash.band_keys(encoded.dictionary)
        keys = RaggedArray(keys.ravel(), np.arange(len(keys) + 1) * minhash.bands)
        return build_struct_array(
            bands=keys.to_binary(), probes=select_probe_columns(keys)
        ).take(encoded.indices)

    lines = texts.select(
        "key", posexplode(_split_lines(col("text"))).alias("place", "line")
    )
    signature = make_text_udf(
        compute_signatures, "struct<bands: binary, probes: array<bigint>>"
    )("line")
    lines = lines.where(_is_non_blank(col("line"))).select(
        xxhash64("line").alias("fingerprint"),
        octet_length("line").alias("size"),
        struct("key", "place").alias("first"),
        signature.alias("signature"),
    )
    aggregates = F.min("first").alias("first"), first("signature").alias("signature")
    node = monotonically_increasing_id().alias("node")
    return (
        lines.groupBy(*_LINE_KEY)
        .agg(*aggregates)
        .select(node, *_LINE_KEY, "first", "signature.*")
    )


def _find_candidates(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the lines that share a band key with another line, with those keys as ``columns``."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[MatrixEntries]:
        for batch in batches:
            keys = RaggedArray.from_binary(batch["bands"], np.int64)
            yield MatrixEntries.of(batch["node"].to_numpy(), keys.lengths, keys)

    shared_bands = find_shared_columns(
        lines.select("node", "bands"), iter_entries, lines.select("probes"), scratch
    )
    shared_bands = shared_bands.select(col("fingerprint").alias("node"), "columns")
    return scratch.table(
        shared_bands.join(lines.select("node", *_LINE_KEY, "first"), "node")
    )


def _with_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, size, payload)``, reading each candidate's text from its first occurrence."""
    line_refs = collect_list(struct("node", "size", "first.place")).alias("wanted")
    line_refs = candidates.groupBy("first.key").agg(line_refs)
    # Match the key types so that dropDuplicates can reuse the join's partitioning.
    texts = texts.withColumn("key", col("key").cast(line_refs.schema["key"].dataType))
    joined = texts.join(line_refs, "key").dropDuplicates(["key"])
    joined = joined.select("wanted", _split_lines(col("text")).alias("lines"))
    joined = joined.select("lines", inline("wanted"))
    return joined.select("node", "size", get("lines", col("place")).alias("payload"))


def _families(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(pivot, node, size)``, pairing each line with the pivot of each of its LSH buckets."""
    members = candidates.select("node", *_LINE_KEY, explode("columns").alias("bucket"))
    aggregates = count("*").alias("n_rows"), min_by("node", "fingerprint").alias(
        "pivot"
    )
    buckets = scratch.table(members.groupBy("bucket").agg(*aggregates))
    return join_skewed_groups(members, buckets, ["bucket"], "node").select(
        "pivot", "node", "size"
    )


def _iter_shingle_sets(
    lines: pa.Array, minhash: MinHash
) -> Iterator[tuple[np.ndarray, int]]:
    for chunk in slices(lines, CACHED_BYTES):
        for shingle_set in map(distinct, minhash.shingles(lines[chunk]).split()):
            yield shingle_set, len(shingle_set)


def _rebuild_documents(
    docs: DataFrame, key: Column, text_column: str, kept: DataFrame
) -> DataFrame:
    """Rebuild each document from its blank lines and the line positions listed in ``kept``."""
    temp_cols = key_col, indices_col, lines_col = [
        unique_name(name) for name in ("key", "places", "lines")
    ]
    text = column(text_column)
    docs = docs.withColumn(key_col, key).join(
        kept.toDF(key_col, indices_col), key_col, "left"
    )
    docs = docs.withColumn(lines_col, _split_lines(text))
    blank_indices = array_compact(
        transform(lines_col, lambda line, i: when(~_is_non_blank(line), i))
    )
    docs = docs.withColumn(
        indices_col, sort_array(concat(coalesce(indices_col, array()), blank_indices))
    )
    deduped_text = array_join(transform(indices_col, lambda i: get(lines_col, i)), "\n")
    output_columns = {
        text_column: when(text.isNotNull(), deduped_text),
        "n_lines": size(lines_col).cast("bigint"),
        "n_removed": (size(lines_col) - size(indices_col)).cast("bigint"),
    }
    return docs.withColumns(output_columns).drop(*temp_cols)
