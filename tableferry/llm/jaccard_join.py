"""Exact Jaccard similarity self-join on word n-grams, computed as a sparse matrix product.

If A is the document-by-n-gram incidence matrix, the intersection sizes are the entries of A times
its transpose. Two filters based on set sizes prune blocks that cannot contain a match:

1. Overlap filter: an n-gram unique to one document contributes to no intersection, and a document
   whose fraction of shared n-grams is below the threshold cannot match.
2. Prefix and length filter: with n-grams ordered rarest first, matching documents share an n-gram
   in their prefixes, and their size ratio is at least the threshold (Xiao et al., 2008).

The remaining blocks are multiplied in full, so there are no false negatives. N-grams are compared
by 64-bit hash, and documents with identical sets share one row of A.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from tableferry.functions.paths import column
from tableferry.llm.support.arrays import RaggedArray, distinct, shingles
from tableferry.llm.support.incidence import (
    MatrixEntries,
    select_probe_columns,
    find_shared_columns,
)
from tableferry.llm.support.overlaps import BLOCK_WEIGHT, SetMatcher, as_fraction
from tableferry.llm.support.rows import join_skewed_groups, select_rows_by_key, row_key
from tableferry.llm.support.storage import ScratchSpace, materialize_result
from tableferry.llm.support.texts import (
    TokenizedTexts,
    slices,
    build_struct_array,
    make_text_udf,
)

MAX_CACHED_SETS = 200_000

_SET_KEY = ["fingerprint", "size"]


class JaccardJoin:
    """Match documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    An n-gram is ``width`` lowercased words; a shorter text is a single n-gram. A null text, or one
    without words, has an empty set and matches nothing. Rows are compared by text only, so ids may
    be duplicated or null; null ids sort last. Other columns are ignored, and empty input produces
    an empty result. ``block_weight`` is the approximate number of n-grams per block of the matrix
    product and does not affect results.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        width: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_weight: int = BLOCK_WEIGHT,
    ):
        self._threshold = as_fraction(threshold)
        self._width = width
        self._id_column = id_column
        self._text_column = text_column
        self._block_weight = block_weight

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (its component's smallest id)."""
        with ScratchSpace(docs.sparkSession, "jaccard_join") as scratch:
            summaries, sets = self._summarise(docs, scratch)
            leaders = scratch.table(self._with_leaders(docs, summaries, sets, scratch))
            leader = when(col("size") > 0, col("leader")).otherwise(col("key"))
            result = join_skewed_groups(
                summaries.drop("probes"), leaders, _SET_KEY, "key"
            ).select(
                col("key.id").alias(self._id_column),
                col("size").cast("bigint").alias("n_shingles"),
                leader["id"].alias("component_id"),
            )
            return materialize_result(result, "components")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each component's smallest-id row with its columns unchanged."""
        with ScratchSpace(docs.sparkSession, "jaccard_join") as scratch:
            summaries, sets = self._summarise(docs, scratch)
            leaders = self._with_leaders(docs, summaries, sets, scratch).where(
                "leader = first"
            )
            keys_to_keep = leaders.select("leader").union(
                summaries.where("size = 0").select("key")
            )
            keys_to_keep = materialize_result(keys_to_keep, "keepers")
        return select_rows_by_key(
            docs, row_key(self._id_column, self._text_column), keys_to_keep
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct n-gram sets, and the mapping from rows to sets.

        Each set is represented by its smallest document id. The first DataFrame is ``(left_id,
        right_id, intersection, union)``, and the second has each row's id and
        ``representative_id``. There is one row per pair, so prefer ``components`` when
        near-duplicate clusters can be large.
        """
        with ScratchSpace(docs.sparkSession, "jaccard_join") as scratch:
            summaries, sets = self._summarise(docs, scratch)
            matrix, sets = self._matrix(docs, summaries, scratch), scratch.table(sets)
            nodes = matrix.join(sets, _SET_KEY).select("node", struct("first", "size"))
            edges = self._matcher(matrix, scratch).links(
                self._families(matrix, scratch)
            )
            edges = edges.join(nodes.toDF("node", "a"), "node")
            edges = edges.join(nodes.toDF("other", "b"), "other")
            edges = edges.select(
                least("a", "b")["first"]["id"].alias("left_id"),
                greatest("a", "b")["first"]["id"].alias("right_id"),
                col("overlap").alias("intersection"),
                (col("a.size") - col("overlap") + col("b.size")).alias("union"),
            )
            representative = when(col("size") > 0, col("first")).otherwise(col("key"))
            members = join_skewed_groups(summaries, sets, _SET_KEY, "key").select(
                col("key.id").alias(self._id_column),
                representative["id"].alias("representative_id"),
            )
            return materialize_result(edges, "links"), materialize_result(
                members, "members"
            )

    def _summarise(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's set fingerprint and size, and each set's smallest row key and row count."""
        schema = "struct<fingerprint: bigint, size: int, probes: array<bigint>>"
        summary_udf = make_text_udf(
            partial(_summarise_texts, width=self._width), schema
        )
        key = row_key(self._id_column, self._text_column).alias("key")
        summaries = docs.select(
            key, summary_udf(column(self._text_column)).alias("summary")
        )
        summaries = scratch.table(summaries.select("key", "summary.*"))
        aggregates = F.min("key").alias("first"), count("*").alias("n_rows")
        return summaries, summaries.groupBy(*_SET_KEY).agg(*aggregates)

    def _with_leaders(
        self,
        docs: DataFrame,
        summaries: DataFrame,
        sets: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Add ``leader`` to each set: the smallest row key in its connected component."""
        matrix = self._matrix(docs, summaries, scratch)
        roots = self._matcher(matrix, scratch).components(
            self._families(matrix, scratch)
        )
        nodes = matrix.select(*_SET_KEY, "node").join(roots, "node", "left")
        nodes = nodes.select(*_SET_KEY, coalesce("root", "node").alias("root"))
        sets = scratch.table(sets.join(nodes, _SET_KEY, "left"))
        candidates = sets.where("root IS NOT NULL")
        singletons = sets.where("root IS NULL")
        aggregates = F.min("first").alias("leader"), count("*").alias("n_rows")
        leaders = scratch.table(candidates.groupBy("root").agg(*aggregates))
        candidates = join_skewed_groups(candidates, leaders, ["root"], "fingerprint")
        return candidates.unionByName(
            singletons.withColumn("leader", col("first"))
        ).drop("root")

    def _matrix(
        self, docs: DataFrame, summaries: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Build the incidence matrix from the rows and columns that pass the overlap filter."""
        texts = docs.select(column(self._text_column).alias("text"))
        iter_entries = partial(_iter_matrix_entries, width=self._width)
        matrix = find_shared_columns(
            texts, iter_entries, summaries.select("probes"), scratch, self._threshold
        )
        return scratch.table(matrix.withColumn("node", monotonically_increasing_id()))

    def _families(self, matrix: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return candidate groups as ``(pivot, node, size)``; every matching pair shares a pivot.

        An n-gram's pivot is the set with the smallest fraction of unshared n-grams among those
        with that n-gram in their prefix. In a near-duplicate cluster, this is the set closest to
        the original document.
        """
        threshold = self._threshold
        size = col("size").cast("bigint")
        n_shared = F.size("columns")
        # The first common n-gram is in the larger set's probe prefix and the smaller's index prefix.
        probe_prefix_len = n_shared - _ceil_fraction(size, threshold) + 1
        index_prefix_len = (
            n_shared - _ceil_fraction(size, 2 * threshold / (1 + threshold)) + 1
        )
        unshared_ratio_bits = shiftleft(floor((size - n_shared) * 1024 / size), 48)
        sort_key = unshared_ratio_bits + shiftrightunsigned("fingerprint", 16)
        prefixes = matrix.withColumns(
            {"head": index_prefix_len, "order": sort_key}
        ).select(
            "node",
            "size",
            "head",
            "order",
            posexplode(F.slice("columns", 1, probe_prefix_len.cast("int"))).alias(
                "place", "gram"
            ),
        )
        indexed_size = when(col("place") < col("head"), size)
        ngrams = prefixes.groupBy("gram").agg(
            count("*").alias("n_rows"),
            min_by("node", "order").alias("pivot"),
            F.min(indexed_size).alias("smallest"),
            F.max(indexed_size).alias("largest"),
        )
        ngrams = scratch.table(ngrams.where("n_rows > 1"))
        members = join_skewed_groups(
            prefixes.select("gram", "node", "size"), ngrams, ["gram"], "node"
        )
        size_in_range = (size >= col("smallest")) & (
            _ceil_fraction(size, threshold) <= col("largest")
        )
        return members.where(size_in_range).select("pivot", "node", "size")

    def _matcher(self, matrix: DataFrame, scratch: ScratchSpace) -> SetMatcher:
        items = matrix.select("node", "size", col("columns").alias("payload"))
        return SetMatcher(
            items, _iter_shared_sets, self._threshold, scratch, self._block_weight
        )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    scaled = size * fraction.numerator + fraction.denominator - 1
    return call_function("div", scaled, lit(fraction.denominator))


def _build_ngram_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the fingerprint and sorted distinct n-gram hashes of each text."""
    sets = [
        distinct(ngrams)
        for ngrams in shingles(TokenizedTexts.of(texts).hashed(), width).split()
    ]
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)
    )
    return fingerprints.view(np.int64), sets


def _summarise_texts(texts: pa.Array, width: int) -> pa.Array:
    fingerprints, sets = _build_ngram_sets(texts, width)
    sets = RaggedArray.of(sets)
    sizes = sets.lengths.astype(np.int32)
    return build_struct_array(
        fingerprint=fingerprints, size=sizes, probes=select_probe_columns(sets)
    )


def _iter_matrix_entries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[MatrixEntries]:
    """Yield the matrix entries for a partition's texts, skipping recently emitted sets."""
    seen = set()
    for batch in batches:
        for chunk in slices(batch["text"]):
            fingerprints, sets = _build_ngram_sets(batch["text"][chunk], width)
            set_keys = zip(fingerprints.tolist(), map(len, sets), strict=True)
            unseen = {key: i for i, key in enumerate(set_keys) if key not in seen}
            if len(seen) > MAX_CACHED_SETS:
                seen.clear()
            seen.update(unseen)
            columns = RaggedArray.of([sets[i] for i in unseen.values()])
            yield MatrixEntries.of(
                fingerprints[list(unseen.values())], columns.lengths, columns
            )


def _iter_shared_sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    payloads = batch["payload"]
    sets = RaggedArray(payloads.values.to_numpy(), payloads.offsets.to_numpy())
    return zip(sets.split(), batch["size"].to_pylist(), strict=True)
