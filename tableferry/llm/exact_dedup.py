"""Exact deduplication with content-defined chunking, using built-in Spark functions.

Text is split at content-defined boundaries. Each distinct chunk is shuffled once to check for hash
collisions. After that, a document is represented only by its signature (the ``recipe`` column), the
ordered list of its collision-free chunk IDs. Documents with equal signatures are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tableferry.functions.paths import column
from tableferry.llm.support.rows import join_skewed_groups, select_rows_by_key, row_key
from tableferry.llm.support.storage import ScratchSpace, materialize_result

# A clause extends up to the next sentence terminator. Clause hashes set a chunk boundary every
# CLAUSES_PER_CHUNK clauses on average, and a chunk never exceeds MAX_CLAUSES clauses.
CLAUSE_PATTERN = r"(?s).[^.!?]{0,511}"
CLAUSES_PER_CHUNK = 16
MAX_CLAUSES = 1024

Digest = Callable[[Column], Column]


def normalise_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and convert null to an empty string."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce(text, lit("")), whitespace_pattern, " ")


def content_chunks(text: Column) -> Column:
    """Split normalised text into one or more content-defined chunks."""

    def mark_boundary(clause: Column, index: Column) -> Column:
        is_boundary = (F.hash(clause) % CLAUSES_PER_CHUNK == 0) | (
            (index + 1) % MAX_CLAUSES == 0
        )
        return when(is_boundary, concat(clause, lit("\n"))).otherwise(clause)

    clauses = regexp_extract_all(text, lit(CLAUSE_PATTERN), 0)
    return split(array_join(transform(clauses, mark_boundary), ""), "\n")


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = xxhash64,
) -> DataFrame:
    """Return each input row's ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after normalisation; null and empty texts form one
    group. Exactly one row per group is marked ``kept``: the one with the smallest ID (nulls last),
    or a single copy if that row is repeated. Other columns are ignored, and empty input returns no
    rows. ``digest`` is the chunk hash function. A weak hash is slower but never changes the result.
    """
    with ScratchSpace(docs.sparkSession, "exact_dedup") as scratch:
        groups = materialize_result(
            _find_duplicate_groups(docs, id_column, text_column, digest, scratch),
            "exact_copies",
        )
    return groups.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("key.id").alias(id_column),
        col("keeper.id").alias("keep_id"),
        "group_size",
        ((col("key") == col("keeper")) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_copies`` marks as ``kept``, with all columns unchanged."""
    with ScratchSpace(docs.sparkSession, "exact_dedup") as scratch:
        signatures = _build_chunk_signatures(
            docs, id_column, text_column, xxhash64, scratch
        )
        canonical_keys = materialize_result(
            signatures.groupBy("recipe").agg(F.min("key")).drop("recipe"), "keepers"
        )
    return select_rows_by_key(docs, row_key(id_column, text_column), canonical_keys)


def _find_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    digest: Digest,
    scratch: ScratchSpace,
) -> DataFrame:
    signatures = scratch.table(
        _build_chunk_signatures(docs, id_column, text_column, digest, scratch)
    )
    groups = signatures.groupBy("recipe").agg(
        count("*").alias("n_rows"),
        F.min("key").alias("keeper"),
        F.sum("copies").alias("group_size"),
    )
    return join_skewed_groups(
        signatures, scratch.table(groups), ["recipe"], "key"
    ).drop("recipe")


def _build_chunk_signatures(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    digest: Digest,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(key, recipe, copies, text_sha256)``, where ``copies`` is the row count per key."""
    key = row_key(id_column, text_column).alias("key")
    texts = docs.select(key, normalise_whitespace(column(text_column)).alias("text"))
    chunks = texts.withColumn("text_sha256", sha2("text", 256)).select(
        "key",
        "text_sha256",
        posexplode_outer(content_chunks(col("text"))).alias("place", "chunk"),
    )
    chunks = chunks.withColumn("digest", digest(col("chunk")))

    # A chunk ID is (digest, variant). The variant is zero unless there is a hash collision.
    chunks = chunks.join(
        scratch.table(_find_hash_collisions(chunks)), ["digest", "chunk"], "left"
    )
    chunk_entry = struct(
        "place", "digest", coalesce("variant", lit(0)).alias("variant")
    )
    signature = transform(
        sort_array(collect_set(chunk_entry)), lambda entry: entry.dropFields("place")
    )
    return chunks.groupBy("key").agg(
        signature.alias("recipe"),
        count_if(col("place") == 0).alias("copies"),
        F.max("text_sha256").alias("text_sha256"),
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return ``(digest, variant, chunk)`` for digests shared by multiple distinct chunks."""
    variants = chunks.groupBy("digest").agg(collect_set("chunk").alias("variants"))
    indexed_variants = posexplode(sort_array("variants")).alias("variant", "chunk")
    return variants.where(size("variants") > 1).select("digest", indexed_variants)
