"""Predefined queries that run the corpus operators on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of the
documents (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). A SQL
constant following a query is its DuckDB reference implementation, and the tests compare the two.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    xxhash64,
)

from tableferry.llm.decontamination import Benchmark
from tableferry.llm.exact_dedup import exact_copies, normalise_whitespace
from tableferry.llm.host_reputation import ALLOW, BLOCK, classify_urls
from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.line_dedup import dedup_lines
from tableferry.llm.lm_scoring import LanguageModel
from tableferry.llm.packing import pack_best_fit
from tableferry.llm.quality import QualityClassifier
from tableferry.llm.support.arrays import RaggedArray
from tableferry.llm.support.rows import join_skewed_groups
from tableferry.llm.support.storage import materialize_result
from tableferry.llm.support.tokens import TextEncoder, token_count
from tableferry.llm.token_store import TokenStore
from tableferry.plans.tables import table_path
from tableferry.session import create_workspace

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
MIN_QUALITY = 0.3
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Return a boolean column marking documents in the fold that is held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def load_corpus_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(os.path.join(directory, TOKENIZER_FILE), END_ID, by_word=True)


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on text and length, excluding held-out documents."""
    labels = load(spark, data_dir, "labels").where(~held_out(QUALITY_FOLDS))
    return QualityClassifier.fit(
        load(spark, data_dir, "documents"), labels, ["n_chars"]
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, with no repeated source or duplicate text in a sequence."""
    length = token_count(docs.sparkSession, load_corpus_encoder(), "text")
    text_hash = xxhash64(normalise_whitespace(col("text")))
    return pack_best_fit(
        docs, length, SEQUENCE_LENGTH, source="source", cluster=text_hash
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page's outcome is the quality label of its document, whose ID is the first number in the
    URL path.
    """
    doc_id = regexp_extract("url", r"://[^/?#]*/[^0-9?#]*([0-9]+)", 1)
    pages = load(spark, data_dir, "pages")
    pages = pages.select("page_id", "url", coalesce(doc_id, lit("")).alias("shown"))
    labels = load(spark, data_dir, "labels").groupBy(
        col("doc_id").cast("string").alias("shown")
    )
    outcomes = pages.groupBy("shown").agg(count("*").alias("n_rows"))
    outcomes = outcomes.join(
        labels.agg(F.min("quality").alias("quality")), "shown", "left"
    )
    pages = join_skewed_groups(
        pages, materialize_result(outcomes, "outcomes"), ["shown"], "page_id"
    )
    return classify_urls(
        materialize_result(pages, "labelled_pages"), "quality", URL_RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the 90% training split and score every document."""
    docs = load(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.where(~held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return dedup_lines(load(spark, data_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return pack_documents(load(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    benchmark = Benchmark(load(spark, data_dir, "benchmark"))
    return benchmark.find_in(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_TEXT = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz')"""

BENCHMARK_OVERLAP_SQL = rf"""
    WITH texts AS (
        SELECT is_item, id,
               regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)),
    widths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND words != []),
    windows AS (
        SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
               unnest([array_to_string(words[i:i + n - 1], ' ')
                       FOR i IN range(1, len(words) - n + 2)]) AS passage
        FROM texts JOIN widths ON NOT is_item OR n = least(len(words), 10)),
    hits AS (
        SELECT d.id, b.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.n)) AS word
        FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item),
    totals AS (
        SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
        FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           items IS NOT NULL AS contaminated
    FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag whether it meets ``MIN_QUALITY``."""
    scored = quality_classifier(spark, data_dir).score(
        load(spark, data_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_copies(load(spark, data_dir, "documents"))


COPY_GROUPS_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = min(doc_id) OVER copies AS kept, sha256(plain) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
          FROM documents)
    WINDOW copies AS (PARTITION BY plain)"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its connected component of near-duplicates."""
    return JaccardJoin().components(load(spark, data_dir, "documents"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back and checksum each one's tokens."""
    store = TokenStore(spark, create_workspace(spark, "tokens"))
    store.write(load(spark, data_dir, "documents"), load_corpus_encoder())

    def compute_checksums(token_ids: RaggedArray) -> pa.Array:
        return pa.array(
            [zlib.crc32(doc.astype("<u4")) for doc in token_ids.split()], pa.int64()
        )

    checksums = store.map_ids(compute_checksums, "ids_crc32 bigint")
    return checksums.select("doc_id", "start", "n_tokens", "ids_crc32")
