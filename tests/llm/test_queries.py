"""Tests for the predefined queries against the provided datasets."""

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tableferry.llm import queries
from tests.llm.corpus import expected_components, get_reference_token_ids, split_words
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small):
    """Return the document texts as a list indexed by their zero-based doc_id."""
    return [
        row.text
        for row in queries.load(spark, small, "documents").sort("doc_id").collect()
    ]


def test_duplicate_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.copy_groups(spark, data_dir), queries.COPY_GROUPS_SQL, data_dir
    )


def test_benchmark_overlap_matches_sql(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, data_dir)


def test_near_duplicate_groups_match_brute_force(spark, small, texts):
    assert_rows(queries.near_copy_groups(spark, small), *expected_components(texts))


def test_stored_and_packed_tokens_match_reference_tokenizer(spark, small, texts):
    expected, start = [], 0
    for doc_id, ids in enumerate(get_reference_token_ids(texts)):
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        )
        expected.append((doc_id, start, len(ids), checksum))
        start += len(ids)
    assert_rows(queries.stored_token_checksums(spark, small), *expected)
    token_counts_df = (
        queries.packed_documents(spark, small).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows(
        token_counts_df, *((doc_id, length) for doc_id, _, length, _ in expected)
    )


def test_predicts_held_out_quality_labels(spark, data_dir):
    labels_df = queries.load(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = Counter(row.predicted == row.quality for row in rows if row.held_out)
    assert outcomes[True] >= 0.97 * outcomes.total() > 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs_df = queries.load(spark, data_dir, "documents")
    rows = (
        queries.language_model_scores(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert all(row.n_tokens == len(split_words(row.text)) + 1 for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out)


def test_removes_duplicate_lines(spark, small, texts):
    rows = queries.documents_without_repeated_lines(spark, small).collect()
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert len(rows) == len(texts) and max(line_counts.values()) == 1


def test_every_page_has_url_verdict_and_label_based_reputation(spark, small):
    rows = queries.url_verdicts(spark, small).collect()
    assert len(rows) == queries.load(spark, small, "pages").count()
    assert all(row.verdict == queries.URL_RULES.get(row.rule, "allow") for row in rows)
    assert all(row.reputation > 0.5 for row in rows)


def test_readme_example_runs(spark, small):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    namespace = {
        "spark": spark,
        "data": small,
        "tokenizers": os.environ["TOKENIZER_DIR"],
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["pieces"].count() > 0
