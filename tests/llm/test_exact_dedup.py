"""Tests for exact deduplication using content-defined chunking."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col, length, xxhash64

from tableferry.llm.exact_dedup import (
    MAX_CLAUSES,
    content_chunks,
    drop_exact_duplicates,
    exact_copies,
)
from tests.llm.corpus import documents, text
from tests.support import assert_rows, create_df

SENTENCES = [f"{text(seed, 6)}. " for seed in range(3_000)]
LONG_TEXT = "".join(SENTENCES)


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda chunk: length(chunk) % 2], ids=["strong", "colliding"]
)
def test_groups_duplicates_by_normalised_text(digest):
    short_texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "b a",
    ]
    short_texts += [" ", "\n\n"]
    long_texts = [
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n"),
        LONG_TEXT + ".",
        "".join(reversed(SENTENCES)),
    ]
    texts = [
        *short_texts,
        None,
        "",
        *long_texts,
        "x" * 700_000,
        "x" * 700_001,
        "." * 5_000,
    ]
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", value or "") for value in texts]
    expected = []
    for doc_id, value in enumerate(normalised):
        canonical_id = normalised.index(value)
        sha256 = hashlib.sha256(value.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                canonical_id,
                normalised.count(value),
                canonical_id == doc_id,
                sha256,
            )
        )
    assert_rows(exact_copies(documents(*texts), digest=digest), *expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids():
    docs = documents(
        (5, "a"), (5, "a"), (None, "a"), (5, "b"), (1, "b"), (None, "c"), (None, "c")
    )
    expected_a = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)]
    expected_others = [
        (5, 1, 2, False),
        (1, 1, 2, True),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    assert_rows(exact_copies(docs).drop("text_sha256"), *expected_a, *expected_others)
    assert_rows(
        drop_exact_duplicates(docs),
        *documents((5, "a"), (1, "b"), (None, "c")).collect(),
    )


def test_insertion_changes_only_edited_chunk_and_chunks_at_forced_boundaries():
    texts = create_df("text string", LONG_TEXT, f"An opening! {LONG_TEXT}")
    (before,), (after,) = texts.select(content_chunks(col("text"))).collect()
    assert "".join(before) == LONG_TEXT and len(before) > 100
    assert len(set(before) - set(after)) <= 1 + 2 * (len(SENTENCES) // MAX_CLAUSES)


def test_empty_input_returns_no_groups():
    assert_rows(exact_copies(documents()))
