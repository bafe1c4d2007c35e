"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import pyarrow as pa
import pytest

from tableferry.llm.line_dedup import MinHash, dedup_lines
from tests.llm.corpus import (
    documents,
    edited,
    lower,
    generate_words,
    get_shingles,
    find_similar_pairs,
    find_connected_components,
    text,
)
from tests.support import assert_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def shingles_of(line):
    return get_shingles(lower(line).strip(" \t\r\x0b\x0c"), 5)


@pytest.mark.parametrize("block_weight", [2_000, 2**19])
def test_keeps_only_first_line_per_component(block_weight):
    footer = generate_words(1, 60)
    chain_words = generate_words(2, 200)
    lines_by_doc = [
        [
            text(100 + n, 12),
            edited(footer, n, 1),
            " ".join(chain_words[2 * n : 2 * n + 50]),
            "",
            "Home",
        ]
        for n in range(40)
    ]
    lines_by_doc += [
        [edited(footer, 0, 14), " HOME\r", "é", "É", "é", "\t"],
        [text(3, 20_000)] * 2,
    ]
    lines_by_key = {
        (doc_id, i): line
        for doc_id, lines in enumerate(lines_by_doc)
        for i, line in enumerate(lines)
    }
    shingle_sets = {key: shingles_of(line) for key, line in lines_by_key.items()}
    roots = find_connected_components(lines_by_key, find_similar_pairs(shingle_sets))
    expected = []
    for doc_id, lines in enumerate(lines_by_doc):
        retained = [
            line for i, line in enumerate(lines) if roots[doc_id, i] == (doc_id, i)
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )

    docs = documents(*map("\n".join, lines_by_doc)).repartition(3)
    assert_rows(
        dedup_lines(docs, block_weight=block_weight).select(RESULT_COLUMNS), *expected
    )


def test_lsh_bands_have_high_recall_just_above_threshold():
    pairs = [
        (text(seed, 40), edited(generate_words(seed, 40), seed, 3))
        for seed in range(600)
    ]
    shingle_sets = [tuple(map(shingles_of, pair)) for pair in pairs]
    borderline_pairs = [
        pair
        for pair, (a, b) in zip(pairs, shingle_sets)
        if 0.75 <= len(a & b) / len(a | b) < 0.8
    ]
    left_keys, right_keys = (
        MinHash().band_keys(pa.array(lines)) for lines in zip(*borderline_pairs)
    )
    assert len(borderline_pairs) > 200 and MinHash().recall(0.75) > 0.98
    assert (left_keys == right_keys).any(axis=1).mean() > 0.97


def test_handles_null_empty_and_duplicate_rows():
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "a\nb"),
        (4, "a\nb"),
        (None, "a\nc"),
        (5, "b"),
    ]
    docs = documents(*rows)
    result = dedup_lines(docs.withColumn("n_lines", docs.text))
    unchanged = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "\n", 2, 0),
        *[(4, "a\nb", 2, 0)] * 2,
    ]
    assert_rows(
        result.select(RESULT_COLUMNS), *unchanged, (None, "c", 2, 1), (5, "", 1, 1)
    )
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]


def test_empty_input_returns_no_rows():
    assert_rows(dedup_lines(documents()))
