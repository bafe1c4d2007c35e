"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction

import pytest

from tableferry.llm.jaccard_join import JaccardJoin
from tableferry.llm.support import incidence
from tests.llm.corpus import (
    documents,
    edited,
    expected_components,
    generate_words,
    get_shingles,
    find_similar_pairs,
    text,
    split_words,
)
from tests.support import assert_rows


def make_mixed_texts():
    """Return texts covering a range of similarity patterns.

    Includes a near-duplicate cluster with outliers, a transitive chain, shared boilerplate,
    pairs at the threshold boundary, and edge cases.
    """
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    long_doc_words = generate_words(3, 40_000)
    cluster = [edited(base_words, seed, 1 + seed % 4) for seed in range(70)]
    outlier_pairs = [
        edited(edited(base_words, 100 + n // 2, 5).split(), n, 1) for n in range(24)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    boilerplate_texts = [
        f"{text(4, 60)} {text(seed, seed - 8)}" for seed in range(10, 40)
    ]
    threshold_cases = [text(5, 10), text(5, 12), text(6, 78), text(6, 104)]
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    long_texts = [edited(long_doc_words, seed, 50) for seed in range(2)]
    return [
        *cluster,
        *outlier_pairs,
        *chain,
        *boilerplate_texts,
        *threshold_cases,
        *edge_cases,
        *long_texts,
        *cluster[:3],
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "block_weight"),
    [("0.75", 5, 2**19), ("0.75", 5, 2_000), ("0.9", 2, 3_000)],
)
def test_components_match_brute_force(threshold, width, block_weight):
    texts = make_mixed_texts()
    join = JaccardJoin(float(threshold), width, block_weight=block_weight)
    expected = expected_components(texts, Fraction(threshold), width)
    assert_rows(join.components(documents(*texts).repartition(3)), *expected)


def test_ngram_skew_handling_preserves_results(monkeypatch):
    monkeypatch.setattr(incidence, "PROBE_RATE", 4)
    texts = make_mixed_texts()
    assert_rows(
        JaccardJoin().components(documents(*texts)), *expected_components(texts)
    )


def test_pairs_include_all_edges_between_distinct_shingle_sets():
    texts = make_mixed_texts()
    shingle_sets = [get_shingles(split_words(value), 5) for value in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs = find_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids}
    )

    edges, members = JaccardJoin(block_weight=10_000).pairs(documents(*texts))
    assert_rows(
        edges,
        *(
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in pairs
        ),
    )
    assert_rows(members, *enumerate(canonical_ids))


def test_deduplicates_by_text_with_duplicate_or_null_ids():
    original = text(1, 24)
    near_duplicate = text(1, 25)
    unrelated = text(2, 5)
    retained_rows = [
        (3, original),
        (1, unrelated),
        (None, "alone"),
        (7, None),
        (8, None),
    ]
    docs = documents(
        *retained_rows, (3, original), (None, near_duplicate), (3, unrelated)
    )
    clustered_rows = [(3, 20, 3), (3, 20, 3), (None, 21, 3), (1, 1, 1), (3, 1, 1)]
    assert_rows(
        JaccardJoin().components(docs),
        *clustered_rows,
        (None, 1, None),
        (7, 0, 7),
        (8, 0, 8),
    )
    assert_rows(
        JaccardJoin().drop_near_copies(docs), *documents(*retained_rows).collect()
    )


def test_empty_input_returns_no_components():
    assert_rows(JaccardJoin().components(documents()))


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(0)
