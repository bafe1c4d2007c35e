"""Tests for best-fit bin packing with conflict constraints."""

import random
from collections import defaultdict

import pytest

from tableferry.llm.packing import pack_best_fit, build_packed_sequences
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, create_df

ITEMS_SCHEMA = "doc_id bigint, length int, origin string, twins int"


def pack(rows, capacity=100, **options):
    items_df = add_conflicting_columns(create_df(ITEMS_SCHEMA, *rows))
    return pack_best_fit(items_df, "length", capacity, "origin", "twins", **options)


def generate_items(count, max_length):
    """Generate random items, skewed so that about a third share one source."""
    rng = random.Random(1)
    sources = [*"a" * 5, *"bcdefghij", None]
    return [
        (n, rng.randint(1, max_length), rng.choice(sources), rng.choice([None, n // 4]))
        for n in range(count)
    ]


def test_assigns_each_chunk_to_best_fit_bin_without_conflicts():
    rows, bins, expected = generate_items(400, 99), [], []
    for row in sorted(rows, key=lambda row: -row[1]):
        doc_id, length, *labels = row
        candidate_bins = [
            (-sum(item[1] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[1] for item in bin_items) + length <= 100
            and all(
                a is None or a != b
                for item in bin_items
                for a, b in zip(labels, item[2:])
            )
        ]
        neg_offset, bin_id = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(row)
        expected.append((doc_id, bin_id, -neg_offset, 0, length))
    assert_rows(pack(rows), *expected)


def test_multi_group_packing_places_each_token_once_and_fills_bins():
    rows = generate_items(3_000, 260)
    chunks = pack(rows, group_size=500).collect()
    by_bin = defaultdict(list)
    by_document = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        by_bin[chunk.bin_id].append(chunk)
        by_document[chunk.doc_id] += range(
            chunk.token_start, chunk.token_start + chunk.n_tokens
        )

    assert all(
        sorted(by_document[doc_id]) == list(range(length))
        for doc_id, length, *_ in rows
    )
    for bin_chunks in by_bin.values():
        ends = [chunk.bin_offset + chunk.n_tokens for chunk in bin_chunks]
        assert [chunk.bin_offset for chunk in bin_chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= 100
        for field in (2, 3):
            labels = [
                rows[c.doc_id][field]
                for c in bin_chunks
                if rows[c.doc_id][field] is not None
            ]
            assert len(labels) == len(set(labels))
    assert sum(row[1] for row in rows) / (100 * len(by_bin)) > 0.97
    assert_rows(pack(rows[::-1], group_size=500), *chunks)


def test_packing_handles_edge_cases():
    unpackable = [(1, None, "a", 1), (2, 0, "a", 1), (3, -4, "a", 1)]
    chunks_df = pack(
        [*unpackable, *[(None, 30, None, None)] * 2, *[(4, 20, "a", None)] * 2]
    )
    packed = [
        (None, 0, 0, 0, 30),
        (None, 0, 30, 0, 30),
        (4, 0, 60, 0, 20),
        (4, 1, 0, 0, 20),
    ]
    assert_rows(
        chunks_df, *packed, *((doc_id, None, None, 0, 0) for doc_id in (1, 2, 3))
    )
    assert_rows(pack([]))
    assert pack([(1, 10**6, None, None)]).count() == 10**4
    with pytest.raises(ValueError):
        pack([], capacity=0)


def test_packed_sequences_concatenate_chunk_tokens():
    tokens_df = create_df(
        "doc_id bigint, ids array<int>", (1, [1, 2, 3, 4, 5]), (2, [6, 7])
    )
    sequences_df = build_packed_sequences(
        pack([(1, 5, "a", 1), (2, 2, "b", 2)], capacity=4), tokens_df
    )
    assert_rows(
        sequences_df.drop("bin_id"),
        ([1, 2, 3, 4], [1], [0]),
        ([6, 7, 5], [2, 1], [0, 2]),
    )
