"""Tests for set operations, row splits, key-based selection, envelopes and partitioning."""

from datetime import UTC, datetime
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tableferry.operators import envelopes, keyed, layout, sets
from tests.support import (
    assert_rows,
    assert_same_items,
    create_df,
    get_physical_plan,
    settings,
)

PAIRS_STRATEGY = st.lists(
    st.tuples(st.none() | st.integers(0, 4), st.integers(0, 9)), min_size=30
)


@given(PAIRS_STRATEGY, PAIRS_STRATEGY)
def test_symmetric_difference_ignores_duplicates(left, right):
    reordered_right_df = create_df("v int, k int", *(row[::-1] for row in right))
    only_left = set(left) - set(right)
    only_right = set(right) - set(left)
    assert_rows(
        sets.symmetric_difference(create_df("k int, v int", *left), reordered_right_df),
        *(("left", *row) for row in only_left),
        *(("right", *row) for row in only_right),
    )


def test_union_matches_nested_fields_by_name_without_type_coercion():
    left_df = create_df(
        "s struct<a: int>, l array<int>, m map<string, int>",
        ((1,), [1, None], {"k": 1}),
    )
    right_df = create_df(
        "m map<string, string>, l array<string>, s struct<b: int>",
        ({"k": "x"}, ["1"], None),
    )
    assert_rows(
        sets.union_frames(left_df, right_df),
        ((1, None), [(1, None), None], {"k": (1, None)}),
        (None, [(None, "1")], {"k": (None, "x")}),
    )


def test_split_rows_routes_null_comparisons_to_second_output():
    df = create_df(
        "s struct<n: int>", ((10,),), ((11,),), ((20,),), ((None,),), (None,)
    )
    splits = sets.split_rows(df, {"s.n": {">": 10, "<": 20}})
    assert_rows(splits["frame1"].select("s.n"), 11)
    assert_rows(splits["frame2"].select("s.n"), 10, 20, None, None)
    with pytest.raises(ValueError):
        sets.split_rows(df, {"s.n": {"like": 1}})


def test_split_rows_compares_timestamps_in_utc():
    df = create_df("at timestamp", datetime(2024, 1, 1, 2, tzinfo=UTC))
    bounds = {">": datetime(2024, 1, 1, 1), "<": datetime(2024, 1, 1, 3)}
    assert sets.split_rows(df, {"at": bounds})["frame1"].count() == 1


def test_rejects_null_and_duplicate_keys_including_identical_rows():
    df = create_df("k int, v int", (1, None), (2, 5), (2, 5), (None, 6))
    unique_df, rejected_df = keyed.split_by_key_uniqueness(df, "k")
    assert_rows(unique_df, (1, None))
    assert_rows(
        rejected_df,
        (2, 5, "repeated_key"),
        (2, 5, "repeated_key"),
        (None, 6, "null_key"),
    )
    assert_rows(keyed.split_by_key_uniqueness(df.select("k"), "k")[0], 1)


def test_versions_as_of_includes_cutoff_and_keeps_ties():
    df = create_df(
        "v int, k string, t int",
        (1, "a", 4),
        (2, "a", 5),
        (3, "a", 5),
        (4, "a", 6),
        (5, "b", 6),
    )
    assert_rows(keyed.versions_as_of(df, "k", "t", 5), (2, "a", 5), (3, "a", 5))


@pytest.fixture
def members(spark):
    """Return 1,000 skewed rows: about two thirds have parent 0 and a sixth have a null parent."""
    parent = when(col("id") % 3 > 0, 0).when(col("id") % 2 == 0, col("id") % 5)
    return spark.range(1000, numPartitions=5).select("id", parent.alias("parent"))


def test_nest_ordered_builds_exact_batches_when_parent_spans_partitions(spark, members):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = envelopes.nest_ordered(
            members, "parent", "id", col("id"), "m", size=7
        ).collect()
    rows, expected = members.collect(), []
    for parent in {row.parent for row in rows}:
        ids = sorted(row.id for row in rows if row.parent == parent)
        expected += [(parent, n, "m", chunk) for n, chunk in enumerate(batched(ids, 7))]
    assert_same_items(actual, expected)


def test_nest_bounded_splits_skewed_parent_and_round_trips(members):
    nested_df = envelopes.nest_bounded(members, "parent", "id", col("id"), "m", size=50)
    assert nested_df.agg(F.max(size("entities"))).first()[0] < 100
    unpacked = envelopes.unpack_entities(nested_df, ["m", "other"])
    assert_rows(unpacked["m"].select("entity", "parent"), *members.collect())
    assert unpacked["other"].isEmpty()


def test_resize_repartitions_or_coalesces(members):
    assert layout.partition_count(layout.resize(members, 12)) == 12
    coalesced_df = layout.resize(members, 2, shuffle=False)
    assert layout.partition_count(
        coalesced_df
    ) == 2 and "Exchange" not in get_physical_plan(coalesced_df)
    with pytest.raises(ValueError):
        layout.resize(members, 0)


def test_size_estimate_can_exceed_long_range(spark):
    large_df = spark.range(10**13)
    assert layout.estimate_size_bytes(large_df.join(large_df, "id")) > 2**63


@pytest.mark.parametrize(
    ("hints", "partitions"),
    [
        ((None, None), 5),
        ((5, 9), 5),
        ((6, 9), 9),
        ((7, None), 7),
        ((None, 8), 8),
        ((None, 2), 5),
    ],
)
def test_partition_hints_repartition_only_when_too_few_partitions(
    members, hints, partitions
):
    assert (
        layout.partition_count(layout.with_partition_hints(members, *hints))
        == partitions
    )


def test_partition_hints_do_not_count_empty_partitions(members):
    assert (
        layout.partition_count(
            layout.with_partition_hints(members.where("id < 9"), 2, 3)
        )
        == 3
    )
    with pytest.raises(ValueError):
        layout.with_partition_hints(members, 0)
