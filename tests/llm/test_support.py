"""Tests for union-find, skewed joins, scratch tables and array kernels."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from tableferry.llm.support import arrays, overlaps
from tableferry.llm.support.arrays import RaggedArray
from tableferry.llm.support.components import connected_components
from tableferry.llm.support.rows import join_skewed_groups
from tableferry.llm.support.storage import ScratchSpace, materialize_result
from tableferry.llm.support.texts import TokenizedTexts, slices
from tests.llm.corpus import get_shingles, find_connected_components, split_words
from tests.support import assert_rows, create_df, settings


@pytest.mark.parametrize("links_per_block", [40, 10**6])
def test_connected_components_of_paths_stars_and_cycles(spark, links_per_block):
    path = random.Random(1).sample(range(-100, 100), 200)
    star = [(999, leaf) for leaf in range(200, 400)]
    edges = [
        *zip(path, path[1:]),
        *star,
        (500, 500),
        (2**63 - 1, 600),
        (600, 2**63 - 1),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark, "test") as scratch:
        edges_df = scratch.table(create_df("a bigint, b bigint", *edges).repartition(5))
        components_df = connected_components(edges_df, scratch, links_per_block)
        assert_rows(
            components_df,
            *((node, root) for node, root in roots.items() if node != root),
        )


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    groups_df = materialize_result(
        df.groupBy("k").agg(count("*").alias("n_rows")), "test"
    )
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        counts_df = (
            join_skewed_groups(df, groups_df, ["k"], "id")
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4_000


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    with ScratchSpace(spark, "test") as scratch:
        scratch_df = scratch.table(spark.range(3))
        result_df = materialize_result(scratch_df, "test")
        scratch_file = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert_rows(result_df, 0, 1, 2)


def test_splits_words_only_on_ascii_whitespace():
    texts = ["skipped", " A\tb\x0b\x0cÉ\r\n", None, "", "a\xa0b\x1fc\x00 a"]
    vocabulary, codes = TokenizedTexts.of(pa.array(texts)[1:])
    actual = [
        [vocabulary[code].as_py().decode() for code in row] for row in codes.split()
    ]
    assert actual == [split_words(text) for text in texts[1:]]


def test_slices_cover_all_texts_without_splitting_any():
    batch_slices = slices(pa.array(["ab", None, "c" * 9, "d", "e"]), 4)
    assert batch_slices == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("width", [1, 3])
def test_shingle_hashes_match_iff_ngrams_match(width):
    sequences = [[], [1], [1, 2], [1, 2, 3, 1, 2, 3], [3, 2, 1], [], [2, 3, 1]]
    tokens = RaggedArray.of(
        [np.array(sequence, np.uint64) for sequence in sequences], np.uint64
    )
    hashed = [set(hashes.tolist()) for hashes in arrays.shingles(tokens, width).split()]
    unhashed = [get_shingles(sequence, width) for sequence in sequences]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_overlap_counts_accumulate_across_blocks():
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(5_000), size)) for size in (0, 1, 900, 3_000, 4_000, 4_500)
    ]
    matrix = RaggedArray.of([np.array(list(members), np.int64) for members in sets])
    counts = overlaps.overlap_counts(matrix, slice(0, 4), slice(4, 6))
    assert counts.tolist() == [[len(a & b) for b in sets[4:]] for a in sets[:4]]
