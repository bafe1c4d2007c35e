"""Connected components by distributed union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, pmod, xxhash64

from tableferry.llm.support.rows import join_skewed_groups
from tableferry.llm.support.storage import ScratchSpace

LINK_SCHEMA = "node bigint, parent bigint"
LINKS_PER_BLOCK = 500_000


def connected_components(
    links: DataFrame, scratch: ScratchSpace, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is its component's smallest node.

    ``links`` is a materialised edge list with two bigint columns. Each iteration hash-partitions
    the edges into blocks by their larger endpoint, runs union-find within each block, and then
    points every node at its grandparent (pointer jumping). This covers at least one small-star and
    one large-star step (Kiveris et al., 2014), so n nodes need O(log^2 n) iterations in the worst
    case. Edges to a root stay spread across all blocks, so no task holds an entire large component.
    """
    links = links.toDF("node", "parent")
    n_blocks = max(1, math.ceil(links.count() / links_per_block))
    while True:
        forest = scratch.table(
            links.mapInArrow(_union_find_batches, LINK_SCHEMA)
            .groupBy(pmod(xxhash64("node"), lit(n_blocks)))
            .applyInArrow(_union_find_block, LINK_SCHEMA)
        )
        parent_nodes = forest.select(
            col("parent").alias("node"), lit(None).alias("parent")
        )
        node_stats = (
            forest.unionByName(parent_nodes)
            .groupBy(col("node").alias("parent"))
            .agg(
                count_if(col("parent").isNull()).alias("n_rows"),
                count("parent").alias("n_parents"),
                F.min("parent").alias("grandparent"),
            )
        )
        if node_stats.where("n_parents > 1 OR n_parents = 1 AND n_rows > 0").isEmpty():
            return forest.toDF("node", "root")
        links = join_skewed_groups(
            forest, scratch.table(node_stats), ["parent"], "node"
        )
        links = links.select("node", coalesce("grandparent", "parent").alias("parent"))


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory, returning non-root nodes and their roots (component minimums)."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _union_find_block(links: pa.Table) -> pa.Table:
    nodes, roots = union_find(links["node"].to_numpy(), links["parent"].to_numpy())
    return pa.table({"node": nodes, "parent": roots})


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one parent edge per node before the shuffle."""
    for batch in batches:
        yield from _union_find_block(pa.table(batch)).to_batches()
