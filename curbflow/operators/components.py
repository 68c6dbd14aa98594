"""Connected components of a graph of any size and diameter."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, first, lag, lit, xxhash64

from curbflow.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Each iteration contracts every block of edges to one root per local component. A node assigned
    several roots connects them, and those edges form the next, smaller graph. Roots are ranked by a
    new hash in each iteration, so long chains also shrink geometrically. High-degree nodes cause no
    skew: their edges stay in their blocks, and they shuffle one row per block rather than per edge.
    """
    parents_by_level = []
    for level in itertools.count():
        roots = materialize(_find_roots(edges, level, edges_per_block))
        parents_by_level.append(roots.filter("root = parent").select("node", "parent"))
        edges = roots.filter("root != parent").selectExpr("root AS a", "parent AS b")
        if edges.isEmpty():
            break
        edges = edges.hint("rebalance", "b")

    labels = parents_by_level.pop().toDF("node", "component")
    for parents in reversed(parents_by_level):
        labels = parents.join(labels.toDF("parent", "component"), "parent", "left")
        labels = labels.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _find_roots(edges: DataFrame, level: int, edges_per_block: int) -> DataFrame:
    """Return each `node` with every distinct block-local `root`, and the lowest-ranked of them as `parent`."""

    def hash_rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(level))

    node_type = edges.schema["a"].dataType.simpleString()
    # Sort so that a task recomputed after losing its output forms the same blocks.
    ranked = edges.select(
        "a", "b", hash_rank("a").alias("rank_a"), hash_rank("b").alias("rank_b")
    ).sortWithinPartitions("a", "b")
    roots = ranked.mapInArrow(
        lambda batches: map(_find_roots_in_block, _blocks(batches, edges_per_block)),
        f"node {node_type}, root {node_type}",
    )
    rank_window = Window.partitionBy("node").orderBy(hash_rank("root"), "root")
    return (
        roots.withColumns(
            {
                "parent": first("root").over(rank_window),
                "_root_before": lag("root").over(rank_window),
            }
        )
        .filter("NOT root <=> _root_before")
        .drop("_root_before")
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_size:
            table = pa.Table.from_batches(buffer)
            yield from (
                table.slice(start, block_size)
                for start in range(0, len(table), block_size)
            )
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots_in_block(block: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable within the block."""
    endpoints = pa.concat_arrays(
        [*block["a"].chunks, *block["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [block["rank_a"].to_numpy(), block["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        [nodes, nodes.take(find_min_reachable_nodes(a, b, len(nodes)))],
        ["node", "root"],
    )


def find_min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node over the undirected edges (`a`, `b`). Node IDs start at 0."""
    root = np.arange(n_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        a, b = root[a], root[b]
    return root
