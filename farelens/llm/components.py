"""Distributed connected components for graphs of any size.

Large-star and small-star iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
alternate with local edge contraction within each task. No step increases the edge count or collects a node's
neighbours. Every iteration is materialised, so losing an executor costs at most one iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import Batches, map_batches
from farelens.llm.frames import join_lookup
from farelens.scratch import scratch_table

EDGES_PER_TASK = 1_000_000

# Edges always point from the larger node ID to the smaller one.
_EDGES = "node bigint, root bigint"


def _chunk_edges(batches: Batches, max_edges: int) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= max_edges:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite each component as a star in which all other nodes point to its smallest node."""
    nodes, node_indices = np.unique(
        np.concatenate([col.to_numpy() for col in edges.columns]), return_inverse=True
    )
    active_edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while active_edges.size:
        np.minimum.at(roots, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        active_edges = roots[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / max_edges)))
    return scratch_table(
        map_batches(
            coalesced,
            lambda batches: map(_to_star_edges, _chunk_edges(batches, max_edges)),
            _EDGES,
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        nodes.groupBy("id")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    def get_min_neighbours(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy("node").agg(F.min("root")).toDF(key_col, "least")

    large_star = join_lookup(edges, get_min_neighbours(edges, "root"), "root", "node")
    large_star = scratch_table(
        large_star.select("node", F.coalesce("least", "root").alias("root"))
    )
    small_star = join_lookup(
        large_star, get_min_neighbours(large_star, "node"), "node", "root"
    )
    return scratch_table(
        small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to `root`, its component's smallest node, given two columns of integer node IDs."""
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = scratch_table(
        pairs.selectExpr(
            "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
        )
    )
    while not _is_star_forest(edges := _contract_edges(edges, edges_per_task)):
        edges = _link_to_min_neighbour(edges)
    return edges
