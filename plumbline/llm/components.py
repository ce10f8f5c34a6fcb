"""Distributed connected components for graphs too large for a single task.

Each iteration range-partitions the edges by node into partitions of bounded size and contracts each
partition's local components into single nodes. Contracted nodes that share an original node are
linked in the next iteration. Every node is co-located with its neighbours, and representatives are
chosen by a new hash ordering each time, so the graph shrinks by a constant factor per iteration
regardless of topology (Bögeholz, Brand and Todor, 2020). The edges of a high-degree node can span
multiple partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.lookup import Lookup
from plumbline.runtime import checkpoint

#: Target number of edges each task contracts in memory, at about 100 bytes per edge.
EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its component's unique ``label``.

    Node ids are longs, and each label is the id of a node in that component.
    """
    label_dfs = []
    edges = checkpoint(edges.distinct())
    while n_edges := edges.count():
        symmetric_df = edges.union(edges.select("b", "a"))
        partitioned_df = symmetric_df.repartitionByRange(
            math.ceil(2 * n_edges / edges_per_task), "a", "b"
        )
        contracted_df = partitioned_df.mapInArrow(
            partial(_contract_edges, seed=len(label_dfs)), "node long, root long"
        )

        # Each node has at most one root per partition, which bounds the collected set.
        roots_df = checkpoint(
            contracted_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        label_dfs.append(roots_df.select("node", F.array_min("roots").alias("label")))
        root_edges_df = roots_df.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = checkpoint(root_edges_df.where("a != b").distinct())

    result_df = label_dfs.pop() if label_dfs else edges.toDF("node", "label")
    for previous_df in reversed(label_dfs):
        joined_df = Lookup(result_df.toDF("label", "later"), ["label"]).attach(
            previous_df, "left"
        )
        result_df = joined_df.select(
            "node", F.coalesce("later", "label").alias("label")
        )
    return result_df


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for 0-based edges (src[i], dst[i])."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints).ravel()
    _, first_indices, local_ids = np.unique(
        _hash_nodes(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = min_component_labels(len(nodes), *local_ids.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids without collisions, using invertible XOR-shifts and odd multipliers."""
    hashes = nodes.view(np.uint64)
    for factor in (
        np.random.default_rng(seed).integers(1 << 64, size=3, dtype=np.uint64) | 1
    ):
        hashes = ((hashes ^ hashes >> 32) + factor) * factor
    return hashes
