"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.frames import materialize
from logloom.operators.joins import lookup_join

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 500_000


class UnionFind:
    """Union-find over the IDs in a single task. Edges reference IDs by their position in `ids`."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._root[self._nodes[left]]
        right = self._root[self._nodes[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def smallest(self) -> np.ndarray:
        """Return the minimum ID in the component of each input position."""
        return self._ids[self._root[self._nodes]]

    def stars(self) -> pa.RecordBatch:
        """Return a minimal edge set with the same components, linking each non-root ID to its component's minimum."""
        roots = self._ids[self._root]
        is_child = roots != self._ids
        return pa.record_batch({"node": self._ids[is_child], "parent": roots[is_child]})


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (the minimum reachable node ID) for all nodes except each component's minimum.

    `input_edges` is undirected, with ID columns `node` and `parent`. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") alternate until the graph is a star forest. Before each pair of
    steps, every task contracts its local edges and the result is materialized to shared storage.
    """
    edges = input_edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        edges = materialize(
            edges.hint("rebalance", "parent").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= EDGE_BATCH_SIZE:
            yield _edges_to_stars(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _edges_to_stars(pa.Table.from_batches(buffer))


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    union_find = UnionFind(np.concatenate([edges["node"], edges["parent"]]))
    union_find.link(*np.arange(2 * len(edges)).reshape(2, -1))
    return union_find.stars()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("links")
    )
    return degrees.filter("has_parent = 1 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum neighbour, if it has a smaller one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(edges, min_parents, "parent").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to its minimum parent. Contraction leaves at most one parent per batch."""
    with_min_parent = edges.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )
    new_edges = with_min_parent.select(
        F.explode(F.array("node", "parent")).alias("id"), "lowest"
    )
    return new_edges.toDF("node", "parent").filter("node != parent")
