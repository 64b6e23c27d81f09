"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from watchbook.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from watchbook.operators.skew import LookupTable
from watchbook.workspace import materialize

EDGES = "node long, root long"

_EDGES_PER_FOREST = 2**20


class UnionFind:
    """Vectorized union-find over a bounded set of nodes.

    Callers refer to a node by any of its indices in the array passed to the constructor.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the larger root of each pair to the smaller one until every pair shares a root."""
        left = self._roots[self._numbers[left]]
        right = self._roots[self._numbers[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def edges(self) -> Columns:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        is_child = self._roots != np.arange(len(self._roots))
        return {
            "node": self._nodes[is_child],
            "root": self._nodes[self._roots[is_child]],
        }


def _to_star_edges(batches: list[pa.RecordBatch]) -> Columns:
    edges = pa.concat_batches(batches)
    union_find = UnionFind(np.concatenate([edges["node"], edges["root"]]))
    union_find.unite(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
    return union_find.edges()


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffer = []
    for batch in rebatch_by_group(batches, ["node"]):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_FOREST:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` must point from a larger ``node`` to a smaller ``root``, as in :class:`UnionFind`.
    Two steps alternate until only star graphs remain, as in Kiveris et al., 2014: each task contracts
    its edges into stars, then pointer jumping redirects each edge to its root's root. Edges are
    partitioned by their larger endpoint, and each task emits one edge per such node, so the center
    of a very large star does not become a hot key.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(map_batches(partitioned, _contract_edges, [], EDGES))
        root_updates = LookupTable(
            edges.selectExpr("stack(2, node, root, root, NULL) AS (root, above)")
            .groupBy("root")
            .agg(F.min("above").alias("above"), count("*").alias("n_edges"))
            .filter("above IS NOT NULL AND n_edges > 1")
            .drop("n_edges"),
            ["root"],
        )
        if root_updates.is_empty():
            return edges
        edges = root_updates.onto(edges).selectExpr(
            "node", "coalesce(above, root) AS root"
        )
