"""Connectivity in graphs and rasters that fit in one task. Nodes are numbered from 0."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Edges(NamedTuple):
    """Undirected weighted edges as parallel arrays."""

    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> Edges:
        """Select edges by index array or boolean mask."""
        return Edges(self.a[indexer], self.b[indexer], self.weight[indexer])


def connected_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges ``a``-``b``."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        parent = find_roots(parent)
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def label(mask: np.ndarray, corners: bool = False) -> tuple[np.ndarray, int]:
    """Label the connected components of ``mask``, using 4-connectivity, or 8-connectivity if ``corners`` is set.

    Returns each cell's label (-1 for background) and the number of components. Components are numbered
    in row-major order of their first cell. The algorithm links runs of cells rather than individual cells.
    """
    height, width = mask.shape
    stride = width + 2
    padded = np.zeros((height, stride), bool)
    padded[:, 1:-1] = mask
    flat = padded.ravel()
    changes = np.flatnonzero(flat[1:] != flat[:-1])
    starts, stops = changes[::2], changes[1::2]
    first = np.searchsorted(stops, starts + stride - corners, side="right")
    count = np.searchsorted(starts, stops + stride + corners, side="left") - first
    upper = np.repeat(np.arange(len(starts)), count)
    lower = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(upper))
    roots = connected_components(len(starts), upper, lower)
    is_root = roots == np.arange(len(roots))
    labels = np.full(mask.shape, -1, np.int32)
    labels[mask] = np.repeat((np.cumsum(is_root) - 1)[roots], stops - starts)
    return labels, int(is_root.sum())


def contract_graph(
    edges: Edges, is_fixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Contract a graph to its fixed nodes, preserving the minimax path weights between them.

    The *bottleneck* of a path is its maximum edge weight. No path from a node has a bottleneck below the
    node's lightest edge, so that edge can be contracted (Boruvka's step). Returns each node's representative
    (the node it was merged into), the bottleneck on the path to it, and the remaining edges between fixed
    nodes. The minimax weight from a node to any fixed node is the larger of its own bottleneck and the
    minimax weight from its representative.
    """
    nodes = np.arange(len(is_fixed))
    representative = nodes
    bottlenecks = np.full(len(nodes), -np.inf)
    edges = edges.take(np.argsort(edges.weight))
    while True:
        edges = edges.take(edges.a != edges.b)
        ranks = np.arange(len(edges.a))
        lightest = np.full(len(nodes), len(ranks))
        np.minimum.at(lightest, edges.a, ranks)
        np.minimum.at(lightest, edges.b, ranks)
        to_merge = np.flatnonzero((lightest < len(ranks)) & ~is_fixed)
        if not len(to_merge):
            break
        merge_edges = edges.take(lightest[to_merge])
        parent = nodes.copy()
        merge_weight = np.full(len(nodes), -np.inf)
        parent[to_merge], merge_weight[to_merge] = (
            merge_edges.a + merge_edges.b - to_merge,
            merge_edges.weight,
        )
        # Two nodes that chose the same edge point at each other; the smaller becomes the root.
        parent = find_roots(
            np.where((parent[parent] == nodes) & (nodes < parent), nodes, parent)
        )
        bottlenecks = np.maximum(bottlenecks, merge_weight[representative])
        representative = parent[representative]
        edges = Edges(parent[edges.a], parent[edges.b], edges.weight)
    pair_keys = np.minimum(edges.a, edges.b) * len(nodes) + np.maximum(edges.a, edges.b)
    return (
        representative,
        bottlenecks,
        edges.take(np.unique(pair_keys, return_index=True)[1]),
    )


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest, where a root is its own ``parent``."""
    while True:
        grandparent = parent[parent]
        if np.array_equal(grandparent, parent):
            return parent
        parent = grandparent
