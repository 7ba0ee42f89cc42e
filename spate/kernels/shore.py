"""Shoreline tracing: link cell edges into chains and assemble the chains into polygon rings.

Boundaries are oriented with the water on the left. Each corner has the id of the cell to its south-east,
and a *chain* lists the corners at which a section of boundary starts, turns and ends.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spate.kernels.blocks import Raster, cell_id, decode_cell_ids
from spate.kernels.ragged import sizes_to_offsets, concat_ranges, run_start_mask

# The south, east, north and west edge of a cell: the adjacent cell, the start corner and
# the end corner, each as a (column, row) offset from the cell.
_SIDES = (
    ((0, 1), (0, 1), (1, 1)),
    ((1, 0), (1, 1), (1, 0)),
    ((0, -1), (1, 0), (0, 0)),
    ((-1, 0), (0, 0), (0, 1)),
)


class BoundaryChains(NamedTuple):
    """Chains as a ragged array: their concatenated ``corners`` and the number of corners in each."""

    corners: np.ndarray
    sizes: np.ndarray

    def take(self, indexes: np.ndarray) -> BoundaryChains:
        """Select the chains at the given indexes."""
        return BoundaryChains(
            self.corners[
                concat_ranges(
                    sizes_to_offsets(self.sizes)[indexes], self.sizes[indexes]
                )
            ],
            self.sizes[indexes],
        )


def find_boundary_edges(
    labels: Raster, num_labels: int, tile_size: int, include_inner: bool
) -> tuple[list[tuple], list[tuple]]:
    """For each label, find the edges of its cells that have no labelled cell on the other side.

    Returns the start and end corners of the edges on a tile border, and the inner edges linked into chains.
    The chains are empty unless ``include_inner`` is set.
    """
    height, width = labels.values.shape
    extent = labels.col, labels.col + width, labels.row, labels.row + height
    empty = [(np.empty(0, np.int64),) * 2] * num_labels
    if not include_inner and all(bound % tile_size for bound in extent):
        return empty, empty
    padded = np.zeros((height + 2, width + 2), bool)
    padded[1:-1, 1:-1] = is_labelled = labels.values >= 0
    parts = []
    for (dc, dr), start, stop in _SIDES:
        rows, cols = np.nonzero(
            is_labelled & ~padded[1 + dr : 1 + dr + height, 1 + dc : 1 + dc + width]
        )
        edge_labels, cols, rows = (
            labels.values[rows, cols],
            cols + labels.col,
            rows + labels.row,
        )
        is_inner = (cols + start[0] if dc else rows + start[1]) % tile_size != 0
        parts.append(
            (
                is_inner,
                edge_labels,
                *(
                    cell_id(cols + corner[0], rows + corner[1])
                    for corner in (start, stop)
                ),
            )
        )
    is_inner, edge_labels, starts, stops = map(np.concatenate, zip(*parts))
    border = np.flatnonzero(~is_inner)[np.argsort(edge_labels[~is_inner])]
    border = [
        (starts[group], stops[group])
        for group in np.split(
            border, np.searchsorted(edge_labels[border], np.arange(1, num_labels))
        )
    ]
    if not include_inner or not is_inner.any():
        return border, empty
    inner = np.flatnonzero(is_inner)[np.argsort(starts[is_inner])]
    return border, _link_edges_within_tile(
        edge_labels[inner], starts[inner], stops[inner], num_labels, tile_size
    )


def trace_rings(chains: BoundaryChains) -> list[np.ndarray]:
    """Assemble the chains of one water body into closed rings of corner ids. The exterior ring comes first."""
    if len(chains.sizes) == 1:
        return [chains.corners]
    offsets = sizes_to_offsets(chains.sizes)[:-1]
    chains = chains.take(
        np.lexsort((chains.corners[offsets + 1], chains.corners[offsets]))
    )
    rings, _ = _concat_chains(chains, _find_successors(chains)[0])
    return sorted(np.split(rings.corners, np.cumsum(rings.sizes)[:-1]), key=np.min)


def _link_edges_within_tile(
    edge_labels: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    num_labels: int,
    tile_size: int,
) -> list[tuple]:
    """Link edges, sorted by start corner, into chains wherever the successor is unambiguous within the tile.

    Chains stop at the tile border and where two labels meet at a corner, since those labels may be
    connected outside the tile.
    """
    edges = BoundaryChains(
        np.column_stack([starts, stops]).ravel(), np.full(len(starts), 2)
    )
    successors, alternatives = _find_successors(edges)
    cols, rows = decode_cell_ids(stops)
    is_unambiguous = (
        (cols % tile_size != 0)
        & (rows % tile_size != 0)
        & (edge_labels[successors] == edge_labels[alternatives])
    )
    chains, first_edges = _concat_chains(
        edges, np.where(is_unambiguous, successors, -1)
    )
    order = np.argsort(edge_labels[first_edges])
    corners, sizes = chains.take(order)
    offsets = sizes_to_offsets(sizes)
    label_offsets = np.searchsorted(
        edge_labels[first_edges[order]], np.arange(num_labels + 1)
    )
    return [
        (corners[offsets[start] : offsets[stop]], sizes[start:stop])
        for start, stop in pairwise(label_offsets)
    ]


def _find_successors(chains: BoundaryChains) -> tuple[np.ndarray, np.ndarray]:
    """For chains sorted by start corner, return each one's successor and the alternative where two start there.

    Where water cells touch diagonally, the boundary turns right, around the dry cell, so that no ring touches itself.
    """
    offsets, (cols, rows) = sizes_to_offsets(chains.sizes), decode_cell_ids(
        chains.corners
    )
    heading = np.sign(np.diff(cols)) + 1j * np.sign(np.diff(rows))
    starts = chains.corners[offsets[:-1]]
    stops = chains.corners[offsets[1:] - 1]
    last = np.searchsorted(starts, stops, "right") - 1
    first = np.minimum(np.searchsorted(starts, stops, "left"), last)
    turns_right = heading[offsets[:-1][last]] == heading[offsets[1:] - 2] * 1j
    return np.where(turns_right, last, first), np.where(turns_right, first, last)


def _concat_chains(
    chains: BoundaryChains, successors: np.ndarray
) -> tuple[BoundaryChains, np.ndarray]:
    """Join each chain to its successor (-1 for none). Also returns the index of the first chain in each result."""
    order, is_head = _traversal_order(successors)
    sizes = chains.sizes[order] - ~is_head
    corners = chains.corners[
        concat_ranges(sizes_to_offsets(chains.sizes)[order] + ~is_head, sizes)
    ]
    offsets = sizes_to_offsets(sizes)[np.append(is_head, True)]
    is_horizontal = np.diff(decode_cell_ids(corners)[1]) == 0
    is_vertex = np.r_[True, is_horizontal[1:] != is_horizontal[:-1], True]
    is_vertex[offsets[:-1]] = is_vertex[offsets[1:] - 1] = True
    return (
        BoundaryChains(
            corners[is_vertex], np.diff(sizes_to_offsets(is_vertex)[offsets])
        ),
        order[is_head],
    )


def _traversal_order(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the nodes of paths and cycles by pointer jumping. Also returns a mask of the first node of each."""
    nodes = np.arange(len(successors))
    rounds = range(len(successors).bit_length())
    jump = next_node = np.where(successors < 0, nodes, successors)
    min_node = nodes
    for _ in rounds:
        min_node = np.minimum(min_node, min_node[jump])
        jump = jump[jump]
    closes_cycle = (successors[jump] >= 0) & (next_node == min_node)
    jump = np.where(closes_cycle, nodes, next_node)
    steps_to_end = (jump != nodes).astype(int)
    for _ in rounds:
        steps_to_end = steps_to_end + steps_to_end[jump]
        jump = jump[jump]
    order = np.lexsort((-steps_to_end, jump))
    return order, run_start_mask(jump[order])
