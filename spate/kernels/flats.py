"""Flats that cross tile borders, stored as lists of cell ids, and the shortest-path search to their outlets.

Two flat cells that share a side have the same elevation, otherwise the higher would drain to the lower.
A flat is therefore fully described by its cells, and no elevations need to be passed along with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spate.kernels.blocks import cell_id
from spate.kernels.flow import FlowDirections
from spate.kernels.graph import label
from spate.kernels.ragged import concat_ranges, run_start_mask

_NEIGHBOUR_OFFSETS = [
    cell_id(col, row) - cell_id(0, 0) for col, row in ((0, -1), (-1, 0), (1, 0), (0, 1))
]


class FlatFragment(NamedTuple):
    """The ``size`` cells of a tile that belong to border-crossing flats at one ``level``.

    Cell ids are run-length encoded as ``starts`` and ``lengths``. ``shore`` lists the cells one step from
    an outlet. Each ``border`` cell is paired with the adjacent flat cell ``beyond`` the tile border, and
    ``is_strait`` indicates whether the row or column ending there is flat across the whole tile.
    """

    level: float
    size: int
    starts: np.ndarray
    lengths: np.ndarray
    shore: np.ndarray
    border: np.ndarray
    beyond: np.ndarray
    is_strait: np.ndarray


def find_border_fragments(directions: FlowDirections) -> Iterator[FlatFragment]:
    """Yield a tile's flat fragments, one per level. Flats entirely within the tile are skipped."""
    tile = directions.square
    surface = directions.surface
    is_flat = directions.is_flat
    candidates = np.flatnonzero(is_flat & tile.is_border)
    cell, side = np.nonzero((is_flat & ~tile.is_own)[candidates[:, None] + tile.steps])
    border = candidates[cell]
    beyond = candidates[cell] + tile.steps[side]

    flat_mask = (is_flat & tile.is_own).reshape(tile.width, -1)
    rows, cols = np.divmod(border, tile.width)
    spans_tile = np.where(
        abs(beyond - border) == 1,
        flat_mask[:, 1:-1].all(axis=1)[rows],
        flat_mask[1:-1].all(axis=0)[cols],
    )
    labels = label(flat_mask)[0].ravel()
    cells = np.flatnonzero(np.isin(labels, labels[border]))
    neighbours = cells[:, None] + tile.steps
    is_shore = (
        ~is_flat[neighbours] & (surface[neighbours] == surface[cells, None])
    ).any(axis=1)

    levels = np.unique(surface[border])
    for level, members, crossings in zip(
        levels,
        _group_indexes_by_level(surface[cells], levels),
        _group_indexes_by_level(surface[border], levels),
    ):
        ids = tile.ids(cells[members])
        run_starts = np.flatnonzero(run_start_mask(ids - np.arange(len(ids))))
        runs = ids[run_starts], np.diff(run_starts, append=len(ids))
        pairs = tile.ids(border[crossings]), tile.ids(beyond[crossings])
        yield FlatFragment(
            level,
            len(ids),
            *runs,
            ids[is_shore[members]],
            *pairs,
            spans_tile[crossings],
        )


def search(
    starts: np.ndarray,
    lengths: np.ndarray,
    shore: np.ndarray,
    border: np.ndarray,
    beyond: np.ndarray,
    known_cells: np.ndarray,
    known_distances: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run a breadth-first search over concatenated fragments, given the known distances of cells outside them.

    Returns the crossings where water may flow from ``beyond`` to ``border``: the border cell, its distance to
    an outlet, the cell beyond, and whether that is an improvement that requires searching other fragments again.
    """
    cells = np.sort(concat_ranges(starts, lengths))
    order = np.lexsort((known_distances, known_cells))
    beyond_dist = np.append(known_distances[order], np.inf)[
        _find_sorted_indexes(known_cells[order], beyond)
    ]
    border_idx = _find_sorted_indexes(cells, border)
    beyond_idx = _find_sorted_indexes(cells, beyond)
    is_known = np.isfinite(beyond_dist)
    seeds = np.concatenate([_find_sorted_indexes(cells, shore), border_idx[is_known]])
    distances = _bfs_distances(
        cells, seeds, np.concatenate([np.ones(len(shore)), beyond_dist[is_known] + 1])
    )
    is_external = beyond_idx == len(cells)
    border_dist = distances[border_idx]
    is_closer = border_dist < np.where(is_external, beyond_dist, distances[beyond_idx])
    return (
        border[is_closer],
        border_dist[is_closer],
        beyond[is_closer],
        (is_external & (border_dist + 1 < beyond_dist))[is_closer],
    )


def _bfs_distances(
    cells: np.ndarray, seeds: np.ndarray, seed_distances: np.ndarray
) -> np.ndarray:
    """Compute each cell's distance with a multi-source BFS that visits every cell at most once.

    A seed joins the frontier when the search depth reaches its distance. The result has an extra sentinel
    entry that represents all unlisted cells and counts as visited.
    """
    neighbours = np.column_stack(
        [
            _find_sorted_indexes(cells, cells + offset).astype(np.int32)
            for offset in _NEIGHBOUR_OFFSETS
        ]
    )
    distances = np.append(np.full(len(cells), np.inf), 0)
    order = np.argsort(seed_distances)
    seeds = seeds[order]
    seed_distances = seed_distances[order]
    frontier, next_seed, depth = seeds[:0], 0, 0.0
    while len(frontier) or next_seed < len(seeds):
        depth = depth + 1 if len(frontier) else seed_distances[next_seed]
        seed_stop = np.searchsorted(seed_distances, depth, side="right")
        frontier = np.concatenate(
            [neighbours[frontier].ravel(), seeds[next_seed:seed_stop]]
        )
        next_seed = seed_stop
        frontier = np.unique(frontier[distances[frontier] == np.inf])
        distances[frontier] = depth
    return distances


def _find_sorted_indexes(ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first index of each target in the sorted ``ids``, or ``len(ids)`` if it is missing."""
    indexes = np.searchsorted(ids, targets)
    return np.where(np.append(ids, 0)[indexes] == targets, indexes, len(ids))


def _group_indexes_by_level(
    surface: np.ndarray, levels: np.ndarray
) -> list[np.ndarray]:
    """For each of the sorted ``levels``, return the ascending indexes at which ``surface`` equals it."""
    order = np.argsort(surface, kind="stable")
    return np.split(order, np.searchsorted(surface[order], levels[1:]))
