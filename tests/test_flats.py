"""Tests that compare the search over flat fragments with a breadth-first search of the whole surface."""

from collections import deque
from itertools import product

import numpy as np
import pytest

from spate.kernels.blocks import cell_id
from spate.kernels.flats import find_border_fragments, search
from spate.kernels.flow import FlowDirections, TileIndexes
from tests.support.rules import NEIGHBOURS_4

SIDE, SQUARES = 4, 5


def _make_terraced_surface(seed: int) -> np.ndarray:
    """Generate a mostly flat, terraced surface with random pits and NoData cells."""
    rng = np.random.default_rng(seed)
    shape = (SIDE * SQUARES,) * 2
    terraces = np.indices(shape).sum(axis=0) // rng.integers(7, 40)
    return terraces + rng.choice([0, -1, 1, np.nan], shape, p=[0.93, 0.01, 0.05, 0.01])


def _pieces(surface: np.ndarray) -> dict[tuple, list]:
    padded = np.pad(surface, 2, constant_values=np.nan)

    def compute_flow_directions(col: int, row: int) -> FlowDirections:
        return FlowDirections(
            TileIndexes(col, row, SIDE),
            padded[row * SIDE :, col * SIDE :][: SIDE + 4, : SIDE + 4].ravel(),
        )

    return {
        key: list(find_border_fragments(compute_flow_directions(*key)))
        for key in product(range(SQUARES), repeat=2)
    }


def _expected_shortest_crossings(surface: np.ndarray) -> set[tuple]:
    """Return (flat cell, distance to outlet, flat neighbour) for each neighbour one step further in another tile."""
    heights = {
        (col, row): z for (row, col), z in np.ndenumerate(surface) if not np.isnan(z)
    }
    neighbours = {
        (col, row): [(col + dx, row + dy) for dx, dy in NEIGHBOURS_4]
        for col, row in heights
    }
    flat_cells = {
        cell
        for cell, z in heights.items()
        if all(heights.get(neighbour, -np.inf) >= z for neighbour in neighbours[cell])
    }
    distances = dict.fromkeys(heights.keys() - flat_cells, 0)
    queue = deque(distances)
    while queue:
        cell = queue.popleft()
        for neighbour in neighbours[cell]:
            if neighbour not in distances and heights.get(neighbour) == heights[cell]:
                distances[neighbour] = distances[cell] + 1
                queue.append(neighbour)
    return {
        (cell_id(*cell), distances[cell], cell_id(*neighbour))
        for cell in flat_cells & distances.keys()
        for neighbour in flat_cells.intersection(neighbours[cell])
        if distances[neighbour] > distances[cell]
        and any(a // SIDE != b // SIDE for a, b in zip(cell, neighbour))
    }


def _run_search(fragments: list, known_distances: dict) -> list[tuple]:
    fragment_arrays = map(np.concatenate, list(zip(*fragments))[2:-1])
    known_arrays = np.array(list(known_distances), np.int64), np.array(
        list(known_distances.values()), float
    )
    return list(
        zip(*(column.tolist() for column in search(*fragment_arrays, *known_arrays)))
    )


@pytest.mark.parametrize("seed", range(20))
def test_global_search_finds_all_shortest_crossings(seed):
    messages = _run_search(
        [
            fragment
            for fragments in _pieces(_make_terraced_surface(seed)).values()
            for fragment in fragments
        ],
        {},
    )
    assert {message[:3] for message in messages} == _expected_shortest_crossings(
        _make_terraced_surface(seed)
    )
    assert not any(is_update for *_, is_update in messages)


@pytest.mark.parametrize("seed", range(20))
def test_per_tile_search_converges_to_shortest_crossings(seed):
    tiles, known_distances, has_updates = (
        [
            fragments
            for fragments in _pieces(_make_terraced_surface(seed)).values()
            if fragments
        ],
        {},
        True,
    )
    while has_updates:
        messages = [
            message
            for fragments in tiles
            for message in _run_search(fragments, known_distances)
        ]
        has_updates = any(
            is_update and distance < known_distances.get(node, np.inf)
            for node, distance, _, is_update in messages
        )
        known_distances |= {node: distance for node, distance, *_ in messages}
    assert all(
        known_distances[node] == distance
        for node, distance, _ in _expected_shortest_crossings(
            _make_terraced_surface(seed)
        )
    )


def test_flat_within_one_tile_has_no_border_fragments():
    surface = np.indices((SIDE * SQUARES,) * 2).sum(axis=0) + 10.0
    surface[5:7, 5:7] = 0
    assert not any(_pieces(surface).values())
