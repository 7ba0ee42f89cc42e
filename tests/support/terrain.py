"""Whole-layer reference implementations of depression filling, drainage, void filling and flood connectivity."""

from __future__ import annotations

import heapq
from collections import Counter
from itertools import pairwise

from tests.support import rules


def compute_depressions(dem: dict) -> list[tuple]:
    """Find depression cells and their spill elevations by running priority-flood inwards from the outlets."""
    spill = {
        (c, r): z
        for (c, r), z in dem.items()
        if any((c + dc, r + dr) not in dem for dc, dr in rules.NEIGHBOURS_4)
    }
    frontier = sorted((z, cell) for cell, z in spill.items())
    while frontier:
        elevation, (col, row) = heapq.heappop(frontier)
        for cell in ((col + dc, row + dr) for dc, dr in rules.NEIGHBOURS_4):
            if cell in dem and cell not in spill:
                spill[cell] = max(elevation, dem[cell])
                heapq.heappush(frontier, (spill[cell], cell))
    return [
        (*cell, z, spill[cell], spill[cell] - z)
        for cell, z in dem.items()
        if spill[cell] > z
    ]


def compute_drainage(dem: dict, stream_threshold: int = 1000) -> list[tuple]:
    """Compute flow accumulation and height above nearest drainage (HAND) for each cell.

    Flats are resolved by breadth-first search. A downstream pass then accumulates flow, and an upstream pass
    assigns each cell to its channel.
    """
    surface = dem | {
        (col, row): spill for col, row, _, spill, _ in compute_depressions(dem)
    }

    def get_neighbours(col, row):
        return [
            cell
            for cell in ((col, row - 1), (col - 1, row), (col + 1, row), (col, row + 1))
            if cell in dem
        ]

    lowest_neighbour = {
        cell: min(get_neighbours(*cell), key=surface.get, default=cell) for cell in dem
    }
    downstream = {
        cell: neighbour
        for cell, neighbour in lowest_neighbour.items()
        if surface[neighbour] < surface[cell]
    }
    distance = {
        cell: 0 for cell in dem if cell in downstream or len(get_neighbours(*cell)) < 4
    }
    for cell in (queue := list(distance)):
        flat_neighbours = [
            other for other in get_neighbours(*cell) if surface[other] == surface[cell]
        ]
        if distance[cell]:
            downstream[cell] = next(
                other
                for other in flat_neighbours
                if distance.get(other) == distance[cell] - 1
            )
        for other in (other for other in flat_neighbours if other not in distance):
            distance[other] = distance[cell] + 1
            queue.append(other)
    sorted_cells = sorted(dem, key=lambda cell: (surface[cell], distance[cell]))
    accumulation = Counter(dem.keys())
    channel = {}
    for cell in filter(downstream.__contains__, reversed(sorted_cells)):
        accumulation[downstream[cell]] += accumulation[cell]
    for cell in sorted_cells:
        channel[cell] = (
            channel[downstream[cell]]
            if cell in downstream and accumulation[cell] < stream_threshold
            else cell
        )
    return [
        (*cell, accumulation[cell], *channel[cell], z - dem[channel[cell]])
        for cell, z in dem.items()
    ]


def find_enclosed_voids(dem: dict) -> list[list]:
    cols, rows = zip(*dem)
    padded_bbox = {
        (c, r)
        for c in range(min(cols) - 1, max(cols) + 2)
        for r in range(min(rows) - 1, max(rows) + 2)
    }
    min_col = min(cols)
    return [
        void
        for void in rules.connected_components(
            padded_bbox - dem.keys(), rules.NEIGHBOURS_8
        )
        if min(void)[0] >= min_col
    ]


def find_large_gap_cells(dem: dict) -> set:
    """Return the NoData cells that belong to large gaps.

    These are the cells of enclosed voids larger than 400 cells, plus unenclosed cells that have the same
    connected component of blocks on both sides along at least three axes.
    """
    components = rules.connected_components(
        {(col // 32, row // 32) for col, row in dem}, rules.NEIGHBOURS_8
    )
    component_ids = {
        block: i for i, blocks in enumerate(components) for block in blocks
    }
    axis_counts = Counter()
    for dc, dr in ((1, 0), (0, 1), (1, 1), (1, -1)):
        for line in rules.group_by_key(
            (dr * col - dc * row, (col, row)) for col, row in sorted(dem)
        ).values():
            for (col, row), (next_col, next_row) in pairwise(line):
                if (
                    component_ids[col // 32, row // 32]
                    == component_ids[next_col // 32, next_row // 32]
                ):
                    steps = range(1, max(next_col - col, next_row - row))
                    axis_counts.update(
                        (col + dc * step, row + dr * step) for step in steps
                    )
    surrounded = {cell for cell, count in axis_counts.items() if count >= 3}
    voids = find_enclosed_voids(dem)
    return surrounded.union(*voids).difference(
        *(void for void in voids if len(void) <= 400)
    )


def fill_enclosed_voids(dem: dict, max_cells: int = 400) -> list[tuple]:
    pending = {
        cell
        for void in find_enclosed_voids(dem)
        if len(void) <= max_cells
        for cell in void
    }
    known, filled, fill_round = dict(dem), [], 0
    while pending:
        neighbours = {
            (c, r): [
                known[key]
                for dc, dr in rules.NEIGHBOURS_8
                if (key := (c + dc, r + dr)) in known
            ]
            for c, r in pending
        }
        interpolated = {
            cell: rules.mean(values) for cell, values in neighbours.items() if values
        }
        known, pending, fill_round = (
            known | interpolated,
            pending - interpolated.keys(),
            fill_round + 1,
        )
        filled += [(*cell, fill_round, z) for cell, z in interpolated.items()]
    return filled


def compute_connected_flood_levels(dem: dict) -> list[tuple]:
    """Find the flood level that reaches each protected cell by running priority-flood from the lowest cells."""
    datum = min(dem.values(), default=None)
    crest = {cell: z for cell, z in dem.items() if z == datum}
    frontier = sorted((z, cell) for cell, z in crest.items())
    while frontier:
        elevation, (col, row) = heapq.heappop(frontier)
        for cell in ((col + dc, row + dr) for dc, dr in rules.NEIGHBOURS_4):
            if cell in dem and cell not in crest:
                crest[cell] = max(elevation, dem[cell])
                heapq.heappush(frontier, (crest[cell], cell))
    protected = {cell: z for cell, z in dem.items() if crest.get(cell) != z}
    return [
        (*cell, z - datum, crest[cell] - datum if cell in crest else None)
        for cell, z in protected.items()
    ]
