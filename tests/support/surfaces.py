"""Per-cell reference implementations of spike removal, hillshading, contours and boundary profiles."""

from __future__ import annotations

import json
import math
import statistics
from itertools import pairwise

from tests.support import rules


def remove_spikes(ground: dict, threshold: float = 1.5) -> dict:
    def despike(col, row, z):
        neighbours = [
            ground[key]
            for dc, dr in rules.NEIGHBOURS_8
            if (key := (col + dc, row + dr)) in ground
        ]
        is_spike = len(neighbours) >= 3 and (
            z - max(neighbours) > threshold or min(neighbours) - z > threshold
        )
        return statistics.median(neighbours) if is_spike else z

    return {cell: despike(*cell, z) for cell, z in ground.items()}


def slope_and_shade(ground: dict, zoom: int, col: int, row: int) -> tuple[float, float]:
    grid = rules.map_grid(zoom)
    nw, n, ne, w, _, e, sw, s, se = (
        ground.get((col + dc, row + dr), ground[col, row])
        for dr in (-1, 0, 1)
        for dc in (-1, 0, 1)
    )
    cell_size_m = grid.w * math.cos(
        math.radians(rules.move(*grid.centre(col, row), 3857, 4269)[1])
    )
    p = ((ne + 2 * e + se) - (nw + 2 * w + sw)) / (8 * cell_size_m)
    q = ((nw + 2 * n + ne) - (sw + 2 * s + se)) / (8 * cell_size_m)
    return math.degrees(math.atan(math.hypot(p, q))), max(
        0, (p - q + 2**0.5) / (2 * math.sqrt(1 + p * p + q * q))
    )


def contours(ground: dict, grid: rules.ReferenceGrid) -> list[tuple]:
    """Trace contours with marching squares, returning each line's geometry as undirected segments.

    Edge crossings are keyed by (level, row, col, side).
    """
    adjacency = {}
    for col, row in ground:
        corners = [(col, row), (col + 1, row), (col + 1, row + 1), (col, row + 1)]
        if all(corner in ground for corner in corners):
            elevations = [ground[corner] for corner in corners]
            for level in range(
                math.floor(min(elevations)) + 1, math.floor(max(elevations)) + 1
            ):
                edges = [
                    (row, col, "east"),
                    (row, col + 1, "south"),
                    (row + 1, col, "east"),
                    (row, col, "south"),
                ]
                is_below = [z < level for z in elevations]
                crossed = [i for i in range(4) if is_below[i] != is_below[(i + 1) % 4]]
                for src, dst in (
                    [crossed]
                    if len(crossed) == 2
                    else [(i - 1, i) for i in range(4) if is_below[i]]
                ):
                    adjacency.setdefault((level, *edges[src]), []).append(
                        (level, *edges[dst])
                    )
                    adjacency.setdefault((level, *edges[dst]), []).append(
                        (level, *edges[src])
                    )

    def interpolate_crossing(crossing):
        level, row, col, side = crossing
        dc, dr = (1, 0) if side == "east" else (0, 1)
        fraction = (level - ground[col, row]) / (
            ground[col + dc, row + dr] - ground[col, row]
        )
        return col + dc * fraction, row + dr * fraction

    lines, visited = [], set()
    for start in sorted(adjacency, key=lambda crossing: len(adjacency[crossing])):
        if start not in visited:
            path = [start]
            visited.add(start)
            while unvisited := [
                crossing for crossing in adjacency[path[-1]] if crossing not in visited
            ]:
                path.append(unvisited[0])
                visited.add(unvisited[0])
            is_closed, (level, row, col, side) = len(adjacency[start]) == 2, min(path)
            points = [
                interpolate_crossing(crossing) for crossing in path + path[:is_closed]
            ]
            length = sum(math.dist(*segment) for segment in pairwise(points))
            segments = undirected_segments([grid.centre(*point) for point in points])
            lines.append(
                (level, col, row, side, len(points) - 1, is_closed, length, segments)
            )
    return lines


def undirected_segments(points: list) -> list:
    """Return a line's segments in a canonical order, independent of its start point and direction."""
    return sorted(sorted(map(tuple, segment)) for segment in pairwise(points))


def with_undirected_lines(rows: list[dict]) -> list[dict]:
    geometries = [json.loads(row["geojson"]) for row in rows]
    assert all(geometry["type"] == "LineString" for geometry in geometries)
    return [
        row | {"geojson": undirected_segments(geometry["coordinates"])}
        for row, geometry in zip(rows, geometries)
    ]


def shell_segments(ring: list, grid: rules.ReferenceGrid, ground: dict) -> list[tuple]:
    """Split a ring at cell boundaries into ordered (elevation, length in metres) segments.

    NoData segments have an elevation of None, and consecutive ones are merged.
    """
    segments = []
    for (x0, y0), (x1, y1) in pairwise(ring):
        (left, right), (top, bottom) = map(
            sorted, zip(grid.holding(x0, y0), grid.holding(x1, y1))
        )
        fractions = [
            (grid.corner(col, 0)[0] - x0) / (x1 - x0)
            for col in range(left + 1, right + 1)
        ]
        fractions += [
            (grid.corner(0, row)[1] - y0) / (y1 - y0)
            for row in range(top + 1, bottom + 1)
        ]
        for start, stop in pairwise(sorted([0, 1, *fractions])):
            dx = (stop - start) * (x1 - x0)
            dy = (stop - start) * (y1 - y0)
            lng = x0 + (start + stop) / 2 * (x1 - x0)
            lat = y0 + (start + stop) / 2 * (y1 - y0)
            if math.hypot(dx, dy) >= 1e-9:
                length = rules.R * math.hypot(
                    math.radians(dx) * math.cos(math.radians(lat)), math.radians(dy)
                )
                z = ground.get(grid.holding(lng, lat))
                segments.append(
                    (
                        z,
                        length
                        + (
                            segments.pop()[1]
                            if segments and z is None is segments[-1][0]
                            else 0
                        ),
                    )
                )
    return segments


def barrier_dimensions(shells: list[list[tuple]], datum: float, level: float) -> tuple:
    """Compute flood barrier dimensions along shells of (elevation or None, length in metres) segments."""
    segments = [segment for shell in shells for segment in shell]
    flooded = [
        (depth, length)
        for z, length in segments
        if (depth := rules.depth_at(z, datum, level)) is not None
    ]
    flooded_runs = 0
    for shell in shells:
        flood_mask = [z is not None and z - datum < level for z, _ in shell]
        flooded_runs += sum(
            is_flooded and not flood_mask[i - 1]
            for i, is_flooded in enumerate(flood_mask)
        ) or any(flood_mask)
    return (
        math.fsum(length for _, length in segments),
        math.fsum(length for z, length in segments if z is None),
        math.fsum(length for _, length in flooded),
        math.fsum(depth * length for depth, length in flooded),
        max((depth for depth, _ in flooded), default=None),
        flooded_runs,
    )
