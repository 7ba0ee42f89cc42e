"""Per-cell reference implementations of the grid, geometry, elevation and flood logic."""

from __future__ import annotations

import json
import math
import re
from itertools import product
from typing import NamedTuple

import numpy as np

R = 6378137.0
H = math.pi * R
COLOURS = [
    "B5D1E8AB",
    "97B6D7AB",
    "799AC5AB",
    "5B7EB4AB",
    "3D63A2AB",
    "1F4791AB",
    "002B7FAB",
    "002B7FB3",
]
NEIGHBOURS_4 = [(1, 0), (-1, 0), (0, 1), (0, -1)]
NEIGHBOURS_8 = [*NEIGHBOURS_4, (1, 1), (1, -1), (-1, 1), (-1, -1)]


def finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def is_in_map_bounds(lng, lat) -> bool:
    return finite(lng, lat) and abs(lng) <= 180 and abs(lat) <= 85


def is_valid_tile(zoom, x, y) -> bool:
    return (
        None not in (zoom, x, y)
        and 0 <= zoom <= 30
        and 0 <= x < 2**zoom
        and 0 <= y < 2**zoom
    )


def move(x: float, y: float, source_epsg: int, target_epsg: int) -> tuple[float, float]:
    if source_epsg == target_epsg:
        return x, y
    if target_epsg == 3857:
        return R * math.radians(x), R * math.asinh(math.tan(math.radians(y)))
    return math.degrees(x / R), math.degrees(math.atan(math.sinh(y / R)))


class ReferenceGrid(NamedTuple):
    epsg: int
    x: float
    y: float
    w: float
    h: float
    tile: int = 512

    def centre(self, col, row):
        return self.x + (col + 0.5) * self.w, self.y - (row + 0.5) * self.h

    def corner(self, col, row):
        return self.x + col * self.w, self.y - row * self.h

    def holding(self, x, y, epsg=4269):
        x, y = move(x, y, epsg, self.epsg)
        return math.floor((x - self.x) / self.w), math.floor((self.y - y) / self.h)

    def tile_of(self, cell):
        return cell[0] // self.tile, cell[1] // self.tile


def map_grid(zoom: int) -> ReferenceGrid:
    cell_size = 2 * H / (256 * 2**zoom)
    return ReferenceGrid(3857, -H, H, cell_size, cell_size, 256)


def infer_layout(sources: list[dict]) -> tuple[int, ReferenceGrid]:
    width = min(s["cell_w"] for s in sources)
    height = min(s["cell_h"] for s in sources)
    if sources[0]["epsg"] == 4269:
        return 0, ReferenceGrid(
            4269,
            min(s["xmin"] for s in sources),
            max(s["ymax"] for s in sources),
            width,
            height,
        )
    zoom = next(
        z
        for z in range(31)
        if z == 30 or map_grid(z).w <= min(width, height) * (1 + 1e-9)
    )
    return zoom, map_grid(zoom)


def load_json(text):
    def reject_constant(token):
        raise ValueError(token)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None


def is_number(value) -> bool:
    return type(value) in (int, float)


def parse_geometry(value):
    """Return the polygons of a GeoJSON Polygon or MultiPolygon, or None if it is invalid."""

    def is_non_empty_list(items) -> bool:
        return isinstance(items, list) and len(items) > 0

    def is_position(p) -> bool:
        return (
            is_non_empty_list(p)
            and len(p) >= 2
            and all(map(is_number, p))
            and is_in_map_bounds(*p[:2])
        )

    if not isinstance(value, dict) or value.get("type") not in (
        "Polygon",
        "MultiPolygon",
    ):
        return None
    polygons = (
        [value.get("coordinates")]
        if value["type"] == "Polygon"
        else value.get("coordinates")
    )
    if not (is_non_empty_list(polygons) and all(map(is_non_empty_list, polygons))):
        return None
    if not all(
        is_non_empty_list(ring) and all(map(is_position, ring))
        for polygon in polygons
        for ring in polygon
    ):
        return None
    polygons = [
        [[(float(p[0]), float(p[1])) for p in ring] for ring in polygon]
        for polygon in polygons
    ]
    polygons = [
        [ring if ring[0] == ring[-1] else [*ring, ring[0]] for ring in polygon]
        for polygon in polygons
    ]
    return (
        polygons
        if all(len(ring) >= 4 for polygon in polygons for ring in polygon)
        else None
    )


def project_geometry(geom, epsg: int):
    return [
        [[move(*point, 4269, epsg) for point in ring] for ring in polygon]
        for polygon in geom
    ]


def bounds(geom) -> tuple[float, float, float, float]:
    xs, ys = zip(*(point for polygon in geom for ring in polygon for point in ring))
    return min(xs), min(ys), max(xs), max(ys)


def contains_point(geom, x, y):
    """Run a ray-casting point-in-polygon test. ``x`` and ``y`` may be broadcastable arrays."""
    result = np.zeros(np.broadcast(x, y).shape, bool)
    for polygon in geom:
        inside = np.zeros_like(result)
        for ring in polygon:
            for edge in zip(ring, ring[1:]):
                (x0, y0), (x1, y1) = sorted(edge, key=lambda point: point[1])
                if y0 < y1:
                    inside ^= (
                        (y0 < y)
                        & (y <= y1)
                        & (x0 + (y - y0) * (x1 - x0) / (y1 - y0) <= x)
                    )
        result |= inside
    return result


def cells_inside(geom, grid: ReferenceGrid, tile=None) -> list[tuple[int, int]]:
    """Return the cells whose centres are inside a longitude/latitude geometry, optionally limited to one tile."""
    west, south, east, north = bounds(geom)
    (left, top), (right, bottom) = grid.holding(west, north), grid.holding(east, south)
    if tile:
        left, right = max(left, tile[0] * grid.tile), min(
            right, (tile[0] + 1) * grid.tile - 1
        )
        top, bottom = max(top, tile[1] * grid.tile), min(
            bottom, (tile[1] + 1) * grid.tile - 1
        )
    mask = contains_point(
        project_geometry(geom, grid.epsg),
        *grid.centre(np.arange(left, right + 1), np.arange(top, bottom + 1)[:, None]),
    )
    return [(left + col, top + row) for row, col in np.argwhere(mask).tolist()]


def box_tiles(geom, grid: ReferenceGrid, margin: int = 0) -> list[tuple[int, int]]:
    west, south, east, north = bounds(geom)
    (left, top), (right, bottom) = grid.tile_of(
        grid.holding(west, north)
    ), grid.tile_of(grid.holding(east, south))
    return list(
        product(
            range(left - margin, right + margin + 1),
            range(top - margin, bottom + margin + 1),
        )
    )


def tile_bounds(zoom, x, y) -> tuple[float, float, float, float]:
    size = 2 * H / 2**zoom
    return -H + x * size, H - y * size - size, -H + x * size + size, H - y * size


def classify_tile_intersection(geom, zoom, x, y) -> str | None:
    """Classify a tile against a Web Mercator geometry as "border", "inside" or None (disjoint)."""
    west, south, east, north = tile_bounds(zoom, x, y)

    def edge_intersects_tile(p, q) -> bool:
        t_enter, t_exit = 0.0, 1.0
        for start, stop, low, high in (
            (p[0], q[0], west, east),
            (p[1], q[1], south, north),
        ):
            if start != stop:
                t_near, t_far = sorted(
                    ((low - start) / (stop - start), (high - start) / (stop - start))
                )
                t_enter = max(t_enter, t_near)
                t_exit = min(t_exit, t_far)
            elif not low <= start <= high:
                return False
        return t_enter <= t_exit

    if any(
        edge_intersects_tile(p, q)
        for polygon in geom
        for ring in polygon
        for p, q in zip(ring, ring[1:])
    ):
        return "border"
    return (
        "inside"
        if contains_point(geom, (west + east) / 2, (south + north) / 2)
        else None
    )


def source_bounds(source: dict) -> tuple[float, float, float, float]:
    width = source["n_cols"] * source["cell_w"]
    height = source["n_rows"] * source["cell_h"]
    return (
        source["xmin"],
        source["ymax"] - height,
        source["xmin"] + width,
        source["ymax"],
    )


def bilinear(get_sample, x: float, y: float) -> float | None:
    """Interpolate at (``x``, ``y``), in cells from the top-left corner. ``get_sample`` returns None for NoData."""
    col = math.floor(x - 0.5)
    row = math.floor(y - 0.5)
    dx, dy = x - 0.5 - col, y - 0.5 - row
    corners = [
        (get_sample((col + i, row + j)), (dx if i else 1 - dx) * (dy if j else 1 - dy))
        for j in (0, 1)
        for i in (0, 1)
    ]
    total_weight = sum(w for z, w in corners if z is not None)
    return (
        sum(z * w for z, w in corners if z is not None) / total_weight
        if total_weight >= 1e-9
        else None
    )


def heights(source: dict, grid: ReferenceGrid) -> dict:
    """Resample a source's elevations at the grid's cell centres, omitting NoData cells."""
    west, south, east, north = source_bounds(source)
    samples = {
        (i % source["n_cols"], i // source["n_cols"]): z
        for i, z in enumerate(source["cells"])
    }
    (left, top), (right, bottom) = grid.holding(
        west, north, source["epsg"]
    ), grid.holding(east, south, source["epsg"])
    resampled = {}
    for cell in (
        (col, row)
        for col in range(left - 1, right + 2)
        for row in range(top - 1, bottom + 2)
    ):
        x, y = move(*grid.centre(*cell), grid.epsg, source["epsg"])
        if west <= x < east and south < y <= north:
            resampled[cell] = bilinear(
                samples.get,
                (x - west) / source["cell_w"],
                (north - y) / source["cell_h"],
            )
    return {cell: z for cell, z in resampled.items() if z is not None}


def mosaic_first_valid(sources: list[dict], grid: ReferenceGrid) -> dict:
    """Map each cell to (elevation, source), using the first source with a valid value for that cell."""
    return {
        cell: (z, source)
        for source in reversed(sources)
        for cell, z in heights(source, grid).items()
    }


def nearest_pyramid(cells: dict, base_zoom: int) -> dict[int, dict]:
    pyramid = {base_zoom: cells}
    for zoom in range(base_zoom - 1, -1, -1):
        pyramid[zoom] = {
            (c // 2, r // 2): z
            for (c, r), z in pyramid[zoom + 1].items()
            if c % 2 and r % 2
        }
    return pyramid


def zoom_summaries(pyramid: dict[int, dict]) -> list[tuple]:
    tiles = {
        zoom: {(col // 256, row // 256) for col, row in cells}
        for zoom, cells in pyramid.items()
    }
    return [
        (zoom, len(tiles[zoom]), *summary_stats(cells.values()))
        for zoom, cells in pyramid.items()
    ]


def group_by_key(pairs) -> dict:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def children(cells: dict) -> dict:
    return group_by_key(((c // 2, r // 2), z) for (c, r), z in cells.items())


def mean(values) -> float | None:
    values = list(values)
    return math.fsum(values) / len(values) if values else None


def summary_stats(values) -> tuple:
    values = list(values)
    return (
        len(values),
        min(values, default=None),
        max(values, default=None),
        mean(values),
    )


def flood_depths(cells: dict, datum: float, level: float) -> dict:
    return {cell: level - (z - datum) for cell, z in cells.items() if z - datum < level}


def depth_at(z, datum, level) -> float | None:
    return (
        level - (z - datum) if finite(z, datum, level) and z - datum < level else None
    )


def flooded_fraction(cells: dict, datum: float, level: float) -> float:
    return len(flood_depths(cells, datum, level)) / len(cells) if cells else 0.0


def flood_study_rows(cells_by_zone: dict[int, dict]) -> list[tuple]:
    def build_row(zone_id, cells, level):
        count, min_z, max_z, _ = summary_stats(cells.values())
        return (
            zone_id,
            level,
            min_z,
            max_z,
            count,
            len(flood_depths(cells, min_z, level)),
            flooded_fraction(cells, min_z, level),
        )

    return [
        build_row(zone_id, cells, level)
        for zone_id, cells in cells_by_zone.items()
        for level in (1, 5, 10)
    ]


def depth_breaks(min_elevation: float, max_elevation: float) -> list[float]:
    return [i * ((max_elevation - min_elevation) / 7) for i in range(1, 8)] + [500.0]


def depth_class(depth: float, breaks: list[float]) -> int:
    return next(
        (
            class_id
            for class_id, upper_bound in enumerate(breaks, 1)
            if depth <= upper_bound
        ),
        0,
    )


def render_pixels(
    cells: dict, min_elevation: float, max_elevation: float, level: float
) -> dict:
    """Return the colour of each non-transparent pixel. The cells must belong to a single map tile."""
    breaks = depth_breaks(min_elevation, max_elevation)
    classes = {
        cell: depth_class(depth, breaks)
        for cell, depth in flood_depths(cells, min_elevation, level).items()
    }
    return {
        (c % 256, r % 256): COLOURS[class_id - 1]
        for (c, r), class_id in classes.items()
        if class_id
    }


def count_pixels_by_class(pixels: dict) -> list[int]:
    colours = list(pixels.values())
    return [colours.count(colour) for colour in COLOURS]


def connected_components(cells, offsets=NEIGHBOURS_4) -> list[list]:
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for col, row in component:
            neighbours = [
                cell
                for dc, dr in offsets
                if (cell := (col + dc, row + dr)) in unvisited
            ]
            unvisited.difference_update(neighbours)
            component += neighbours
        components.append(component)
    return components


def decode_request(path: str, body_json: str | None) -> dict:
    """Return a request's route and status and, if the status is "ok", its arguments keyed by field name."""
    route, prefix, fields = next(
        entry
        for entry in [
            ("elevation", "/elevation", ["multiPolygon"]),
            (
                "percentages",
                "/flood-percentages",
                ["multiPolygon", "minElevation", "floodLevels"],
            ),
            (
                "tiles",
                "/flood-tiles/",
                ["multiPolygon", "minElevation", "maxElevation", "floodLevel"],
            ),
            ("value", "/flood-value/", ["lat", "lng", "minElevation", "floodLevel"]),
            ("other", "", []),
        ]
        if path.startswith(entry[1])
    )
    match = (
        re.match(r"([0-9]+)/([0-9]+)/([0-9]+)", path[len(prefix) :])
        if prefix.endswith("/")
        else None
    )
    tile_key = match and tuple(map(int, match.groups()))
    body = load_json(body_json)

    def has_expected_type(name, value) -> bool:
        if name == "multiPolygon":
            return isinstance(value, dict)
        if name == "floodLevels":
            return isinstance(value, list) and all(
                has_expected_type("", level) for level in value
            )
        return is_number(value) and finite(value)

    if route == "other":
        return {"route": route, "status": "unknown_route"}
    if prefix.endswith("/") and not (tile_key and is_valid_tile(*tile_key)):
        return {"route": route, "status": "bad_tile"}
    if not isinstance(body, dict) or not all(
        has_expected_type(name, body.get(name)) for name in fields
    ):
        return {"route": route, "status": "bad_body"}
    geom = None if route == "value" else parse_geometry(body["multiPolygon"])
    if not (is_in_map_bounds(body["lng"], body["lat"]) if route == "value" else geom):
        return {"route": route, "status": "bad_geometry"}
    return {
        "route": route,
        "status": "ok",
        "key": tile_key,
        "geom": geom,
        **{name: body[name] for name in fields},
    }
