"""A small dataset that covers as many edge cases as possible.

All data is synthetic, and the corrupt files and malformed strings are intentional.
The elevation raster straddles the corner of four base-layer tiles and of four map tiles, south of
the equator, on a grid whose cell size is not a power of two.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.formats import make_tiff
from tests.support.rules import H, ReferenceGrid, map_grid, move

NAN, INF = math.nan, math.inf
CENTRE_LNG_LAT = move(*map_grid(10).corner(600 * 256, 600 * 256), 3857, 4269)
GRID = ReferenceGrid(
    4269,
    round(CENTRE_LNG_LAT[0] - 0.0507, 4),
    round(CENTRE_LNG_LAT[1] + 0.0662, 4),
    0.0001,
    0.00013,
)
FIRST, SIZE = 448, 128
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "time": pa.timestamp("us", "UTC"),
    "floats": pa.list_(pa.float32()),
    "doubles": pa.list_(pa.float64()),
}
_SCHEMAS = {
    "layer_grids": "layer_name string, zoom int, epsg int, origin_x double, origin_y double, cell_w double,"
    " cell_h double, tile_size int, cell_type string, data_path string",
    "base_blocks": "block_col bigint, block_row bigint, cells floats",
    "map_blocks": "zoom int, block_col bigint, block_row bigint, cells floats",
    "dem_files": "file_path string, modified_at time, file_bytes binary",
    "survey_sheets": "sheet_id bigint, surveyed_at time, epsg int, xmin double, ymax double, cell_w double,"
    " cell_h double, n_cols int, n_rows int, cell_type string, nodata double, cells floats",
    "zones": "zone_id bigint, zone_name string, geojson string",
    "scenarios": "scenario_id bigint, zone_id bigint, min_elevation double, max_elevation double,"
    " flood_levels doubles",
    "tile_views": "view_id bigint, zone_id bigint, asked_at time, zoom int, tile_x int, tile_y int,"
    " min_elevation double, max_elevation double, flood_level double",
    "point_probes": "probe_id bigint, zone_id bigint, asked_at time, zoom int, tile_x int, tile_y int,"
    " lng double, lat double, min_elevation double, flood_level double",
    "api_requests": "request_id bigint, received_at time, url_path string, body_json string",
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> Path:
    """Write a Parquet dataset with the default layer grids. Omitted tables are written empty."""
    map_layers = [
        ("map", zoom, 3857, -H, H, map_grid(zoom).w, map_grid(zoom).h, 256)
        for zoom in range(10, 14)
    ]
    grids = [(*row, "float32", "/nowhere") for row in [("base", 0, *GRID), *map_layers]]
    for name, fields in _SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[type_name])
                for column, type_name in map(str.split, fields.split(","))
            ]
        )
        rows = grids if name == "layer_grids" else tables.get(name, [])
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    geometries = _make_zone_geometries(rng)
    return write_tables(
        output_dir,
        base_blocks=array_to_blocks(
            _make_base_elevations(seed), FIRST // 32, FIRST // 32, skip=(15, 16)
        ),
        map_blocks=[
            (zoom, *block) for zoom in (10, 12, 13) for block in _make_map_blocks(zoom)
        ],
        dem_files=_files(rng),
        survey_sheets=_make_sheets(rng),
        zones=[
            (zone_id, rng.choice([None, " Aue ", "水位"]), geojson)
            for zone_id, geojson in enumerate(geometries, -2)
        ],
        scenarios=_make_scenarios(rng, len(geometries)),
        tile_views=_with_duplicates(_make_views(rng, len(geometries))),
        point_probes=_with_duplicates(_make_probes(rng)),
        api_requests=_with_duplicates(_make_requests(rng, geometries)),
    )


def array_to_blocks(
    elevations: np.ndarray, left: int = 0, top: int = 0, skip: tuple | None = None
) -> list[tuple]:
    """Split an array into 32 x 32 block records, encoding NoData as a mix of nulls and non-finite values."""
    blocks = []
    for row, col in np.ndindex(elevations.shape[0] // 32, elevations.shape[1] // 32):
        values = (
            elevations[32 * row : 32 * row + 32, 32 * col : 32 * col + 32]
            .ravel()
            .tolist()
        )
        blocks.append(
            (
                left + col,
                top + row,
                [None if n % 2 and math.isnan(z) else z for n, z in enumerate(values)],
            )
        )
    return [block for block in blocks if block[:2] != skip]


def at(col: float, row: float) -> list[float]:
    """Convert a cell offset from the raster's top-left corner to longitude and latitude."""
    return list(GRID.corner(FIRST + col, FIRST + row))


def box_ring(left: float, top: float, right: float, bottom: float) -> list:
    return [
        at(left, top),
        at(right, top),
        at(right, bottom),
        at(left, bottom),
        at(left, top),
    ]


def multipolygon_json(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def _synthetic_elevation(cols, rows):
    return (
        293
        + 3 * np.sin(cols / 6) * np.cos(rows / 9)
        + np.abs(rows - 64 + 10 * np.sin(cols / 20)) / 6
    )


def _make_base_elevations(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    rows, cols = np.indices((SIZE, SIZE))
    elevations = (
        np.round(_synthetic_elevation(cols, rows) * 4 + rng.normal(0, 0.6, rows.shape))
        / 4
    )
    elevations[rng.random(rows.shape) < 0.01] = NAN
    elevations[:32, 96:], elevations[58:70, 60:67] = NAN, NAN
    elevations[5, 5], elevations[40, 40], elevations[70, 90], elevations[100, 20] = (
        INF,
        -INF,
        900,
        120,
    )
    return elevations


def _make_map_blocks(zoom: int) -> list[tuple]:
    centre_block = 600 * 8 << (zoom - 10)
    rows, cols = np.indices((128, 128))
    elevations = np.round(_synthetic_elevation(cols + zoom, rows), 1)
    elevations[(rows * 7 + cols) % 53 == 0] = NAN
    elevations[64:, :64] = NAN if zoom == 12 else elevations[64:, :64]
    elevations[63, 63] = INF
    return array_to_blocks(
        elevations,
        centre_block - 2,
        centre_block - 2,
        skip=(centre_block, centre_block + 1),
    )


def _make_zone_geometries(rng: random.Random) -> list[str | None]:
    def random_ring(
        col: float, row: float, radius: float, num_vertices: int, roughness: float = 0.6
    ) -> list:
        polar_coords = [
            (2 * math.pi * n / num_vertices, radius * rng.uniform(1 - roughness, 1))
            for n in range(num_vertices)
        ]
        return [
            at(col + distance * math.cos(angle), row + distance * math.sin(angle))
            for angle, distance in polar_coords
        ]

    square = box_ring(50, 50, 80, 80)
    valid_geometries = [
        multipolygon_json([square]),
        multipolygon_json([square[::-1]]),
        multipolygon_json([box_ring(10.5, 10.5, 64.5, 30.5)]),
        multipolygon_json([box_ring(10.5, 30.5, 64.5, 45.5)]),
        multipolygon_json(
            [box_ring(20, 20, 110, 110), box_ring(40, 40, 90, 90)],
            [box_ring(55, 45, 75, 57)],
        ),
        multipolygon_json([box_ring(0, 60, 40, 100)], [box_ring(20, 80, 70, 120)]),
        multipolygon_json(
            [[at(70.1, 70.2), at(120.3, 125.1), at(120.2, 70.3), at(70.3, 125.4)]]
        ),
        multipolygon_json([box_ring(3.6, 3.6, 3.9, 90)]),
        multipolygon_json([[at(1, 1.2), at(50, 1.2), at(90, 1.2), at(1, 1.2)]]),
        multipolygon_json([box_ring(100, 5, 120, 25)]),
        multipolygon_json([box_ring(-700, -600, -660, -570)]),
        multipolygon_json(
            [box_ring(-500, -500, 650, 200), box_ring(-400, -400, -100, -100)],
            [box_ring(60, 60, 600, 600)],
        ),
        multipolygon_json([random_ring(64, 64, 60, 600, 0.01)]),
        json.dumps(
            {
                "coordinates": [[[*point, 7] for point in square]],
                "type": "Polygon",
                "note": [],
            },
            indent=1,
        ),
        *[
            multipolygon_json([box_ring(80 + shift, 90, 100 + shift, 110)])
            for shift in (0, 2, 4, 6, 11)
        ],
        *[
            multipolygon_json(
                [
                    random_ring(
                        rng.uniform(0, 128), rng.uniform(0, 128), rng.uniform(2, 35), 14
                    )
                ]
            )
            for _ in range(14)
        ],
    ]
    invalid_geometries = [
        None,
        "",
        "null",
        multipolygon_json([square])[:-9],
        multipolygon_json([square]) + "}",
        f"[{multipolygon_json([square])}]",
        multipolygon_json([square]).lower(),
        multipolygon_json(),
        multipolygon_json([]),
        multipolygon_json([square, []]),
        multipolygon_json(square),
        multipolygon_json([square[:2]]),
        multipolygon_json([[*square[:3], [1.0]]]),
        multipolygon_json([[*square[:3], None]]),
        multipolygon_json([[*square[:3], [30.0, 85.5]]]),
        multipolygon_json([[*square[:3], [*square[3], None]]]),
        multipolygon_json([[*square[:3], [True, -29.0]]]),
        multipolygon_json([[[str(coord) for coord in point] for point in square]]),
        json.dumps({"type": "LineString", "coordinates": square}),
        json.dumps({"type": "Polygon", "coordinates": json.dumps([square])}),
    ]
    return valid_geometries + invalid_geometries


def _maybe_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        hours=rng.randrange(50), microseconds=rng.choice([0, 1, 3_599_999_999])
    )


def _random_zone_id(rng: random.Random, num_zones: int) -> int | None:
    return _maybe_edge_case(
        rng,
        rng.choice([-2, rng.randrange(-2, 31), rng.randrange(num_zones)]),
        None,
        10**12,
    )


def _random_elevation_range(rng: random.Random) -> tuple:
    min_elevation = rng.choice([290.0, 293.0, 293.3, 290.25])
    max_elevation = min_elevation + rng.choice([7, 7, 21, 0, -5, 9000])
    return _maybe_edge_case(
        rng, min_elevation, None, NAN, 900.0, 1e17
    ), _maybe_edge_case(rng, max_elevation, None, INF)


def _random_flood_level(rng: random.Random) -> float:
    return _maybe_edge_case(
        rng, rng.choice([0.7, 0.45, 1.0, 3.0, 5.0, 7.25]), 0.0, -1.0, 600.0, -1e17
    )


def _make_scenarios(rng: random.Random, num_zones: int) -> list[tuple]:
    def random_levels() -> list | None:
        levels = [
            _maybe_edge_case(rng, _random_flood_level(rng), None, NAN, INF)
            for _ in range(rng.randrange(1, 5))
        ]
        return _maybe_edge_case(rng, levels, None, [])

    return [
        (
            n,
            _random_zone_id(rng, num_zones),
            *_random_elevation_range(rng),
            random_levels(),
        )
        for n in range(-5, 110)
    ]


def _random_tile_key(rng: random.Random) -> tuple:
    zoom = _maybe_edge_case(rng, rng.choice([10, 11, 12, 13, 13]), 0, 16, 30)
    x, y = (
        max(600 * 2**zoom // 1024 - rng.choice([0, 0, 1, 1, 1, 2]), 0) for _ in "xy"
    )
    return _maybe_edge_case(
        rng,
        (zoom, x, y),
        (None, x, y),
        (31, x, y),
        (zoom, -1, y),
        (zoom, x, 2**zoom),
        (zoom, x, None),
    )


def _make_views(rng: random.Random, num_zones: int) -> list[tuple]:
    views = [
        (
            _random_zone_id(rng, num_zones),
            *_random_tile_key(rng),
            *_random_elevation_range(rng),
            _random_flood_level(rng),
        )
        for _ in range(150)
    ]
    views += views[:30] + [
        (-2, 13, 4799, 4799, 0.0, 7.0, 900.0),
        (-2, 13, 4799, 4799, -0.0, 7.0, 900.0),
    ]
    return [
        (n, zone_id, _maybe_edge_case(rng, _random_timestamp(rng), None), *rest)
        for n, (zone_id, *rest) in enumerate(views)
    ]


def _random_point(rng: random.Random) -> list:
    uniform_point = at(rng.uniform(-9, 137), rng.uniform(-9, 137))
    cell_corner = at(rng.randrange(128), 50)
    point = rng.choice([uniform_point, uniform_point, cell_corner, at(10.5, 30.5)])
    return _maybe_edge_case(
        rng, point, [0.0, 0.0], [181.0, 1.0], [NAN, 1.0], [1.0, None], [180.0, -85.0]
    )


def _make_probes(rng: random.Random) -> list[tuple]:
    return [
        (
            n,
            _random_zone_id(rng, 3),
            _maybe_edge_case(rng, _random_timestamp(rng), None),
            *_random_tile_key(rng),
            *_random_point(rng),
        )
        + (
            _random_elevation_range(rng)[0],
            _maybe_edge_case(rng, _random_flood_level(rng), None, NAN),
        )
        for n in range(900)
    ]


def _make_requests(rng: random.Random, geometries: list[str | None]) -> list[tuple]:
    def random_body() -> str | None:
        (min_elevation, max_elevation), (lng, lat) = _random_elevation_range(
            rng
        ), _random_point(rng)
        levels = _maybe_edge_case(
            rng,
            [_random_flood_level(rng) for _ in range(rng.randrange(4))],
            [1, None],
            ["1"],
            "[1]",
            [[1]],
            2,
        )
        fields = {
            "minElevation": min_elevation,
            "maxElevation": max_elevation,
            "floodLevel": _random_flood_level(rng),
            "lng": lng,
            "lat": lat,
        }
        body = json.dumps(
            {name: None if value != value else value for name, value in fields.items()}
            | {"floodLevels": levels}
        )
        polygon = (
            _maybe_edge_case(
                rng, rng.choice(geometries[:9] + geometries[13:40]), '"{}"', "{}", "[]"
            )
            or "null"
        )
        body = f'{{"multiPolygon": {polygon}, {body[1:]}'.replace("Infinity", "1e999")
        malformed_bodies = [
            body.replace("293.0", '"293"'),
            body.replace("floodLevel", "FLOODLEVEL"),
            body + "x",
            f"[{body}]",
            "",
            None,
        ]
        return _maybe_edge_case(rng, body.replace("290.0", "2.9e2"), *malformed_bodies)

    def random_path() -> str:
        tile_key = "/".join(map(str, _random_tile_key(rng)))
        typical_path = rng.choice(
            [
                "/elevation",
                "/flood-percentages/",
                f"/flood-tiles/{tile_key}.png",
                f"/flood-value/0{tile_key}?x",
            ]
        )
        return _maybe_edge_case(
            rng,
            typical_path,
            "/ping",
            "/ELEVATION",
            "/elevations",
            "/flood-tiles",
            f"/flood-value/1/1/{10**30}",
            "/flood-tiles/٣/1/1",
        )

    return [
        (n, _random_timestamp(rng), random_path(), random_body()) for n in range(260)
    ]


def _make_source_grids(rng: random.Random, count: int) -> list[tuple]:
    """Return (EPSG code, origin, cell size, samples) for overlapping rasters. The first two span multiple windows."""
    sources = []
    for n in range(count):
        rows, cols = np.indices(
            [(9, 300), (270, 7)][n]
            if n < 2
            else (rng.randrange(1, 30), rng.randrange(1, 30))
        )
        samples = np.round(_synthetic_elevation(cols + n, rows) + n / 3, 2)
        samples[(rows * 5 + cols * 3) % 41 == 1] = -9999
        origin = at(*(rng.randrange(-10, 110) + rng.choice([0, 0.27]) for _ in "xy"))
        scale = rng.choice([(1, 1), (1, 1), (2.1, 0.63), (0.63, 0.63)])
        if n % 3 == 1:
            sources.append(
                (
                    3857,
                    move(*origin, 4269, 3857),
                    (16.0 * scale[0], 16.0 * scale[1]),
                    samples,
                )
            )
        else:
            sources.append(
                (4269, origin, (GRID.w * scale[0], GRID.h * scale[1]), samples)
            )
    return sources


def _make_sheets(rng: random.Random) -> list[tuple]:
    sheets = []
    for n, (epsg, origin, cell_size, samples) in enumerate(_make_source_grids(rng, 24)):
        nodata = rng.choice([-9999.0, None])
        cells = [
            z if z != -9999 else nodata or rng.choice([None, NAN, INF])
            for z in samples.ravel().tolist()
        ]
        surveyed_at = rng.choice(
            [None, START_TIME + timedelta(hours=20), _random_timestamp(rng)]
        )
        sheets.append(
            (
                n,
                surveyed_at,
                epsg,
                *origin,
                *cell_size,
                *samples.shape[::-1],
                rng.choice([None, "int16", "Float"]),
                nodata,
                cells,
            )
        )
    invalid_fields = [
        (2, 26914),
        (2, None),
        (3, NAN),
        (5, 0.0),
        (6, INF),
        (6, None),
        (7, None),
        (8, -1),
        (11, None),
        (11, [1.0] * 1001),
    ]
    invalid_sheets = [
        (100 + n, *sheets[3][1:index], value, *sheets[3][index + 1 :])
        for n, (index, value) in enumerate(invalid_fields)
    ]
    aligned_header = (
        START_TIME,
        4269,
        *at(70, 100),
        GRID.w,
        GRID.h,
        4,
        4,
        "float32",
        None,
    )
    diagonal = [300.0 + n * n if n % 5 == 0 else None for n in range(16)]
    return _with_duplicates(
        [
            *sheets,
            *invalid_sheets,
            (200, *aligned_header, diagonal),
            (201, *aligned_header, [NAN] * 16),
        ]
    )


def _files(rng: random.Random) -> list[tuple]:
    encodings = [
        ("f4", {"compression": 8, "predictor": 3, "order": ">"}),
        ("i2", {"compression": 5, "predictor": 2, "tile": 16}),
        ("f8", {"strip": 1000}),
        ("i4", {"compression": 8, "predictor": 2, "order": ">", "tile": 16}),
        ("f4", {"compression": 5}),
    ]
    path_templates = [
        "a/{}.tif",
        "a/deep/er/{}.TIFF",
        "b c/{} (copy)%20.tif",
        "_{}.tif",
        "k=v/é[{}]*",
        ".hidden/{}.tif",
        "{}:x.tif",
    ]
    files = {}
    for n, (epsg, origin, cell_size, samples) in enumerate(_make_source_grids(rng, 21)):
        dtype, options = encodings[n % len(encodings)]
        path = f"{'native' if epsg == 4269 else 'mercator'}/{path_templates[n % len(path_templates)].format(n)}"
        files[path] = make_tiff(
            samples.astype(dtype), epsg, origin, cell_size, nodata=-9999, **options
        )
    outlier = (np.ones((300, 9), "f4"), 4269, at(-300, -300), (GRID.w / 9, GRID.h / 9))
    valid_tiff = make_tiff(*outlier, compression=8, strip=290)
    files |= {
        "native/empty.tif": b"",
        "native/a/0.tif.aux.xml": b"<Metadata/>",
        "native/cut.tif": valid_tiff[:-40],
        "native/damaged.tif": valid_tiff[:12] + bytes(9) + valid_tiff[21:],
        "native/colour.tif": make_tiff(*outlier, tags={277: (3, [3])}),
        "native/nowhere.tif": make_tiff(*outlier, tags={33922: None}),
        "native/blank.tif": make_tiff(
            np.full((3, 3), NAN, "f4"), 4269, at(-20.11, -20.11), (GRID.w, GRID.h)
        ),
        "mercator/misplaced.tif": valid_tiff,
    }
    return [
        (path, START_TIME + timedelta(microseconds=rng.randrange(4)), content)
        for path, content in files.items()
    ]


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::7] + rows[:1] * 5
