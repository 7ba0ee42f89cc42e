"""Helpers for building small test DataFrames and layers."""

from __future__ import annotations

import json

import numpy as np

from spate.grid import Grid
from spate.layer import Layer
from spate.operators.columns import create_local_df
from spate.operators.shapes import parse_zones, get_valid_zones
from spate.sources import schemas
from tests.support.awkward import array_to_blocks

# The cell size is 1/64 of a degree so that cell coordinates convert to degrees without rounding error.
GRID = Grid(4269, 0.0, 0.0, 1 / 64, 1 / 64, 64)
FLOODS_SCHEMA = (
    "scenario_id bigint, zone_id bigint, min_elevation double, flood_level double"
)


def make_layer(spark, elevations, left: int = 0, top: int = 0) -> Layer:
    elevations = np.array(elevations, float)
    padded = np.pad(
        elevations,
        [(0, -size % 32) for size in elevations.shape],
        constant_values=np.nan,
    )
    return Layer(
        GRID, create_local_df(spark, array_to_blocks(padded, left, top), schemas.BLOCKS)
    )


def array_to_cells(elevations: np.ndarray) -> dict:
    return {
        (col, row): float(np.float32(z))
        for (row, col), z in np.ndenumerate(elevations)
        if np.isfinite(z)
    }


def make_ring(*points: tuple[float, float]) -> list:
    """Convert (col, row) offsets from the grid origin to a ring of longitude/latitude coordinates."""
    return [[col / 64, -row / 64] for col, row in points]


def make_rectangle(left: float, top: float, right: float, bottom: float) -> list:
    return make_ring((left, top), (right, top), (right, bottom), (left, bottom))


def make_zones(spark, geometries: list[list]):
    rows = [
        (i, None, json.dumps({"type": "MultiPolygon", "coordinates": polygons}))
        for i, polygons in enumerate(geometries)
    ]
    return get_valid_zones(parse_zones(create_local_df(spark, rows, schemas.ZONES)))
