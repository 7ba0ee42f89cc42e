"""Hillshade rendering: a basemap for the flood tiles that shows terrain such as levees and bluffs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from spate.functions.projection import EARTH_RADIUS
from spate.grid import MAP_TILE_SIZE, Grid
from spate.kernels.png import PngWriter
from spate.layer import PARCEL_SIZE, Layer
from spate.operators.neighbourhoods import CellHaloSquares
from spate.operators.tasks import map_rows

_TILES = CellHaloSquares(side=PARCEL_SIZE)
_RELIEF_SCHEMA = (
    "zoom int, tile_x int, tile_y int, valid_cells bigint, mean_slope double, max_slope double,"
    " mean_shade double, png binary"
)


def render_hillshade_tiles(pyramid: Layer) -> DataFrame:
    """Return ``valid_cells``, slope statistics in degrees, mean shade and a greyscale ``png`` per non-empty map tile.

    Gradients use Horn's method ("Hill shading and the reflectance map", 1981), in ground metres and across
    tile borders. NoData neighbours take the centre cell's elevation. The light source is in the north-west
    at an altitude of 45 degrees.
    """
    writer = PngWriter(MAP_TILE_SIZE)

    def render_tile(
        zoom: int, tile_x: int, tile_y: int, blocks: list[tuple]
    ) -> Iterator[tuple]:
        dem, neighbours = _TILES.assemble(tile_x, tile_y, blocks)
        is_valid = ~np.isnan(dem.values)
        grid = Grid.map(zoom)
        if not is_valid.any():
            return
        z = {
            offset: np.where(np.isnan(shifted), dem.values, shifted)[is_valid]
            for offset, shifted in neighbours.items()
        }
        # Correct for Mercator scale distortion: cos(latitude) = 1 / cosh(y / EARTH_RADIUS).
        cell_size_m = grid.cell_w / np.cosh(
            grid.centre_y(dem.row + np.nonzero(is_valid)[0]) / EARTH_RADIUS
        )
        west, east = (z[dc, -1] + 2 * z[dc, 0] + z[dc, 1] for dc in (-1, 1))
        north, south = (z[-1, dr] + 2 * z[0, dr] + z[1, dr] for dr in (-1, 1))
        dz_dx = (east - west) / (8 * cell_size_m)
        dz_dy = (north - south) / (8 * cell_size_m)
        gradient_magnitude = np.hypot(dz_dx, dz_dy)
        slopes = np.degrees(np.arctan(gradient_magnitude))
        shades = np.maximum(
            (dz_dx - dz_dy + math.sqrt(2)) / (2 * np.hypot(1, gradient_magnitude)), 0
        )
        pixels = np.zeros((MAP_TILE_SIZE, MAP_TILE_SIZE, 4), np.uint8)
        pixels[is_valid, :3], pixels[is_valid, 3] = np.rint(255 * shades)[:, None], 255
        yield zoom, tile_x, tile_y, len(
            slopes
        ), slopes.mean(), slopes.max(), shades.mean(), writer.encode(pixels, 0, 0)

    tile_blocks = _TILES.gather(pyramid.blocks, by=["zoom"])
    return map_rows(tile_blocks, render_tile, tile_blocks.columns, _RELIEF_SCHEMA)
