"""Raster grids: cell georeferencing and the grouping of cells into blocks and tiles.

Column indices increase eastwards and row indices southwards from a grid's top-left origin, and are
unbounded in every direction. Cells are stored and shuffled in *blocks* of 32 x 32. *Tiles* are the larger,
user-facing unit: 512 cells per side on a base grid and 256 on a map grid.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, floor

from spate.functions.projection import (
    GEOGRAPHIC_EPSG,
    MERCATOR_HALF_EXTENT,
    MERCATOR_EPSG,
)

BLOCK_BITS = 5
BLOCK_SIZE = 1 << BLOCK_BITS
CELLS_PER_BLOCK = BLOCK_SIZE * BLOCK_SIZE
BASE_TILE_SIZE = 512
MAP_TILE_SIZE = 256
MAX_ZOOM = 30
# The catalog stores regions of 512 x 512 blocks (about 1 GB of 32-bit cells), so 100 TB of data is 100,000 regions.
REGION_BITS = 9

BLOCK_KEY = ["block_col", "block_row"]
CELL_KEY = ["cell_col", "cell_row"]
TILE_KEY = ["tile_col", "tile_row"]
MAP_TILE_KEY = ["zoom", "tile_x", "tile_y"]

# Relative tolerance: source cells may be this much smaller than a zoom level's cells and still match that level.
_ZOOM_TOLERANCE = 1e-9


class Extent(NamedTuple):
    """A bounding box in a grid's CRS. Bounds are numbers, or Columns if they vary by row."""

    xmin: float | Column
    ymin: float | Column
    xmax: float | Column
    ymax: float | Column


@dataclass(frozen=True)
class Grid:
    """A north-up raster grid. Fields may be Columns, so that each row can have its own zoom level."""

    epsg: int | Column
    origin_x: float | Column
    origin_y: float | Column
    cell_w: float | Column
    cell_h: float | Column
    tile_size: int | Column = BASE_TILE_SIZE

    @classmethod
    def floating(cls, xmin: float, ymax: float, cell_w: float, cell_h: float) -> Grid:
        """Create a base grid, in degrees, with its origin at the top-left corner of the data."""
        return cls(GEOGRAPHIC_EPSG, xmin, ymax, cell_w, cell_h, BASE_TILE_SIZE)

    @classmethod
    def map(cls, zoom: int | Column) -> Grid:
        """Create the global Web Mercator grid with ``2 ** zoom`` tiles per axis."""
        cell_size = 2 * MERCATOR_HALF_EXTENT / (MAP_TILE_SIZE * 2.0**zoom)
        return cls(
            MERCATOR_EPSG,
            -MERCATOR_HALF_EXTENT,
            MERCATOR_HALF_EXTENT,
            cell_size,
            cell_size,
            MAP_TILE_SIZE,
        )

    def centre_x(self, col):
        """Return the x coordinate of a column's cell centres. Accepts a number, array or Column."""
        return self.origin_x + (col + 0.5) * self.cell_w

    def centre_y(self, row):
        """Return the y coordinate of a row's cell centres. Accepts a number, array or Column."""
        return self.origin_y - (row + 0.5) * self.cell_h

    def edge_x(self, col):
        """Return the x coordinate of a column's west edge. Accepts a number, array or Column."""
        return self.origin_x + col * self.cell_w

    def edge_y(self, row):
        """Return the y coordinate of a row's north edge. Accepts a number, array or Column."""
        return self.origin_y - row * self.cell_h

    def col_at(self, x: Column) -> Column:
        """Return the index of the column containing ``x``. Boundary points belong to the column to the east."""
        return floor((x - self.origin_x) / self.cell_w)

    def row_at(self, y: Column) -> Column:
        """Return the index of the row containing ``y``. Boundary points belong to the row to the south."""
        return floor((self.origin_y - y) / self.cell_h)

    def first_col_from(self, x: Column) -> Column:
        """Return the first column whose centre is at or east of ``x``. Exact even when ``x`` is a cell centre."""
        col = self.col_at(x)
        return col + (self.centre_x(col) < x).cast("int")

    def first_row_from(self, y: Column) -> Column:
        """Return the first row whose centre is at or south of ``y``. Exact even when ``y`` is a cell centre."""
        row = self.row_at(y)
        return row + (self.centre_y(row) > y).cast("int")

    def tile_of(self, index: Column) -> Column:
        """Convert a cell column or row index to the corresponding tile index."""
        return floor(index / self.tile_size).cast("int")

    def cell_tiles(self) -> dict[str, Column]:
        """Derive ``tile_col`` and ``tile_row`` from the cell key columns."""
        return {
            tile: self.tile_of(F.col(cell)) for tile, cell in zip(TILE_KEY, CELL_KEY)
        }

    def block_tiles(self) -> dict[str, Column]:
        """Derive ``tile_col`` and ``tile_row`` from the block key columns."""
        if self.tile_size % BLOCK_SIZE:
            raise ValueError(
                f"Tile size {self.tile_size} is not a multiple of {BLOCK_SIZE}."
            )
        return {
            tile: self.tile_of(F.col(block) * BLOCK_SIZE)
            for tile, block in zip(TILE_KEY, BLOCK_KEY)
        }

    def of_tiles(self) -> Grid:
        """Return a coarser grid with one cell per tile of this grid."""
        size = self.tile_size
        return replace(
            self, cell_w=self.cell_w * size, cell_h=self.cell_h * size, tile_size=1
        )

    def tile_extent(self, tile_col: Column, tile_row: Column) -> Extent:
        """Return the bounding box of a tile."""
        tile_grid = self.of_tiles()
        xmin = tile_grid.edge_x(tile_col)
        ymax = tile_grid.edge_y(tile_row)
        return Extent(xmin, ymax - tile_grid.cell_h, xmin + tile_grid.cell_w, ymax)


def native_zoom(cell_size: Column) -> Column:
    """Return the coarsest zoom level that preserves a source resolution of ``cell_size`` metres."""
    coarser_zooms = F.filter(
        expr(f"sequence(0, {MAX_ZOOM - 1})"),
        lambda zoom: Grid.map(zoom).cell_w > cell_size * (1 + _ZOOM_TOLERANCE),
    )
    return array_size(coarser_zooms)


def has_valid_zoom() -> Column:
    """Return whether a row's ``zoom`` is within the supported range."""
    return expr(f"coalesce(zoom BETWEEN 0 AND {MAX_ZOOM}, false)")


def has_valid_map_tile_key() -> Column:
    """Return whether a row's ``zoom``, ``tile_x`` and ``tile_y`` identify a valid map tile."""
    in_bounds = (
        "coalesce(shiftright(tile_x, zoom) = 0 AND shiftright(tile_y, zoom) = 0, false)"
    )
    return has_valid_zoom() & expr(in_bounds)
