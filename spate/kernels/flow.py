"""Flow directions and flow accumulation within one square tile of a depression-filled DEM.

Arrays cover the tile plus a one-cell halo in row-major order, and cells are identified by their flat
index. A ``downstream`` array gives the cell that each cell drains to; outlets and halo cells point to themselves.
"""

from __future__ import annotations

import numpy as np

from spate.kernels.blocks import Raster, cell_id, decode_cell_ids


class TileIndexes:
    """Flat indexing for the cells of a tile and its halo."""

    def __init__(self, tile_col: int, tile_row: int, side: int):
        self.width = side + 2
        self.left = tile_col * side - 1
        self.top = tile_row * side - 1
        self.is_own = np.pad(np.ones((side, side), bool), 1).ravel()
        self.is_border = (
            self.is_own & ~np.pad(np.ones((side - 2, side - 2), bool), 2).ravel()
        )
        # Offsets to the north, west, east and south neighbours. Ties are broken in this order.
        self.steps = np.array([-self.width, -1, 1, self.width])

    def ids(self, cells: np.ndarray) -> np.ndarray:
        """Convert flat indexes to global cell ids."""
        return cell_id(cells % self.width + self.left, cells // self.width + self.top)

    def filled(
        self, ids: np.ndarray | None, values: np.ndarray | None, fill_value: float
    ) -> np.ndarray:
        """Return an array with ``values`` at the given cell ``ids``, if any, and ``fill_value`` elsewhere."""
        array = np.full(len(self.is_own), fill_value)
        if ids is not None:
            cols, rows = decode_cell_ids(ids)
            array[(rows - self.top) * self.width + cols - self.left] = values
        return array


class FlowDirections:
    """Flow directions that can be derived locally from a tile's filled surface, given with a two-cell halo.

    A cell drains to its lowest neighbour if that is lower. Otherwise it is an outlet if it is adjacent to
    NoData. The remaining cells are *flat*, and drain along a shortest level path to a non-flat cell.
    """

    def __init__(self, tile: TileIndexes, padded: np.ndarray):
        padded = padded.reshape(tile.width + 2, -1)
        neighbour_z = np.stack(
            [padded[:-2, 1:-1], padded[1:-1, :-2], padded[1:-1, 2:], padded[2:, 1:-1]]
        ).reshape(4, -1)
        self.square = tile
        self.surface = padded[1:-1, 1:-1].ravel()
        is_nodata = np.isnan(neighbour_z)
        neighbour_z = np.where(is_nodata, np.inf, neighbour_z)
        has_lower = neighbour_z.min(axis=0) < self.surface
        self.is_flat = ~has_lower & ~is_nodata.any(axis=0) & ~np.isnan(self.surface)
        self._descent = np.where(
            has_lower & tile.is_own, tile.steps[neighbour_z.argmin(axis=0)], 0
        )

    def distances(
        self,
        halo_ids: np.ndarray | None = None,
        halo_distances: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute each cell's distance in steps to its flat's outlet, given any known distances of flat halo cells."""
        distances = np.where(
            self.is_flat, self.square.filled(halo_ids, halo_distances, np.inf), 0
        )
        is_tile_flat = self.is_flat & self.square.is_own
        cells = np.flatnonzero(is_tile_flat)
        while len(cells):
            shortest = self._beside(cells, distances).min(axis=1) + 1
            is_shorter = shortest < distances[cells]
            distances[cells[is_shorter]] = shortest[is_shorter]
            cells = np.unique(cells[is_shorter, None] + self.square.steps)
            cells = cells[is_tile_flat[cells]]
        return distances

    def onward(self, distances: np.ndarray) -> np.ndarray:
        """Return the downstream cell of each cell, given the final :meth:`distances`."""
        downstream = np.arange(len(distances)) + self._descent
        cells = np.flatnonzero(self.is_flat & self.square.is_own)
        downstream[cells] += self.square.steps[
            self._beside(cells, distances).argmin(axis=1)
        ]
        return downstream

    def _beside(self, cells: np.ndarray, distances: np.ndarray) -> np.ndarray:
        neighbours = cells[:, None] + self.square.steps
        return np.where(
            self.surface[neighbours] == self.surface[cells, None],
            distances[neighbours],
            np.inf,
        )


def accumulate_flow(downstream: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the ``weights`` of each cell and all cells upstream of it, using pointer jumping."""
    totals = weights.astype(np.int64)
    jump = np.where(downstream == np.arange(len(downstream)), -1, downstream)
    cells = np.flatnonzero(jump >= 0)
    while len(cells):
        np.add.at(totals, jump[cells], totals[cells])
        jump[cells] = jump[jump[cells]]
        cells = cells[jump[cells] >= 0]
    return totals


def with_ring(raster: Raster, margin: int, halo: int) -> np.ndarray:
    """Crop a tile raster's padding from ``margin`` cells to ``halo`` cells and return the flattened values."""
    return raster.values[
        margin - halo : halo - margin, margin - halo : halo - margin
    ].ravel()
