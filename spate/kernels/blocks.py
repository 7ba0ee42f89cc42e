"""Blocks and masks as NumPy arrays. NaN represents NoData throughout the kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from spate.grid import BLOCK_SIZE, CELLS_PER_BLOCK

_INDEX_OFFSET = 2**31


class Raster(NamedTuple):
    """A 2D array of cells, with the grid position of its top-left cell."""

    col: int
    row: int
    values: np.ndarray

    def crop(self, selected: np.ndarray) -> Raster:
        """Crop to the bounding box of the ``selected`` cells. At least one cell must be selected."""
        rows = np.flatnonzero(selected.any(axis=1))
        cols = np.flatnonzero(selected.any(axis=0))
        top, left = int(rows[0]), int(cols[0])
        return Raster(
            self.col + left,
            self.row + top,
            self.values[top : rows[-1] + 1, left : cols[-1] + 1],
        )

    def paste(self, other: Raster) -> None:
        """Copy ``other`` into this raster in place. ``other`` must be within this raster's bounds."""
        top = other.row - self.row
        left = other.col - self.col
        height, width = other.values.shape
        self.values[top : top + height, left : left + width] = other.values

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(block_col, block_row, cells)`` for each block with at least one non-NaN cell."""
        height, width = self.values.shape
        left = self.col // BLOCK_SIZE
        top = self.row // BLOCK_SIZE
        n_cols = (self.col + width - 1) // BLOCK_SIZE - left + 1
        n_rows = (self.row + height - 1) // BLOCK_SIZE - top + 1
        aligned = Raster(
            left * BLOCK_SIZE,
            top * BLOCK_SIZE,
            np.full((n_rows * BLOCK_SIZE, n_cols * BLOCK_SIZE), np.nan),
        )
        aligned.paste(self)
        blocks = (
            aligned.values.reshape(n_rows, BLOCK_SIZE, n_cols, BLOCK_SIZE)
            .swapaxes(1, 2)
            .reshape(n_rows, n_cols, -1)
        )
        for row, col in np.argwhere(~np.isnan(blocks).all(axis=2)).tolist():
            yield left + col, top + row, blocks[row, col]


def elevations(cells: np.ndarray) -> np.ndarray:
    """Cast cell values to float64, replacing non-finite values with NaN."""
    return np.where(np.isfinite(cells), cells, np.nan).astype(np.float64, copy=False)


def unpack_mask(mask: np.ndarray) -> np.ndarray:
    """Unpack a bitmask into 1,024 booleans."""
    return np.unpackbits(
        mask.astype("<i4", copy=False).view(np.uint8), bitorder="little"
    ).view(bool)


def pack_mask(selected: np.ndarray) -> np.ndarray:
    """Pack 1,024 booleans into a bitmask."""
    return np.packbits(selected, bitorder="little").view("<i4")


def expand_masked_cells(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter ``values`` into the cells selected by ``mask`` in a 1,024-cell block, filling the rest with NaN."""
    cells = np.full(CELLS_PER_BLOCK, np.nan)
    cells[unpack_mask(mask)] = values
    return cells


def assemble(
    blocks: Iterable[tuple], left: int, top: int, n_cols: int, n_rows: int
) -> Raster:
    """Mosaic ``(block_col, block_row, cells)`` tuples into a raster whose offset and size are given in blocks."""
    raster = Raster(
        left * BLOCK_SIZE,
        top * BLOCK_SIZE,
        np.full((n_rows * BLOCK_SIZE, n_cols * BLOCK_SIZE), np.nan),
    )
    for block_col, block_row, cells in blocks:
        raster.paste(
            Raster(
                block_col * BLOCK_SIZE,
                block_row * BLOCK_SIZE,
                cells.reshape(BLOCK_SIZE, BLOCK_SIZE),
            )
        )
    raster.values[np.isinf(raster.values)] = np.nan
    return raster


def assemble_masked(masked_blocks: list[tuple]) -> Raster:
    """Mosaic ``(block_col, block_row, mask, cells)`` tuples over their bounding box, with NaN outside the masks."""
    cols = [block[0] for block in masked_blocks]
    rows = [block[1] for block in masked_blocks]
    blocks = (
        (col, row, np.where(unpack_mask(mask), cells, np.nan))
        for col, row, mask, cells in masked_blocks
    )
    return assemble(
        blocks,
        min(cols),
        min(rows),
        max(cols) - min(cols) + 1,
        max(rows) - min(rows) + 1,
    )


def cell_id(col, row):
    """Encode a cell position as a unique id that sorts in row-major order. Accepts numbers, arrays or Columns."""
    return row * (2 * _INDEX_OFFSET) + (col + _INDEX_OFFSET)


def decode_cell_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode cell ids into column and row indices."""
    rows, cols = np.divmod(ids, 2 * _INDEX_OFFSET)
    return cols - _INDEX_OFFSET, rows


def decode_cell_id_sql(id_expr: str) -> tuple[str, str]:
    """Return SQL expressions that decode a cell id into its column and row indices."""
    return (
        f"(({id_expr} & {2 * _INDEX_OFFSET - 1}) - {_INDEX_OFFSET})",
        f"shiftright({id_expr}, 32)",
    )
