"""Remove spikes and pits: single cells far above or below all their neighbours, which distort ranges and datums."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from spate.grid import BLOCK_SIZE, CELL_KEY
from spate.kernels.blocks import Raster
from spate.operators.neighbourhoods import CellHaloSquares
from spate.operators.tasks import map_rows

SPIKE_THRESHOLD = 1.5

_SQUARES = CellHaloSquares(side=16)
_MIN_NEIGHBOURS = 3
_CLEANED_SCHEMA = (
    "block_col bigint, block_row bigint, cells array<double>, spikes bigint, pits bigint,"
    " replaced array<struct<place: int, old_elevation: double>>"
)


def despike(blocks: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return each non-empty block despiked, with its ``spikes`` and ``pits`` counts and the ``replaced`` cells.

    A cell with three or more valid neighbours is replaced by their median if it is more than ``threshold`` above
    or below all of them. Comparisons always use the original values, and extend across block boundaries.
    """

    def despike_square(
        square_col: int, square_row: int, square_data: list[tuple]
    ) -> Iterator[tuple]:
        dem, neighbours_by_offset = _SQUARES.assemble(
            square_col, square_row, square_data
        )
        elevations = dem.values
        neighbours = neighbours_by_offset.values()
        has_enough_neighbours = (
            sum(~np.isnan(neighbour) for neighbour in neighbours) >= _MIN_NEIGHBOURS
        )
        is_outlier = (elevations - reduce(np.fmax, neighbours) > threshold) | (
            reduce(np.fmin, neighbours) - elevations > threshold
        )
        outliers = np.nonzero(has_enough_neighbours & is_outlier)
        cleaned = elevations.copy()
        if len(outliers[0]):
            cleaned[outliers] = np.nanmedian(
                [neighbour[outliers] for neighbour in neighbours], axis=0
            )
        for (*key, old), (*_, new) in zip(
            dem.blocks(), Raster(dem.col, dem.row, cleaned).blocks()
        ):
            spikes, pits = (
                np.flatnonzero(old > new).tolist(),
                np.flatnonzero(old < new).tolist(),
            )
            yield *key, new, len(spikes), len(pits), [
                (index, old[index]) for index in spikes + pits
            ]

    squares_df = _SQUARES.gather(blocks)
    return map_rows(squares_df, despike_square, squares_df.columns, _CLEANED_SCHEMA)


def explode_replaced_cells(despiked_df: DataFrame) -> DataFrame:
    """Return one row per cell that :func:`despike` changed, with its ``old_elevation`` and ``new_elevation``."""
    index_exprs = (
        f"block_col * {BLOCK_SIZE} + place % {BLOCK_SIZE}",
        f"block_row * {BLOCK_SIZE} + place DIV {BLOCK_SIZE}",
    )
    key_exprs = [f"{expr} AS {name}" for expr, name in zip(index_exprs, CELL_KEY)]
    cells = despiked_df.selectExpr("*", "inline(replaced)")
    return cells.selectExpr(
        *key_exprs, "old_elevation", "cells[place] AS new_elevation"
    )
