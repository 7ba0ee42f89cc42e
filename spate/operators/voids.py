"""Filling small gaps in a layer from their rims inwards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from spate.functions import masks
from spate.grid import BLOCK_SIZE
from spate.kernels.blocks import Raster, unpack_mask
from spate.kernels.graph import label
from spate.operators.neighbourhoods import BlockHaloSquares
from spate.operators.tasks import map_rows

MAX_SMALL_VOID_CELLS = 400


def fill_voids(
    blocks: DataFrame, max_cells: int = MAX_SMALL_VOID_CELLS, square_blocks: int = 16
) -> DataFrame:
    """The cells of all voids of at most ``max_cells``, with their ``fill_round`` and new ``elevation``.

    A void is a set of NoData cells connected through sides or corners. In each fill round, a cell
    with known neighbours takes their mean.

    This takes one shuffle and no iteration. Whether a void is small shows within ``max_cells`` of
    any of its cells, and needs only masks; elevations are needed only as far as filling reaches.
    """
    deepest = (math.isqrt(max_cells) + 1) // 2
    near = BlockHaloSquares(square_blocks, halo=math.ceil((deepest + 1) / BLOCK_SIZE))
    far = BlockHaloSquares(
        square_blocks, halo=math.ceil((max_cells + deepest + 1) / BLOCK_SIZE)
    )

    def fill(square_col: int, square_row: int, seen: list[tuple]) -> Iterator[tuple]:
        ground = near.assemble(
            square_col,
            square_row,
            [(c, r, cells) for c, r, _, cells in seen if cells is not None],
        )
        margin = (far.halo - near.halo) * BLOCK_SIZE
        size = len(ground.values)
        gaps = Raster(
            ground.col - margin,
            ground.row - margin,
            np.ones((size + 2 * margin,) * 2, bool),
        )
        for col, row, valid, _ in seen:
            gaps.paste(
                Raster(
                    col * BLOCK_SIZE,
                    row * BLOCK_SIZE,
                    ~unpack_mask(valid).reshape(BLOCK_SIZE, BLOCK_SIZE),
                )
            )
        voids, count = label(gaps.values, corners=True)
        is_small = np.append(
            np.bincount(voids[gaps.values], minlength=count) <= max_cells, False
        )
        inner = slice(margin + 1, margin + size - 1)
        rows, cols = (index + 1 for index in np.nonzero(is_small[voids[inner, inner]]))
        is_own = np.zeros(ground.values.shape, bool)
        is_own[near.core] = True
        for fill_round, (rows, cols) in enumerate(
            _fill_inwards(ground.values, rows, cols), 1
        ):
            rows, cols = rows[is_own[rows, cols]], cols[is_own[rows, cols]]
            yield fill_round, cols + ground.col, rows + ground.row, ground.values[
                rows, cols
            ]

    with_masks = blocks.withColumn("valid", masks.where("true"))
    gathered = far.gather(
        with_masks, "valid", f"if({far.is_within(near.halo)}, cells, NULL) AS cells"
    )
    outputs = "fill_round int, cell_col array<bigint>, cell_row array<bigint>, elevation array<double>"
    filled = map_rows(gathered, fill, gathered.columns, outputs)
    return filled.select(
        "fill_round", inline(arrays_zip("cell_col", "cell_row", "elevation"))
    )


def _fill_inwards(
    heights: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fill the given cells of ``heights`` in place, yielding those that each fill round reaches."""
    down, across = np.array(
        [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dr or dc]
    ).T
    while True:
        neighbours = heights[rows[:, None] + down, cols[:, None] + across]
        on_rim = ~np.isnan(neighbours).all(axis=1)
        if not on_rim.any():
            return
        heights[rows[on_rim], cols[on_rim]] = np.nanmean(neighbours[on_rim], axis=1)
        yield rows[on_rim], cols[on_rim]
        rows, cols = rows[~on_rim], cols[~on_rim]
