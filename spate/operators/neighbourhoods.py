"""Group a layer into squares with overlapping halos for neighbourhood (focal) operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collate, collect_list, expr

from spate.grid import BLOCK_SIZE, CELLS_PER_BLOCK
from spate.kernels.blocks import Raster, assemble, decode_cell_id_sql
from spate.operators.columns import explode_range
from spate.operators.skew import spread

SQUARE_KEY = ["square_col", "square_row"]

# Flat indices of the cells in a block's first and last rows and columns.
_BORDER_INDICES = np.flatnonzero(
    ~np.pad(np.ones((BLOCK_SIZE - 2, BLOCK_SIZE - 2), bool), 1)
)


def with_square_key(df: DataFrame, cell_id_sql: str, square_size: int) -> DataFrame:
    """Add the key of the square, ``square_size`` cells wide, that contains the cell ``cell_id_sql``."""
    return df.withColumns(
        {
            key: expr(f"floor({index} / {square_size})")
            for key, index in zip(SQUARE_KEY, decode_cell_id_sql(cell_id_sql))
        }
    )


@dataclass(frozen=True)
class BlockHaloSquares:
    """Squares that are ``side`` blocks wide, each padded with ``halo`` blocks on every side."""

    side: int
    halo: int

    @property
    def core(self) -> tuple[slice, slice]:
        """Slices that select the square without its halo from the raster returned by :meth:`assemble`."""
        core_slice = slice(self.halo * BLOCK_SIZE, (self.halo + self.side) * BLOCK_SIZE)
        return core_slice, core_slice

    def scatter(self, blocks: DataFrame) -> DataFrame:
        """Replicate each block to every square whose core or halo contains it, adding the square key."""
        for axis in ("col", "row"):
            first, last = (
                f"floor((block_{axis} + {offset}) / {self.side})"
                for offset in (-self.halo, self.halo)
            )
            blocks = blocks.withColumn(f"square_{axis}", explode_range(first, last))
        return blocks

    def blocks_seen_by(self, df: DataFrame) -> DataFrame:
        """Return the keys of the core and halo blocks of each square in ``df``."""
        keys = df.select(*SQUARE_KEY).distinct()
        for axis in ("col", "row"):
            first = f"square_{axis} * {self.side}"
            keys = keys.withColumn(
                f"block_{axis}",
                explode_range(
                    f"{first} - {self.halo}", f"{first} + {self.side + self.halo - 1}"
                ),
            )
        return keys

    def is_within(self, distance: int) -> str:
        """Return a SQL predicate for whether a scattered block is at most ``distance`` blocks outside its square."""
        return " AND ".join(
            f"block_{axis} - square_{axis} * {self.side} BETWEEN {-distance} AND {self.side - 1 + distance}"
            for axis in ("col", "row")
        )

    def gather(
        self, blocks: DataFrame, *value_exprs: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Collect core and halo ``blocks`` into one row per square, dropping squares with no core block.

        Each block is a struct of its key and the SQL expressions ``value_exprs`` (``cells`` by default).
        ``by`` lists additional grouping columns, such as the zoom level.
        """
        block_sql = f"struct(block_col, block_row, {', '.join(value_exprs) or 'cells'}) AS block"
        scattered = self.scatter(blocks).selectExpr(
            *by, *SQUARE_KEY, block_sql, f"{self.is_within(0)} AS is_own"
        )
        # A collated key forces sort-based aggregation, which buffers one square at a time.
        # Hash aggregation would keep two copies of 128 squares on the heap per task.
        collated_key = collate(F.col("square_col").cast("string"), "UTF8_LCASE").alias(
            "by_sorting"
        )
        return (
            spread(scattered, *by, *SQUARE_KEY)
            .groupBy(*by, *SQUARE_KEY, collated_key)
            .agg(
                collect_list("block").alias("blocks"),
                bool_or("is_own").alias("has_ground"),
            )
            .where("has_ground")
            .drop("has_ground", "by_sorting")
        )

    def assemble(self, square_col: int, square_row: int, blocks: list[tuple]) -> Raster:
        """Assemble a gathered square and its halo into one raster. Runs on executors."""
        width = self.side + 2 * self.halo
        left = square_col * self.side - self.halo
        top = square_row * self.side - self.halo
        return assemble(blocks, left, top, width, width)


@dataclass(frozen=True)
class CellHaloSquares:
    """Squares that are ``side`` blocks wide, with a one-cell halo. Only border cells of halo blocks are shuffled."""

    side: int

    def gather(self, blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`BlockHaloSquares.gather`, but keep only the border cells of halo blocks."""
        squares = BlockHaloSquares(self.side, halo=1)
        border_sql = f"transform(array({', '.join(map(str, _BORDER_INDICES))}), place -> cells[place])"
        return squares.gather(
            blocks, f"if({squares.is_within(0)}, cells, {border_sql})", by=by
        )

    def with_ring(
        self, square_col: int, square_row: int, blocks: list[tuple]
    ) -> Raster:
        """Assemble a gathered square and its one-cell halo into one raster. Runs on executors."""

        def to_full_block(cells: np.ndarray) -> np.ndarray:
            block = np.full(CELLS_PER_BLOCK, np.nan)
            block[_BORDER_INDICES if len(cells) < CELLS_PER_BLOCK else slice(None)] = (
                cells
            )
            return block

        full_blocks = [(col, row, to_full_block(cells)) for col, row, cells in blocks]
        col, row, values = BlockHaloSquares(self.side, halo=1).assemble(
            square_col, square_row, full_blocks
        )
        return Raster(
            col + BLOCK_SIZE - 1,
            row + BLOCK_SIZE - 1,
            values[BLOCK_SIZE - 1 : 1 - BLOCK_SIZE, BLOCK_SIZE - 1 : 1 - BLOCK_SIZE],
        )

    def assemble(
        self, square_col: int, square_row: int, blocks: list[tuple]
    ) -> tuple[Raster, dict[tuple, np.ndarray]]:
        """Return a gathered square and its eight neighbour arrays, keyed by (east, south) offset. Runs on executors."""
        (col, row, values), size = (
            self.with_ring(square_col, square_row, blocks),
            self.side * BLOCK_SIZE,
        )
        offsets = product((-1, 0, 1), repeat=2)
        neighbours = {
            (dx, dy): values[1 + dy :, 1 + dx :][:size, :size] for dx, dy in offsets
        }
        return Raster(col + 1, row + 1, neighbours.pop((0, 0))), neighbours
