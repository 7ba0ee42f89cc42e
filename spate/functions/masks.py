"""Block bitmasks: arrays of 32 integers, where bit c of element r represents cell (c, r).

A mask is 1/32 the size of its block, so geometries can be joined, unioned and intersected without
shuffling elevation data. These functions take SQL expressions or column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from spate.grid import BLOCK_SIZE


def full_mask() -> Column:
    """Return a mask with every cell set."""
    return expr(f"array_repeat(-1, {BLOCK_SIZE})")


def bit_count_sql(bits: str) -> str:
    """Return SQL that counts the set bits in one row of a mask."""
    return f"bit_count(bigint({bits}) & {2**BLOCK_SIZE - 1})"


def has_cells(mask: str) -> Column:
    """Return whether a mask has at least one cell set."""
    return expr(f"{mask} != array_repeat(0, {BLOCK_SIZE})")


def intersection(left: str, right: str) -> Column:
    """Return the bitwise AND of two masks."""
    return expr(f"zip_with({left}, {right}, (a, b) -> a & b)")


def subtract_mask(mask: str, other: str) -> Column:
    """Clear the cells of ``mask`` that are set in ``other``. A null ``other`` is treated as empty."""
    return expr(
        f"transform({mask}, (bits, line) -> bits & ~coalesce({other}[line], 0))"
    )


def single_cell_mask(cell_index: str) -> Column:
    """Return a mask with only the cell at the row-major ``cell_index`` set."""
    return expr(
        f"transform(sequence(0, {BLOCK_SIZE - 1}), line -> if(line = {cell_index} DIV {BLOCK_SIZE}, shiftleft(1, {cell_index}), 0))"
    )


def count(mask: str) -> Column:
    """Count the cells set in a mask."""
    return expr(
        f"aggregate({mask}, 0L, (cells, bits) -> cells + {bit_count_sql('bits')})"
    )


def select_masked_cells(mask: str, cells: str = "cells") -> Column:
    """Return the cell values selected by a mask in row-major order, including NoData values."""
    row_cells = (
        f"slice({cells}, line * {BLOCK_SIZE} + 1, if(bits = 0, 0, {BLOCK_SIZE}))"
    )
    selected_cells = f"flatten(transform({mask}, (bits, line) -> filter({row_cells}, (z, bit) -> (bits >> bit) & 1 = 1)))"
    return when(expr(mask) == full_mask(), expr(cells)).otherwise(expr(selected_cells))


def where(condition: str, cells: str = "cells") -> Column:
    """Return a mask of the valid cells that satisfy ``condition``, a SQL predicate on the elevation ``z``."""
    flags = f"transform({cells}, (z, place) -> if(abs(z) < double('inf') AND {condition}, shiftleft(1, place), 0))"
    row_bits = f"aggregate(slice(flags, line * {BLOCK_SIZE} + 1, {BLOCK_SIZE}), 0, (bits, bit) -> bits | bit)"
    return expr(
        f"transform(array({flags}), flags -> transform(sequence(0, {BLOCK_SIZE - 1}), line -> {row_bits}))[0]"
    )
