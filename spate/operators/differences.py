"""Per-tile comparison of two rasters on the same grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spate.functions.numeric import finite_or_null
from spate.grid import CELLS_PER_BLOCK, TILE_KEY
from spate.layer import Layer
from spate.operators.columns import named_aggregates
from spate.operators.pyramid import downsample_blocks


def diff_tiles(old: Layer, new: Layer, tolerance: float = 0.0) -> DataFrame:
    """Compare ``new`` with ``old`` in each tile (per zoom for pyramids) where either has a valid cell.

    Cells are classified as ``shared``, ``added`` or ``lost``. Shared cells that changed by more than
    ``tolerance`` are ``raised`` or ``lowered``; ``mean_change`` and ``max_gap`` cover all shared cells.
    Blocks are joined one-to-one, and their cells are partially aggregated before the shuffle.
    """
    old_blocks = old.blocks.selectExpr(*old.key, "cells AS old_cells")
    new_blocks = new.blocks.selectExpr(*new.key, "cells AS new_cells")
    return (
        old_blocks.join(new_blocks, old.key, "full")
        .withColumns(old.grid.block_tiles())
        .selectExpr("*", f"explode(sequence(0, {CELLS_PER_BLOCK - 1})) AS place")
        .withColumns(
            {
                side: finite_or_null(expr(f"{side}_cells[place]"))
                for side in ("old", "new")
            }
        )
        .groupBy(*(["zoom"] if old.is_pyramid else []), *TILE_KEY)
        .agg(
            *named_aggregates(
                shared_cells="count(new - old)",
                added_cells="count(new) - count(new - old)",
                lost_cells="count(old) - count(new - old)",
                raised_cells=f"count_if(new - old > {tolerance}D)",
                lowered_cells=f"count_if(old - new > {tolerance}D)",
                mean_change="avg(new - old)",
                max_gap="max(abs(new - old))",
            )
        )
        .where("shared_cells + added_cells + lost_cells > 0")
    )


def find_changed_tiles(old: Layer, new: Layer, tolerance: float = 0.0) -> DataFrame:
    """Filter :func:`diff_tiles` to the tiles in which a cell was added, lost, raised or lowered."""
    return diff_tiles(old, new, tolerance).where(
        "added_cells + lost_cells + raised_cells + lowered_cells > 0"
    )


def audit_pyramid(pyramid: Layer, method: str, tolerance: float = 0.0) -> DataFrame:
    """Use :func:`diff_tiles` to compare each stored zoom with one downsampled from the next finer zoom by ``method``.

    A zoom is checked only if both it and the next finer zoom have blocks.
    """
    zooms = [zoom for zoom in pyramid.zooms if zoom + 1 in pyramid.zooms]
    stored = pyramid.blocks.where(col("zoom").isin(zooms))
    downsampled = [
        downsample_blocks(
            pyramid.blocks.where(f"zoom = {zoom + 1}"), zoom + 1, 1, method
        )
        for zoom in zooms
    ]
    expected = reduce(DataFrame.unionByName, downsampled) if downsampled else stored
    return diff_tiles(Layer.pyramid(stored), Layer.pyramid(expected), tolerance)
