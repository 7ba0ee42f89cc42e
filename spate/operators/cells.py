"""Conversions between blocks and cells, and element-wise cell operations.

Cells exist as rows only within a stage: they are exploded in generated code and re-aggregated
before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    struct,
    transform,
    when,
    zip_with,
)

from spate.functions import masks
from spate.functions.numeric import finite_or_null, is_finite
from spate.functions.summary import with_summary
from spate.grid import BLOCK_SIZE, BLOCK_BITS, CELLS_PER_BLOCK, BLOCK_KEY, TILE_KEY
from spate.layer import Layer
from spate.operators.columns import named_aggregates, compute_once
from spate.operators.rasterize import rasterize, union_masks
from spate.operators.tasks import map_rows

_CELL_KEY_EXPRS = [
    f"block_col * {BLOCK_SIZE} + (place & {BLOCK_SIZE - 1}) AS cell_col",
    f"block_row * {BLOCK_SIZE} + (place >> {BLOCK_BITS}) AS cell_row",
]


def explode_all_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per cell, with its index in the block (``place``), key and ``elevation`` (null for NoData)."""
    cells = blocks.selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (place, elevation)"
    )
    return cells.selectExpr("*", *_CELL_KEY_EXPRS).withColumn(
        "elevation", finite_or_null("elevation")
    )


def valid_cells(blocks: DataFrame) -> DataFrame:
    """Like :func:`explode_all_cells`, but excluding NoData."""
    return explode_all_cells(blocks).where("elevation IS NOT NULL")


def explode_mask_positions(pieces: DataFrame) -> DataFrame:
    """Return one row per cell in each ``mask``, including NoData, with ``place``, ``cell_col`` and ``cell_row``."""
    return (
        pieces.selectExpr("*", "posexplode_outer(mask) AS (line, bits)")
        .where("bits != 0")
        .selectExpr("*", f"explode(sequence(0, {BLOCK_SIZE - 1})) AS bit")
        .where("(bits >> bit) & 1 = 1")
        .selectExpr(
            "* EXCEPT (mask, line, bits, bit)", f"(line << {BLOCK_BITS}) | bit AS place"
        )
        .selectExpr("*", *_CELL_KEY_EXPRS)
    )


def explode_masked_cells(pieces: DataFrame) -> DataFrame:
    """Like :func:`valid_cells`, but restricted to the cells in each row's ``mask``."""
    cells = explode_mask_positions(pieces).selectExpr(
        "* EXCEPT (cells)", "double(cells[place]) AS elevation"
    )
    return cells.where(is_finite("elevation"))


def explode_weighted_elevations(pieces: DataFrame, is_uniform_sql: str) -> DataFrame:
    """Like :func:`explode_masked_cells`, but return ``elevation`` rows whose ``weight`` sums to the cell count.

    ``is_uniform_sql`` is a SQL predicate for whether the caller treats all elevations from ``summary.low`` to
    ``summary.high`` identically, for example because all are flooded. A matching block that lies fully inside
    the mask is not exploded into cells: only its min and max are emitted, carrying the weight of all its valid cells.
    """
    is_full_mask = col("mask") == masks.full_mask()
    summarized = (
        pieces
        if "summary" in pieces.columns
        else with_summary(pieces, only=is_full_mask)
    )
    flagged = compute_once(
        summarized,
        {
            "is_summed_up": is_full_mask
            & expr(f"summary.cells = 0 OR ({is_uniform_sql})")
        },
    )
    cell_type = pieces.schema["cells"].dataType.simpleString()
    reduced = flagged.selectExpr(
        "* EXCEPT (mask, cells, summary, is_summed_up)",
        "if(is_summed_up, array(3), mask) AS mask",
        f"if(is_summed_up, cast(array(summary.low, summary.high) AS {cell_type}), cells) AS cells",
        "if(is_summed_up, summary.cells - 1, 1) AS first_weight",
    )
    passthrough_sql = "* EXCEPT (place, cell_col, cell_row, first_weight)"
    return explode_masked_cells(reduced).selectExpr(
        passthrough_sql, "if(place = 0, first_weight, 1) AS weight"
    )


def with_block_key(cells: DataFrame) -> DataFrame:
    """Add ``block_col``, ``block_row`` and ``place`` to rows that have a cell key."""
    return cells.selectExpr(
        "*",
        f"cell_col >> {BLOCK_BITS} AS block_col",
        f"cell_row >> {BLOCK_BITS} AS block_row",
        f"int((cell_row & {BLOCK_SIZE - 1}) * {BLOCK_SIZE} + (cell_col & {BLOCK_SIZE - 1})) AS place",
    )


def to_blocks(cells: DataFrame) -> DataFrame:
    """Pack rows of cell key and ``elevation`` into blocks, filling missing cells with NoData."""

    def scatter(indices: np.ndarray, elevations: np.ndarray) -> Iterator[tuple]:
        block = np.full(CELLS_PER_BLOCK, np.nan)
        block[indices] = elevations
        yield (block,)

    cell_list = collect_list(struct("place", "elevation")).alias("given")
    grouped = with_block_key(cells).groupBy(*BLOCK_KEY).agg(cell_list)
    cell_arrays = grouped.select(*BLOCK_KEY, "given.place", "given.elevation")
    return map_rows(
        cell_arrays, scatter, ["place", "elevation"], "cells array<double>", BLOCK_KEY
    )


def merge_squares_sql(parts: str, side: int | str, parts_per_side: int | str) -> str:
    """Build SQL that merges ``parts_per_side`` x ``parts_per_side`` arrays of ``side`` x ``side`` into one square array.

    ``parts`` maps each array's row-major position to its values. Missing parts are filled with nulls.
    """
    part_sql = f"try_element_at({parts}, int(n DIV {parts_per_side} DIV {side}) * {parts_per_side} + n % {parts_per_side})"
    slice_sql = (
        f"slice({part_sql}, int(n DIV {parts_per_side} % {side}) * {side} + 1, {side})"
    )
    indices_sql = f"sequence(0, {parts_per_side} * {parts_per_side} * {side} - 1)"
    return f"flatten(transform({indices_sql}, n -> coalesce({slice_sql}, array_repeat(NULL, {side}))))"


def georeference_cells(layer: Layer) -> DataFrame:
    """Return a layer's valid cells with their tile key and the ``x`` and ``y`` of their centre."""
    grid = layer.grid
    centre = {"x": grid.centre_x(col("cell_col")), "y": grid.centre_y(col("cell_row"))}
    return valid_cells(layer.blocks).withColumns(grid.cell_tiles() | centre)


def map_cells(blocks: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``func`` to the elevation of every valid cell, without a shuffle. NoData becomes null."""
    return blocks.withColumn(
        "cells",
        transform("cells", lambda z: when(is_finite(z), func(z.cast("double")))),
    )


def overlay(top: str, bottom: str) -> Column:
    """Return the cells of block ``top``, filling its NoData from ``bottom``. Either block may be null."""
    top, bottom = (coalesce(name, array()) for name in (top, bottom))
    return zip_with(
        top,
        bottom,
        lambda upper, lower: coalesce(finite_or_null(upper), finite_or_null(lower)),
    )


def clip(layer: Layer, zones: DataFrame) -> DataFrame:
    """Set cells outside all zones to null, and count the ``kept_cells`` of each block."""
    merged_masks = union_masks(
        rasterize(zones, ["zone_id"], layer.grid, layer.extent), []
    )
    keep_cell_sql = f"(mask[place >> {BLOCK_BITS}] >> (place & {BLOCK_SIZE - 1})) & 1 = 1 AND abs(z) < double('inf')"
    return (
        layer.blocks.join(merged_masks.hint("merge"), BLOCK_KEY, "left")
        .selectExpr(
            *BLOCK_KEY,
            f"transform(cells, (z, place) -> if({keep_cell_sql}, double(z), NULL)) AS cells",
        )
        .selectExpr("*", "bigint(size(array_compact(cells))) AS kept_cells")
    )


def elevation_aggregates() -> list[Column]:
    """Return aggregate expressions for the valid cell count and the min, max and mean elevation."""
    return named_aggregates(
        valid_cells="count(elevation)",
        min_elevation="min(elevation)",
        max_elevation="max(elevation)",
        mean_elevation="avg(elevation)",
    )


def summarize_tiles(layer: Layer) -> DataFrame:
    """Compute :func:`elevation_aggregates` for each tile with a valid cell, per zoom level for a pyramid."""
    tile_key = ["zoom", *TILE_KEY] if layer.is_pyramid else TILE_KEY
    cells = valid_cells(layer.blocks.withColumns(layer.grid.block_tiles()))
    return cells.groupBy(*tile_key).agg(*elevation_aggregates())


def compute_tile_ranges(layer: Layer) -> DataFrame:
    """Like :func:`summarize_tiles`, but without the mean and computed from block summaries only."""
    return (
        layer.summaries()
        .withColumns(layer.grid.block_tiles())
        .groupBy(*layer.key[:-2], *TILE_KEY)
        .agg(
            *named_aggregates(
                valid_cells="sum(summary.cells)",
                min_elevation="min(summary.low)",
                max_elevation="max(summary.high)",
            )
        )
        .where("valid_cells > 0")
    )
