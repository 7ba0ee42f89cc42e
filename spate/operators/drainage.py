"""Flow routing and height above nearest drainage (HAND), a flood datum that follows the river gradient.

Depressions are filled to their spill elevation, and every cell then drains to one neighbour. Squares of
blocks are processed independently, and only border data is exchanged between them (Barnes,
"Parallel non-divergent flow accumulation for trillion cell digital elevation models", 2017):

1. Each square receives the distances from its halo cells to the edge of a flat (:mod:`spate.operators.flats`).
2. The cells where flow enters a square form a forest, along which inflows are accumulated.
3. Flow paths that leave a square before becoming a stream are traced through that forest until they reach one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    struct,
    xxhash64,
)

from spate.grid import BLOCK_SIZE, BLOCK_KEY
from spate.kernels.blocks import decode_cell_id_sql
from spate.kernels.flow import FlowDirections, TileIndexes, accumulate_flow, with_ring
from spate.kernels.graph import find_roots
from spate.operators.flats import compute_border_distances
from spate.operators.graph import compute_upstream_totals, with_component
from spate.operators.hollows import with_spill_surface
from spate.operators.neighbourhoods import SQUARE_KEY, BlockHaloSquares, with_square_key
from spate.operators.skew import salted_join
from spate.operators.tasks import map_rows
from spate.runtime import (
    materialize,
    observe,
    get_shuffle_partitions,
    temporary_settings,
)

MIN_STREAM_CELLS = 1000

# Each square is a single row of several megabytes, and a task keeps up to 100 checkpoint rows on the heap.
_BLOCKS_PER_TASK = 2**13


def compute_height_above_drainage(
    blocks: DataFrame, stream_cells: int = MIN_STREAM_CELLS, square_blocks: int = 16
) -> DataFrame:
    """Per valid cell, compute ``upstream_cells`` (including itself), its channel cell and its height ``above_channel``.

    The channel is the first cell on the flow path with at least ``stream_cells`` upstream, or else the path's last cell.
    """
    side = square_blocks * BLOCK_SIZE

    def find_channels(
        square: TileIndexes, onward: np.ndarray, *inflows: np.ndarray
    ) -> tuple:
        accumulation = accumulate_flow(
            onward, square.is_own + square.filled(*inflows, 0)
        )
        return accumulation, find_roots(
            np.where(accumulation >= stream_cells, np.arange(len(onward)), onward)
        )

    def trace_entry_cells(
        square: TileIndexes,
        heights: np.ndarray,
        onward: np.ndarray,
        *inflows: np.ndarray,
    ) -> tuple:
        entries = np.flatnonzero(square.filled(*inflows, 0))
        roots = find_channels(square, onward, *inflows)[1][entries]
        return (
            square.ids(entries),
            square.ids(roots),
            np.where(square.is_own[roots], heights[roots], np.nan),
        )

    def compute_cell_metrics(
        square: TileIndexes,
        heights: np.ndarray,
        onward: np.ndarray,
        *border_arrays: np.ndarray,
    ) -> tuple:
        *inflows, exits, exit_channels, exit_heights = border_arrays
        accumulation, roots = find_channels(square, onward, *inflows)
        channel = np.where(
            square.is_own,
            square.ids(np.arange(len(roots))),
            square.filled(exits, exit_channels, 0),
        )
        datum = np.where(
            square.is_own, heights, square.filled(exits, exit_heights, np.nan)
        )
        cells = np.flatnonzero(square.is_own & ~np.isnan(heights))
        return (
            square.ids(cells),
            accumulation[cells],
            channel[roots[cells]],
            heights[cells] - datum[roots[cells]],
        )

    with temporary_settings(
        blocks.sparkSession,
        {"spark.sql.shuffle.partitions": _get_num_partitions(blocks, square_blocks)},
    ):
        flow_directions = _compute_flow_directions(blocks, square_blocks)
    border_flows = materialize(
        _map_squares_to_cells(
            flow_directions,
            side,
            _compute_border_flows,
            "node bigint, onward bigint, total bigint",
        )
    )
    exits = border_flows.where("total > 0")
    entries = exits.groupBy("node").agg(F.sum("total").alias("total"))
    entries = entries.join(
        border_flows.where("total = 0").select("node", "onward").hint("merge"),
        "node",
        "left",
    )
    squares_with_inflows = _attach_border_rows(
        flow_directions,
        materialize(with_square_key(compute_upstream_totals(entries), "node", side)),
        "node",
        "total",
    )

    entry_paths = materialize(
        _map_squares_to_cells(
            squares_with_inflows,
            side,
            trace_entry_cells,
            "a bigint, b bigint, height double",
        ).drop(*SQUARE_KEY)
    )
    entry_paths = materialize(with_component(entry_paths, "a", entry_paths))
    streams = entry_paths.where("height IS NOT NULL").selectExpr(
        "component", "b AS channel", "height"
    )
    entry_channels = salted_join(
        entry_paths.selectExpr("a AS node", "component"),
        streams,
        ["component"],
        by=["node"],
    )
    squares_with_channels = _attach_border_rows(
        squares_with_inflows,
        exits.join(entry_channels.hint("merge"), "node").withColumnRenamed(
            "node", "exit"
        ),
        "exit",
        "channel",
        "height",
    )
    cells = _map_squares_to_cells(
        squares_with_channels,
        side,
        compute_cell_metrics,
        "cell bigint, upstream_cells bigint, channel bigint, above_channel double",
    )

    def decode_position_sql(name: str) -> list[str]:
        return [
            f"{index} AS {name}_{axis}"
            for axis, index in zip(("col", "row"), decode_cell_id_sql(name))
        ]

    return cells.selectExpr(
        *decode_position_sql("cell"),
        "upstream_cells",
        *decode_position_sql("channel"),
        "above_channel",
    )


def _get_num_partitions(blocks: DataFrame, square_blocks: int) -> int:
    """Return a partition count that bounds the area per task and is at least the session's shuffle partition count."""
    squares = blocks.select(
        xxhash64(*[floor(col(key) / square_blocks) for key in BLOCK_KEY]).alias(
            "square"
        )
    )
    area_in_blocks = (
        observe(squares, approx_count_distinct("square")) * square_blocks**2
    )
    return max(
        get_shuffle_partitions(blocks.sparkSession),
        math.ceil(area_in_blocks / _BLOCKS_PER_TASK),
    )


def _compute_flow_directions(blocks: DataFrame, square_blocks: int) -> DataFrame:
    """Return one row per square with its cell ``heights`` and each cell's downstream neighbour as ``onward``."""
    squares = BlockHaloSquares(square_blocks, halo=1)
    side = square_blocks * BLOCK_SIZE

    def assemble_square(
        square_col: int, square_row: int, block_rows: list[tuple]
    ) -> Iterator[tuple]:
        elevations, surface = (
            squares.assemble(
                square_col,
                square_row,
                [(*block[:2], block[band]) for block in block_rows],
            )
            for band in (2, 3)
        )
        yield with_ring(elevations, BLOCK_SIZE, 1), with_ring(surface, BLOCK_SIZE, 2)

    def route_flow(
        square_col: int,
        square_row: int,
        surface: np.ndarray,
        *border_distances: np.ndarray,
    ) -> Iterator[tuple]:
        directions = FlowDirections(TileIndexes(square_col, square_row, side), surface)
        yield (directions.onward(directions.distances(*border_distances)),)

    grouped_blocks = squares.gather(
        with_spill_surface(blocks, square_blocks), "cells", "surface"
    )
    assembled_squares = materialize(
        map_rows(
            grouped_blocks,
            assemble_square,
            grouped_blocks.columns,
            "heights array<double>, surface array<double>",
            SQUARE_KEY,
        )
    )
    squares_with_distances = _attach_border_rows(
        assembled_squares,
        compute_border_distances(assembled_squares.drop("heights"), side),
        "node",
        "steps",
    )
    return materialize(
        map_rows(
            squares_with_distances,
            route_flow,
            [*SQUARE_KEY, "surface", "node", "steps"],
            "onward array<bigint>",
            [*SQUARE_KEY, "heights"],
        )
    )


def _compute_border_flows(
    square: TileIndexes, heights: np.ndarray, onward: np.ndarray
) -> tuple:
    """Return the halo cells with their ``total`` inflow from this square, and the exit cell of each border cell that drains out."""
    roots = find_roots(onward)
    totals = accumulate_flow(onward, square.is_own) * ~square.is_own
    cells = np.flatnonzero((totals > 0) | square.is_border & ~square.is_own[roots])
    return square.ids(cells), square.ids(roots[cells]), totals[cells]


def _map_squares_to_cells(
    squares: DataFrame, side: int, kernel: Callable[..., tuple], output_schema: str
) -> DataFrame:
    """Apply ``kernel`` to each square and its other columns, and explode the resulting parallel arrays into rows."""

    def apply_kernel(
        square_col: int, square_row: int, *arrays: np.ndarray
    ) -> Iterator[tuple]:
        yield kernel(TileIndexes(square_col, square_row, side), *arrays)

    names, types = zip(*map(str.split, output_schema.split(",")))
    arrays_df = map_rows(
        squares,
        apply_kernel,
        squares.columns,
        ", ".join(map("{} array<{}>".format, names, types)),
        SQUARE_KEY,
    )
    return arrays_df.select(*SQUARE_KEY, inline(arrays_zip(*names)))


def _attach_border_rows(
    squares: DataFrame, border_rows: DataFrame, *columns: str
) -> DataFrame:
    """Collect the given ``columns`` of ``border_rows`` into arrays per square and left-join them to ``squares``."""
    arrays_df = border_rows.groupBy(*SQUARE_KEY).agg(
        collect_list(struct(*columns)).alias("given")
    )
    arrays_df = arrays_df.select(*SQUARE_KEY, *[f"given.{name}" for name in columns])
    return squares.join(arrays_df.hint("merge"), SQUARE_KEY, "left")
