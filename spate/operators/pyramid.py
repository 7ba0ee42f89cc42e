"""Build the lower zoom levels of a map layer by downsampling.

A 32 x 32 block can be downsampled by five zoom levels without reading its neighbours. Each pass therefore
halves every block five times map-side and shuffles only the results, a third of the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    map_from_entries,
    struct,
    xxhash64,
)

from spate.functions.numeric import finite_or_null, is_finite
from spate.grid import BLOCK_SIZE, BLOCK_BITS, BLOCK_KEY
from spate.layer import Layer
from spate.operators.cells import merge_squares_sql, overlay
from spate.operators.columns import compute_once
from spate.operators.skew import spread
from spate.operators.tasks import map_rows
from spate.runtime import materialize

NEAREST = "nearest"
MEAN = "mean"

_ZOOM_BLOCK_KEY = ["zoom", *BLOCK_KEY]


def compute_parent_cells(blocks: DataFrame, method: str) -> DataFrame:
    """Return the valid cells one zoom level lower, each with its count of valid ``children``. Does not shuffle.

    ``NEAREST`` takes the south-east child, even if it is NoData. ``MEAN`` takes the mean of the
    valid children.
    """
    half = BLOCK_SIZE // 2
    children = [
        f"cells[place * 4 - place % {half} * 2 + {offset}]"
        for offset in (0, 1, BLOCK_SIZE, BLOCK_SIZE + 1)
    ]
    names = ("north_west", "north_east", "south_west", "south_east")
    count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in names)
    sum_sql = " + ".join(f"coalesce({name}, 0D)" for name in names)
    elevation_sql = {
        NEAREST: "south_east",
        MEAN: f"try_divide({sum_sql}, {count_sql})",
    }[_validate_method(method)]
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {half * half - 1})) AS place")
        .withColumns(
            {name: finite_or_null(expr(child)) for name, child in zip(names, children)}
        )
        .selectExpr(
            "zoom - 1 AS zoom",
            f"block_col * {half} + place % {half} AS cell_col",
            f"block_row * {half} + place DIV {half} AS cell_row",
            f"{count_sql} AS children",
            f"{elevation_sql} AS elevation",
        )
        .where("elevation IS NOT NULL")
    )


def downsample_blocks(
    blocks: DataFrame,
    zoom: int,
    steps: int,
    method: str,
    bands: Sequence[str] = ("cells",),
    together: Column | None = None,
) -> DataFrame:
    """Return the blocks of the ``steps`` zoom levels (at most five) below ``zoom``, with a ``zoom`` column.

    Within a zoom level, blocks with the same ``together``, an expression over the block key, share a partition.
    """
    if not 1 <= steps <= min(zoom, BLOCK_BITS):
        raise ValueError(f"Cannot make {steps} zooms from zoom {zoom} in one pass.")
    downsample = (
        _downsample_nearest if _validate_method(method) == NEAREST else _downsample_mean
    )
    parts = downsample(blocks, steps, bands).selectExpr(
        "step",
        *[f"shiftright({name}, step) AS {name}" for name in BLOCK_KEY],
        "int(shiftleft(pmod(block_row, shiftleft(1, step)), step) + pmod(block_col, shiftleft(1, step))) AS part",
        *bands,
    )
    partition_key = xxhash64(*BLOCK_KEY) if together is None else together
    grouped = (
        spread(parts.withColumn("unit", partition_key), "step", "unit")
        .groupBy("step", "unit", *BLOCK_KEY)
        .agg(
            *[
                map_from_entries(collect_list(struct("part", band))).alias(band)
                for band in bands
            ]
        )
        .selectExpr(
            "*",
            f"shiftright({BLOCK_SIZE}, step) AS side",
            "shiftleft(1, step) AS across",
        )
    )
    merged_bands = [
        f"{merge_squares_sql(band, 'side', 'across')} AS {band}" for band in bands
    ]
    return grouped.selectExpr(f"{zoom} - step AS zoom", *BLOCK_KEY, *merged_bands)


def plan_downsample_passes(zoom: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(zoom, steps)`` of each :func:`downsample_blocks` call needed to go from ``zoom`` down to 0."""
    for start_zoom in range(zoom, 0, -BLOCK_BITS):
        yield start_zoom, min(start_zoom, BLOCK_BITS)


def build_pyramid(
    blocks: DataFrame,
    zoom: int,
    sink: Callable[[DataFrame, int], None],
    method: str = NEAREST,
) -> None:
    """Call ``sink(blocks, zoom)`` once for every zoom level from ``zoom`` down to 0, including empty levels."""
    sink(blocks, zoom)
    for start_zoom, steps in plan_downsample_passes(zoom):
        downsampled = materialize(downsample_blocks(blocks, start_zoom, steps, method))
        for level in range(start_zoom - 1, start_zoom - steps - 1, -1):
            blocks = downsampled.where(f"zoom = {level}").drop("zoom")
            sink(blocks, level)


def refresh_pyramid(
    stored: Layer, patch: DataFrame, zoom: int, method: str
) -> DataFrame:
    """Return the blocks of a pyramid built with ``method`` that change when ``patch`` is overlaid at ``zoom``.

    Each block has its new ``cells``, its ``old_cells``, and ``changed``, which is null for cells the patch
    does not affect. Only the affected blocks are read, and the result matches a full rebuild.
    """

    def overlay_on_stored(patches: DataFrame) -> DataFrame:
        patches = materialize(patches.withColumnRenamed("cells", "patch"))
        merged = stored.fetch(patches, "left").select(
            *_ZOOM_BLOCK_KEY,
            overlay("patch", "cells").alias("cells"),
            col("cells").cast("array<double>").alias("old_cells"),
            "changed",
        )
        return materialize(merged)

    changes = pass_changes = overlay_on_stored(
        patch.selectExpr(f"{zoom} AS zoom", *BLOCK_KEY, "cells", "cells AS changed")
    )
    for start_zoom, steps in plan_downsample_passes(zoom):
        pass_changes = overlay_on_stored(
            downsample_blocks(
                pass_changes.where(f"zoom = {start_zoom}"),
                start_zoom,
                steps,
                method,
                ["cells", "changed"],
            )
        )
        changes = changes.unionByName(pass_changes)
    return changes


def _downsample_nearest(
    blocks: DataFrame, steps: int, bands: Sequence[str]
) -> DataFrame:
    """Downsample each block to one smaller square per ``step``, taking the south-east cell of each window."""
    side_sql = f"shiftright({BLOCK_SIZE}, step)"
    index_sql = f"(shiftleft(int(n DIV {side_sql}) + 1, step) - 1) * {BLOCK_SIZE} + shiftleft(n % {side_sql} + 1, step) - 1"
    exploded = blocks.select(
        *BLOCK_KEY,
        struct(*bands).alias("fine"),
        expr(f"explode(sequence(1, {steps})) AS step"),
    )
    squares = {
        band: expr(
            f"transform(sequence(0, {side_sql} * {side_sql} - 1), n -> fine.{band}[{index_sql}])"
        )
        for band in bands
    }
    return compute_once(exploded, squares).where(exists(bands[0], is_finite))


def _downsample_mean(blocks: DataFrame, steps: int, bands: Sequence[str]) -> DataFrame:
    """Like :func:`_downsample_nearest`, but each step averages the valid cells of the previous step."""

    def downsample_block(*arrays: np.ndarray) -> Iterator[tuple]:
        squares = np.stack(arrays).reshape(-1, BLOCK_SIZE, BLOCK_SIZE)
        for step in range(1, steps + 1):
            squares = _mean_pool_2x2(squares)
            if np.isfinite(squares[0]).any():
                yield step, *squares.reshape(len(arrays), -1)

    return map_rows(
        blocks,
        downsample_block,
        bands,
        ", ".join(["step int", *(f"{band} array<double>" for band in bands)]),
        BLOCK_KEY,
    )


def _mean_pool_2x2(squares: np.ndarray) -> np.ndarray:
    def sum_pool(values: np.ndarray) -> np.ndarray:
        return (
            values[:, ::2, ::2]
            + values[:, ::2, 1::2]
            + values[:, 1::2, ::2]
            + values[:, 1::2, 1::2]
        )

    is_valid = np.isfinite(squares)
    total = sum_pool(np.where(is_valid, squares.astype(float), 0))
    count = sum_pool(is_valid.astype(int))
    return np.divide(total, count, out=np.full(total.shape, np.nan), where=count > 0)


def _validate_method(method: str) -> str:
    if method not in (NEAREST, MEAN):
        raise ValueError(f"Unknown resampling method {method!r}.")
    return method
