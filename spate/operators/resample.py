"""Bilinear resampling of source grids onto a layer's grid, reprojecting if the CRS differs.

The inputs are *windows*: squares of at most 256 samples per side, plus one column and row of overlap
so that interpolation never needs a second window. Each window is paired with the squares of the target
grid that it overlaps, and the pairs are distributed across tasks. This bounds both the input and output
of each work unit, regardless of the source's size or its resolution relative to the target.

The outputs are *patches*: blocks of the target grid with a ``mask`` of the cells that have an elevation.
A source may produce several patches for one block, but never two elevations for the same cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from spate.functions.projection import GEOGRAPHIC_EPSG, reproject
from spate.grid import BLOCK_SIZE, BLOCK_BITS, BLOCK_KEY, Extent, Grid
from spate.kernels import bilinear
from spate.kernels.blocks import Raster, elevations, pack_mask
from spate.layer import Layer
from spate.operators.columns import compute_once, explode_range
from spate.operators.neighbourhoods import SQUARE_KEY, BlockHaloSquares
from spate.operators.skew import KeyCounts, salted_join, spread, join_packed_rows
from spate.operators.tasks import map_rows
from spate.runtime import materialize

WINDOW_SIDE = 256

# Schemas for source-level metadata and for output patches.
HEADER_SCHEMA = "epsg int, xmin double, ymax double, cell_w double, cell_h double, n_cols int, n_rows int"
PATCH_SCHEMA = (
    "block_col bigint, block_row bigint, mask array<int>, cells array<double>"
)
HEADER_COLUMNS = [field.split()[0] for field in HEADER_SCHEMA.split(",")]
TARGET_KEY = ["across", "down"]

_TARGET_BITS = 9
_TARGETS_PER_PACK = 16
_MAX_LATITUDE = 89.9999
# Tile indices are 32-bit integers.
_MAX_TILES = 2**31 - 2


def source_extent() -> Extent:
    """Return the source's bounding box, computed from the header columns."""
    return Extent(
        *map(expr, ("xmin", "ymax - n_rows * cell_h", "xmin + n_cols * cell_w", "ymax"))
    )


def fits_grid(grid: Grid) -> Column:
    """Check that a row's source lies within the indexable range of ``grid``; a corrupt header can place it anywhere."""
    extent, epsg = source_extent(), col("epsg")
    corners = _to_grid_crs(extent.xmin, extent.ymax, epsg, grid), _to_grid_crs(
        extent.xmax, extent.ymin, epsg, grid
    )
    offsets = [
        offset
        for x, y in corners
        for offset in (
            (x - grid.origin_x) / grid.cell_w,
            (y - grid.origin_y) / grid.cell_h,
        )
    ]
    return greatest(*map(F.abs, offsets)) < lit(float(_MAX_TILES)) * grid.tile_size


def resample(
    windows: DataFrame,
    keys: list[str],
    grid: Grid | Sequence[int],
    block_filter: DataFrame | None = None,
) -> DataFrame:
    """Resample windows into patches, with their source's ``keys``, for cells whose centre has a source elevation.

    ``windows`` must have the header columns, ``window_col``, ``window_row``, ``width`` and ``samples``.
    If ``block_filter`` is given, target squares that contain none of its block keys are skipped.
    ``grid`` may also be a sequence of map zoom levels; ``block_filter`` and the patches then have a ``zoom`` column.
    """
    if not isinstance(grid, Grid):
        return _resample_zooms(windows, keys, grid, block_filter)

    def kernel(
        header: tuple,
        window_col: int,
        window_row: int,
        target: tuple,
        width: int,
        samples: np.ndarray,
    ):
        return resample_window(
            grid,
            header,
            Raster(window_col, window_row, samples.reshape(-1, width)),
            target,
        )

    work_units = _filter_near_blocks(with_targets(windows, grid), block_filter, by=keys)
    input_columns = ["header", "window_col", "window_row", "target", "width", "samples"]
    return map_rows(
        spread(work_units, *keys, "target"), kernel, input_columns, PATCH_SCHEMA, keys
    )


def with_targets(windows: DataFrame, grid: Grid) -> DataFrame:
    """Explode each window into one row per ``target`` it overlaps on ``grid``, and add a ``header`` struct."""
    window_extent = Extent(
        expr("xmin + window_col * cell_w"),
        expr(f"ymax - least(window_row + {WINDOW_SIDE + 1}, n_rows) * cell_h"),
        expr(f"xmin + least(window_col + {WINDOW_SIDE + 1}, n_cols) * cell_w"),
        expr("ymax - window_row * cell_h"),
    )
    valid_extent = Extent(*(when(col("fits"), bound) for bound in window_extent))
    work_units = _explode_targets(
        compute_once(windows, {"fits": fits_grid(grid)}),
        valid_extent,
        col("epsg"),
        grid,
    )
    return work_units.withColumn("header", struct(*HEADER_COLUMNS))


def resample_window(
    grid: Grid, header: tuple, window: Raster, target: tuple
) -> Iterator[tuple]:
    """Yield the patches for one source window and one target. Runs on executors.

    Cells outside the source's extent get no elevation. The extent's left and top edges are inclusive.
    """
    source, (n_cols, n_rows) = Grid(*header[:5]), header[5:]
    cols, rows, xs, ys = _target_centres(grid, target, source.epsg)
    src_cols = (xs - source.origin_x) / source.cell_w - 0.5
    src_rows = (source.origin_y - ys) / source.cell_h - 0.5
    col_mask = (
        (source.origin_x <= xs)
        & (xs < source.edge_x(n_cols))
        & _is_in_window(src_cols, window.col)
    )
    row_mask = (
        (source.edge_y(n_rows) < ys)
        & (ys <= source.origin_y)
        & _is_in_window(src_rows, window.row)
    )
    if col_mask.any() and row_mask.any():
        interpolated = bilinear.interpolate(
            elevations(window.values),
            src_cols[col_mask] - window.col,
            src_rows[row_mask] - window.row,
        )
        yield from _split_into_patches(cols[col_mask], rows[row_mask], interpolated)


def warp(layer: Layer, grid: Grid) -> DataFrame:
    """Resample a whole layer onto ``grid``, returning patches for cells whose centre lies in a valid source cell.

    Interpolation works across block and tile borders. A block may be split over several patches.
    """
    source = layer.grid
    squares = BlockHaloSquares(side=WINDOW_SIDE // BLOCK_SIZE, halo=1)

    def kernel(
        square_col: int, square_row: int, blocks: list[tuple], target: tuple
    ) -> Iterator[tuple]:
        dem = squares.assemble(square_col, square_row, blocks)
        cols, rows, xs, ys = _target_centres(grid, target, source.epsg)
        src_cols = (xs - source.origin_x) / source.cell_w
        src_rows = (source.origin_y - ys) / source.cell_h
        col_mask = src_cols // WINDOW_SIDE == square_col
        row_mask = src_rows // WINDOW_SIDE == square_row
        if col_mask.any() and row_mask.any():
            src_cols = src_cols[col_mask] - dem.col
            src_rows = src_rows[row_mask] - dem.row
            nearest = dem.values[np.ix_(src_rows.astype(int), src_cols.astype(int))]
            interpolated = bilinear.interpolate(
                dem.values, src_cols - 0.5, src_rows - 0.5
            )
            yield from _split_into_patches(
                cols[col_mask],
                rows[row_mask],
                np.where(np.isnan(nearest), np.nan, interpolated),
            )

    left = col("square_col") * WINDOW_SIDE
    top = col("square_row") * WINDOW_SIDE
    square_extent = Extent(
        source.edge_x(left),
        source.edge_y(top + WINDOW_SIDE),
        source.edge_x(left + WINDOW_SIDE),
        source.edge_y(top),
    )
    work_units = _explode_targets(
        squares.gather(layer.blocks), square_extent, lit(source.epsg), grid
    )
    return map_rows(work_units, kernel, [*SQUARE_KEY, "blocks", "target"], PATCH_SCHEMA)


def _resample_zooms(
    windows: DataFrame,
    keys: list[str],
    zooms: Sequence[int],
    block_filter: DataFrame | None,
) -> DataFrame:
    """Resample to several zoom levels, deriving targets from headers alone and shuffling samples once per target batch."""

    def kernel(
        header: tuple,
        window_col: int,
        window_row: int,
        targets: list[tuple],
        width: int,
        samples: np.ndarray,
    ):
        window = Raster(window_col, window_row, samples.reshape(-1, width))
        for zoom, target in targets:
            for patch in resample_window(Grid.map(zoom), header, window, target):
                yield zoom, *patch

    windows = materialize(
        windows.withColumn("window_id", monotonically_increasing_id())
    )
    window_zooms = windows.drop("samples").withColumn("zoom", explode(lit(list(zooms))))
    targets = _filter_near_blocks(
        with_targets(window_zooms, Grid.map(col("zoom"))),
        block_filter,
        "zoom",
        by=["window_id"],
    )
    work_units = join_packed_rows(
        windows.withColumn("header", struct(*HEADER_COLUMNS)).drop(*HEADER_COLUMNS),
        materialize(targets.select("window_id", "zoom", "target")),
        ["window_id"],
        (1, _TARGETS_PER_PACK),
        by=["window_id"],
        counts=(KeyCounts.at_most(1), None),
    )
    input_columns = [
        "header",
        "window_col",
        "window_row",
        "members",
        "width",
        "samples",
    ]
    return map_rows(
        work_units, kernel, input_columns, f"zoom int, {PATCH_SCHEMA}", keys
    )


def _filter_near_blocks(
    work_units: DataFrame, block_filter: DataFrame | None, *keys: str, by: list[str]
) -> DataFrame:
    """Keep work units whose square contains a ``block_filter`` block with the same ``keys``; keep all if it is None."""
    if block_filter is None:
        return work_units
    target_key_exprs = [
        f"{name} >> {_TARGET_BITS - BLOCK_BITS} AS {alias}"
        for name, alias in zip(BLOCK_KEY, TARGET_KEY)
    ]
    return salted_join(
        work_units,
        block_filter.selectExpr(*keys, *target_key_exprs).distinct(),
        [*keys, *TARGET_KEY],
        "left_semi",
        by=by,
    )


def _explode_targets(
    df: DataFrame, extent: Extent, epsg: Column, grid: Grid
) -> DataFrame:
    """Return one row per ``target``: the inclusive cell range where ``extent`` intersects one square of ``grid``."""
    corners = _to_grid_crs(extent.xmin, extent.ymax, epsg, grid), _to_grid_crs(
        extent.xmax, extent.ymin, epsg, grid
    )
    cell_bounds = [
        index for x, y in corners for index in (grid.col_at(x), grid.row_at(y))
    ]
    return (
        df.withColumns(dict(zip(("west", "north", "east", "south"), cell_bounds)))
        .withColumn(
            "across",
            explode_range(f"west >> {_TARGET_BITS}", f"east >> {_TARGET_BITS}"),
        )
        .withColumn(
            "down",
            explode_range(f"north >> {_TARGET_BITS}", f"south >> {_TARGET_BITS}"),
        )
        .selectExpr(
            *df.columns,
            *TARGET_KEY,
            f"""struct(
                greatest(west, across << {_TARGET_BITS}), least(east, ((across + 1) << {_TARGET_BITS}) - 1),
                greatest(north, down << {_TARGET_BITS}), least(south, ((down + 1) << {_TARGET_BITS}) - 1)
            ) AS target""",
        )
    )


def _to_grid_crs(
    x: Column, y: Column, epsg: Column, grid: Grid
) -> tuple[Column, Column]:
    """Reproject a point to the grid's CRS. A grid whose EPSG code is a column is assumed to match the row's CRS."""
    if isinstance(grid.epsg, Column):
        return x, y
    if grid.epsg != GEOGRAPHIC_EPSG:
        y = when(
            epsg == GEOGRAPHIC_EPSG,
            least(greatest(y, lit(-_MAX_LATITUDE)), lit(_MAX_LATITUDE)),
        ).otherwise(y)
    return reproject(x, y, epsg, grid.epsg)


def _target_centres(grid: Grid, target: tuple, epsg: int) -> tuple[np.ndarray, ...]:
    first_col, last_col, first_row, last_row = target
    cols = np.arange(first_col, last_col + 1)
    rows = np.arange(first_row, last_row + 1)
    return (
        cols,
        rows,
        *bilinear.reproject(grid.centre_x(cols), grid.centre_y(rows), grid.epsg, epsg),
    )


def _is_in_window(positions: np.ndarray, first_sample: int) -> np.ndarray:
    """Check whether the first of each position's two neighbouring samples is in this window, excluding its overlap."""
    return np.maximum(positions, 0) // WINDOW_SIDE * WINDOW_SIDE == first_sample


def _split_into_patches(
    cols: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> Iterator[tuple]:
    for block_col, block_row, cells in Raster(
        int(cols[0]), int(rows[0]), values
    ).blocks():
        yield block_col, block_row, pack_mask(~np.isnan(cells)), cells
