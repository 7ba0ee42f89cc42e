"""Estimate the vertical offset and tilt of each survey sheet relative to the stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from spate.functions.numeric import is_finite, zero_if_below
from spate.functions.projection import reproject
from spate.grid import BLOCK_SIZE, BLOCK_BITS, Grid
from spate.layer import Layer
from spate.operators.columns import named_aggregates, compute_once, explode_range
from spate.operators.resample import fits_grid
from spate.operators.sheets import split_sheets_into_windows
from spate.operators.skew import salted_join, spread
from spate.runtime import materialize

_NOISE_TOLERANCE = 1e-7
_WINDOW_KEY = ["sheet_id", "window_col", "window_row"]


def fit_sheet_bias(sheets: DataFrame, layer: Layer) -> DataFrame:
    """Fit a least-squares plane to the differences between each usable sheet's samples and the layer.

    ``bias`` is the plane's height at the centroid of the ``pairs``, and ``tilt_col`` and ``tilt_row`` are
    its slopes per sample. These and ``rmse`` are null if the pairs are collinear. Both passes are plain
    aggregations, so a large sheet is distributed across tasks; the second keeps small residuals accurate.
    """
    window_blocks = materialize(_join_windows_to_blocks(sheets, layer))
    moments = (
        _compute_sample_differences(window_blocks, layer.grid)
        .groupBy("sheet_id")
        .agg(
            *named_aggregates(
                bias="avg(difference)",
                mean_col="avg(col)",
                mean_row="avg(row)",
                cc="var_pop(col)",
                rr="var_pop(row)",
                cr="covar_pop(col, row)",
                cd="covar_pop(col, difference)",
                rd="covar_pop(row, difference)",
                first="min(row * n_cols + col)",
                last="max(row * n_cols + col)",
            )
        )
    )
    planes = moments.selectExpr(
        "* EXCEPT (cc, rr, cr, cd, rd)",
        "try_divide(cd * rr - rd * cr, cc * rr - cr * cr) AS tilt_col",
        "try_divide(rd * cc - cd * cr, cc * rr - cr * cr) AS tilt_row",
    )
    residual = (
        "difference - bias - tilt_col * (col - mean_col) - tilt_row * (row - mean_row)"
    )
    # Exact integer test for whether a pair lies off the line through the first and last pairs.
    is_non_collinear = (
        "(col - first % n_cols) * (last DIV n_cols - first DIV n_cols)"
        " != (row - first DIV n_cols) * (last % n_cols - first % n_cols)"
    )
    result_exprs = {name: f"first({name})" for name in ("bias", "tilt_col", "tilt_row")}
    result_exprs["rmse"] = "sqrt(avg(residual * residual))"
    fits = (
        _compute_sample_differences(
            salted_join(window_blocks, planes, ["sheet_id"], by=_WINDOW_KEY), layer.grid
        )
        .withColumn("residual", expr(residual))
        .groupBy("sheet_id")
        .agg(
            *named_aggregates(
                pairs="count(*)",
                spans_plane=f"bool_or({is_non_collinear})",
                **result_exprs,
            )
        )
    )
    return (
        sheets.select("sheet_id")
        .join(fits, "sheet_id", "left")
        .select(
            "sheet_id",
            coalesce("pairs", lit(0)).alias("pairs"),
            *[
                when(F.col("spans_plane"), zero_if_below(name, _NOISE_TOLERANCE)).alias(
                    name
                )
                for name in result_exprs
            ],
        )
    )


def _join_windows_to_blocks(sheets: DataFrame, layer: Layer) -> DataFrame:
    """Split the sheets into small windows and join each to every layer block that its samples may fall in."""
    windows = spread(
        split_sheets_into_windows(
            sheets.where(fits_grid(layer.grid)), side=BLOCK_SIZE, overlap=0
        ).drop("surveyed_at"),
        *_WINDOW_KEY,
    )
    corners = {
        **_containing_cell_columns(layer.grid, "window_col", "window_row", "first"),
        **_containing_cell_columns(
            layer.grid,
            "window_col + width - 1",
            "window_row + size(samples) DIV width - 1",
            "last",
        ),
    }
    block_requests = windows.withColumns(corners)
    for axis in ("col", "row"):
        block_requests = block_requests.withColumn(
            f"block_{axis}",
            explode_range(
                f"first_{axis} >> {BLOCK_BITS}", f"last_{axis} >> {BLOCK_BITS}"
            ),
        )
    return layer.fetch(block_requests.drop(*corners))


def _compute_sample_differences(window_blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return ``col``, ``row`` and ``difference`` for each valid sample that falls in a valid cell of the joined block."""
    samples = (
        window_blocks.selectExpr(
            "* EXCEPT (samples)", "posexplode(samples) AS (position, sample)"
        )
        .where("sample IS NOT NULL")
        .selectExpr(
            "*",
            "bigint(window_col + position % width) AS col",
            "window_row + position DIV width AS row",
        )
    )
    cell_index = f"int((cell_row & {BLOCK_SIZE - 1}) * {BLOCK_SIZE} + (cell_col & {BLOCK_SIZE - 1}))"
    return (
        compute_once(samples, _containing_cell_columns(grid, "col", "row", "cell"))
        .where(
            f"cell_col >> {BLOCK_BITS} = block_col AND cell_row >> {BLOCK_BITS} = block_row"
        )
        .selectExpr("*", f"sample - cells[{cell_index}] AS difference")
        .where(is_finite("difference"))
    )


def _containing_cell_columns(grid: Grid, col: str, row: str, prefix: str) -> dict:
    """Return ``<prefix>_col`` and ``<prefix>_row`` columns for the ``grid`` cell containing a sheet sample's centre."""
    centre = expr(f"xmin + ({col} + 0.5D) * cell_w"), expr(
        f"ymax - ({row} + 0.5D) * cell_h"
    )
    x, y = reproject(*centre, F.col("epsg"), grid.epsg)
    return {f"{prefix}_col": grid.col_at(x), f"{prefix}_row": grid.row_at(y)}
