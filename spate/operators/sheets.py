"""Validate and resample survey sheets: raw elevation grids, one per row, each with its own header and NoData value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import ArrayType

from spate.functions.projection import GEOGRAPHIC_EPSG, MERCATOR_EPSG
from spate.grid import Grid
from spate.operators.mosaic import dated_source
from spate.operators.resample import HEADER_COLUMNS, WINDOW_SIDE, fits_grid, resample

_VALIDATION_ERROR_SQL = f"""
    CASE WHEN (epsg IN ({GEOGRAPHIC_EPSG}, {MERCATOR_EPSG})) IS NOT TRUE THEN 'unsupported coordinate system'
         WHEN (abs(xmin) < double('inf') AND abs(ymax) < double('inf')) IS NOT TRUE THEN 'no finite corner'
         WHEN (cell_w > 0 AND cell_h > 0 AND greatest(cell_w, cell_h) < double('inf')) IS NOT TRUE
             THEN 'no positive cell size'
         WHEN (n_cols > 0 AND n_rows > 0) IS NOT TRUE THEN 'no positive number of columns and rows'
         WHEN (array_size(cells) = bigint(n_cols) * n_rows) IS NOT TRUE THEN 'samples do not match the header'
    END
"""


def get_valid_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets with a valid header, deduplicated by ``sheet_id``."""
    return sheets.where(f"({_VALIDATION_ERROR_SQL}) IS NULL").dropDuplicates(
        ["sheet_id"]
    )


def get_invalid_sheets(sheets: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Return deduplicated invalid sheets with their ``problem``, including any too far out of bounds for ``grid``."""
    validation_error = expr(_VALIDATION_ERROR_SQL)
    if grid is not None:
        validation_error = coalesce(
            validation_error, when(~fits_grid(grid), "too far off the map")
        )
    return (
        sheets.withColumn("problem", validation_error)
        .where("problem IS NOT NULL")
        .dropDuplicates(["sheet_id"])
    )


def normalize_sheets(sheets: DataFrame) -> DataFrame:
    """Deduplicate sheets, replace NoData with null and add summary statistics; ``cells`` is null if not ``usable``."""
    return (
        sheets.dropDuplicates(["sheet_id"])
        .selectExpr("*", f"({_VALIDATION_ERROR_SQL}) IS NULL AS usable")
        .select(
            "sheet_id",
            "usable",
            when(col("usable"), _nodata_to_null("cells")).alias("cells"),
        )
        .selectExpr("*", "bigint(array_size(array_compact(cells))) AS valid_cells")
        .selectExpr(
            "*",
            "array_size(cells) - valid_cells AS nodata_cells",
            "array_min(cells) AS min_elevation",
            "array_max(cells) AS max_elevation",
        )
    )


def split_sheets_into_windows(
    sheets: DataFrame, side: int = WINDOW_SIDE, overlap: int = 1
) -> DataFrame:
    """Split valid sheets into windows with a stride of ``side`` samples and ``overlap`` extra shared samples."""
    width_sql = f"least({side + overlap}, n_cols - left)"
    row_indices_sql = f"sequence(top, least(top + {side + overlap}, n_rows) - 1)"
    samples_sql = f"flatten(transform({row_indices_sql}, line -> slice(cells, line * n_cols + left + 1, {width_sql})))"
    window_sql = f"struct(left AS window_col, top AS window_row, {width_sql} AS width, {samples_sql} AS samples)"
    # Build all windows before exploding them, so that no row carries a copy of the whole sheet.
    all_windows_sql = f"""
        flatten(transform(sequence(0, n_rows - 1, {side}), top ->
            transform(sequence(0, n_cols - 1, {side}), left -> {window_sql})))
    """
    windows = sheets.selectExpr(
        "sheet_id",
        "surveyed_at",
        *HEADER_COLUMNS,
        "nodata",
        f"inline({all_windows_sql})",
    )
    return windows.withColumn("samples", _nodata_to_null("samples")).drop("nodata")


def resample_sheets(
    sheets: DataFrame, grid: Grid | Sequence[int], near: DataFrame | None = None
) -> DataFrame:
    """Resample valid sheets onto ``grid``, optionally only ``near`` given blocks; ``source`` is each patch's sheet.

    ``grid`` may be several map zoom levels, as in :func:`resample`. Samples are shuffled in their input data type.
    """
    input_typed_samples = col("samples").cast(
        ArrayType(sheets.schema["cells"].dataType.elementType)
    )
    windows = split_sheets_into_windows(sheets).withColumn(
        "samples", input_typed_samples
    )
    patches = resample(windows, ["sheet_id", "surveyed_at"], grid, near)
    return patches.withColumn(
        "source", dated_source("unix_micros(surveyed_at)", sheet_id="sheet_id")
    )


def _nodata_to_null(samples_col: str) -> Column:
    is_valid = "abs(sample) < double('inf') AND NOT double(sample) <=> nodata"
    return expr(
        f"transform({samples_col}, sample -> if({is_valid}, double(sample), NULL))"
    )
