"""Queries that validate, tile, resample and compare survey sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spate.grid import CELL_KEY, TILE_KEY, Extent, Grid
from spate.models.bias import fit_sheet_bias
from spate.operators import layout, sheets
from spate.operators.cells import explode_masked_cells
from spate.operators.mosaic import compute_cell_provenance, compare_overlapping_sources
from spate.queries.inputs import FINEST_ZOOM, Inputs
from spate.sources.dataset import BASE_LAYER, MAP_LAYER


def nodata_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every sheet and normalize NoData values to null. Invalid sheets are also written to quarantine."""
    data = Inputs(spark, folder)
    raw_sheets = data.table("survey_sheets")
    sheets.get_invalid_sheets(raw_sheets).write.parquet(data.new_folder("refused"))
    return sheets.normalize_sheets(raw_sheets)


def raster_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the extent, resolution, zoom level and tile layout required for the sheets in each CRS."""
    metadata = layout.describe_sources(
        Inputs(spark, folder).sheets,
        sheets="count(*)",
        cell_types="sort_array(collect_set(cell_type))",
    )
    return metadata.select(
        "epsg",
        "sheets",
        *Extent._fields,
        "cell_w",
        "cell_h",
        "cell_types",
        "zoom",
        "layout_cols",
        "layout_rows",
    )


def tile_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sheet to the tiles it contributes to, in the layout shared by all sheets in its CRS."""
    return layout.assign_tiles(Inputs(spark, folder).sheets, ["sheet_id"])


def retile_bilinear(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sheet independently onto the stored grid that matches its CRS."""
    data = Inputs(spark, folder)

    def resample_to_grid(layer_name: str, grid: Grid) -> DataFrame:
        matching_sheets = sheets.get_valid_sheets(
            data.table("survey_sheets").where(col("epsg") == grid.epsg)
        )
        resampled = explode_masked_cells(
            sheets.resample_sheets(matching_sheets, grid).withColumns(
                grid.block_tiles()
            )
        )
        return resampled.select(
            "sheet_id",
            *CELL_KEY,
            lit(layer_name).alias("layer_name"),
            *TILE_KEY,
            "elevation",
        )

    return resample_to_grid(BASE_LAYER, data.grid()).union(
        resample_to_grid(MAP_LAYER, Grid.map(FINEST_ZOOM))
    )


def mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Mosaic all sheets onto the base grid, recording the source sheet of each cell."""
    data = Inputs(spark, folder)
    return compute_cell_provenance(
        sheets.resample_sheets(data.sheets, data.grid()), "sheet_id"
    )


def sheet_seams(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the elevation differences on the shared cells of each pair of overlapping sheets."""
    data = Inputs(spark, folder)
    pairs = compare_overlapping_sources(
        sheets.resample_sheets(data.sheets, data.grid()), "sheet_id"
    )
    return pairs.withColumnsRenamed({"source_a": "sheet_a", "source_b": "sheet_b"})


def sheet_bias_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each sheet's vertical offset and tilt relative to the base layer."""
    data = Inputs(spark, folder)
    return fit_sheet_bias(data.sheets, data.base)
