"""Derive the grid layout for a set of sources using only their header metadata."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, when

from spate.functions.projection import GEOGRAPHIC_EPSG
from spate.grid import BASE_TILE_SIZE, Grid, native_zoom
from spate.operators.columns import named_aggregates, explode_range, create_local_df
from spate.operators.resample import fits_grid, source_extent

_LAYOUT_SCHEMA = "epsg int, origin_x double, origin_y double, grid_w double, grid_h double, tile_size int, zoom int"


def describe_sources(sources: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return the sources' bounds, smallest cell size, and required ``zoom`` and tile counts per ``epsg``.

    Geographic sources get a floating layout at zoom 0; Mercator sources get the map grid at their maximum zoom.
    ``extra_aggregates`` maps column names to additional SQL aggregates to compute in the same pass.
    """
    extent = source_extent()
    is_floating = col("epsg") == GEOGRAPHIC_EPSG
    summary = sources.groupBy("epsg").agg(
        F.min(extent.xmin).alias("xmin"),
        F.min(extent.ymin).alias("ymin"),
        F.max(extent.xmax).alias("xmax"),
        F.max(extent.ymax).alias("ymax"),
        *named_aggregates(
            cell_w="min(cell_w)", cell_h="min(cell_h)", **extra_aggregates
        ),
    )
    zoom = when(is_floating, 0).otherwise(native_zoom(least("cell_w", "cell_h")))
    cell_counts = {
        "layout_cols": "(xmax - xmin) / cell_w",
        "layout_rows": "(ymax - ymin) / cell_h",
    }
    return summary.withColumn("zoom", zoom).withColumns(
        {
            name: when(
                is_floating, expr(f"ceil({cell_count} / {BASE_TILE_SIZE})")
            ).otherwise(expr("shiftleft(1L, zoom)"))
            for name, cell_count in cell_counts.items()
        }
    )


def compute_layouts(sources: DataFrame) -> dict[int, tuple[int, Grid]]:
    """Return the zoom and grid, keyed by EPSG code, for each of the two coordinate systems that has sources."""

    def build_grid(row: Row) -> Grid:
        if row.epsg == GEOGRAPHIC_EPSG:
            return Grid.floating(row.xmin, row.ymax, row.cell_w, row.cell_h)
        return Grid.map(row.zoom)

    return {
        row.epsg: (row.zoom, build_grid(row))
        for row in describe_sources(sources).collect()
    }


def assign_tiles(sources: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per source and layout tile; ``covered_cells`` counts the cell centres inside the source."""
    layout_rows = [
        (*astuple(grid), zoom) for zoom, grid in compute_layouts(sources).values()
    ]
    layouts = broadcast(
        create_local_df(sources.sparkSession, layout_rows, _LAYOUT_SCHEMA)
    )  # At most two rows
    grid = Grid(*map(col, layouts.columns[:-1]))
    extent = source_extent()
    footprints = (
        sources.join(layouts, "epsg")
        .where(fits_grid(grid))
        .withColumns(
            {
                "first_col": grid.first_col_from(extent.xmin),
                "last_col": grid.first_col_from(extent.xmax) - 1,
                "first_row": grid.first_row_from(extent.ymax),
                "last_row": grid.first_row_from(extent.ymin) - 1,
            }
        )
    )
    footprints = footprints.where("first_col <= last_col AND first_row <= last_row")
    for axis in ("col", "row"):
        tile_start = f"tile_{axis} * tile_size"
        tile_index = explode_range(
            f"floor(first_{axis} / tile_size)", f"floor(last_{axis} / tile_size)"
        )
        cell_count = expr(
            f"least(last_{axis} + 1, {tile_start} + tile_size) - greatest(first_{axis}, {tile_start})"
        )
        footprints = footprints.withColumn(f"tile_{axis}", tile_index).withColumn(
            f"{axis}_count", cell_count
        )
    return footprints.selectExpr(
        *keys,
        "int(tile_col)",
        "int(tile_row)",
        "epsg",
        "zoom",
        "col_count * row_count AS covered_cells",
    )
