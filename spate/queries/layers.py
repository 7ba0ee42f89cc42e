"""Queries that write, read, resample and update raster layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from spate.functions.numeric import finite_or_null
from spate.grid import (
    BLOCK_KEY,
    CELL_KEY,
    MAP_TILE_KEY,
    TILE_KEY,
    Extent,
    Grid,
    has_valid_map_tile_key,
)
from spate.layer import Layer
from spate.operators import cells, differences, pyramid, resample, tiles
from spate.operators.mosaic import unstitch
from spate.plans import updates
from spate.plans.ingest import rebuild_pyramid
from spate.queries.inputs import FINEST_ZOOM, Inputs
from spate.sources import attributes, schemas
from spate.sources.buckets import open_lookup_layer
from spate.sources.catalog import Catalog
from spate.sources.dataset import BASE_LAYER, MAP_LAYER
from spate.sources.files import Folder

METRES_PER_FOOT = 0.3048
# Elevations that differ by at most this many metres are treated as equal.
HEIGHT_TOLERANCE = 0.001

_LAYER_ZOOM_KEY = ["layer_name", "zoom"]


def layer_scan(
    spark: SparkSession, folder: str, layer_name: str = MAP_LAYER, zoom: int = 12
) -> DataFrame:
    """Return the valid cells of a layer at one zoom level, with their tile keys and centre coordinates."""
    layer = Inputs(spark, folder).layer(layer_name, zoom)
    return cells.georeference_cells(layer).select(
        *CELL_KEY, *TILE_KEY, "x", "y", "elevation"
    )


def layer_write_zorder(spark: SparkSession, folder: str) -> DataFrame:
    """Write every layer and zoom level to a catalog and return the tiles with their Z-order key and rank."""
    data = Inputs(spark, folder)
    ranked = tiles.with_z_rank(
        _read_stored_tiles(data.new_catalog(*data.grids)), _LAYER_ZOOM_KEY
    )
    return ranked.select(
        *_LAYER_ZOOM_KEY, *TILE_KEY, "z_key", "z_rank", "valid_cells", "mean_elevation"
    )


def layer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tile bounds, extent and value range of each layer and zoom level as JSON, then read them back."""
    data = Inputs(spark, folder)
    output = Folder.at(spark, data.new_folder("attributes"))
    for name, grids in data.grids.items():
        levels = attributes.describe(
            name, grids, data.blocks(name), data.path(f"{name}_blocks")
        )
        attributes.write_attributes(levels, output, f"{name}.json")
    return attributes.read_attributes(spark, [output.uri]).select(
        *_LAYER_ZOOM_KEY,
        "epsg",
        "valid_cells",
        *attributes.TILE_BOUNDS,
        *Extent._fields,
        "min_elevation",
        "max_elevation",
    )


def catalog_relocate(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the catalog to another folder and summarize every layer and zoom level read from the copy."""
    data = Inputs(spark, folder)
    copy = data.new_catalog(*data.grids).copy_to(data.new_folder("published"))
    cell_dfs = [
        cells.valid_cells(copy.blocks(name)).withColumn("layer_name", lit(name))
        for name in copy.names()
    ]
    stats = (
        reduce(DataFrame.unionByName, cell_dfs)
        .groupBy(*_LAYER_ZOOM_KEY)
        .agg(*cells.elevation_aggregates())
    )
    summary = (
        copy.attributes()
        .drop("valid_cells")
        .join(stats, _LAYER_ZOOM_KEY, "left")
        .fillna(0, ["valid_cells"])
    )
    return summary.select(
        *_LAYER_ZOOM_KEY,
        "epsg",
        "tile_size",
        "valid_cells",
        "mean_elevation",
        "data_path",
    )


def tile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the full elevation tile and its extent for each distinct valid tile key in the tile views."""
    data = Inputs(spark, folder)
    keys = (
        data.table("tile_views")
        .where(has_valid_map_tile_key())
        .select(*MAP_TILE_KEY)
        .distinct()
    )
    fetched = tiles.fetch_tiles(keys, open_lookup_layer(data, MAP_LAYER))
    return fetched.select(*MAP_TILE_KEY, *Extent._fields, "valid_cells", "cells")


def map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base layer's blocks with elevations converted from metres to feet."""
    return cells.map_cells(
        Inputs(spark, folder).table("base_blocks"),
        lambda metres: metres / METRES_PER_FOOT,
    )


def raster_warp(spark: SparkSession, folder: str, zoom: int = FINEST_ZOOM) -> DataFrame:
    """Reproject the base layer onto the map grid at the given zoom level."""
    grid = Grid.map(zoom)
    warped = cells.valid_cells(resample.warp(Inputs(spark, folder).base, grid))
    return warped.withColumns(grid.cell_tiles()).select(
        *CELL_KEY, *TILE_KEY, "elevation"
    )


def pyramid_up_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each stored zoom level of the map layer to the next coarser one by averaging."""
    return pyramid.compute_parent_cells(
        Inputs(spark, folder).pyramid().blocks, pyramid.MEAN
    )


def pyramid_up_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each stored zoom level of the map layer by one level using nearest neighbour, as ingest does."""
    return pyramid.compute_parent_cells(
        Inputs(spark, folder).pyramid().blocks, pyramid.NEAREST
    )


def pyramid_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the pyramid from the finest stored zoom level into a Parquet sink and summarize its tiles."""
    data = Inputs(spark, folder)
    output = data.new_folder("pyramid")
    pyramid.build_pyramid(
        _get_finest_zoom_layer(data).blocks,
        FINEST_ZOOM,
        lambda blocks, zoom: blocks.write.parquet(f"{output}/zoom={zoom}"),
    )
    return cells.summarize_tiles(
        Layer.pyramid(spark.read.schema(schemas.ZOOMED_BLOCKS).parquet(output))
    )


def layer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the survey sheets into the base layer and label each cell as kept, inserted or updated."""
    data = Inputs(spark, folder)
    catalog = data.new_catalog(BASE_LAYER)
    old_blocks = catalog.layer(BASE_LAYER).blocks.withColumnRenamed(
        "cells", "old_cells"
    )
    updates.merge_sheets(
        catalog, BASE_LAYER, data.table("survey_sheets"), data.new_folder("refused")
    )
    new_blocks = catalog.layer(BASE_LAYER).blocks
    merged = cells.explode_masked_cells(
        unstitch(new_blocks.join(old_blocks, BLOCK_KEY, "left"))
    )
    action = (
        when(isnull("source"), "kept")
        .when(isnull(finite_or_null(expr("old_cells[place]"))), "inserted")
        .otherwise("updated")
    )
    return merged.select(
        *CELL_KEY, "elevation", "source.sheet_id", action.alias("action")
    )


def layer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the survey sheets into the base layer and return the tiles that differ from the previous version."""
    data = Inputs(spark, folder)
    catalog = data.new_catalog(BASE_LAYER)
    old_version = catalog.version(BASE_LAYER)
    updates.merge_sheets(
        catalog, BASE_LAYER, data.table("survey_sheets"), data.new_folder("refused")
    )
    return differences.find_changed_tiles(
        *catalog.rewritten_since(BASE_LAYER, old_version), HEIGHT_TOLERANCE
    )


def pyramid_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stored map tile with the mean of the next finer zoom level."""
    return differences.audit_pyramid(
        Inputs(spark, folder).pyramid(), pyramid.MEAN, HEIGHT_TOLERANCE
    )


def pyramid_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a mean-resampled pyramid with the survey sheets and return the changed cells at every zoom level."""
    data = Inputs(spark, folder)
    catalog = data.new_catalog()
    catalog.write_layer(MAP_LAYER, _get_finest_zoom_layer(data), FINEST_ZOOM)
    rebuild_pyramid(catalog, MAP_LAYER, FINEST_ZOOM, pyramid.MEAN)
    sheets = data.table("survey_sheets")
    changes = updates.refresh_pyramid(
        catalog, MAP_LAYER, sheets, data.new_folder("refused"), pyramid.MEAN
    )
    return (
        cells.valid_cells(changes)
        .where("changed[place] IS NOT NULL")
        .withColumns(
            {
                "old_elevation": finite_or_null(expr("old_cells[place]")),
                "new_elevation": col("elevation"),
            }
        )
        .select("zoom", *CELL_KEY, "old_elevation", "new_elevation")
    )


def _get_finest_zoom_layer(data: Inputs) -> Layer:
    return Layer(
        Grid.map(FINEST_ZOOM),
        data.pyramid().blocks.where(col("zoom") == FINEST_ZOOM).drop("zoom"),
    )


def _read_stored_tiles(catalog: Catalog) -> DataFrame:
    def summarize_layer(name: str) -> DataFrame:
        # Any zoom level's grid works: the summaries only use the tile size, which is constant within a layer.
        first_level = next(iter(catalog.levels(name).values()))
        return cells.summarize_tiles(
            Layer(first_level.grid, catalog.blocks(name))
        ).withColumn("layer_name", lit(name))

    return reduce(DataFrame.unionByName, map(summarize_layer, catalog.names()))
