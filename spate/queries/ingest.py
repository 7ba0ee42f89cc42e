"""Queries that ingest source files and survey sheets into stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from spate.functions.projection import GEOGRAPHIC_EPSG, MERCATOR_EPSG
from spate.grid import CELL_KEY, TILE_KEY, Grid
from spate.layer import Layer
from spate.operators import cells
from spate.operators.columns import create_local_df
from spate.operators.zonal import ZonalAggregate, aggregate_zones
from spate.plans import exports, ingest
from spate.queries.inputs import FINEST_ZOOM, Inputs
from spate.sources import geotiff, schemas
from spate.sources.dataset import BASE_LAYER, MAP_LAYER
from spate.sources.files import Folder, list_files

NATIVE_FILES_PREFIX = "native/"
MERCATOR_FILES_PREFIX = "mercator/"


def geotiff_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every archived file and report whether ingest would accept it."""
    files_folder = Folder.at(spark, Inputs(spark, folder).unpacked_files()[0])
    expected_epsg = when(
        col("file_path").startswith(NATIVE_FILES_PREFIX), GEOGRAPHIC_EPSG
    ).otherwise(MERCATOR_EPSG)
    decoded = geotiff.decode_files(
        list_files(spark, files_folder).select("file_path"), files_folder
    )
    content_columns = decoded.drop("file_path", "problem", "file_bytes").columns
    return decoded.select(
        "file_path",
        geotiff.ingest_status(expected_epsg).alias("status"),
        *content_columns,
    )


def delivery_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each EPSG:4269 file an ingest would use, to identify redundant files."""
    return ingest.preview_ingest(
        spark,
        Inputs(spark, folder).unpacked_files(NATIVE_FILES_PREFIX)[0],
        GEOGRAPHIC_EPSG,
    )


def ingest_base(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the EPSG:4269 files as a base layer and return its cells."""
    ingested_cells = cells.georeference_cells(_ingest_base_layer(Inputs(spark, folder)))
    return ingested_cells.selectExpr(
        *CELL_KEY, *TILE_KEY, "x AS lng", "y AS lat", "elevation"
    )


def ingest_zoomed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the Web Mercator files as a map pyramid and return its cells at every zoom level."""
    inputs = Inputs(spark, folder)
    catalog = inputs.new_catalog()
    if ingest.ingest_pyramid(
        inputs.unpacked_files(MERCATOR_FILES_PREFIX)[0], catalog
    ).zooms:
        pyramid = catalog.pyramid(MAP_LAYER)
    else:
        pyramid = Layer.pyramid(create_local_df(spark, [], schemas.ZOOMED_BLOCKS))
    return cells.georeference_cells(pyramid).select(
        "zoom", *CELL_KEY, *TILE_KEY, "elevation"
    )


def ingest_then_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the EPSG:4269 files and compute each zone's elevation statistics on the new layer."""
    inputs = Inputs(spark, folder)
    min_max = {"min_elevation": F.min("elevation"), "max_elevation": F.max("elevation")}
    aggregates = {
        "valid_cells": count("*"),
        **min_max,
        "mean_elevation": avg("elevation"),
    }
    return aggregate_zones(
        inputs.zones,
        _ingest_base_layer(inputs),
        ZonalAggregate(aggregates, empty={"valid_cells": lit(0)}),
    )


def warp_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a map pyramid from the base layer, without Web Mercator files, and summarize each zoom level."""
    inputs = Inputs(spark, folder)
    catalog = inputs.new_catalog()
    ingest.warp_to_pyramid(inputs.base, catalog, FINEST_ZOOM)
    return ingest.summarize_zooms(catalog)


def dem_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Mosaic the sheets, clip them to the zones and return the cells of the resulting GeoTIFF tiles."""
    inputs = Inputs(spark, folder)
    grid = inputs.grid()
    tiles_uri = exports.prepare_dem(
        inputs.table("survey_sheets"),
        inputs.table("zones"),
        grid,
        inputs.new_folder("dem"),
    )
    tiles_folder = Folder.at(spark, tiles_uri)
    return (
        geotiff.decode_files(list_files(spark, tiles_folder), tiles_folder)
        .withColumns(
            {
                "left": grid.first_col_from(col("xmin")),
                "top": grid.first_row_from(col("ymax")),
            }
        )
        .selectExpr("*", "posexplode(cells) AS (place, elevation)")
        .where("elevation IS NOT NULL")
        .selectExpr(
            "left + place % n_cols AS cell_col",
            "top + place DIV n_cols AS cell_row",
            "elevation",
        )
        .withColumns(grid.cell_tiles())
        .select(*CELL_KEY, *TILE_KEY, "elevation")
    )


def _ingest_base_layer(inputs: Inputs) -> Layer:
    catalog = inputs.new_catalog()
    if ingest.ingest_base_layer(
        inputs.unpacked_files(NATIVE_FILES_PREFIX)[0], catalog
    ).zooms:
        return catalog.layer(BASE_LAYER)
    return Layer(
        Grid.floating(0.0, 0.0, 1.0, 1.0),
        create_local_df(inputs.spark, [], schemas.BLOCKS),
    )
