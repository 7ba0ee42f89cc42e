"""Jobs that export GeoTIFF tiles, rendered maps and GeoJSON for use in other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, concat, format_string, lit, struct, to_json

from spate.grid import MAP_TILE_KEY, MAP_TILE_SIZE, TILE_KEY, Grid
from spate.kernels.png import PngWriter
from spate.layer import Layer
from spate.operators import bodies, render
from spate.operators.cells import clip
from spate.operators.contours import contour_lines
from spate.operators.cover import ShapeCoverage
from spate.operators.flood_tiles import encode_depth_geotiffs
from spate.operators.mosaic import stitch
from spate.operators.relief import render_hillshade_tiles
from spate.operators.sheets import resample_sheets, get_invalid_sheets, get_valid_sheets
from spate.plans.study import validate_zones
from spate.runtime import materialize, write_table
from spate.sources import geotiff
from spate.sources.files import Folder, write_files


def prepare_dem(
    sheets: DataFrame, zones: DataFrame, grid: Grid, output_folder: str
) -> str:
    """Mosaic the sheets that match the CRS of ``grid``, clip them to the zones and write GeoTIFF tiles.

    Where sheets overlap, the lowest sheet ID takes precedence. Invalid sheets and zones are
    quarantined in the output folder. Returns the URI of the tile folder, which is ready for ingest.
    """
    get_invalid_sheets(sheets, grid).write.parquet(f"{output_folder}/refused_sheets")
    valid_zones = validate_zones(zones, f"{output_folder}/refused_zones")
    patches = resample_sheets(
        get_valid_sheets(sheets.where(col("epsg") == grid.epsg)), grid
    )
    mosaic = Layer(
        grid, materialize(stitch(patches, [asc("source.sheet_id")]).drop("sources"))
    )
    clipped = clip(mosaic, valid_zones)
    tiles_folder = Folder.at(sheets.sparkSession, f"{output_folder}/tiles")
    write_files(
        geotiff.encode_tile_files(Layer(grid, clipped.where("kept_cells > 0"))),
        tiles_folder,
    )
    return tiles_folder.uri


def export_depths(
    floods: DataFrame, coverage: ShapeCoverage, output_folder: str
) -> DataFrame:
    """Write each scenario's depths to ``<scenario>/<tile_col>_<tile_row>.tif``, then read back and return the files."""
    folder = Folder.at(floods.sparkSession, output_folder)
    files = encode_depth_geotiffs(
        floods.select("scenario_id", *coverage.keys, "min_elevation", "flood_level"),
        coverage,
    )
    path = format_string("%d/%d_%d.tif", "scenario_id", *TILE_KEY)
    written = write_files(
        files.select("scenario_id", *TILE_KEY, path.alias("file_path"), "file_bytes"),
        folder,
    )
    return geotiff.decode_files(written, folder, with_bytes=True)


def export_outlines(
    floods: DataFrame, coverage: ShapeCoverage, output_folder: str
) -> DataFrame:
    """Write each scenario's flood outline as a newline-delimited GeoJSON Feature and return the outlines."""
    floods = floods.select(
        "scenario_id", *coverage.keys, "min_elevation", "flood_level"
    )
    return _write_features(
        bodies.trace_flood_outlines(floods, coverage, ["scenario_id"]), output_folder
    )


def export_contours(layer: Layer, output_folder: str) -> DataFrame:
    """Write a geographic layer's contour lines as newline-delimited GeoJSON Features and return the contours."""
    return _write_features(contour_lines(layer), output_folder)


def render_maps(
    floods: DataFrame, zones: DataFrame, pyramid: Layer, output_folder: str
) -> DataFrame:
    """Render and store every non-blank tile of each scenario, and return the stored table.

    Images are written to Parquet sorted by key to avoid creating many small files.
    :func:`read_flood_tile` looks up a tile using the Parquet statistics and page index.
    """
    floods_by_zoom = pyramid.at_each_zoom(
        floods.select("scenario_id", "zone_id", *render.RENDER_PARAMS)
    )
    tiles = render.render_flood_tiles(
        floods_by_zoom, ShapeCoverage.of_zones(zones, pyramid, floods)
    ).selectExpr(
        "scenario_id",
        "zoom",
        "tile_col AS tile_x",
        "tile_row AS tile_y",
        "class_pixels",
        "png",
    )
    return write_table(
        materialize(tiles).orderBy("scenario_id", *MAP_TILE_KEY), output_folder
    )


def read_flood_tile(
    spark: SparkSession,
    folder: str,
    scenario_id: int,
    zoom: int,
    tile_x: int,
    tile_y: int,
) -> bytes:
    """Read a PNG stored by :func:`render_maps`, or return a blank tile if the scenario has no coloured pixels there."""
    return _read_tile_png(
        spark.read.parquet(folder).where(f"scenario_id = {scenario_id:d}"),
        zoom,
        tile_x,
        tile_y,
    )


def render_relief_tiles(pyramid: Layer, output_folder: str) -> DataFrame:
    """Hillshade every pyramid tile, store the images as :func:`render_maps` does, and return the stored table."""
    return write_table(
        materialize(render_hillshade_tiles(pyramid)).orderBy(*MAP_TILE_KEY),
        output_folder,
    )


def read_relief_tile(
    spark: SparkSession, folder: str, zoom: int, tile_x: int, tile_y: int
) -> bytes:
    """Read a PNG stored by :func:`render_relief_tiles`, or return a blank tile if there is no elevation data there."""
    return _read_tile_png(spark.read.parquet(folder), zoom, tile_x, tile_y)


def _read_tile_png(tiles: DataFrame, zoom: int, tile_x: int, tile_y: int) -> bytes:
    row = (
        tiles.where(f"zoom = {zoom:d} AND tile_x = {tile_x:d} AND tile_y = {tile_y:d}")
        .select("png")
        .first()
    )
    return bytes(row.png) if row else PngWriter(MAP_TILE_SIZE).blank()


def _write_features(shapes: DataFrame, output_folder: str) -> DataFrame:
    """Write rows as GeoJSON Features, with ``geojson`` as the geometry and the other columns as properties."""
    shapes = materialize(shapes)
    properties = to_json(struct(*shapes.drop("geojson").columns))
    feature = concat(
        lit('{"type":"Feature","properties":'),
        properties,
        lit(',"geometry":'),
        "geojson",
        lit("}"),
    )
    shapes.select(feature).write.text(output_folder)
    return shapes
