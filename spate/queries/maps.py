"""Queries that render flood map tiles and analyze tile views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spate.operators import inundation, scenarios, usage, views
from spate.plans import exports
from spate.queries.inputs import MAP_ZOOMS, Inputs


def render_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-render each scenario's full flood map at every stored zoom level."""
    data = Inputs(spark, folder)
    floods = scenarios.filter_with_legend(data.top_floods)
    return exports.render_maps(
        floods, data.zones, data.pyramid(), data.new_folder("maps")
    )


def fractions_by_zoom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scenario's flooded fraction at every zoom level, alongside the base layer's fraction."""
    data = Inputs(spark, folder)
    return inundation.compute_fractions_by_zoom(
        data.top_floods, data.zones, data.base, data.pyramid(), MAP_ZOOMS
    )


def flood_depth_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-pixel water depth of every viewed tile."""
    data = Inputs(spark, folder)
    pixels = views.compute_depth_pixels(data.views, data.zones, data.pyramid())
    return pixels.select("view_id", "pixel_col", "pixel_row", "depth")


def blank_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tile views that render as a blank image, with the reason for each."""
    data = Inputs(spark, folder)
    return views.find_blank_views(data.views, data.zones, data.pyramid())


def stale_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tile views invalidated by later surveys."""
    data = Inputs(spark, folder)
    return views.find_stale_views(data.views, data.zones, data.sheets, MAP_ZOOMS)


def approx_hot_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the elevation tiles most frequently read by tile views and probes."""
    data = Inputs(spark, folder)
    return usage.find_hot_tiles(data.table("tile_views"), data.table("point_probes"))


def relief_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write a shaded relief image for every map tile and summarize the tile's slopes."""
    data = Inputs(spark, folder)
    return exports.render_relief_tiles(data.pyramid(), data.new_folder("relief"))
