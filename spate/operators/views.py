"""Analyse map tile views: compute their underlying depths, explain blank tiles and detect stale ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_distinct,
    desc,
    exists,
    expr,
    isnotnull,
    isnull,
    when,
)

from spate.functions import legend, masks
from spate.functions.numeric import is_finite
from spate.grid import BLOCK_KEY, MAP_TILE_KEY, Grid, has_valid_map_tile_key
from spate.layer import Layer
from spate.operators import depths, inundation, render
from spate.operators.cover import ShapeCoverage
from spate.operators.cuts import ThresholdQueries
from spate.operators.mosaic import resolve_mask_overlaps
from spate.operators.points import pixel_key
from spate.operators.rasterize import rasterize
from spate.operators.scenarios import filter_by_zones
from spate.operators.shapes import with_zone_geometry
from spate.operators.sheets import resample_sheets
from spate.operators.skew import salted_join, join_many_to_many
from spate.operators.tiles import touches_own_tile
from spate.runtime import materialize

ZONE_TILE_KEY = ["zone_id", *MAP_TILE_KEY]

_MASKS_PER_PACK = 256


def filter_complete_views(views: DataFrame) -> DataFrame:
    """Return the views that have a valid map tile key and finite render parameters."""
    finite_checks = [is_finite(name) for name in render.RENDER_PARAMS]
    return views.where(
        reduce(lambda a, b: a & b, finite_checks, has_valid_map_tile_key())
    )


def get_valid_views(views: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the complete views whose zone is in ``zones``, deduplicated by ``view_id``."""
    return filter_by_zones(
        filter_complete_views(views).dropDuplicates(["view_id"]), zones, "view_id"
    )


def get_viewed_shapes(views: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each distinct viewed zone and tile pair, with the zone's ``geom``."""
    return with_zone_geometry(views.select(*ZONE_TILE_KEY).distinct(), zones)


def build_view_coverage(
    views: DataFrame, zones: DataFrame, pyramid: Layer
) -> ShapeCoverage:
    """Build the coverage of each zone, clipped to each of its viewed tiles."""
    return ShapeCoverage.of_map_tiles(
        get_viewed_shapes(views, zones), ZONE_TILE_KEY, pyramid
    )


def compute_depth_pixels(
    views: DataFrame, zones: DataFrame, pyramid: Layer
) -> DataFrame:
    """Return one row per view and wet pixel inside its zone, with the pixel's ``depth``."""
    scenarios = views.select("view_id", *ZONE_TILE_KEY, "min_elevation", "flood_level")
    return depths.wet_cells(
        scenarios, build_view_coverage(views, zones, pyramid)
    ).withColumns(pixel_key())


def find_blank_views(views: DataFrame, zones: DataFrame, pyramid: Layer) -> DataFrame:
    """Return the views whose tile is blank, with the ``reason`` and a blank ``png``, without rendering them."""
    shapes = materialize(get_viewed_shapes(views, zones))
    counts = inundation.count_flooded_cells(
        views, ShapeCoverage.of_map_tiles(shapes, ZONE_TILE_KEY, pyramid), ["view_id"]
    )
    stored_tiles = (
        pyramid.in_tiles(
            shapes.selectExpr("zoom", "tile_x AS tile_col", "tile_y AS tile_row")
        )
        .blocks.where(exists("cells", is_finite))
        .withColumns(pyramid.grid.block_tiles())
        .selectExpr(
            "zoom", "tile_col AS tile_x", "tile_row AS tile_y", "true AS has_data"
        )
        .distinct()
    )
    tiles = salted_join(
        touches_own_tile(shapes, ZONE_TILE_KEY),
        stored_tiles,
        MAP_TILE_KEY,
        "left",
        by=["zone_id"],
        like=shapes,
    )
    # If the minimum depth exceeds the last class break, no wet cell falls into a legend class.
    blank_views = counts.where(
        isnull("min_depth")
        | (col("min_depth") > array_max(legend.class_breaks_array()))
    )
    reason_sql = """
        CASE WHEN NOT touches THEN 'misses_zone'
             WHEN has_data IS NULL THEN 'no_data'
             WHEN valid_cells = 0 THEN 'no_cells'
             WHEN wet_cells = 0 THEN 'dry'
             ELSE 'no_class'
        END AS reason
    """
    joined_df = salted_join(
        blank_views, tiles, ZONE_TILE_KEY, by=["view_id"], like=views
    )
    return joined_df.select(
        "view_id", expr(reason_sql), render.blank_tile_png().alias("png")
    )


def find_stale_views(
    views: DataFrame, zones: DataFrame, sheets: DataFrame, zooms: Sequence[int]
) -> DataFrame:
    """Return the views at ``zooms`` that show terrain resurveyed after they were requested.

    The result has the ``stale_pixels`` inside the zone, the number of ``sheets`` that cover any of them, and
    the earliest of those survey times. Sheets are joined to each viewed zone and tile only once; each view
    of a hot tile then just aggregates the survey history after its own request time.
    """
    views = views.where(col("zoom").isin(*zooms) & isnotnull("asked_at"))
    queries = ThresholdQueries(
        views.selectExpr("view_id", *ZONE_TILE_KEY, "unix_micros(asked_at) + 1 AS cut"),
        ZONE_TILE_KEY,
        by=["view_id"],
    )
    history = _build_survey_history(
        get_viewed_shapes(views, zones), sheets.where("surveyed_at IS NOT NULL"), zooms
    )
    return (
        queries.tally(
            queries.with_lists(history, by=["time"]),
            "time",
            pixels="pixels",
            sheets="sheets",
        )
        .where("pixels_total > pixels_below")
        .selectExpr(
            "view_id",
            "pixels_total - pixels_below AS stale_pixels",
            "sheets_total - sheets_below AS sheets",
            "timestamp_micros(lowest_from) AS stale_since",
        )
    )


def _build_survey_history(
    shapes: DataFrame, sheets: DataFrame, zooms: Sequence[int]
) -> DataFrame:
    """Count, per zone, tile and ``time``, the ``sheets`` surveyed and the ``pixels`` last surveyed at that time.

    Sheets are resampled only for viewed tiles, and pixels are counted from bitmasks rather than exploded into rows.
    """
    grid = Grid.map(col("zoom"))
    block_key = ["zoom", *BLOCK_KEY]
    viewed_masks = materialize(
        rasterize(
            shapes, ZONE_TILE_KEY, grid, grid.tile_extent(col("tile_x"), col("tile_y"))
        )
    )
    patches = resample_sheets(sheets, zooms, near=viewed_masks)
    survey_masks = materialize(
        patches.selectExpr(
            *block_key, "sheet_id", "unix_micros(surveyed_at) AS time", "mask"
        )
    )
    latest_masks = materialize(
        resolve_mask_overlaps(survey_masks, block_key, [desc("time"), desc("sheet_id")])
    )
    sheet_masks = survey_masks.selectExpr("*", "false AS is_latest").unionByName(
        latest_masks.selectExpr("*", "true AS is_latest")
    )
    sheet_masks = sheet_masks.withColumnRenamed("mask", "claimed")
    return (
        join_many_to_many(
            viewed_masks,
            sheet_masks,
            block_key,
            _MASKS_PER_PACK,
            left_by=["zone_id"],
            right_by=["sheet_id"],
        )
        .withColumn("mask", masks.intersection("mask", "claimed"))
        .where(masks.has_cells("mask"))
        .groupBy(*ZONE_TILE_KEY, "time")
        .agg(
            F.sum(when(col("is_latest"), masks.count("mask"))).alias("pixels"),
            count_distinct("sheet_id").alias("sheets"),
        )
    )
