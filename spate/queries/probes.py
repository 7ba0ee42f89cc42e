"""Location and flood exposure queries for probes (points clicked on the map)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spate.grid import CELL_KEY, TILE_KEY, has_valid_zoom
from spate.operators import containment, points, refuge, usage
from spate.queries.inputs import LEVEL_KEY, Inputs
from spate.sources.buckets import open_lookup_layer
from spate.sources.dataset import BASE_LAYER


def point_to_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each probe's Mercator coordinates, tile and pixel, and whether it lies in the tile it requested."""
    probes = points.located(
        Inputs(spark, folder).table("point_probes").where(has_valid_zoom())
    )
    projected = points.with_map_position(probes)
    return projected.select(
        "probe_id", "x", "y", *TILE_KEY, "pixel_col", "pixel_row", "in_named_tile"
    )


def point_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the base layer's elevation at each distinct probe and compute the water depth."""
    data = Inputs(spark, folder)
    sampled = points.sample(
        data.table("point_probes").dropDuplicates(["probe_id"]),
        open_lookup_layer(data, BASE_LAYER),
    )
    return points.with_depth(sampled).select(
        "probe_id", *CELL_KEY, "elevation", "depth"
    )


def points_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Join each probe to the zones containing it and compute its height above each zone's minimum elevation."""
    data = Inputs(spark, folder)
    probes = points.located(data.table("point_probes")).selectExpr(
        "probe_id", "zone_id AS shown_zone", "lng", "lat"
    )
    zones = data.zones.select("zone_id", "geom").join(
        data.cover.lowest_ground(), "zone_id", "left"
    )
    matches = containment.join_shapes(
        points.sample(probes, data.base).drop(*CELL_KEY), zones, data.base.grid
    )
    return matches.selectExpr(
        "probe_id",
        "zone_id",
        "zone_id <=> shown_zone AS on_screen",
        "datum",
        "elevation - datum AS above_datum",
    )


def point_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flooded probes for each scenario and flood level."""
    data = Inputs(spark, folder)
    probes = points.located(data.table("point_probes"))
    return containment.compute_exposure(
        probes, data.level_floods, data.zones, data.base, LEVEL_KEY
    )


def nearest_dry_ground(
    spark: SparkSession, folder: str, search_radius: int = 20
) -> DataFrame:
    """Find the nearest dry cell within ``search_radius`` cells of each flooded probe."""
    data = Inputs(spark, folder)
    return refuge.find_nearest_dry_cells(
        points.get_valid_probes(data.table("point_probes")), data.base, search_radius
    )


def layer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per map tile, how often the map and base layers disagree on whether a probe is flooded."""
    data = Inputs(spark, folder)
    return points.compute_layer_agreement(
        points.get_valid_probes(data.table("point_probes")), data.base, data.pyramid()
    )


def approx_probed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct probed map cells per zoom level, by day and overall."""
    return usage.estimate_distinct_probed_cells(
        Inputs(spark, folder).table("point_probes").where(points.is_valid_probe())
    )
