"""Queries on saved flood scenarios over the base layer: flooded fractions, depths, depth classes and water bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spate.grid import CELL_KEY, TILE_KEY
from spate.models import breaks
from spate.operators import (
    barriers,
    bodies,
    cells,
    depths,
    inundation,
    scenarios,
    sheets,
    tiles,
    zonal,
)
from spate.operators.mosaic import latest_first_order, stitch
from spate.operators.skew import salted_join
from spate.plans import exports
from spate.queries.inputs import LEVEL_KEY, Inputs
from spate.runtime import materialize, write_table

HAZARD_LAYER = "hazard"


def flood_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flooded fraction for each scenario and flood level, using the scenario's own datum."""
    data = Inputs(spark, folder)
    counts = inundation.count_flooded_cells(
        data.level_floods, data.scenario_cover, LEVEL_KEY
    )
    return counts.select(
        *LEVEL_KEY, "zone_id", "flood_level", "valid_cells", "wet_cells", "fraction"
    )


def flood_fractions_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scenario's flooded fractions, using the minimum elevation of its bounding-box tiles as the datum."""
    data = Inputs(spark, folder)
    scenario_zones = data.zones.join(
        data.table("scenarios").select("zone_id").distinct(), "zone_id", "left_semi"
    )
    min_elevations = tiles.box_ranges(
        tiles.box_tiles(scenario_zones, data.base)
    ).selectExpr("zone_id", "box_min AS min_elevation")
    datums = data.zones.select("zone_id").join(min_elevations, "zone_id", "left")
    scenarios_df = salted_join(
        data.table("scenarios").drop("min_elevation"),
        datums,
        ["zone_id"],
        by=["scenario_id"],
    )
    fractions = inundation.compute_fraction_lists(
        materialize(scenarios_df), data.scenario_cover, "scenario_id"
    )
    return fractions.withColumnRenamed("min_elevation", "datum")


def approx_flood_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the flooded fraction for each scenario and flood level from compact, stored zone elevation profiles."""
    data = Inputs(spark, folder)
    profiles = data.zones.select("zone_id").join(
        zonal.compute_elevation_profiles(data.cover), "zone_id", "left"
    )
    stored_profiles = write_table(
        profiles.fillna(0, ["valid_cells"]), data.new_folder("profiles")
    )
    return zonal.estimate_fractions_from_profiles(
        data.level_floods, stored_profiles
    ).select(*LEVEL_KEY, "flood_level", "fraction")


def tile_flood_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flooded and valid cells per scenario, flood level and base layer tile."""
    data = Inputs(spark, folder)
    counts = inundation.count_flooded_cells_by_tile(
        data.level_floods, data.scenario_cover, LEVEL_KEY
    )
    return counts.select(*LEVEL_KEY, *TILE_KEY, "valid_cells", "wet_cells")


def datum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each scenario's declared elevation range against the actual range of its zone."""
    data = Inputs(spark, folder)
    return inundation.audit_elevation_ranges(
        data.table("scenarios"), data.zones, data.base
    )


def resurvey_flood_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how the survey sheets change the flood extent of each affected scenario and flood level."""
    data = Inputs(spark, folder)
    patch = materialize(
        stitch(
            sheets.resample_sheets(data.sheets, data.base.grid), latest_first_order()
        )
    )
    return inundation.compute_flood_changes(
        data.level_floods, data.zones, data.base, patch, LEVEL_KEY
    )


def flood_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the water depth of every flooded cell at each scenario's highest flood level."""
    data = Inputs(spark, folder)
    return depths.wet_cells(data.top_floods, data.scenario_cover).select(
        "scenario_id", *CELL_KEY, "depth"
    )


def cell_level_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find which of a scenario's levels flood each cell, and the first level to do so."""
    data = Inputs(spark, folder)
    return depths.compute_flooding_levels(data.scenarios, data.scenario_cover)


def worst_case_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Write a hazard layer of the maximum water depth across all scenarios and return its cells."""
    data = Inputs(spark, folder)
    catalog = data.new_catalog()
    catalog.write_layer(
        HAZARD_LAYER, depths.build_hazard_layer(data.top_floods, data.scenario_cover)
    )
    return cells.valid_cells(catalog.layer(HAZARD_LAYER).blocks).selectExpr(
        *CELL_KEY,
        "wet_scenarios[place] AS wet_scenarios",
        "elevation AS max_depth",
        "scenario_ids[place] AS scenario_id",
    )


def depth_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legend of depth class breaks and colours for each scenario."""
    return scenarios.build_legends(Inputs(spark, folder).table("scenarios"))


def classify_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the flooded cells per scenario, flood level and legend depth class."""
    data = Inputs(spark, folder)
    return inundation.summarize_depth_classes(
        scenarios.filter_with_legend(data.level_floods), data.scenario_cover, LEVEL_KEY
    )


def learned_depth_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute natural breaks for seven depth classes across all scenarios, for a shared high-contrast legend."""
    data = Inputs(spark, folder)
    return breaks.compute_natural_breaks(
        breaks.pool_flood_depths(data.top_floods, data.scenario_cover)
    )


def flood_water_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the water bodies (connected components) at each scenario's highest flood level."""
    data = Inputs(spark, folder)
    return bodies.find_water_bodies(
        data.top_floods, data.scenario_cover, ["scenario_id"]
    )


def flood_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Export the flood outline at each scenario's highest flood level as GeoJSON."""
    data = Inputs(spark, folder)
    return exports.export_outlines(
        data.top_floods, data.scenario_cover, data.new_folder("outlines")
    )


def depth_geotiff_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each scenario's depths as GeoTIFF files, then read the files back and summarize them."""
    data = Inputs(spark, folder)
    return exports.export_depths(
        data.top_floods, data.scenario_cover, data.new_folder("depths")
    ).selectExpr(
        "scenario_id",
        *TILE_KEY,
        "xmin",
        "ymax",
        "n_cols",
        "n_rows",
        "valid_cells AS wet_cells",
        "try_divide(aggregate(array_compact(cells), 0D, (total, depth) -> total + depth), valid_cells) AS mean_depth",
        "file_bytes",
    )


def perimeter_barrier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the barrier length and height required along the zone perimeter for each scenario and flood level."""
    data = Inputs(spark, folder)
    return barriers.measure_barriers(
        data.level_floods, data.zones, data.base, LEVEL_KEY
    )
