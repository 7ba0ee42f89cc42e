"""Per-zone flood studies, with flood levels measured from each zone's minimum elevation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spate.models.clusters import cluster_curves
from spate.models.curves import fit_logistic
from spate.operators import bodies, rising, zonal
from spate.operators.overtopping import find_sheltered_cells
from spate.plans.study import run_study
from spate.queries.inputs import Inputs

WHOLE_METRE_LEVELS = tuple(float(metres) for metres in range(1, 11))
HALF_METRE_LEVELS = tuple(step / 2 for step in range(1, 21))


def flood_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's elevation range and its flooded fraction at 1, 5 and 10 metres above its minimum."""
    data = Inputs(spark, folder)
    return run_study(data.table("zones"), folder, data.new_folder("study"))


def zone_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 zones by flooded cell count at a flood level of 5 metres."""
    data = Inputs(spark, folder)
    ranked = rising.rank_zones_by_risk(data.zones, data.base)
    return ranked.select(
        "zone_id", "risk_rank", "zone_name", "valid_cells", "wet_cells", "fraction"
    )


def stage_area_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's flooded area and water volume in 0.5 metre steps up to 10 metres."""
    return rising.build_stage_storage_table(
        Inputs(spark, folder).cover, HALF_METRE_LEVELS
    )


def level_for_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flood level required to inundate each target percentage of every zone."""
    return zonal.compute_exact_quantiles(
        Inputs(spark, folder).cover, (10, 25, 50, 75, 90, 100)
    )


def connected_flood_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flooding connected to each zone's lowest point, excluding depressions behind levees."""
    return bodies.compute_connected_flooding(
        Inputs(spark, folder).cover, rising.STUDY_LEVELS
    )


def overtopping_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Find each zone's cells sheltered by levees and ridges, and the flood level at which overtopping occurs."""
    return find_sheltered_cells(Inputs(spark, folder).cover)


def zone_flood_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the zones into five clusters by flood curve, from flat basins to steep terrain."""
    curves = rising.compute_flood_curves(
        Inputs(spark, folder).cover, WHOLE_METRE_LEVELS
    )
    return cluster_curves(curves.drop("valid_cells"), len(WHOLE_METRE_LEVELS))


def flood_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-parameter logistic flood curve to each zone so that clients can preview any flood level."""
    curves = rising.compute_flood_curves(Inputs(spark, folder).cover, HALF_METRE_LEVELS)
    return fit_logistic(curves, HALF_METRE_LEVELS).drop("curve")
