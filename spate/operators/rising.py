"""Flood statistics for a shared list of water levels, measured from each zone's minimum elevation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from spate.functions.projection import cell_area
from spate.layer import Layer
from spate.operators.columns import named_aggregates
from spate.operators.cover import ShapeCoverage
from spate.operators.cuts import with_bucket_index
from spate.operators.inundation import safe_fraction

STUDY_LEVELS = (1.0, 5.0, 10.0)


def count_wet_cells(coverage: ShapeCoverage, levels: Sequence[float]) -> DataFrame:
    """Return the elevation range, ``valid_cells`` and ``wet`` cell count per level for each zone with valid cells."""
    wet_counts_sql = ", ".join(
        f"sum(if(elevation - datum < {level}D, weight, 0))" for level in levels
    )
    all_wet_or_dry_sql = f"forall({_levels_array_sql(levels)}, level -> (summary.low - datum < level) = (summary.high - datum < level))"
    return (
        coverage.ground(all_wet_or_dry_sql, coverage.lowest_ground())
        .groupBy("zone_id")
        .agg(
            *named_aggregates(
                min_elevation="min(elevation)",
                max_elevation="max(elevation)",
                valid_cells="sum(weight)",
                wet=f"array({wet_counts_sql})",
            )
        )
    )


def compute_flood_curves(coverage: ShapeCoverage, levels: Sequence[float]) -> DataFrame:
    """Return ``valid_cells`` and the flooded fraction per level (``curve``) for each zone with valid cells."""
    curve_sql = "transform(wet, cells -> cells / valid_cells) AS curve"
    return count_wet_cells(coverage, levels).selectExpr(
        "zone_id", "valid_cells", curve_sql
    )


def run_flood_study(
    zones: DataFrame, layer: Layer, levels: Sequence[float] = STUDY_LEVELS
) -> DataFrame:
    """Return one row per zone and level, with the zone's elevation range, cell counts and flooded fraction."""
    counts = count_wet_cells(ShapeCoverage.of_zones(zones, layer), levels)
    return (
        zones.select("zone_id")
        .join(counts, "zone_id", "left")
        .selectExpr(
            "*", f"posexplode({_levels_array_sql(levels)}) AS (position, flood_level)"
        )
        .selectExpr(
            "zone_id",
            "flood_level",
            "min_elevation",
            "max_elevation",
            "coalesce(valid_cells, 0) AS valid_cells",
            "coalesce(wet[position], 0) AS wet_cells",
        )
        .withColumn("fraction", safe_fraction())
    )


def rank_zones_by_risk(
    zones: DataFrame, layer: Layer, level: float = 5.0, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` zones by wet cell count at ``level``, breaking ties by fewest valid cells, then lowest id."""
    sort_keys = [desc("wet_cells"), "valid_cells", "zone_id"]
    counts = count_wet_cells(ShapeCoverage.of_zones(zones, layer), [level])
    top_zones = (
        counts.selectExpr("zone_id", "valid_cells", "wet[0] AS wet_cells")
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    ranked = top_zones.withColumns(
        {
            "risk_rank": row_number().over(Window.orderBy(*sort_keys)),
            "fraction": safe_fraction(),
        }
    )
    return zones.select("zone_id", "zone_name").join(broadcast(ranked), "zone_id")


def build_stage_storage_table(
    coverage: ShapeCoverage, levels: Sequence[float]
) -> DataFrame:
    """Return ``wet_cells``, ``area_m2`` and ``volume_m3`` per level for each zone with valid cells.

    The layer must use a geographic CRS. Each cell is aggregated once, in the bucket of the lowest level that floods it.
    """
    grid = coverage.layer.grid
    stages_sql = _levels_array_sql(sorted(levels))
    area = cell_area(
        grid.edge_y(col("cell_row")), grid.edge_y(expr("cell_row + 1")), grid.cell_w
    )
    cells = coverage.cells_with_datum().select(
        "zone_id", area.alias("area"), expr("elevation - datum AS height")
    )
    bucket_totals = (
        with_bucket_index(cells, "height", stages_sql, len(levels).bit_length())
        .groupBy("zone_id", "slot")
        .agg(
            *named_aggregates(
                cells="count(*)", area="sum(area)", ground="sum(area * height)"
            )
        )
        .groupBy("zone_id")
        .agg(
            *named_aggregates(
                steps="sort_array(collect_list(struct(slot, cells, area, ground)))"
            )
        )
    )

    def cumulative_sum_sql(value_sql: str, zero_sql: str) -> str:
        return f"aggregate(steps, {zero_sql}, (total, step) -> if(step.slot <= stage, total + {value_sql}, total))"

    return bucket_totals.selectExpr(
        "*", f"posexplode({stages_sql}) AS (stage, flood_level)"
    ).selectExpr(
        "zone_id",
        "flood_level",
        f"{cumulative_sum_sql('step.cells', '0L')} AS wet_cells",
        f"{cumulative_sum_sql('step.area', '0D')} AS area_m2",
        f"{cumulative_sum_sql('(flood_level * step.area - step.ground)', '0D')} AS volume_m3",
    )


def _levels_array_sql(levels: Sequence[float]) -> str:
    return f"array({', '.join(f'{level}D' for level in levels)})"
