"""Saved flood scenarios, each with a zone, an estimated elevation range and a list of water levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, posexplode

from spate.functions import legend
from spate.functions.numeric import is_finite
from spate.operators.skew import salted_join


def filter_by_zones(df: DataFrame, zones: DataFrame, *id_columns: str) -> DataFrame:
    """Keep the rows whose ``zone_id`` is in ``zones``. ``id_columns`` identify each row and are used to salt the join."""
    return salted_join(
        df, zones.select("zone_id"), ["zone_id"], "left_semi", by=list(id_columns)
    )


def get_valid_scenarios(scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the scenarios with a zone in ``zones`` and a finite ``min_elevation``, which is used as the datum."""
    return filter_by_zones(
        scenarios.where(is_finite("min_elevation")), zones, "scenario_id"
    )


def explode_levels(df: DataFrame) -> DataFrame:
    """Explode ``flood_levels`` into one row per finite ``flood_level``, with its array index as ``level_idx``."""
    exploded = df.selectExpr(
        "* EXCEPT (flood_levels)",
        "posexplode(flood_levels) AS (level_idx, flood_level)",
    )
    return exploded.where(is_finite("flood_level"))


def with_max_level(scenarios: DataFrame) -> DataFrame:
    """Replace ``flood_levels`` with its highest finite value as ``flood_level``, dropping scenarios that have none."""
    max_levels = scenarios.withColumn(
        "flood_level", array_max(F.filter("flood_levels", is_finite))
    )
    return max_levels.where("flood_level IS NOT NULL").drop("flood_levels")


def filter_with_legend(scenarios: DataFrame) -> DataFrame:
    """Keep the scenarios with a finite elevation range, which is required to build a legend."""
    return scenarios.where(is_finite("min_elevation") & is_finite("max_elevation"))


def build_legends(scenarios: DataFrame) -> DataFrame:
    """Return ``upper_break`` and ``rgba`` per ``depth_class`` for each scenario with a finite elevation range."""
    return (
        filter_with_legend(scenarios)
        .select(
            "scenario_id",
            posexplode(legend.class_breaks_array()).alias("position", "upper_break"),
        )
        .selectExpr("scenario_id", "position + 1 AS depth_class", "upper_break")
        .withColumn("rgba", legend.class_colour_hex("depth_class"))
    )
