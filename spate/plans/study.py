"""Flood study job: computes each zone's elevation range and flooded fraction at levels above its minimum elevation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spate.operators import rising
from spate.operators.shapes import parse_zones, get_invalid_zones, get_valid_zones
from spate.runtime import materialize, run_concurrently, write_table
from spate.sources.catalog import open_layer_source
from spate.sources.dataset import BASE_LAYER


def validate_zones(zones: DataFrame, rejected_folder: str) -> DataFrame:
    """Parse zones and return the valid ones. Invalid zones are written to ``rejected_folder`` with the reason."""
    parsed = materialize(parse_zones(zones))
    get_invalid_zones(parsed).write.parquet(rejected_folder)
    return get_valid_zones(parsed)


def run_study(
    zones: DataFrame,
    catalog_folder: str,
    output_folder: str,
    layer_name: str = BASE_LAYER,
    levels: Sequence[float] = rising.STUDY_LEVELS,
) -> DataFrame:
    """Run the flood study, write its output to ``results`` and invalid zones to ``refused``, and return the results."""
    spark = zones.sparkSession
    layer = open_layer_source(spark, catalog_folder).layer(layer_name)
    valid_zones, layer = run_concurrently(
        spark, lambda: validate_zones(zones, f"{output_folder}/refused"), layer.measured
    )
    return write_table(
        rising.run_flood_study(valid_zones, layer, levels), f"{output_folder}/results"
    )
