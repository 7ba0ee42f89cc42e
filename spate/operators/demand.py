"""Coverage gap analysis for survey planning: cells that are queried but missing from the layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from spate.functions import masks
from spate.grid import BLOCK_KEY, TILE_KEY
from spate.layer import Layer
from spate.operators.cells import with_block_key
from spate.operators.columns import named_aggregates, compute_once
from spate.operators.points import with_cell_key
from spate.operators.rasterize import rasterize, union_masks
from spate.operators.sheets import resample_sheets
from spate.operators.skew import salted_join
from spate.runtime import materialize


def find_survey_gaps(
    layer: Layer, zones: DataFrame, probes: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Per tile, count the NoData cells that lie in a zone or under a probe, and the zones and probes affected.

    ``covered_cells`` have an elevation in some sheet and ``open_cells`` in none. ``zones`` and ``probes``
    count those that include an open cell. All operations use block masks: the layer and the sheets
    are read only for requested blocks, and no elevations are shuffled to find the gaps.
    """
    grid = layer.grid
    probe_counts = (
        with_block_key(with_cell_key(probes, grid))
        .groupBy(*BLOCK_KEY, "place")
        .agg(count("*").alias("probes"))
    )
    request_masks = materialize(
        rasterize(zones, ["zone_id"], grid).unionByName(
            probe_counts.select(
                *BLOCK_KEY, masks.single_cell_mask("place").alias("mask"), "probes"
            ),
            allowMissingColumns=True,
        )
    )
    merged_masks = materialize(union_masks(request_masks, []))
    stored_masks = layer.near(merged_masks).blocks.select(
        *BLOCK_KEY, masks.where("true").alias("stored")
    )
    surveyed_masks = union_masks(
        resample_sheets(sheets, grid, near=merged_masks), []
    ).withColumnRenamed("mask", "surveyed")
    queries = request_masks.unionByName(
        merged_masks.withColumn("is_union", lit(True)), allowMissingColumns=True
    )
    joined = salted_join(
        queries,
        stored_masks.join(surveyed_masks, BLOCK_KEY, "full").hint("merge"),
        BLOCK_KEY,
        "left",
        by=["zone_id"],
    )
    gaps = compute_once(joined, {"gaps": masks.subtract_mask("mask", "stored")}).where(
        masks.has_cells("gaps")
    )
    return (
        gaps.withColumn("unsurveyed", masks.subtract_mask("gaps", "surveyed"))
        .withColumns(
            {"missing": masks.count("gaps"), "open": masks.count("unsurveyed")}
            | grid.block_tiles()
        )
        .groupBy(*TILE_KEY)
        .agg(
            *named_aggregates(
                covered_cells="sum(if(is_union, missing - open, 0))",
                open_cells="sum(if(is_union, open, 0))",
                zones="count(DISTINCT if(open > 0, zone_id, NULL))",
                probes="sum(if(open > 0, coalesce(probes, 0), 0))",
            )
        )
    )
