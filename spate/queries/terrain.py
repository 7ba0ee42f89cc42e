"""Terrain analysis over the whole base layer: contours, depressions, drainage, voids and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spate.grid import BLOCK_KEY, CELL_KEY
from spate.models import inpainting
from spate.operators import demand, points
from spate.operators.drainage import compute_height_above_drainage
from spate.operators.hollows import find_depressions
from spate.operators.rising import run_flood_study
from spate.operators.voids import fill_voids
from spate.plans.exports import export_contours
from spate.plans.repair import remove_layer_spikes, fill_layer_voids
from spate.queries.inputs import Inputs


def spill_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cells in closed depressions and their ponding depth after a flood recedes."""
    return find_depressions(Inputs(spark, folder).table("base_blocks"))


def height_above_drainage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's flow accumulation, the stream it drains to, and its height above that stream."""
    return compute_height_above_drainage(Inputs(spark, folder).table("base_blocks"))


def survey_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per tile, the missing elevation data that zones and probes need and how much the sheets cover."""
    data = Inputs(spark, folder)
    return demand.find_survey_gaps(
        data.base, data.zones, points.located(data.table("point_probes")), data.sheets
    )


def void_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill small voids iteratively from their edges inwards and return the filled cells."""
    return fill_voids(Inputs(spark, folder).table("base_blocks")).select(
        *CELL_KEY, "fill_round", "elevation"
    )


def repaired_flood_study(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the base layer with small voids filled and run every zone's flood study on it."""
    data = Inputs(spark, folder)
    return run_flood_study(
        data.zones, fill_layer_voids(data.base, data.new_catalog(), "repaired")
    )


def learned_void_inpainting(spark: SparkSession, folder: str) -> DataFrame:
    """Inpaint the cells of missing blocks and large voids with a model trained on the valid cells."""
    blocks = Inputs(spark, folder).table("base_blocks")
    return inpainting.inpaint(blocks, inpainting.train_terrain_model(blocks))


def despike_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the base layer with spikes and pits replaced by their neighbours' median; return its blocks."""
    data = Inputs(spark, folder)
    cleaned = remove_layer_spikes(
        data.base, data.new_catalog(), "cleaned", data.new_folder("replaced")
    )
    return cleaned.blocks.select(*BLOCK_KEY, "cells", "spikes", "pits")


def contour_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export contour lines at 1 metre intervals as GeoJSON."""
    data = Inputs(spark, folder)
    return export_contours(data.base, data.new_folder("contours"))
