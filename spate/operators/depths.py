"""Per-cell flood depth calculations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import sort_array, transform

from spate.functions.flood import flood_depth, is_wet
from spate.functions.numeric import finite_or_null
from spate.grid import CELLS_PER_BLOCK, BLOCK_KEY
from spate.kernels.blocks import unpack_mask
from spate.layer import Layer
from spate.operators.columns import named_aggregates
from spate.operators.cover import ShapeCoverage, explode_member_cells
from spate.operators.skew import collect_packs, spread
from spate.operators.tasks import map_partitions

_FLOODS_PER_PACK = 256
_HAZARD_SCHEMA = "block_col bigint, block_row bigint, cells array<double>, wet_scenarios array<bigint>, scenario_ids array<bigint>"


def wet_cells(floods: DataFrame, coverage: ShapeCoverage) -> DataFrame:
    """Return one row per flood and wet cell of its shape, with the cell's ``depth``."""
    return explode_wet_cells(coverage.pieces_for(floods))


def explode_wet_cells(pieces: DataFrame) -> DataFrame:
    """Like :func:`wet_cells`, for floods that are already joined to the layer."""
    cells = explode_member_cells(pieces).where(
        is_wet("elevation", "min_elevation", "flood_level")
    )
    return cells.withColumn(
        "depth", flood_depth("elevation", "min_elevation", "flood_level")
    )


def compute_flooding_levels(scenarios: DataFrame, coverage: ShapeCoverage) -> DataFrame:
    """Per scenario and flooded cell, return the ``level_idxs`` that flood it and the lowest such level as ``first_level``.

    All cells between two consecutive levels have the same result, so it is computed once per elevation band.
    """
    bands_sql = """
        transform(rising, (first_level, n) -> struct(
            coalesce(get(rising, n - 1), double('-inf')) AS level_below,
            first_level AS first_level,
            array_compact(transform(levels, (level, idx) -> if(level >= first_level, idx, NULL))) AS level_idxs
        )) AS bands
    """
    queries = (
        scenarios.withColumn("levels", transform("flood_levels", finite_or_null))
        .selectExpr("*", "sort_array(array_distinct(array_compact(levels))) AS rising")
        .selectExpr("scenario_id", *coverage.keys, "min_elevation", bands_sql)
    )
    return (
        explode_member_cells(coverage.pieces_for(queries))
        .selectExpr(
            "scenario_id",
            "cell_col",
            "cell_row",
            "elevation - min_elevation AS height",
            "inline(bands)",
        )
        .where("level_below <= height AND height < first_level")
        .select("scenario_id", "cell_col", "cell_row", "level_idxs", "first_level")
    )


def build_hazard_layer(floods: DataFrame, coverage: ShapeCoverage) -> Layer:
    """Build a layer of the maximum depth per cell across all scenarios, with two extra bands.

    At each wet cell, ``wet_scenarios`` counts the scenarios that flood it and ``scenario_ids`` identifies
    the deepest one, with ties broken by smallest ID. Identical scenarios are deduplicated, each pack is
    reduced to a single block, and blocks are combined map-side before the shuffle.
    """
    distinct_floods = floods.groupBy(
        *coverage.keys, "min_elevation", "flood_level"
    ).agg(*named_aggregates(scenario_id="min(scenario_id)", copies="count(*)"))
    member_cols = ["scenario_id", "min_elevation", "flood_level", "copies"]
    packs = collect_packs(
        distinct_floods.select(*coverage.keys, *member_cols),
        coverage.keys,
        _FLOODS_PER_PACK,
    )
    pieces = coverage.pieces(packs.withColumn("members", sort_array("members"))).select(
        *BLOCK_KEY, "mask", "cells", *[f"members.{name}" for name in member_cols]
    )
    partial_blocks = map_partitions(
        pieces.sortWithinPartitions(*BLOCK_KEY),
        lambda rows: _merge_hazard_blocks(map(_compute_pack_hazard, rows)),
        _HAZARD_SCHEMA,
    )
    blocks = map_partitions(
        spread(partial_blocks, *BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY),
        _merge_hazard_blocks,
        _HAZARD_SCHEMA,
    )
    return Layer(coverage.layer.grid, blocks)


def _compute_pack_hazard(piece: tuple) -> tuple:
    block_col, block_row, mask, cells, scenario_ids, datums, levels, scenario_counts = (
        piece
    )
    valid_mask = unpack_mask(mask) & np.isfinite(cells)
    heights = cells[valid_mask, None] - datums
    depths = np.where(heights < levels, levels - heights, 0)
    bands = (
        np.zeros(CELLS_PER_BLOCK),
        np.zeros(CELLS_PER_BLOCK, np.int64),
        np.zeros(CELLS_PER_BLOCK, np.int64),
    )
    for band, values in zip(
        bands,
        (
            depths.max(axis=1),
            (depths > 0) @ scenario_counts,
            scenario_ids[depths.argmax(axis=1)],
        ),
    ):
        band[valid_mask] = values
    return block_col, block_row, *bands


def _merge_hazard_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
    def merge_bands(a: tuple, b: tuple) -> tuple:
        (depth_a, count_a, id_a), (depth_b, count_b, id_b) = a, b
        use_b = (
            (count_a == 0)
            | (depth_b > depth_a)
            | ((depth_b == depth_a) & (id_b < id_a))
        )
        return (
            np.where(use_b, depth_b, depth_a),
            count_a + count_b,
            np.where(use_b, id_b, id_a),
        )

    for key, group in groupby(blocks, key=lambda block: block[:2]):
        depths, counts, scenario_ids = reduce(
            merge_bands, (block[2:] for block in group)
        )
        if counts.any():
            yield *key, np.where(counts > 0, depths, np.nan), counts, np.where(
                counts > 0, scenario_ids, 0
            )
