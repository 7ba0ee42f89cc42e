"""Tests for the data passed to flood tile tasks and its shuffle size."""

import numpy as np
import pytest

from spate.layer import Layer
from spate.operators.columns import create_local_df
from spate.operators.cover import ShapeCoverage
from spate.operators.flood_tiles import map_flood_tiles
from spate.sources import schemas
from tests.support.executed import collect_with_plan_metrics
from tests.support.frames import (
    FLOODS_SCHEMA,
    GRID,
    make_layer,
    make_rectangle,
    make_zones,
)


def wet_cells(spark, layer, boxes, flood_level):
    def iter_wet_cells(depths, elevations, flood):
        for row, col in np.argwhere(~np.isnan(depths.values)).tolist():
            yield depths.col + col, depths.row + row, float(elevations.values[row, col])

    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(*box)]] for box in boxes]), layer
    )
    floods_df = create_local_df(
        spark,
        [(zone_id, zone_id, 0.0, flood_level) for zone_id in range(len(boxes))],
        FLOODS_SCHEMA,
    )
    wet_cells_df = map_flood_tiles(
        floods_df,
        coverage,
        iter_wet_cells,
        "cell_col bigint, cell_row bigint, elevation double",
    )
    return wet_cells_df.select("zone_id", "cell_col", "cell_row", "elevation")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_shape_cells_keep_their_coordinates_and_elevations(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    elevations = np.arange(64.0 * 64).reshape(64, 64)
    elevations[31, 30], elevations[32, 31] = np.nan, np.inf
    boxes = [
        (0, 0, 32, 32),
        (29, 30, 35, 34),
        (31, 5, 32, 6),
        (31, 5, 32, 6),
        (0, 40, 64, 41),
    ]
    expected = [
        (zone_id, col, row, elevations[row, col])
        for zone_id, (left, top, right, bottom) in enumerate(boxes)
        for col in range(left, right)
        for row in range(top, bottom)
        if np.isfinite(elevations[row, col])
    ]
    assert (
        sorted(wet_cells(spark, make_layer(spark, elevations), boxes, 1e4).collect())
        == expected
    )


def test_null_cells_and_blocks_are_dry(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    layer = Layer(
        GRID,
        create_local_df(
            spark, [(0, 0, [None, 2.0] * 512), (1, 0, None)], schemas.BLOCKS
        ),
    )
    assert wet_cells(spark, layer, [(30, 0, 34, 1)], 9.0).collect() == [(0, 31, 0, 2.0)]


def test_small_shapes_do_not_each_shuffle_a_full_block(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    elevations = np.random.default_rng(0).random((32 * 10, 32 * 10))
    boxes = [
        (col, row, col + 2, row + 2)
        for col in range(0, 320, 16)
        for row in range(0, 320, 32)
    ]
    rows, plan_nodes = collect_with_plan_metrics(
        wet_cells(spark, make_layer(spark, elevations), boxes, 2.0)
    )
    assert len(rows) == 4 * len(boxes)
    assert (
        sum(node.size for node in plan_nodes if node.name == "Exchange")
        < 1.5 * elevations.astype("f4").nbytes
    )
