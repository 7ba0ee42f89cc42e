"""Tests for the flood rule, legend and map grid against hand-computed values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spate.functions import legend
from spate.functions.flood import flood_depth, flood_threshold
from spate.functions.zorder import z_key
from spate.grid import Grid, native_zoom
from spate.operators import inundation, rising
from spate.operators.columns import create_local_df
from spate.operators.cover import ShapeCoverage
from spate.operators.points import with_map_position
from tests.support.frames import make_layer, make_rectangle, make_zones
from tests.support.rules import COLOURS

ELEVATIONS = [
    [293, 294, 295, 296],
    [294, None, 298, 300],
    [295, 298, 303, 305],
    [296, 300, 305, 314],
]


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_flood_depth_is_null_at_water_surface_and_preserves_operation_order(spark):
    at_surface, barely_wet, below_datum = evaluate(
        spark,
        flood_depth(298.0, 293.0, 5.0),
        flood_depth(293.7, 293.0, 0.7),
        flood_depth(290.0, 293.0, 0.0),
    )
    assert at_surface is None and below_datum == 3.0
    assert barely_wet > 0 and not 293.7 < 293.0 + 0.7


def test_flood_threshold_is_smallest_dry_double(spark):
    rng = np.random.default_rng(0)
    edge_values = [
        0.0,
        0.7,
        1.0,
        2.0,
        0.5,
        293.0,
        1e17,
        1e-200,
        2**53,
        1 - 2**-53,
        1 + 2**-52,
        2**-53,
        2**-54,
        1e300,
    ]
    signed_values = [sign * float(value) for value in edge_values for sign in (1, -1)]
    wide_range_pairs = rng.normal(size=(20_000, 2)) * 10.0 ** rng.integers(
        -18, 18, (20_000, 2)
    )
    rounded_pairs = np.round(rng.uniform(-300, 300, (20_000, 2)), 1)
    pairs = (
        [(a, b) for a in signed_values for b in signed_values]
        + wide_range_pairs.tolist()
        + rounded_pairs.tolist()
    )
    pairs_df = create_local_df(
        spark, pairs, "min_elevation double, flood_level double"
    ).repartition(2)
    for datum, level, threshold in pairs_df.select("*", flood_threshold()).collect():
        assert (
            math.nextafter(threshold, -math.inf) - datum < level <= threshold - datum
        ), (datum, level)


def test_flood_threshold_overflows_to_infinity(spark):
    thresholds = evaluate(
        spark,
        flood_threshold("1.7e308", "1.7e308"),
        flood_threshold("(-1.7e308)", "(-1.7e308)"),
    )
    assert thresholds == (math.inf, -math.inf)


def test_legend():
    assert legend.class_breaks(293, 314) == [3, 6, 9, 12, 15, 18, 21, 500]
    assert [rgba.hex().upper() for rgba in legend.class_colours()] == COLOURS


def test_map_grid(spark):
    extent = evaluate(spark, *Grid.map(12).tile_extent(lit(956), lit(1531)))
    assert extent == pytest.approx(
        (-10684062.066, 5048512.844, -10674278.126, 5058296.784), abs=1e-3
    )
    point_df = create_local_df(
        spark,
        [(-95.93, 41.28, 12, 956, 1531)],
        "lng double, lat double, zoom int, tile_x int, tile_y int",
    )
    position = with_map_position(point_df).first()
    assert (position.pixel_col, position.pixel_row, position.in_named_tile) == (
        135,
        119,
        True,
    )
    cell_sizes = (10.0, Grid.map(12).cell_w * (1 - 1e-10), 1e9, 1e-9)
    assert evaluate(
        spark, *(native_zoom(lit(cell_size)) for cell_size in cell_sizes)
    ) == (14, 12, 0, 30)


def test_z_key(spark):
    assert evaluate(
        spark, z_key("5", "0"), z_key("0", "5"), z_key("2147483647", "2147483647")
    ) == (17, 34, 2**62 - 1)


def test_flood_study_on_small_shapes(spark):
    cases = [
        ([[make_rectangle(0, 0, 4, 4)]], (15, 293, 314), [1, 7, 11]),
        (
            [[make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 3, 3)]],
            (12, 293, 314),
            [1, 7, 9],
        ),
        ([[make_rectangle(2, 2, 4, 4)]], (4, 303, 314), [1, 3, 3]),
        (
            [[make_rectangle(0, 0, 1, 1)], [make_rectangle(3, 3, 4, 4)]],
            (2, 293, 314),
            [1, 1, 1],
        ),
        ([[make_rectangle(0.5, 0.5, 2.5, 2.5)]], (3, 293, 294), [1, 3, 3]),
        ([[make_rectangle(0.6, 3.1, 0.9, 3.4)]], (0, None, None), [0, 0, 0]),
        ([[make_rectangle(1.25, 1.25, 1.75, 1.75)]], (0, None, None), [0, 0, 0]),
        ([[make_rectangle(-3, 5, -1, 7)]], (0, None, None), [0, 0, 0]),
    ]
    rows = sorted(
        rising.run_flood_study(
            make_zones(spark, [case[0] for case in cases]),
            make_layer(spark, ELEVATIONS),
        ).collect()
    )
    for zone_id, (_, expected_summary, expected_wet_counts) in enumerate(cases):
        zone_rows = rows[3 * zone_id : 3 * zone_id + 3]
        assert {
            (row.valid_cells, row.min_elevation, row.max_elevation) for row in zone_rows
        } == {expected_summary}
        assert [row.wet_cells for row in zone_rows] == expected_wet_counts


def test_fractions_use_requested_level_order_and_datum(spark):
    requests_df = create_local_df(
        spark,
        [(0, 0, 293.0, [10.0, 1.0, 10.0]), (1, 0, 295.0, [0.0]), (2, 0, 293.0, [])],
        "id bigint, zone_id bigint, min_elevation double, flood_levels array<double>",
    )
    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(0, 0, 4, 4)]]]),
        make_layer(spark, ELEVATIONS),
    )
    rows = sorted(
        inundation.compute_fraction_lists(requests_df, coverage, "id").collect()
    )
    assert [row.fractions for row in rows] == [[11 / 15, 1 / 15, 11 / 15], [3 / 15], []]
