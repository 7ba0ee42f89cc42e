"""Tests for scanline rasterization against a ray-casting reference implementation."""

import random

import numpy as np

from spate.grid import Grid
from spate.layer import Layer
from spate.operators.cells import explode_mask_positions
from spate.operators.columns import create_local_df
from spate.operators.containment import join_shapes
from spate.operators.cover import ShapeCoverage
from spate.operators.rasterize import rasterize
from tests.support import rules
from tests.support.executed import collect_with_plan_metrics
from tests.support.frames import GRID, make_layer, make_rectangle, make_ring, make_zones

PLAIN_GRID = rules.ReferenceGrid(4269, 0.0, 0.0, GRID.cell_w, GRID.cell_h)


def rasterize_by_zone(spark, shapes):
    rows = explode_mask_positions(
        rasterize(make_zones(spark, shapes), ["zone_id"], GRID)
    ).collect()
    cells_by_zone = rules.group_by_key(
        (row.zone_id, (row.cell_col, row.cell_row)) for row in rows
    )
    return [sorted(cells_by_zone.get(zone_id, [])) for zone_id in range(len(shapes))]


def make_overlapping_shapes(count):
    """Generate self-intersecting, overlapping shapes around the origin, with all vertices on cell centres or edges."""
    rng = random.Random(3)

    def make_random_ring():
        return make_ring(
            *[
                (rng.randint(-80, 80) / 2, rng.randint(-80, 80) / 2)
                for _ in range(rng.randint(3, 9))
            ]
        )

    return [
        [
            [make_random_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(count)
    ]


def to_multipolygon(shape):
    return rules.parse_geometry({"type": "MultiPolygon", "coordinates": shape})


def test_self_intersecting_shapes_match_reference(spark):
    shapes = make_overlapping_shapes(40)
    assert rasterize_by_zone(spark, shapes) == [
        sorted(rules.cells_inside(to_multipolygon(shape), PLAIN_GRID))
        for shape in shapes
    ]


def test_result_is_independent_of_winding_start_vertex_and_polygon_order(spark):
    shapes = make_overlapping_shapes(8)
    reordered_shapes = [
        [[(ring[2:] + ring[:2])[::-1] for ring in polygon] for polygon in shape[::-1]]
        for shape in shapes
    ]
    zone_cells = rasterize_by_zone(spark, shapes + reordered_shapes)
    assert zone_cells[:8] == zone_cells[8:]


def test_adjacent_shapes_have_no_overlaps_or_gaps(spark):
    a = (0.5, 0.5)
    b = (70.5, 0.5)
    c = (70.5, 35.5)
    d = (0.5, 35.5)
    upper, lower, rectangle = rasterize_by_zone(
        spark,
        [[[make_ring(a, b, c)]], [[make_ring(a, c, d)]], [[make_ring(a, b, c, d)]]],
    )
    assert sorted(upper + lower) == rectangle and len(rectangle) == 70 * 35


def test_global_shape_is_clipped_to_layer_extent(spark):
    high_res_layer = Layer(
        Grid(4269, 0.0, 0.0, 1e-6, 1e-6), make_layer(spark, np.ones((40, 40))).blocks
    )
    global_zone_df = make_zones(
        spark, [[[make_rectangle(-180 * 64, -85 * 64, 180 * 64, 85 * 64)]]]
    )
    assert (
        ShapeCoverage.of_zones(global_zone_df, high_res_layer).cells().count() == 1600
    )


def test_large_overlapping_polygons_with_holes(spark):
    shell = make_ring((-150, -90), (260, -70.5), (200, 140), (-120.5, 100))
    hole = make_rectangle(-40, -40, 64, 33)
    stacked = [[make_rectangle(-64, -64, 96, 5)], [make_rectangle(-200, 5, 200, 32)]]
    shapes = [[[shell, hole], [make_rectangle(0, 0, 300, 64)]], stacked]
    assert rasterize_by_zone(spark, shapes) == [
        sorted(rules.cells_inside(to_multipolygon(shape), PLAIN_GRID))
        for shape in shapes
    ]


def test_scanlines_scale_with_perimeter_and_interior_blocks_use_one_row(spark):
    side, num_blocks = 4000, 126**2
    masks_df = rasterize(
        make_zones(spark, [[[make_rectangle(5, 5, 5 + side, 5 + side)]]]),
        ["zone_id"],
        GRID,
    )
    rows, plan_nodes = collect_with_plan_metrics(
        masks_df.selectExpr("count(*)", "count_if(mask = array_repeat(-1, 32))")
    )
    assert rows == [(num_blocks, 124**2)]
    assert max(node.rows for node in plan_nodes) == num_blocks
    assert (
        sum(node.rows for node in plan_nodes if node.name == "Generate")
        < num_blocks + 2.2 * side
    )


def test_point_in_polygon_join_on_edges_and_vertices(spark):
    shapes = make_overlapping_shapes(12)
    points = make_ring(
        *[(col / 2, row / 2) for col in range(-81, 82, 3) for row in range(-81, 82)]
    )
    shapes.append([[make_ring((-11000, 900), (11000, -900), (0, 5000))]])
    zones_df = make_zones(spark, shapes).select("zone_id", "geom")
    joined_df = join_shapes(
        create_local_df(spark, points, "lng double, lat double"), zones_df, GRID
    )
    expected = [
        (*points[i], zone_id)
        for zone_id, shape in enumerate(shapes)
        for i in np.flatnonzero(
            rules.contains_point(to_multipolygon(shape), *np.array(points).T)
        )
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)
