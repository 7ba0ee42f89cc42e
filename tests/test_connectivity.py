"""Tests for water bodies, depressions and voids that span many tiles, and for graphs too large for one task."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from spate import runtime
from spate.kernels.graph import label
from spate.operators import bodies, flats, graph
from spate.operators.columns import create_local_df
from spate.operators.cover import ShapeCoverage
from spate.operators.drainage import compute_height_above_drainage
from spate.operators.hollows import find_depressions
from spate.operators.overtopping import find_sheltered_cells
from spate.operators.voids import fill_voids
from spate.runtime import temporary_settings, generate_unique_name
from tests.support import rules
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.frames import (
    FLOODS_SCHEMA,
    GRID,
    array_to_cells,
    make_layer,
    make_rectangle,
    make_zones,
)
from tests.support.terrain import (
    compute_drainage,
    fill_enclosed_voids,
    compute_depressions,
    compute_connected_flood_levels,
)
from tests.support.world import select_cells


@pytest.fixture
def many_stretches(spark, monkeypatch):
    """Split a small graph into many chunks to simulate a large graph on a cluster."""
    monkeypatch.setattr(graph, "_STRETCH_EDGES", 200)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 150,
    }
    with temporary_settings(spark, conf_overrides):
        yield


@pytest.fixture
def new_tables(tmp_path, monkeypatch):
    """Return a function that counts the tables left by graph passes, in a directory isolated from other sessions."""
    monkeypatch.setattr(
        runtime,
        "work_folder",
        lambda spark, kind: f"{tmp_path}/{kind}-{generate_unique_name()}",
    )
    return lambda: len(list(tmp_path.glob("graph-*/**/_SUCCESS")))


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(bool, array_shapes(min_dims=2, max_dims=2, max_side=12), fill=st.nothing()),
    st.booleans(),
)
def test_labels_connected_components_in_row_major_order(mask, include_diagonals):
    labels, count = label(mask, include_diagonals)
    actual = [
        list(map(tuple, np.argwhere(labels == label_id).tolist()))
        for label_id in range(count)
    ]
    expected = rules.connected_components(
        map(tuple, np.argwhere(mask).tolist()),
        rules.NEIGHBOURS_8 if include_diagonals else rules.NEIGHBOURS_4,
    )
    assert actual == sorted(map(sorted, expected))


def test_contraction_finds_chain_and_star_components_per_group(
    spark, many_stretches, new_tables
):
    chain_edges = [(0, n, n + 1) for n in range(150) if n != 70]
    star_edges = [(1, 5, n) for n in range(10, 151)]
    nodes_df = create_local_df(
        spark,
        [(group, n) for group in (0, 1) for n in range(151)],
        "group int, id bigint",
    )
    edges_df = create_local_df(
        spark, chain_edges + star_edges, "group int, a bigint, b bigint"
    )
    rows = graph.with_component(nodes_df, "id", edges_df, ["group"]).collect()
    components = rules.group_by_key(
        ((row.group, row.component), row.id) for row in rows
    )
    expected = [
        range(71),
        range(71, 151),
        [5, *range(10, 151)],
        *([n] for n in range(10) if n != 5),
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(list, expected))
    assert new_tables() == 1


def test_finds_depressions_across_tiles_with_graph_contraction(
    spark, many_stretches, new_tables
):
    rows, cols = np.indices((128, 160))
    elevations = np.hypot(rows - 64, cols - 80) // 9 + np.random.default_rng(
        4
    ).integers(0, 5, rows.shape)
    elevations[20:23, 30:34] = np.nan
    actual_df = find_depressions(
        make_layer(spark, elevations, -2, -1).blocks, square_blocks=1
    )
    expected = compute_depressions(
        {
            (col - 64, row - 32): z
            for (col, row), z in array_to_cells(elevations).items()
        }
    )
    assert_rows_equal(collect_rows(actual_df), expected, 2)
    assert new_tables() == 1


def test_drainage_through_lakes_spanning_many_tiles(spark):
    rows, cols = np.indices((96, 128))
    elevations = np.hypot(rows - 48, cols - 60) // 12 + np.random.default_rng(
        8
    ).integers(0, 4, rows.shape)
    elevations[10:13, 30:34] = np.nan
    actual_df = compute_height_above_drainage(
        make_layer(spark, elevations, -2, -1).blocks, stream_cells=300, square_blocks=1
    )
    assert_rows_equal(
        collect_rows(actual_df),
        compute_drainage(
            {
                (col - 64, row - 32): z
                for (col, row), z in array_to_cells(elevations).items()
            },
            300,
        ),
        2,
    )


@pytest.fixture
def rounds(monkeypatch):
    """Return a list that records one entry per iteration of the flat search."""
    calls, original_search = [], flats._searched
    monkeypatch.setattr(
        flats, "_searched", lambda *args: calls.append(args) or original_search(*args)
    )
    return calls


@pytest.mark.parametrize("turns", [0, 1])
def test_flat_spanning_64_districts_converges_in_few_iterations(
    spark, monkeypatch, rounds, turns
):
    monkeypatch.setattr(flats, "_DISTRICT_CELLS", 1)
    elevations = np.pad(np.ones((10, 64 * 32 - 2)), 1, constant_values=9.0)
    elevations[4, 0], elevations[1:8, 700], elevations[5:11, 1500] = 0, 9, 9
    elevations = np.rot90(elevations, turns)
    actual_df = compute_height_above_drainage(
        make_layer(spark, elevations).blocks, square_blocks=1
    )
    assert_rows_equal(
        collect_rows(actual_df), compute_drainage(array_to_cells(elevations)), 2
    )
    assert 1 < len(rounds) <= 6


def test_winding_river_spanning_64_tiles_converges_in_one_iteration(spark, rounds):
    rows, cols = np.indices((32, 64 * 32))
    elevations = np.where(abs(rows - 16 - 11 * np.sin(cols / 4)) < 3, 1.0, 9.0)
    elevations[16, 0], elevations[:, -1] = 0, 9
    actual_df = compute_height_above_drainage(
        make_layer(spark, elevations).blocks, square_blocks=1
    )
    assert_rows_equal(
        collect_rows(actual_df), compute_drainage(array_to_cells(elevations)), 2
    )
    assert len(rounds) == 1


def test_fills_voids_at_size_limit_regardless_of_shape(spark):
    elevations = np.random.default_rng(5).normal(100, 5, (64, 448))
    elevations[3, 20:420] = elevations[7, 20:421] = elevations[20:40, 54:74] = np.nan
    elevations[20:40, 200:220] = elevations[40, 220] = elevations[60:, 300] = np.nan
    filled_cells = collect_rows(
        fill_voids(make_layer(spark, elevations).blocks, square_blocks=2).select(
            "cell_col", "cell_row", "fill_round", "elevation"
        )
    )
    assert len(filled_cells) == 800
    assert_rows_equal(
        filled_cells, fill_enclosed_voids(array_to_cells(elevations)), 2, 1e-12
    )


def test_water_bodies_and_outlines_across_nine_tiles(spark):
    elevations = np.random.default_rng(6).random((150, 150))
    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(0, 0, 150, 150)]]]),
        make_layer(spark, elevations),
    )
    floods_df = create_local_df(spark, [(1, 0, 0.0, 0.62)], FLOODS_SCHEMA)
    wet_cells = rules.flood_depths(array_to_cells(elevations), 0.0, 0.62)
    expected = [
        (*min(body, key=lambda cell: cell[::-1]), len(body))
        for body in rules.connected_components(wet_cells)
    ]
    actual_df = bodies.find_water_bodies(floods_df, coverage, ["scenario_id"]).select(
        "anchor_col", "anchor_row", "wet_cells"
    )
    assert_rows_equal(collect_rows(actual_df), expected, 2)
    outline = bodies.trace_flood_outlines(floods_df, coverage, ["scenario_id"]).first()
    grid = rules.ReferenceGrid(4269, 0.0, 0.0, GRID.cell_w, GRID.cell_h)
    assert sorted(
        rules.cells_inside(rules.parse_geometry(json.loads(outline.geojson)), grid)
    ) == sorted(wet_cells)
    assert outline.n_polygons == len(expected)
    rings = [
        ring
        for polygon in json.loads(outline.geojson)["coordinates"]
        for ring in polygon
    ]
    assert all(
        ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
        for ring in rings
    )


def test_levee_is_overtopped_at_lowest_point_in_another_tile(spark):
    elevations = np.tile([10.0, 16.0, 11.0, np.nan, 12.0], (200, 1))
    elevations[190, 1] = 14.0
    coverage = ShapeCoverage.of_zones(
        make_zones(spark, [[[make_rectangle(0, 0, 5, 200)]]]),
        make_layer(spark, elevations),
    )
    expected = [
        (0, col, row, *levels)
        for row in range(200)
        for col, levels in ((2, (1, 4)), (4, (2, None)))
    ]
    assert_rows_equal(collect_rows(find_sheltered_cells(coverage)), expected, 3)


def test_finds_sheltered_cells_when_boundary_graph_exceeds_one_task(
    spark, many_stretches
):
    rng = np.random.default_rng(7)
    elevations = np.where(
        rng.random((200, 200)) < 0.3, np.nan, rng.integers(0, 9000, (200, 200)) / 8
    )
    cells = {
        (col - 64, row - 64): z for (col, row), z in array_to_cells(elevations).items()
    }
    boxes = [
        (-64, -64, 136, 136),
        (-10, -20, 70, 30),
        (3, 3, 9, 9),
        (500, 500, 510, 510),
    ]
    zones_df = make_zones(spark, [[[make_rectangle(*box)]] for box in boxes])
    expected = [
        (zone_id, *row)
        for zone_id, (left, top, right, bottom) in enumerate(boxes)
        for row in compute_connected_flood_levels(
            select_cells(
                cells, ((c, r) for c in range(left, right) for r in range(top, bottom))
            )
        )
    ]
    actual_df = find_sheltered_cells(
        ShapeCoverage.of_zones(zones_df, make_layer(spark, elevations, -2, -2))
    )
    assert_rows_equal(collect_rows(actual_df), expected, 3)
