"""Tests for contours, spike removal, shaded relief and barriers at square, leg and batch boundaries."""

import json

import numpy as np

from spate import cli
from spate.kernels import contours as tracing
from spate.kernels.blocks import Raster
from spate.operators import barriers
from spate.operators.cells import valid_cells
from spate.operators.columns import create_local_df
from spate.operators.contours import contour_lines
from spate.plans import exports
from spate.sources.catalog import Catalog
from tests.support import rules, surfaces
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.formats import coloured_pixels
from tests.support.frames import (
    FLOODS_SCHEMA,
    GRID,
    array_to_cells,
    make_layer,
    make_rectangle,
    make_ring,
    make_zones,
)

PLAIN_GRID = rules.ReferenceGrid(4269, 0.0, 0.0, GRID.cell_w, GRID.cell_h)


def make_rough_crater() -> np.ndarray:
    """Build a noisy crater whose contours span many squares, with saddles, nodata cells and whole-metre elevations."""
    rng, (rows, cols) = np.random.default_rng(0), np.indices((128, 128))
    elevations = (
        np.round(
            4
            * (np.hypot(rows - 60, cols - 70) / 9 - 3 + rng.normal(0, 0.15, rows.shape))
        )
        / 4
    )
    elevations[:, 90:][rng.random((128, 38)) < 0.03] = np.nan
    elevations[[63, 64, 31, 0], [63, 20, 32, 0]] += [7, -7, 3, 9]
    return elevations


def test_contour_lines_are_continuous_across_squares(spark):
    actual = collect_rows(
        contour_lines(make_layer(spark, make_rough_crater(), -2, -2), square_blocks=1)
    )
    cells = {
        (col - 64, row - 64): z
        for (col, row), z in array_to_cells(make_rough_crater()).items()
    }
    assert_rows_equal(
        surfaces.with_undirected_lines(actual),
        surfaces.contours(cells, PLAIN_GRID),
        4,
        1e-9,
    )
    assert max(row["segments"] for row in actual if row["closed"]) > 100


def test_batched_contour_tracing_matches_unbatched(monkeypatch):
    def trace_sorted_chains():
        chains = tracing.trace_contours(Raster(0, 0, make_rough_crater()))
        return sorted(
            (chain.elevation, sorted(set(chain.crossings.tolist()))) for chain in chains
        )

    unbatched = trace_sorted_chains()
    monkeypatch.setattr(tracing, "_MOST_SEGMENTS", 500)
    assert trace_sorted_chains() == unbatched


def test_surface_jobs_write_expected_outputs(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog.write_layer("base", make_layer(spark, make_rough_crater(), 14, 14))
    catalog.write_layer("map", make_layer(spark, np.ones((2, 3)), 8), zoom=5)
    cells = {
        (col + 448, row + 448): z
        for (col, row), z in array_to_cells(make_rough_crater()).items()
    }

    cli.main(["despike", catalog.folder.uri, "clean", str(tmp_path / "replaced")])
    cleaned = surfaces.remove_spikes(cells)
    replaced = [
        (*cell, z, cleaned[cell]) for cell, z in cells.items() if cleaned[cell] != z
    ]
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(tmp_path / "replaced"))), replaced, 2
    )
    stored_df = valid_cells(catalog.layer("clean").blocks).select(
        "cell_col", "cell_row", "elevation"
    )
    assert_rows_equal(
        collect_rows(stored_df), [(*cell, z) for cell, z in cleaned.items()], 2
    )
    assert len(replaced) == 4 and catalog.level("clean").regions[
        0
    ].max_elevation == max(cleaned.values())

    cli.main(["contours", catalog.folder.uri, str(tmp_path / "contours")])
    features = [
        json.loads(line)
        for file in tmp_path.glob("contours/part-*")
        for line in file.read_text().splitlines()
    ]
    elevations = sorted(feature["properties"]["elevation"] for feature in features)
    assert elevations == sorted(
        line[0] for line in surfaces.contours(cells, PLAIN_GRID)
    )

    cli.main(["relief", catalog.folder.uri, str(tmp_path / "relief")])
    tile_pixels = [
        coloured_pixels(
            exports.read_relief_tile(spark, str(tmp_path / "relief"), 5, x, 0)
        )
        for x in (1, 2)
    ]
    assert tile_pixels == [dict.fromkeys(np.ndindex(3, 2), "B4B4B4FF"), {}]


def test_barrier_stretches_are_counted_across_leg_boundaries_and_ring_start(
    spark, monkeypatch
):
    monkeypatch.setattr(barriers, "_LEG_CELLS", 7)
    star = make_ring(
        (70, 5),
        (80.5, 50),
        (140, 60),
        (80, 70),
        (64, 128),
        (60, 70.25),
        (10, 60),
        (60, 50),
    )
    shapes = [
        [[star]],
        [[(star[3:] + star[:3])[::-1]]],
        [[make_rectangle(60, 50, 80, 70), star], [make_rectangle(1, 1, 2, 2)]],
    ]
    floods = [
        (9 * zone + level, zone, -3.0, level) for zone in range(3) for level in range(9)
    ]
    cells = array_to_cells(make_rough_crater())
    shells = [
        [
            surfaces.shell_segments([*exterior, exterior[0]], PLAIN_GRID, cells)
            for exterior, *_ in shape
        ]
        for shape in shapes
    ]
    inputs = (
        create_local_df(spark, floods, FLOODS_SCHEMA),
        make_zones(spark, shapes),
        make_layer(spark, make_rough_crater()),
    )
    expected = [
        (scenario_id, *surfaces.barrier_dimensions(shells[zone], datum, level))
        for scenario_id, zone, datum, level in floods
    ]
    assert_rows_equal(
        collect_rows(barriers.measure_barriers(*inputs, ["scenario_id"])),
        expected,
        1,
        1e-9,
    )
    assert [row[-1] for row in expected[:9]] == [row[-1] for row in expected[9:18]]
