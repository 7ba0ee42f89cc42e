"""Tests for the fitted models on edge-case and adversarial inputs."""

import numpy as np
import pytest

from spate.models import inpainting
from spate.models.breaks import compute_natural_breaks
from spate.models.clusters import cluster_curves
from spate.models.curves import fit_least_squares
from spate.operators.columns import create_local_df
from spate.sources.dataset import Dataset
from tests.support.frames import array_to_cells, make_layer
from tests.support.optima import min_class_breaks_error, min_logistic_error
from tests.support.terrain import find_large_gap_cells

LEVELS = np.arange(1, 21) / 2
UNTRAINED_MODEL = inpainting.TerrainModel(
    (0.0,) * len(inpainting.FEATURES), {}, None, None
)


def test_logistic_fit_is_near_optimal_for_step_and_constant_curves():
    rng = np.random.default_rng(0)
    multi_step_curves = np.cumsum(rng.dirichlet(np.full(21, 0.08), 300), axis=1)[:, :20]
    curves = np.vstack(
        [
            multi_step_curves,
            np.triu(np.ones((20, 20))),
            np.outer([1e-5, 0.3, 0.5, 0.999], np.ones(20)),
        ]
    )
    for fractions, (midpoint, spread, rmse) in zip(
        curves, fit_least_squares(LEVELS, curves)
    ):
        assert np.isfinite(midpoint) and 0 < spread < np.inf
        assert rmse <= min_logistic_error(LEVELS, fractions) + 0.001


def test_natural_breaks_separate_depths_closer_than_initial_bin_width(spark):
    rng = np.random.default_rng(1)
    depths = np.concatenate([3 + rng.gamma(2, 1e-4, 900), [0.01, 499.0]])
    rows = compute_natural_breaks(
        create_local_df(
            spark, [(depth, 1) for depth in depths], "depth double, weight bigint"
        )
    ).collect()
    labels = np.searchsorted([row.upper_break for row in rows], depths)
    squared_error = sum(
        depths[labels == label].var() * (labels == label).sum() for label in range(7)
    )
    assert [row.wet_cells for row in rows] == np.bincount(labels).tolist()
    assert squared_error <= 1.1 * min_class_breaks_error(depths[:900] - 3, 5)


@pytest.mark.parametrize(
    "depths", [[], [2.5], [1.0, 1.0 + 2**-52, 500.0], [0.1 * n for n in range(1, 8)]]
)
def test_few_distinct_depths_each_get_a_class(spark, depths):
    rows = compute_natural_breaks(
        create_local_df(
            spark, [(depth, 3) for depth in depths * 2], "depth double, weight bigint"
        )
    ).collect()
    assert [(row.upper_break, row.wet_cells) for row in rows] == [
        (depth, 6) for depth in depths
    ]


def test_few_distinct_curves_each_get_a_cluster(spark):
    curves = [[1.0, 1.0], [0.5, 0.5], [0.5, 0.5 + 1e-9]]
    curves_df = create_local_df(
        spark,
        [(zone_id, curves[zone_id % 3]) for zone_id in range(30)],
        "zone_id bigint, curve array<double>",
    )
    assert [
        row.cluster_id for row in sorted(cluster_curves(curves_df, 2).collect())
    ] == [0, 1, 2] * 10


def test_clusters_do_not_depend_on_partitioning(spark):
    curves = np.sort(np.random.default_rng(2).random((400, 4)), axis=1)
    curves_df = create_local_df(
        spark, list(enumerate(curves.tolist())), "zone_id bigint, curve array<double>"
    )
    assert sorted(cluster_curves(curves_df.repartition(7), 4).collect()) == sorted(
        cluster_curves(curves_df.coalesce(1), 4).collect()
    )


def test_inpainting_restores_a_sloping_plane(spark):
    rows, cols = np.indices((96, 96))
    blocks_df = make_layer(spark, 100 + cols / 4 - rows / 8).blocks.where(
        "block_col != 1 OR block_row != 1"
    )
    filled = inpainting.inpaint(
        blocks_df, inpainting.train_terrain_model(blocks_df)
    ).collect()
    assert len(filled) == 1024
    assert (
        max(
            abs(row.elevation - (100 + row.cell_col / 4 - row.cell_row / 8))
            for row in filled
        )
        < 1e-6
    )


def test_inpainting_fills_voids_of_any_size_despite_thin_gaps_and_skips_exterior(spark):
    rows, cols = np.indices((800, 1300))
    is_void, is_outside = np.zeros((2, *rows.shape), bool)
    for top, left, side in ((20, 20, 600), (10, 700, 128), (500, 1000, 192)):
        is_void[top : top + side, left : left + side] = True
    is_outside[:300, 1000:] = is_outside[:, 860:940] = is_outside[700:720, 100:120] = (
        True
    )
    is_void[600, 1192:1299] = is_void[620:799, 300] = is_outside[600, 1299] = (
        is_outside[799, 300]
    ) = True
    blocks_df = make_layer(
        spark, np.where(is_void | is_outside, np.nan, cols / 4 - rows / 8), -2, -2
    ).blocks
    filled = inpainting.inpaint(
        blocks_df.where("exists(cells, z -> NOT isnan(z) AND z IS NOT NULL)"),
        UNTRAINED_MODEL,
    ).toArrow()
    cols, rows = (filled[name].to_numpy() + 64 for name in ("cell_col", "cell_row"))
    np.testing.assert_array_equal(np.sort(rows * 1300 + cols), np.flatnonzero(is_void))
    np.testing.assert_allclose(filled["elevation"], cols / 4 - rows / 8, atol=1e-9)


def test_inpainting_distinguishes_irregular_voids_from_open_gaps_across_chunks(spark):
    coarse_mask = np.random.default_rng(3).random((40, 40)) < 0.38
    elevations = np.where(np.kron(coarse_mask, np.ones((7, 7))), np.nan, 1.0)
    filled = inpainting.inpaint(
        make_layer(spark, elevations, -4, -7).blocks, UNTRAINED_MODEL
    ).collect()
    expected = find_large_gap_cells(
        {
            (col - 128, row - 224): z
            for (col, row), z in array_to_cells(elevations).items()
        }
    )
    assert sorted(row[:2] for row in filled) == sorted(expected)


def test_inpainting_outperforms_interpolation_on_holdout_blocks(spark, data_root):
    all_blocks_df = Dataset(spark, str(data_root / "sf0.1")).table("base_blocks")
    is_holdout = "block_col % 6 = 0 AND block_row % 5 = 1"
    ground_truth = {
        (32 * block.block_col + i % 32, 32 * block.block_row + i // 32): z
        for block in all_blocks_df.where(is_holdout).collect()
        for i, z in enumerate(block.cells)
        if z is not None and np.isfinite(z)
    }
    train_df = all_blocks_df.where(f"NOT ({is_holdout})")

    def compute_rmse(model):
        filled = {
            (row.cell_col, row.cell_row): row.elevation
            for row in inpainting.inpaint(train_df, model).collect()
        }
        assert len(ground_truth.keys() & filled.keys()) > 0.99 * len(ground_truth)
        return np.sqrt(
            np.mean(
                [
                    (filled[cell] - z) ** 2
                    for cell, z in ground_truth.items()
                    if cell in filled
                ]
            )
        )

    trained_model = inpainting.train_terrain_model(train_df)
    assert trained_model.error < trained_model.first_guess_error
    assert compute_rmse(trained_model) < 0.85 * compute_rmse(UNTRAINED_MODEL)
