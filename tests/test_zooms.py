"""Tests for resampling sheets to multiple map zoom levels in one pass."""

import numpy as np
import pytest

from spate.grid import BLOCK_KEY, Grid
from spate.operators.columns import create_local_df
from spate.operators.sheets import resample_sheets
from spate.sources import schemas
from tests.support.executed import collect_with_plan_metrics

ZOOMS = [3, 10, 13]
PATCH_COLUMNS = ["sheet_id", *BLOCK_KEY, "mask", "xxhash64(cells) AS cells"]


def make_sheet_row(sheet_id, cell_size, n_cols, n_rows=3):
    cells = [
        None,
        -1.0,
        float("inf"),
        *np.linspace(0.1, 9.9, n_cols * n_rows - 3).tolist(),
    ]
    return (
        sheet_id,
        None,
        3857,
        -70.0,
        50.0,
        cell_size,
        cell_size,
        n_cols,
        n_rows,
        None,
        -1.0,
        cells,
    )


def sort_patch_reprs(patches):
    return sorted(map(repr, patches))


@pytest.mark.parametrize(
    "near", [None, [(10, 4096, 4096), (13, 32768, 32768), (12, 16384, 16384)], []]
)
def test_multi_zoom_resampling_matches_per_zoom_resampling(spark, near):
    # Sheet 2 is wide enough to need several windows and target packs. All sheets have a null timestamp.
    rows = [
        make_sheet_row(1, 20.0, 4),
        make_sheet_row(1, 20.0, 4),
        make_sheet_row(None, 30.0, 5),
        make_sheet_row(2, 900.0, 260, 2),
    ]
    sheets_df = create_local_df(spark, rows, schemas.SHEETS)
    blocks_df = (
        None
        if near is None
        else create_local_df(
            spark, near, "zoom int, block_col bigint, block_row bigint"
        )
    )
    expected = []
    for zoom in ZOOMS:
        patches_df = resample_sheets(
            sheets_df, Grid.map(zoom), blocks_df and blocks_df.where(f"zoom = {zoom}")
        )
        expected += patches_df.selectExpr(f"{zoom} AS zoom", *PATCH_COLUMNS).collect()
    assert sort_patch_reprs(
        resample_sheets(sheets_df, ZOOMS, blocks_df)
        .selectExpr("zoom", *PATCH_COLUMNS)
        .collect()
    ) == sort_patch_reprs(expected)
    assert bool(expected) == (near != [])


def test_each_window_is_shuffled_once_for_all_zooms(spark):
    sheets_df = create_local_df(
        spark,
        [make_sheet_row(sheet_id, 200.0, 4) for sheet_id in range(5)],
        schemas.SHEETS,
    )
    patches, plan_nodes = collect_with_plan_metrics(resample_sheets(sheets_df, ZOOMS))
    assert {patch.zoom for patch in patches} == {10, 13}
    assert [
        node.rows
        for node in plan_nodes
        if node.name == "Exchange" and "samples" in node.columns
    ] == [5]


def test_empty_input_returns_no_patches(spark):
    assert resample_sheets(create_local_df(spark, [], schemas.SHEETS), ZOOMS).isEmpty()
