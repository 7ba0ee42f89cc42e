"""Tests for user-defined zonal aggregates: NumPy reducers with mergeable state and Spark column expressions."""

import numpy as np
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    floor,
    sort_array,
    struct,
)

from spate.operators import reducers
from spate.operators.reducers import Reducer, metre_histogram_reducer, reduce_zones
from spate.operators.zonal import ZonalAggregate, aggregate_zones
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.executed import collect_with_plan_metrics
from tests.support.frames import make_layer, make_rectangle, make_zones


def make_plane_fit_reducer() -> Reducer:
    """Build a reducer that fits a least-squares plane to the elevations using the normal equations."""

    def compute_partial_sums(cells):
        terms = np.stack(
            [np.ones(len(cells.cols)), cells.cols, cells.rows, cells.elevations]
        )
        return ((terms @ terms.T).ravel(),)

    def solve_plane(state):
        sums = state[0].reshape(4, 4)
        return int(sums[0, 0]), (
            np.linalg.solve(sums[:3, :3], sums[:3, 3]).tolist() if sums[0, 0] else None
        )

    return Reducer(
        state="sums array<double>",
        result="cells bigint, plane array<double>",
        zero=lambda: (np.zeros(16),),
        partial=compute_partial_sums,
        combine=lambda left, right: (left[0] + right[0],),
        finish=solve_plane,
    )


def test_large_zone_shuffles_only_partial_states_and_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(reducers, "_BLOCKS_PER_STEP", 50)
    rng, (rows, cols) = np.random.default_rng(0), np.indices((1024, 1024)) - 64
    elevations = (200 + cols / 50 - rows / 80 + rng.normal(size=rows.shape)).astype(
        "f4"
    )
    elevations[rng.random(rows.shape) < 0.01] = np.nan
    boxes = [(-60, -50, 950, 940), (5, 5, 12, 9), (2000, 0, 2010, 10)]
    expected = []
    for zone_id, (left, top, right, bottom) in enumerate(boxes):
        mask = (
            (left <= cols)
            & (cols < right)
            & (top <= rows)
            & (rows < bottom)
            & ~np.isnan(elevations)
        )
        design_matrix = np.column_stack([np.ones(mask.sum()), cols[mask], rows[mask]])
        plane = (
            np.linalg.lstsq(design_matrix, elevations[mask].astype(float))[0].tolist()
            if mask.any()
            else None
        )
        expected.append((zone_id, mask.sum(), plane))

    zones_df = make_zones(spark, [[[make_rectangle(*box)]] for box in boxes])
    actual, plan_nodes = collect_with_plan_metrics(
        reduce_zones(
            zones_df, make_layer(spark, elevations, -2, -2), make_plane_fit_reducer()
        )
    )
    assert_rows_equal([row.asDict() for row in actual], expected, 1, 1e-8)
    shuffles = [node for node in plan_nodes if node.name == "Exchange"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not any(
        {"cells", "mask", "elevation"} & set(node.columns) for node in shuffles
    )
    assert max(node.rows for node in shuffles) <= num_partitions + 1 + len(boxes)


def test_reducer_histogram_matches_column_aggregate_when_state_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(reducers, "_BLOCKS_PER_STEP", 3)
    monkeypatch.setattr(reducers, "_MOST_OPEN_STATES", 2)
    elevations = np.random.default_rng(1).normal(0, 3, (96, 96))
    elevations[5, 5:8] = 3e38, 1e30, -3e38
    zones_df = make_zones(
        spark,
        [
            [[make_rectangle(offset, offset, 3 * offset + 9, 2 * offset + 9)]]
            for offset in range(0, 120, 5)
        ],
    )
    histogram = sort_array(collect_list(struct("metre", "cells")))
    empty_array = array().cast("array<bigint>")
    mode = expr("min_by(metre, struct(-cells, metre))")
    column_aggregate = ZonalAggregate(
        bins={"metre": floor("elevation")},
        per_bin={"cells": count("*")},
        results={
            "metres": histogram["metre"],
            "cell_counts": histogram["cells"],
            "commonest_metre": mode,
        },
        empty={"metres": empty_array, "cell_counts": empty_array},
    )
    expected = aggregate_zones(
        zones_df, make_layer(spark, elevations), column_aggregate
    ).collect()
    assert_rows_equal(
        collect_rows(
            reduce_zones(
                zones_df, make_layer(spark, elevations), metre_histogram_reducer()
            )
        ),
        expected,
        1,
    )
