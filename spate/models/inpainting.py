"""Inpaint large NoData gaps with a terrain model trained on the layer itself.

Each missing cell is interpolated along *bridges*: spans of any length between valid cells along its row,
its column and both diagonals. Their weighted mean is the initial estimate. A linear model then corrects
it using the slopes at the gap edges, their noise and the terrain's anisotropy. The model is trained on
synthetic holes masked out of valid terrain and evaluated on held-out holes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, expr, get, inline, lit, nanvl

from spate.grid import CELL_KEY
from spate.kernels.blocks import Raster
from spate.kernels.bridges import (
    FEATURES,
    SLOPE_RUN_CELLS,
    GapSpans,
    compute_cell_features,
    find_gap_edges,
    pair_gap_edges,
)
from spate.operators.columns import named_aggregates, double_array_literal
from spate.operators.gaps import (
    group_bridges_by_square,
    find_bridges,
    filter_connected_bridges,
)
from spate.operators.neighbourhoods import BlockHaloSquares
from spate.operators.tasks import map_rows
from spate.operators.voids import MAX_SMALL_VOID_CELLS
from spate.runtime import materialize

_SQUARES = BlockHaloSquares(side=16, halo=1)
_FILL_SIDE = 256
_FEATURE_FIELDS = [f"{name} array<bigint>" for name in CELL_KEY] + [
    f"{name} array<double>" for name in ("rim_distance", "first_guess", *FEATURES)
]

# Spacing and side length range of the synthetic training holes, in cells. Every fourth hole is held out.
_HOLE_SPACING = 128
_HOLE_SIDES = (20, 44)
_NUM_FOLDS = 4
# Errors are reported by distance from the gap edge, in bands that double in width.
_DISTANCE_BAND_SQL = "int(log2(rim_distance))"


@dataclass(frozen=True)
class TerrainModel:
    """Feature weights and held-out RMSE: per distance band, overall, and for the uncorrected baseline."""

    weights: tuple[float, ...]
    band_errors: dict[int, float]
    error: float | None
    first_guess_error: float | None

    def elevation(self) -> Column:
        """Return the predicted elevation for rows with ``first_guess`` and the feature columns."""
        return _predict_elevation(self.weights)


def train_terrain_model(blocks: DataFrame) -> TerrainModel:
    """Train on synthetic holes across a layer. With too little valid terrain, all weights are zero."""
    examples = materialize(_build_training_cells(blocks))
    training = examples.where("fold > 0")
    held_out = examples.where("fold = 0")
    weights = (0.0,) * len(FEATURES)
    if not training.isEmpty():
        labeled = training.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            expr("truth - first_guess AS label"),
        )
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=1e-2
        )
        weights = tuple(regression.fit(labeled).coefficients.toArray().tolist())
    residuals = held_out.withColumn("miss", _predict_elevation(weights) - col("truth"))
    errors = residuals.rollup(expr(f"{_DISTANCE_BAND_SQL} AS band")).agg(
        *named_aggregates(
            error="sqrt(avg(miss * miss))",
            first_guess_error="sqrt(avg(pow(first_guess - truth, 2)))",
        )
    )
    errors_by_band = {band: metrics for band, *metrics in errors.collect()}
    overall_errors = errors_by_band.pop(None, (None, None))
    return TerrainModel(
        weights,
        {band: error for band, (error, _) in errors_by_band.items()},
        *overall_errors,
    )


def inpaint(blocks: DataFrame, model: TerrainModel) -> DataFrame:
    """Predict an ``elevation`` for each gap cell. Gaps are distinguished from exterior NoData by shape alone.

    Enclosed voids are gaps; small ones are left to :func:`~spate.operators.voids.fill_voids`.
    A NoData cell connected to the exterior also counts if the same connected region of valid cells lies on
    both sides of it, at any distance, along three of its four axes. A void with a narrow opening is thus still filled.
    ``expected_error`` is the held-out RMSE at that ``rim_distance``, and null where none was measured.
    """

    def extract_features(
        square_col: int, square_row: int, *columns: np.ndarray
    ) -> Iterator[tuple]:
        square = Raster(
            square_col * _FILL_SIDE,
            square_row * _FILL_SIDE,
            np.ones((_FILL_SIDE, _FILL_SIDE), bool),
        )
        yield compute_cell_features(
            GapSpans(*columns[:-1], columns[-1].reshape(-1, 2, 3)), square
        )

    candidate_bridges = find_bridges(blocks)
    open_gap_bridges = filter_connected_bridges(
        candidate_bridges.where("void_cells IS NULL"), blocks
    )
    bridges = candidate_bridges.where(
        f"void_cells > {MAX_SMALL_VOID_CELLS}"
    ).unionByName(open_gap_bridges)
    errors = [
        model.band_errors.get(band, np.nan)
        for band in range(max(model.band_errors, default=0) + 1)
    ]
    return _map_squares_to_cells(
        group_bridges_by_square(bridges, _FILL_SIDE), extract_features, _FEATURE_FIELDS
    ).select(
        *CELL_KEY,
        model.elevation().alias("elevation"),
        col("rim_distance").cast("int"),
        nanvl(
            get(
                double_array_literal(np.fmax.accumulate(errors)),
                expr(_DISTANCE_BAND_SQL),
            ),
            lit(None),
        ).alias("expected_error"),
    )


def _predict_elevation(weights: tuple[float, ...]) -> Column:
    return expr(
        " + ".join(
            [
                "first_guess",
                *(f"{weight!r}D * {name}" for weight, name in zip(weights, FEATURES)),
            ]
        )
    )


def _build_training_cells(blocks: DataFrame) -> DataFrame:
    """Return the features, ``fold`` and ``truth`` of each cell in the synthetic training holes."""

    def extract_examples(
        square_col: int, square_row: int, square_blocks: list[tuple]
    ) -> Iterator[tuple]:
        terrain = _SQUARES.assemble(square_col, square_row, square_blocks)
        folds = np.full(terrain.values.shape, -1)
        _mark_training_holes(
            folds[_SQUARES.core],
            ~np.isnan(terrain.values[_SQUARES.core]),
            square_col,
            square_row,
        )
        gap_edges = find_gap_edges(
            terrain._replace(values=np.where(folds >= 0, np.nan, terrain.values)),
            SLOPE_RUN_CELLS,
        )
        cols, rows, *features = compute_cell_features(
            pair_gap_edges(gap_edges), terrain._replace(values=folds >= 0)
        )
        indices = rows - terrain.row, cols - terrain.col
        yield cols, rows, *features, folds[indices], terrain.values[indices]

    return _map_squares_to_cells(
        _SQUARES.gather(blocks),
        extract_examples,
        [*_FEATURE_FIELDS, "fold array<bigint>", "truth array<double>"],
    )


def _map_squares_to_cells(
    squares: DataFrame, kernel: Callable, output_fields: list[str]
) -> DataFrame:
    """Apply ``kernel`` to each square and explode the parallel arrays it returns into one row per cell."""
    cell_arrays = map_rows(squares, kernel, squares.columns, ", ".join(output_fields))
    return cell_arrays.select(inline(arrays_zip(*cell_arrays.columns)))


def _mark_training_holes(
    folds: np.ndarray, is_valid: np.ndarray, square_col: int, square_row: int
) -> None:
    """Assign fold numbers in place to random rectangles of valid cells, seeded by the square's key."""
    rng = np.random.default_rng([square_col % 2**32, square_row % 2**32])
    offsets = range(0, len(folds), _HOLE_SPACING)
    fold = rng.integers(_NUM_FOLDS)
    for top, left in ((top, left) for top in offsets for left in offsets):
        cells = np.argwhere(
            is_valid[top : top + _HOLE_SPACING, left : left + _HOLE_SPACING]
        )
        if len(cells):
            centre, sides = rng.choice(cells) + (top, left), rng.integers(
                *_HOLE_SIDES, size=2
            )
            hole = tuple(
                slice(max(coord - side // 2, 0), coord + side // 2)
                for coord, side in zip(centre, sides)
            )
            fold = (fold + 1) % _NUM_FOLDS
            folds[hole][is_valid[hole]] = fold
