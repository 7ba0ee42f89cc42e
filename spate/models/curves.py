"""Fit the logistic function ``1 / (1 + exp((midpoint - level) / spread))`` to each zone's flood curve."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from spate.operators.skew import spread

_CURVES_PER_BATCH = 256
_NUM_INITS = 8
_REFINEMENT_STEPS = 30
_SATURATED_LOGIT = 8.0
_LOG_SLOPE_LIMIT = 14.0


def fit_logistic(curves: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Add the least-squares ``midpoint`` and ``spread`` for each row's ``curve``, and the fit's ``rmse``."""
    level_array = np.array(levels, float)

    @pandas_udf("midpoint double, spread double, rmse double")
    def fit(batch: pd.Series) -> pd.DataFrame:
        fractions = np.stack(batch)
        fits = [
            fit_least_squares(level_array, fractions[i : i + _CURVES_PER_BATCH])
            for i in range(0, len(fractions), _CURVES_PER_BATCH)
        ]
        return pd.DataFrame(np.vstack(fits), columns=["midpoint", "spread", "rmse"])

    return (
        spread(curves).withColumn("fit", fit("curve")).select(*curves.columns, "fit.*")
    )


def fit_least_squares(levels: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    """Return the fitted midpoint, spread and RMSE for each row of ``fractions``.

    Terraced terrain produces local minima and plateaus in the error. Each row is therefore initialized
    by a grid search over a few thousand curves, from flat lines to step functions, and the best candidate
    in each slope range is refined with Levenberg-Marquardt.
    """
    offsets = levels - levels.mean()

    def predict(logit: np.ndarray, log_slope: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (logit[:, None] + np.exp(log_slope)[:, None] * offsets) / 2
        )

    def squared_error(logit: np.ndarray, log_slope: np.ndarray) -> np.ndarray:
        return ((predict(logit, log_slope) - fractions) ** 2).sum(axis=1)

    slopes = np.geomspace(1e-2 / np.ptp(levels), 20 / np.diff(levels).min(), 40)
    logits = np.outer(
        slopes * np.abs(offsets).max() + _SATURATED_LOGIT, np.linspace(-1, 1, 200)
    )
    param_grid = logits.ravel(), np.log(slopes).repeat(logits.shape[1])
    candidates = predict(*param_grid)
    distances = ((candidates**2).sum(axis=1) - 2 * fractions @ candidates.T).reshape(
        len(fractions), _NUM_INITS, -1
    )
    closest = (
        distances.argmin(axis=2) + np.arange(_NUM_INITS) * distances.shape[2]
    ).ravel()
    logit, log_slope, fractions = (
        param_grid[0][closest],
        param_grid[1][closest],
        fractions.repeat(_NUM_INITS, axis=0),
    )

    error = squared_error(logit, log_slope)
    damping = np.full(len(fractions), 1e-3)
    for _ in range(_REFINEMENT_STEPS):
        fitted = predict(logit, log_slope)
        logit_gradient = fitted * (1 - fitted)
        jacobian = np.stack(
            [logit_gradient, logit_gradient * np.exp(log_slope)[:, None] * offsets],
            axis=1,
        )
        normal_matrix = jacobian @ jacobian.swapaxes(1, 2) + damping[
            :, None, None
        ] * np.eye(2)
        step = np.linalg.solve(
            normal_matrix, jacobian @ (fractions - fitted)[:, :, None]
        )[:, :, 0]
        trial = logit + step[:, 0], np.clip(
            log_slope + step[:, 1], -_LOG_SLOPE_LIMIT, _LOG_SLOPE_LIMIT
        )
        trial_error = squared_error(*trial)
        is_better = trial_error < error
        logit, log_slope, error = np.where(
            is_better, (*trial, trial_error), (logit, log_slope, error)
        )
        damping = np.clip(damping * np.where(is_better, 0.25, 4), 1e-9, 1e9)

    best = error.reshape(-1, _NUM_INITS).argmin(axis=1) + np.arange(
        0, len(error), _NUM_INITS
    )
    spread = np.exp(-log_slope[best])
    return np.column_stack(
        [
            levels.mean() - logit[best] * spread,
            spread,
            np.sqrt(error[best] / len(levels)),
        ]
    )
