"""Bilinear interpolation between two north-up grids.

Longitude maps to Mercator x and latitude to y independently, so positions and weights are computed
once per column and once per row.
"""

from __future__ import annotations

import numpy as np

from spate.functions.projection import EARTH_RADIUS, MERCATOR_EPSG

# A point is NoData if the total weight of its valid neighbours is below this threshold.
MIN_WEIGHT = 1e-9


def reproject(
    xs: np.ndarray, ys: np.ndarray, source_epsg: int, target_epsg: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reproject x and y axis coordinates between the two supported coordinate systems."""
    if source_epsg == target_epsg:
        return xs, ys
    if target_epsg == MERCATOR_EPSG:
        return EARTH_RADIUS * np.radians(xs), EARTH_RADIUS * np.arcsinh(
            np.tan(np.radians(ys))
        )
    return np.degrees(xs / EARTH_RADIUS), np.degrees(
        np.arctan(np.sinh(ys / EARTH_RADIUS))
    )


def interpolate(samples: np.ndarray, cols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Interpolate elevations at every combination of fractional ``rows`` and ``cols``.

    Sample centres are at integer positions. NaN and out-of-bounds neighbours are ignored and the remaining
    weights renormalized. Results are clamped to the range of their neighbours, so flat terrain stays exactly flat.
    """
    padded = np.full(np.add(samples.shape, 2), np.nan)
    padded[1:-1, 1:-1] = samples
    is_valid = ~np.isnan(padded)
    weighted_sum, weights, min_values, max_values = (
        np.where(is_valid, padded, 0),
        is_valid,
        padded,
        padded,
    )
    for axis, positions in ((1, cols), (0, rows[:, None])):
        floored = np.floor(positions)
        fraction, lower_idx = positions - floored, floored.astype(np.intp).ravel() + 1
        weighted_sum, weights = (
            arr.take(lower_idx, axis) * (1 - fraction)
            + arr.take(lower_idx + 1, axis) * fraction
            for arr in (weighted_sum, weights)
        )
        min_values = np.fmin(
            min_values.take(lower_idx, axis), min_values.take(lower_idx + 1, axis)
        )
        max_values = np.fmax(
            max_values.take(lower_idx, axis), max_values.take(lower_idx + 1, axis)
        )
    return np.clip(
        weighted_sum / np.where(weights >= MIN_WEIGHT, weights, np.nan),
        min_values,
        max_values,
    )
