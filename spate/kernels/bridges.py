"""Linear interpolation across the NoData gaps of a layer, and features for estimating the missing elevations.

A *gap edge* is a valid cell adjacent to a gap along one axis: its row, its column or a diagonal. It
is an *opening* edge if the gap follows it. A *span* runs from an opening edge to the next edge on its line.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spate.kernels.blocks import Raster
from spate.kernels.ragged import concat_ranges

# Row and column offsets of one step along each axis.
DOWN, ACROSS = (0, 1, 1, 1), (1, 0, 1, -1)

# Run used to measure an edge's slope (cells), slope treated as flat (metres per cell), and slope decay lengths (cells).
SLOPE_RUN_CELLS = 4
_FLAT_SLOPE = 0.02
_SLOPE_DECAYS = (3.0, 10.0, 30.0)

FEATURES = (
    "along_row",
    "along_column",
    "grain",
    "rim_noise",
    *(f"slope_{decay:.0f}" for decay in _SLOPE_DECAYS),
)


class GapEdges(NamedTuple):
    """Gap edges as parallel arrays.

    ``slope`` is the rise towards the gap. ``noise`` is the median of the edge cell and the three cells
    behind it, minus the edge's ``height``.
    """

    axis: np.ndarray
    col: np.ndarray
    row: np.ndarray
    opens: np.ndarray
    height: np.ndarray
    slope: np.ndarray
    noise: np.ndarray


class GapSpans(NamedTuple):
    """Spans as their opening edge, the ``steps`` to the closing edge, and height, slope and noise at both ``ends``."""

    axis: np.ndarray
    col: np.ndarray
    row: np.ndarray
    steps: np.ndarray
    ends: np.ndarray


def find_gap_edges(dem: Raster, margin: int) -> GapEdges:
    """Find the gap edges at least ``margin`` cells from the raster's border.

    ``margin`` must be at least :data:`SLOPE_RUN_CELLS`.
    """
    heights, is_gap = dem.values, np.isnan(dem.values)
    is_candidate = np.pad(~is_gap[margin:-margin, margin:-margin], margin)
    parts = []
    for axis, sign in ((axis, sign) for axis in range(len(DOWN)) for sign in (1, -1)):
        d_row, d_col = -sign * DOWN[axis], -sign * ACROSS[axis]
        rows, cols = np.nonzero(is_candidate & np.roll(is_gap, (d_row, d_col), (0, 1)))
        edge_z, far_z, *near_z = (
            heights[
                rows + d_row * back + d_col * lateral,
                cols + d_col * back - d_row * lateral,
            ]
            for back, lateral in ((0, 0), (SLOPE_RUN_CELLS, 0), (1, 0), (1, 1), (1, -1))
        )
        slope, noise = np.nan_to_num(
            [
                (edge_z - far_z) / SLOPE_RUN_CELLS,
                np.median([edge_z, *near_z], axis=0) - edge_z,
            ]
        )
        location = np.full(len(edge_z), axis), cols + dem.col, rows + dem.row
        parts.append((*location, np.full(len(edge_z), sign > 0), edge_z, slope, noise))
    return GapEdges(*map(np.concatenate, zip(*parts)))


def pair_gap_edges(edges: GapEdges) -> GapSpans:
    """Pair the gap edges of one raster into spans. Edges without a match in that raster are dropped."""
    line = (
        np.take(DOWN, edges.axis) * edges.col - np.take(ACROSS, edges.axis) * edges.row
    )
    order = np.lexsort((edges.opens, edges.col, edges.row, line, edges.axis))
    start, end = order[:-1], order[1:]
    is_span = (
        edges.opens[start]
        & (line[start] == line[end])
        & (edges.axis[start] == edges.axis[end])
    )
    start, end = start[is_span], end[is_span]
    steps = np.maximum(
        edges.row[end] - edges.row[start], edges.col[end] - edges.col[start]
    )
    ends = np.column_stack([edges.height, edges.slope, edges.noise])[
        np.column_stack([start, end])
    ]
    return GapSpans(edges.axis[start], edges.col[start], edges.row[start], steps, ends)


def compute_cell_features(spans: GapSpans, mask: Raster) -> tuple[np.ndarray, ...]:
    """Compute features for the cells in ``mask`` that spans cross along at least three of the four axes.

    Returns their columns and rows, the distance to the nearest gap edge, a baseline elevation estimate,
    and each of :data:`FEATURES`.
    """
    span, step, rows, cols = _rasterize_spans(spans, mask)
    crossing = np.full((len(DOWN), *mask.values.shape), -1)
    crossing[spans.axis[span], rows, cols] = np.arange(len(span))
    rows, cols = np.nonzero(mask.values & ((crossing < 0).sum(axis=0) <= 1))
    crossing = crossing[:, rows, cols]
    # From here on, arrays are indexed by axis, span end (where applicable) and cell.
    has_span = crossing >= 0
    span = span[crossing]
    step = step[crossing]
    steps = np.stack([step, spans.steps[span] - step], axis=1)
    edge_z, slope, noise = spans.ends[span].transpose(3, 0, 2, 1)

    lengths = steps * np.hypot(DOWN, ACROSS)[:, None, None]
    end_weights = 1 - steps / steps.sum(axis=1, keepdims=True)
    idw_weights = has_span / lengths.prod(axis=1)
    steepness = np.abs(edge_z[:, 0] - edge_z[:, 1]) / lengths.sum(axis=1) + np.abs(
        slope
    ).mean(axis=1)
    flatness_weights = idw_weights / (_FLAT_SLOPE + steepness) ** 2

    def interpolate(
        edge_values: np.ndarray, axis_weights: np.ndarray = idw_weights
    ) -> np.ndarray:
        return ((edge_values * end_weights).sum(axis=1) * axis_weights).sum(
            axis=0
        ) / axis_weights.sum(axis=0)

    baseline = interpolate(edge_z)
    deviations = (
        ((edge_z * end_weights).sum(axis=1) - baseline)
        * idw_weights
        / idw_weights.sum(axis=0)
    )
    slope_terms = [
        interpolate(slope * decay * -np.expm1(-steps / decay) * end_weights)
        for decay in _SLOPE_DECAYS
    ]
    distance = np.where(has_span, steps.min(axis=1), np.inf).min(axis=0)
    features = (
        *deviations[:2],
        interpolate(edge_z, flatness_weights) - baseline,
        interpolate(noise),
        *slope_terms,
    )
    return cols + mask.col, rows + mask.row, distance, baseline, *features


def _rasterize_spans(spans: GapSpans, window: Raster) -> tuple[np.ndarray, ...]:
    """Return the span index, step along the span, and local row and column of each ``window`` cell a span covers."""
    d_row = np.take(DOWN, spans.axis)
    d_col = np.take(ACROSS, spans.axis)
    rows = spans.row - window.row
    cols = spans.col - window.col
    first = np.ones_like(spans.steps)
    last = spans.steps - 1
    for start, direction, size in zip(
        (rows, cols), (d_row, d_col), window.values.shape
    ):
        step_bounds = np.sort(
            [-start * direction, (size - 1 - start) * direction], axis=0
        )
        first = np.maximum(first, step_bounds[0])
        last = np.where(
            (direction == 0) & (0 <= start) & (start < size),
            last,
            np.minimum(last, step_bounds[1]),
        )
    counts = np.maximum(last - first + 1, 0)
    span = np.repeat(np.arange(len(counts)), counts)
    step = concat_ranges(first, counts)
    return span, step, rows[span] + d_row[span] * step, cols[span] + d_col[span] * step
