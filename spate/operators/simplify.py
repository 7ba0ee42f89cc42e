"""Simplify polygon rings by removing vertices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spate.kernels.ragged import sizes_to_offsets, concat_ranges

HALF_CELL_DEGREES = 0.00005

_MIN_RING_POINTS = 4


def simplify_rings(zones: DataFrame, tolerance: float = HALF_CELL_DEGREES) -> DataFrame:
    """Return one row per ring, with the retained vertex indices in ``kept_idxs`` and the simplified ``ring``.

    Every removed vertex is within ``tolerance`` of the segment that replaces it, each ring retains its
    endpoints and at least four vertices, and no further vertex could be removed.
    """

    @arrow_udf("array<int>")
    def select_vertices_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy()
        indices, counts = select_ring_vertices(
            points, xs.value_lengths().to_numpy(), tolerance
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), indices.astype(np.int32)
        )

    ring_key = ["zone_id", "polygon_idx", "ring_idx"]
    return (
        zones.selectExpr("zone_id", "posexplode(geom) AS (polygon_idx, rings)")
        .selectExpr("zone_id", "polygon_idx", "posexplode(rings) AS (ring_idx, points)")
        .withColumn("kept_idxs", select_vertices_udf("points.x", "points.y"))
        .selectExpr(
            *ring_key,
            "size(points) AS points_before",
            "kept_idxs",
            "transform(kept_idxs, n -> points[n]) AS ring",
        )
    )


def select_ring_vertices(
    points: np.ndarray, sizes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the retained vertex indices and count per ring, for rings of complex ``points`` with the given ``sizes``.

    Each pass tests every other retained vertex of all rings at once, so the candidate removals are independent.
    """
    ring_ids = np.repeat(np.arange(len(sizes)), sizes)
    vertex_indices = concat_ranges(np.zeros_like(sizes), sizes)
    retained = np.arange(len(points))
    counts = sizes
    parity = 1
    unchanged_passes = 0
    while unchanged_passes < 2:
        rank = concat_ranges(np.zeros_like(counts), counts)
        ring_size = np.repeat(counts, counts)
        candidates = np.flatnonzero(
            (rank % 2 == parity) & (rank > 0) & (rank < ring_size - 1)
        )
        prev_idx = retained[candidates - 1]
        next_idx = retained[candidates + 1]
        starts = np.repeat(points[prev_idx], next_idx - prev_idx)
        ends = np.repeat(points[next_idx], next_idx - prev_idx)
        distances = _distance_to_segment(
            points[concat_ranges(prev_idx, next_idx - prev_idx)], starts, ends
        )
        errors = np.maximum.reduceat(
            distances, sizes_to_offsets(next_idx - prev_idx)[:-1]
        )
        # Within each ring, remove the lowest-error vertices first, without going below the minimum ring size.
        ring_id = ring_ids[retained[candidates]]
        order = np.lexsort((errors, ring_id))
        error_rank = np.arange(len(ring_id)) - np.searchsorted(ring_id, ring_id)
        removed = candidates[order][
            (errors[order] <= tolerance)
            & (error_rank < counts[ring_id] - _MIN_RING_POINTS)
        ]
        retained = np.delete(retained, removed)
        counts = np.bincount(ring_ids[retained], minlength=len(sizes))
        parity = 1 - parity
        unchanged_passes = 0 if len(removed) else unchanged_passes + 1
    return vertex_indices[retained], counts


def _distance_to_segment(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    offsets, segments = points - starts, ends - starts
    projection = np.divide(
        offsets, segments, out=np.zeros_like(offsets), where=segments != 0
    ).real
    return np.abs(offsets - np.clip(projection, 0, 1) * segments)
