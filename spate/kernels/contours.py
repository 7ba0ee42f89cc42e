"""Marching squares over one elevation raster, with the segments linked into ordered chains.

A *crossing* lies between two adjacent cells, one below a whole-metre contour level and the other at or
above it. Its id is twice the id of the first cell, plus one if the other is to the south rather than the east.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spate.kernels.blocks import Raster, cell_id
from spate.kernels.graph import connected_components
from spate.kernels.ragged import concat_ranges, run_start_mask

# Contour levels are traced in batches of up to roughly this many segments.
_MOST_SEGMENTS = 2**19


class ContourChain(NamedTuple):
    """Ordered crossings at one ``elevation``, with positions in cell coordinates (cell centres are integers)."""

    elevation: int
    crossings: np.ndarray
    cols: np.ndarray
    rows: np.ndarray
    length: float


def trace_contours(ground: Raster) -> Iterator[ContourChain]:
    """Yield the contour chains through all 2x2 squares of valid cells. Lower ground is always on the same side."""
    z = ground.values
    corners = np.stack([z[:-1, :-1], z[:-1, 1:], z[1:, 1:], z[1:, :-1]])
    first = np.floor(corners.min(axis=0)) + 1
    last = np.floor(corners.max(axis=0))
    rows, cols = np.nonzero(first <= last)
    corners = corners[:, rows, cols]
    first = first[rows, cols].astype(np.int64)
    last = last[rows, cols].astype(np.int64)
    pending = [(first.min(), last.max())] if len(rows) else []
    while pending:
        lowest, highest = pending.pop()
        counts = np.maximum(
            np.minimum(last, highest) - np.maximum(first, lowest) + 1, 0
        )
        if counts.sum() > _MOST_SEGMENTS and lowest < highest:
            middle = (lowest + highest) // 2
            pending += [(lowest, middle), (middle + 1, highest)]
        elif counts.any():
            square = np.repeat(np.arange(len(counts)), counts)
            level = concat_ranges(np.maximum(first, lowest), counts)
            north_west = (
                (level - lowest) * z.size + rows[square] * z.shape[1] + cols[square]
            )
            yield from _link_segments(
                ground,
                lowest,
                *_find_segments(2 * north_west, corners[:, square] < level, z.shape[1]),
            )


def _find_segments(
    north_ids: np.ndarray, is_below: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end crossing of each segment, given the crossing id of each square's north side.

    Corners and sides are ordered clockwise. One segment cuts off each run of corners below the contour level.
    """
    side_offsets = np.array([0, 3, 2 * width, 1])
    side, square = np.nonzero(~is_below & np.roll(is_below, -1, axis=0))
    second = is_below[(side + 2) % 4, square]
    third = is_below[(side + 3) % 4, square]
    return (
        north_ids[square] + side_offsets[side],
        north_ids[square] + side_offsets[(side + 1 + second + (second & third)) % 4],
    )


def _link_segments(
    ground: Raster, lowest: int, starts: np.ndarray, ends: np.ndarray
) -> Iterator[ContourChain]:
    """Link segments into chains. Input crossing ids are local to ``ground``, numbered by level from ``lowest``."""
    order, heads = _order_segments(starts, ends)
    points = np.insert(ends[order], heads, starts[order[heads]])
    index, is_south = np.divmod(points, 2)
    level, index = np.divmod(index, ground.values.size)
    rows, cols = np.divmod(index, ground.values.shape[1])
    z0 = ground.values[rows, cols]
    z1 = ground.values[rows + is_south, cols + 1 - is_south]
    fraction = (level + lowest - z0) / (z1 - z0)
    dx = fraction * (1 - is_south)
    dy = fraction * is_south
    lengths = np.hypot(np.diff(cols) + np.diff(dx), np.diff(rows) + np.diff(dy))
    cols, rows = cols + ground.col, rows + ground.row
    crossings = 2 * cell_id(cols, rows) + is_south
    xs = cols + dx
    ys = rows + dy
    for start, stop in pairwise(
        [*(heads + np.arange(len(heads))).tolist(), len(points)]
    ):
        chain = slice(start, stop)
        yield ContourChain(
            int(level[start] + lowest),
            crossings[chain],
            xs[chain],
            ys[chain],
            float(lengths[start : stop - 1].sum()),
        )


def _order_segments(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment indexes in chain order and each chain's start offset. Closed loops start arbitrarily."""
    segments = np.arange(len(starts))
    by_end = np.argsort(ends)
    previous = by_end[np.searchsorted(ends, starts, sorter=by_end) % len(ends)]
    is_head = ends[previous] != starts
    chain = connected_components(len(segments), segments[~is_head], previous[~is_head])
    is_head |= (chain == segments) & ~np.isin(chain, chain[is_head])
    previous = np.where(is_head, segments, previous)
    rank = (~is_head).astype(np.int64)
    while (increment := rank[previous]).any():
        rank = rank + increment
        previous = previous[previous]
    order = np.lexsort((rank, chain))
    return order, np.flatnonzero(run_start_mask(chain[order]))
