"""Natural breaks: depth classes that minimize the variance within classes.

The cluster reduces the depths to a histogram of bounded size, on which the best classes are found
exactly. If the bins are too coarse to prove those classes close to the best possible ones, the depths
are counted again in bins that narrow towards the class means (Har-Peled and Mazumdar, "On coresets
for k-means and k-median clustering", 2004). Their number grows only with the logarithm of the number
of depths. Such a pass either proves its classes or has lowered the squared error tenfold, so passes are few.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from spate.functions.legend import LAST_CLASS_BREAK, RAMP_STEPS
from spate.operators.columns import (
    named_aggregates,
    double_array_literal,
    create_local_df,
)
from spate.operators.cover import ShapeCoverage
from spate.operators.cuts import with_bucket_index
from spate.operators.depths import explode_wet_cells
from spate.runtime import materialize

_INITIAL_BINS = 1024
# A bin's width as a share of its distance from the nearest class mean.
_RELATIVE_BIN_WIDTH = 0.02
_MAX_ERROR_RATIO = 1.1
_CLASS_SCHEMA = (
    "depth_class int, upper_break double, wet_cells bigint, mean_depth double"
)


def pool_flood_depths(floods: DataFrame, cover: ShapeCoverage) -> DataFrame:
    """The depths, up to the legend's last break, of all floods; equal floods become one ``weight``.

    Floods meet the layer once. What is kept of that are blocks, which each pass turns into cells anew.
    """
    distinct = floods.groupBy(*cover.keys, "min_elevation", "flood_level").agg(
        *named_aggregates(weight="count(*)")
    )
    return (
        explode_wet_cells(materialize(cover.pieces_for(distinct)))
        .where(f"depth <= {LAST_CLASS_BREAK}")
        .select("depth", "weight")
    )


def compute_natural_breaks(depths: DataFrame, classes: int = RAMP_STEPS) -> DataFrame:
    """Classes for rows of ``depth`` and ``weight``, with at most 1.1 times the least possible squared error."""
    edges = LAST_CLASS_BREAK * np.linspace(0, 1, _INITIAL_BINS) ** 2
    while True:
        bins = _compute_histogram(depths, edges)
        if not len(bins):
            return create_local_df(depths.sparkSession, [], _CLASS_SCHEMA)
        counts, means, lows, highs = bins.T
        means = np.clip(means, lows, highs)
        firsts = find_optimal_partition(means, counts, min(classes, len(bins)))
        sizes = np.add.reduceat(counts, firsts)
        centres = np.add.reduceat(counts * means, firsts) / sizes
        between = (
            counts @ (means - np.repeat(centres, np.diff([*firsts, len(bins)]))) ** 2
        )
        # No set of values with this mean and these extremes has a larger squared error (Bhatia-Davis).
        within = counts @ np.maximum((highs - means) * (means - lows), 0)
        least_possible = max(math.sqrt(between) - math.sqrt(within), 0) ** 2
        is_proven = (
            len(bins) >= classes
            and between + within <= _MAX_ERROR_RATIO * least_possible
        )
        if is_proven or (lows == highs).all():
            break
        edges = _build_bin_edges(centres, between + within, counts.sum())
    rows = zip(np.maximum.reduceat(highs, firsts), sizes, centres)
    return create_local_df(
        depths.sparkSession,
        [
            (number, float(top), int(size), float(mean))
            for number, (top, size, mean) in enumerate(rows, 1)
        ],
        _CLASS_SCHEMA,
    )


def find_optimal_partition(
    values: np.ndarray, weights: np.ndarray, classes: int
) -> list[int]:
    """Fisher's exact grouping of sorted values: where each class starts."""
    centred = values - np.average(values, weights=weights)
    weight, total, squares = (
        np.append(0, np.cumsum(weights * centred**power)) for power in range(3)
    )
    best = np.full((classes + 1, len(values) + 1), np.inf)
    best[0, 0] = 0
    starts = np.zeros(best.shape, int)
    for stop in range(1, len(values) + 1):
        last_class = (
            squares[stop]
            - squares[:stop]
            - (total[stop] - total[:stop]) ** 2 / (weight[stop] - weight[:stop])
        )
        options = best[:-1, :stop] + last_class
        best[1:, stop], starts[1:, stop] = options.min(axis=1), options.argmin(axis=1)
    firsts = [len(values)]
    for remaining in range(classes, 0, -1):
        firsts.insert(0, int(starts[remaining, firsts[0]]))
    return firsts[:-1]


def _compute_histogram(depths: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Count, mean, lowest and highest depth of each occupied bin, in rising order."""
    binned = with_bucket_index(
        depths.withColumn("edges", double_array_literal(edges)),
        "depth",
        "edges",
        len(edges).bit_length(),
    )
    bins = binned.groupBy("slot").agg(
        *named_aggregates(
            count="sum(weight)",
            mean="sum(weight * depth) / sum(weight)",
            low="min(depth)",
            high="max(depth)",
        )
    )
    return np.array([row[1:] for row in sorted(bins.collect())], float)


def _build_bin_edges(centres: np.ndarray, error: float, count: float) -> np.ndarray:
    """Even edges up to the typical distance from each centre, and widening ones out to the greatest possible."""
    typical, greatest = (
        max(math.sqrt(share), np.spacing(centres.min()))
        for share in (error / count, error)
    )
    widening = np.geomspace(
        typical,
        greatest,
        math.ceil(math.log(greatest / typical) / _RELATIVE_BIN_WIDTH) + 1,
    )
    distances = np.append(np.arange(0, 1, _RELATIVE_BIN_WIDTH) * typical, widening)
    edges = centres[:, None] + np.append(-distances, distances)
    is_nearest = (
        np.abs(edges[..., None] - centres).argmin(axis=2)
        == np.arange(len(centres))[:, None]
    )
    return np.unique(
        np.r_[
            edges[is_nearest],
            (centres[1:] + centres[:-1]) / 2,
            np.nextafter(centres, np.inf),
        ]
    )
