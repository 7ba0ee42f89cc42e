"""K-means clustering of zones by the shape of their flood curves.

A single random initialization often converges to a poor local optimum, so many run in parallel: each
k-means++ step and each Lloyd iteration is one aggregation over all curves and initializations. Only
centres are collected to the driver. Sampling hashes the zone ids, so results do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lit, posexplode, struct

from spate.operators.columns import double_array_literal
from spate.runtime import materialize

_NUM_INITS = 16
_NEAREST_CENTRE_SQL = (
    "int(array_position(distances, array_min(distances))) - 1 AS nearest"
)
# Pick the best initialization once none reduces its squared error by more than this fraction in an iteration.
_CONVERGENCE_TOLERANCE = 0.02


def cluster_curves(
    curves: DataFrame, num_levels: int, num_clusters: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Add ``cluster_id`` and that cluster's mean curve, ``centre``, to rows of ``zone_id`` and ``curve``.

    Each curve's assigned centre is at most ``tolerance`` farther away than its nearest one. Clusters are
    numbered by their smallest zone id. Fewer than ``num_clusters`` result only if there are fewer distinct curves.
    """
    curves = materialize(curves)
    initial_centres = _init_centres(curves, num_levels, num_clusters)
    if not initial_centres.size:
        return curves.selectExpr("*", "0 AS cluster_id", "curve AS centre")
    centres = _select_best_centres(curves, initial_centres)
    while True:
        assigned = _with_distances(curves, centres[None]).selectExpr(
            "*", _NEAREST_CENTRE_SQL
        )
        cluster_stats = sorted(
            assigned.groupBy("nearest")
            .agg(F.min("zone_id"), _mean_curve(num_levels))
            .collect()
        )
        means = np.array([mean for _, _, mean in cluster_stats])
        if len(means) < len(centres):
            farthest = assigned.agg(
                F.max(struct(array_min("distances"), "curve"))
            ).first()[0]
            centres = np.vstack(
                [centres[[nearest for nearest, _, _ in cluster_stats]], farthest.curve]
            )
            continue
        max_excess_distance = _with_distances(
            assigned.select("curve", "nearest"), means[None]
        ).agg(expr("max(distances[nearest] - array_min(distances))"))
        if max_excess_distance.first()[0] <= tolerance:
            break
        centres = means
    cluster_ids = np.argsort(
        np.argsort([min_zone_id for _, min_zone_id, _ in cluster_stats])
    ).tolist()
    return assigned.select(
        *curves.columns,
        lit(cluster_ids)[col("nearest")].alias("cluster_id"),
        double_array_literal(means)[col("nearest")].alias("centre"),
    )


def _init_centres(curves: DataFrame, num_levels: int, num_clusters: int) -> np.ndarray:
    """Seed each initialization with k-means++, sampling curves in proportion to their squared distance."""
    centre_sets = np.empty((_NUM_INITS, 0, num_levels))
    for step in range(num_clusters):
        uniform_sql = (
            f"(shiftrightunsigned(xxhash64(zone_id, start, {step}), 11) + 1) / {2**53}"
        )
        sampled = (
            _with_distances(curves, centre_sets)
            .selectExpr("*", "coalesce(pow(array_min(distances), 2), 1) AS pull")
            .where("pull > 0")
            .groupBy("start")
            .agg(expr(f"min(struct(-ln({uniform_sql}) / pull, curve)).curve"))
            .collect()
        )
        if not sampled:
            break
        centre_sets = np.concatenate(
            [centre_sets, [[centre] for _, centre in sorted(sampled)]], axis=1
        )
    return centre_sets


def _select_best_centres(curves: DataFrame, centre_sets: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from each initialization and return the centres with the lowest squared error."""
    squared_error = expr(
        "double(sum(cast(pow(array_min(distances), 2) AS decimal(28, 18))))"
    )
    errors = np.full(len(centre_sets), np.inf)
    while True:
        grouped = _with_distances(curves, centre_sets).groupBy(
            "start", expr(_NEAREST_CENTRE_SQL)
        )
        previous_errors = errors
        errors = np.zeros(len(centre_sets))
        centre_sets = centre_sets.copy()
        for init_idx, nearest, mean, error in sorted(
            grouped.agg(_mean_curve(centre_sets.shape[2]), squared_error).collect()
        ):
            centre_sets[init_idx, nearest] = mean
            errors[init_idx] += error
        if (errors >= (1 - _CONVERGENCE_TOLERANCE) * previous_errors).all():
            return centre_sets[errors.argmin()]


def _mean_curve(num_levels: int) -> Column:
    # Decimal sums are exact, so the means do not depend on the order in which tasks finish.
    means = (
        f"double(sum(cast(curve[{level}] AS decimal(18, 17)))) / count(*)"
        for level in range(num_levels)
    )
    return expr(f"array({', '.join(means)})")


def _with_distances(curves: DataFrame, centre_sets: np.ndarray) -> DataFrame:
    """Return one row per curve and initialization (``start``), with the ``distances`` to its centres."""
    squared_distance_sql = " + ".join(
        f"pow(curve[{level}] - centre[{level}], 2)"
        for level in range(centre_sets.shape[2])
    )
    exploded = curves.select(
        "*", posexplode(double_array_literal(centre_sets)).alias("start", "centres")
    )
    return exploded.withColumn(
        "distances", expr(f"transform(centres, centre -> sqrt({squared_distance_sql}))")
    )
