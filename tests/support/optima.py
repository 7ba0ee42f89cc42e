"""Brute-force baselines for the minimum error of each fitting problem."""

from __future__ import annotations

from functools import cache

import numpy as np


def min_clustering_error(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest sum of squared errors over 100 random restarts of k-means (Lloyd's algorithm)."""
    rng, errors = np.random.default_rng(7), []
    for _ in range(100):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        errors.append(squared_distances.min(axis=1).sum())
    return min(errors)


def min_logistic_error(levels: np.ndarray, fractions: np.ndarray) -> float:
    """Return the lowest RMSE from a fine grid search over logistic midpoints and scales."""
    curves, squared_norms = _logistic_curves(tuple(levels))
    return np.sqrt(
        max((squared_norms - 2 * (curves @ fractions) + fractions @ fractions).min(), 0)
        / len(levels)
    )


@cache
def _logistic_curves(levels: tuple) -> tuple[np.ndarray, np.ndarray]:
    midpoints = np.concatenate(
        [
            np.linspace(-5, 15, 801),
            5 + np.geomspace(10, 1e5, 150),
            5 - np.geomspace(10, 1e5, 150),
        ]
    )
    logits = (midpoints[:, None, None] - np.array(levels)) / np.geomspace(
        0.01, 1e4, 150
    )[:, None]
    curves = np.exp(-np.logaddexp(0, logits)).reshape(-1, len(levels))
    return curves, (curves**2).sum(axis=1)


def min_class_breaks_error(values: list[float], num_classes: int) -> float:
    """Return the lowest sum of squared errors over all splits of the sorted values into contiguous classes."""
    distinct, counts = np.unique(values, return_counts=True)
    cum_count, cum_sum, cum_sq = (
        np.cumsum([0, *(counts * distinct**power)]) for power in range(3)
    )

    def class_errors_ending_at(stop: int) -> np.ndarray:
        return (
            cum_sq[stop]
            - cum_sq[:stop]
            - (cum_sum[stop] - cum_sum[:stop]) ** 2
            / (cum_count[stop] - cum_count[:stop])
        )

    best = np.array([0, *[np.inf] * len(distinct)])
    for _ in range(num_classes):
        best = np.array(
            [
                0,
                *(
                    (best[:stop] + class_errors_ending_at(stop)).min()
                    for stop in range(1, len(best))
                ),
            ]
        )
    return best[-1]
