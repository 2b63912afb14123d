"""Deterministic k-means whose result does not depend on how the points are partitioned.

Spark first aggregates the points into the cells of a coarse grid. Multiple seeded initialisations
run on those cells, which avoids a poor local optimum without extra passes over the data. The best
one is then refined with Lloyd's algorithm over all points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are evenly spaced on an arctangent scale: narrow near the mean and unbounded in the tails.
CELLS_PER_AXIS = 20
STARTS = 24
MAX_PASSES = 100

# Refinement stops once at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.005


class ConvergenceStats(NamedTuple):
    """Refinement outcome: the pass count and the fraction of points that would still move."""

    passes: int
    moving_share: float
    converged: bool


def _squared_distance(features: Sequence[str], centre: np.ndarray) -> str:
    return " + ".join(
        f"({n} - {c!r}D) * ({n} - {c!r}D)" for n, c in zip(features, centre.tolist())
    )


def nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre closest to each row; ties go to the lowest index."""
    distances = [_squared_distance(features, centre) for centre in centres]
    cases = " ".join(
        f"WHEN {distance} THEN {i}" for i, distance in enumerate(distances)
    )
    return F.expr(f"CASE array_min(array({', '.join(distances)})) {cases} END")


def _mean_point(features: Sequence[str]) -> Column:
    return F.array(*(F.avg(name) for name in features)).alias("mean")


def _aggregate_to_grid(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty cell. The grid bounds the result size."""
    cell_keys = [
        F.floor(F.atan(F.col(name) / 2) * (CELLS_PER_AXIS / math.pi))
        for name in features
    ]
    cell_rows = sorted(
        df.groupBy(*cell_keys)
        .agg(_mean_point(features), F.count("*").alias("size"))
        .collect()
    )
    means = np.array([row["mean"] for row in cell_rows]).round(9)
    return means, np.array([row["size"] for row in cell_rows], dtype=float)


def _init_centres(cells: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the centres from the best of several weighted k-means++ runs on the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def fit_once() -> tuple[float, np.ndarray]:
        centres, weights = cells[:0], counts
        while len(centres) < k and weights.sum() > 0:
            centres = np.vstack([centres, rng.choice(cells, p=weights / weights.sum())])
            weights = counts * squared_distances(centres).min(axis=1)
        for _ in range(MAX_PASSES):
            membership = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * counts
            )
            membership = membership[membership.any(axis=1)]
            previous = centres
            centres = membership @ cells / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centres):
                break
        return float(counts @ squared_distances(centres).min(axis=1)), centres

    return min((fit_once() for _ in range(STARTS)), key=lambda result: result[0])[1]


def _add_farthest_point(
    df: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Append the point farthest from the centres, unless every point is already a centre."""
    distance = f"array_min(array({', '.join(_squared_distance(features, c) for c in centres)}))"
    distance, *point = df.selectExpr(
        f"max(struct({distance}, {', '.join(features)}))"
    ).first()[0]
    return np.vstack([centres, point]) if distance > 1e-16 else centres


def k_means(
    df: DataFrame, features: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray, ConvergenceStats]:
    """Cluster standardised points into ``k`` clusters, or one per distinct point if fewer.

    ``df`` must not be empty. Returns the centres used for assignment (to pass to
    :func:`nearest_centre_index`), the mean of each cluster, and the convergence statistics.
    """
    centres = _init_centres(*_aggregate_to_grid(df, features), k)
    stats = ConvergenceStats(0, 1.0, False)
    while not stats.converged and stats.passes < MAX_PASSES:
        cluster_id = nearest_centre_index(features, centres)
        clusters = sorted(df.groupBy(cluster_id).agg(_mean_point(features)).collect())
        active_centres = centres[[cluster[0] for cluster in clusters]]
        means = np.array([cluster["mean"] for cluster in clusters]).round(10)
        centres = _add_farthest_point(df, features, means) if len(means) < k else means
        is_reassigned = (
            nearest_centre_index(features, active_centres)
            != nearest_centre_index(features, means)
        ).cast("double")
        reassign_rate = df.agg(F.avg(is_reassigned)).first()[0]
        stats = ConvergenceStats(
            stats.passes + 1,
            reassign_rate,
            len(centres) == len(means) and reassign_rate <= CONVERGENCE_TOLERANCE,
        )
    return active_centres, means, stats
