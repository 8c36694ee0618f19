"""k-means clustering whose result is independent of input partitioning.

Spark's ``KMeans`` samples its initial centres per partition and runs only one initialisation. This
module aggregates all points into a coarse grid in one pass and picks the best of many restarts on
the grid cells. Lloyd's iterations then run on the full dataset, with one aggregation per iteration.
The grid is suitable for a handful of features, not hundreds.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, expr, lit

# Cells are 0.2 standard deviations wide at the mean and widen with distance from it, so even an
# outlier at 1,000 standard deviations is fewer than 40 cells away.
_GRID_CELL_EXPR = "round(5 * asinh({}))"
_NUM_RESTARTS = 24
_MAX_ITERATIONS = 100
# Floating-point sums depend on summation order, so means are rounded to keep them deterministic.
_DECIMAL_PLACES = 8

logger = logging.getLogger(__name__)


def fit_centres(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.002
) -> np.ndarray:
    """Fit up to ``k`` centres. Each feature must be standardised (mean 0, variance 1) or all zero.

    Converges when updating the centres to their cluster means would reassign at most a
    ``tolerance`` fraction of the points. Otherwise stops with a warning after ``_MAX_ITERATIONS``.
    """
    grid = points.groupBy(*(expr(_GRID_CELL_EXPR.format(name)) for name in features))
    cell_rows = sorted(grid.agg(count("*"), *map(avg, features)).collect())
    if not cell_rows:
        return np.zeros((1, len(features)))
    cells = np.array(cell_rows)[:, len(features) :].round(_DECIMAL_PLACES)
    counts = cells[:, 0]
    means = cells[:, 1:]
    rng = np.random.default_rng(0)
    restarts = (_weighted_kmeans(means, counts, k, rng) for _ in range(_NUM_RESTARTS))
    centres = np.unique(min(restarts, key=itemgetter(0))[1], axis=0)
    previous = None

    for _ in range(_MAX_ITERATIONS):
        cluster = nearest_centre(features, centres)
        changed = (
            lit(True)
            if previous is None
            else cluster != nearest_centre(features, previous)
        )
        clusters = (
            points.groupBy(cluster)
            .agg(count_if(changed), *map(avg, features))
            .collect()
        )
        if sum(row[1] for row in clusters) <= tolerance * counts.sum():
            return previous
        previous, centres = centres, centres.copy()
        for cluster_id, _, *mean in clusters:
            centres[cluster_id] = np.round(mean, _DECIMAL_PLACES)
    logger.warning("k-means had not settled after %d iterations", _MAX_ITERATIONS)
    return centres


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre for each point."""

    def distance_sql(centre: np.ndarray) -> str:
        return " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(features, centre.tolist())
        )

    candidates = (
        f"struct({distance_sql(c)} AS distance, {i} AS number)"
        for i, c in enumerate(centres)
    )
    return expr(f"array_min(array({', '.join(candidates)})).number")


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run one k-means++ initialisation and Lloyd's iterations. Return the cost and the centres."""
    initial_centres = []
    min_distances = np.full(len(cells), np.inf)
    while len(initial_centres) < k and min_distances.any():
        scores = weights * min_distances if initial_centres else weights
        initial_centres.append(cells[rng.choice(len(cells), p=scores / scores.sum())])
        min_distances = np.minimum(
            min_distances, ((cells - initial_centres[-1]) ** 2).sum(axis=1)
        )

    centres, cost = np.array(initial_centres), np.inf
    squared_norms = (cells**2).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        distances = (
            squared_norms + (centres**2).sum(axis=1)[:, None] - 2 * centres @ cells.T
        )
        previous_cost = cost
        cost = weights @ distances.min(axis=0)
        if previous_cost - cost <= 1e-5 * abs(cost):
            break
        membership = (
            distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * weights
        nonempty = membership.any(axis=1)
        centres[nonempty] = (
            membership[nonempty] @ cells / membership[nonempty].sum(axis=1)[:, None]
        )
    return cost, centres
