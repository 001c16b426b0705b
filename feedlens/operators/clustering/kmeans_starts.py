"""Center initialization for 2D k-means, based on a coarse histogram of the points.

The histogram has a fixed number of cells regardless of input size. Centers that converge on it are
close to convergence on the points, which avoids most passes over the full dataset.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, least, lit, width_bucket

from feedlens.functions.columns import nested_literal

# Cell limit across all groups: a 256 x 256 grid for a single group, and at most 2 MiB.
MAX_CELLS = 2**16
_MAX_LLOYD_ITERATIONS = 100


def build_histograms(points: DataFrame, n_groups: int) -> list[np.ndarray]:
    """Bin each group over its bounding box, returning (mean x, mean y, count) per non-empty cell."""
    n_bins = max(1, math.isqrt(MAX_CELLS // n_groups))
    bounds = array(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    bboxes = dict(points.groupBy("group").agg(bounds).collect())
    bbox = nested_literal(
        [bboxes.get(group) for group in range(n_groups)], "array<array<double>>"
    )
    bbox = bbox[col("group")]

    def bucketize(axis: str, low: Column, high: Column) -> Column:
        return least(width_bucket(axis, low, high, lit(n_bins)), lit(n_bins))

    cells = (
        points.groupBy(
            "group", bucketize("x", bbox[0], bbox[1]), bucketize("y", bbox[2], bbox[3])
        )
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("n"))
        .select("group", "x", "y", "n")
        .toArrow()
        .sort_by([("x", "ascending"), ("y", "ascending")])
    )
    table = np.nan_to_num(
        np.column_stack([column.to_numpy() for column in cells.columns])
    )
    return [table[table[:, 0] == group, 1:] for group in range(n_groups)]


def _squared_distances(positions: np.ndarray, centers: np.ndarray) -> np.ndarray:
    dx, dy = (positions[:, [axis]] - centers[:, axis] for axis in (0, 1))
    return dx * dx + dy * dy


def _sample_kmeans_plus_plus(
    positions: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to k distinct cells using weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    selected: list[int] = []
    weights = counts
    while len(selected) < k and weights.sum() > 0:
        selected.append(rng.choice(len(weights), p=weights / weights.sum()))
        weights = counts * _squared_distances(positions, positions[selected]).min(
            axis=1
        )
    return positions[selected]


def _run_weighted_lloyd(
    positions: np.ndarray, counts: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_LLOYD_ITERATIONS):
        labels = _squared_distances(positions, centers).argmin(axis=1)
        sizes, *sums = (
            np.bincount(labels, counts * factor, len(centers))
            for factor in (1, *positions.T)
        )
        means = np.divide(sums, sizes, out=centers.T.copy(), where=sizes > 0).T
        if np.array_equal(means, centers):
            break
        centers = means
    return centers


def choose_initial_centers(
    cells: np.ndarray, k: int, seed: int, n_init: int
) -> list[tuple[float, float]]:
    """Return the lowest-cost of `n_init` random initializations, with k capped at the cell count."""
    if len(cells) == 0:
        return []
    # Normalize to unit scale so that squaring extreme coordinates does not overflow.
    scale = np.abs(cells[:, :2]).max() or 1.0
    positions = cells[:, :2] / scale
    counts = cells[:, 2]
    rng = np.random.default_rng(seed)
    candidates = [
        _run_weighted_lloyd(
            positions, counts, _sample_kmeans_plus_plus(positions, counts, k, rng)
        )
        for _ in range(n_init)
    ]
    best = min(
        candidates,
        key=lambda centers: counts @ _squared_distances(positions, centers).min(axis=1),
    )
    return [(x, y) for x, y in (best * scale).tolist()]
