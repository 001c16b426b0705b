"""2D k-means implemented as iterative DataFrame aggregations.

`pyspark.ml` can neither warm-start from stored centers nor fit several models at once. Here one
pass over the points updates every requested fit: five restarts, seven values of k or one fit per
region need no more scans than a single fit. Each pass shuffles and collects one row per center, so
skewed cluster sizes do not affect performance.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from feedlens.frames import cached
from feedlens.functions.columns import nested_literal, seeded_fraction
from feedlens.functions.geometry import (
    CENTERS_TYPE,
    Center,
    NearestCenter,
    centers_value,
)
from feedlens.operators.clustering.kmeans_starts import (
    choose_initial_centers,
    build_histograms,
)
from feedlens.operators.clustering.regions import assign_nearest_center

logger = logging.getLogger(__name__)

N_CLUSTERS = 4
MAX_ITERATIONS = 100
# A fit has converged when no center moves farther than this, in degrees.
TOLERANCE = 1e-4
SEED = 6


@dataclass(frozen=True)
class FitSpec:
    """Parameters for fitting k clusters to one group, using the best of `draws` initializations."""

    k: int = N_CLUSTERS
    seed: int = SEED
    group: int = 0
    draws: int = 8

    def __post_init__(self) -> None:
        if self.k < 1 or self.draws < 1:
            raise ValueError("a fit needs at least one cluster and one start")


@dataclass(frozen=True)
class Cluster:
    """A center with the count, sum of squared distances and mean of its assigned points."""

    center: Center
    n_points: int
    cost: float
    mean: Center

    @property
    def drift(self) -> float:
        """Distance the center would move in the next iteration."""
        return math.hypot(self.mean.x - self.center.x, self.mean.y - self.center.y)


def total_cost(clusters: Iterable[Cluster]) -> float:
    return sum((cluster.cost for cluster in clusters), 0.0)


def _has_converged(clusters: Iterable[Cluster]) -> bool:
    return all(cluster.drift <= TOLERANCE for cluster in clusters)


def _to_numbered_centers(positions: Iterable[tuple[float, float]]) -> list[Center]:
    return [
        Center(center_id, x, y)
        for center_id, (x, y) in enumerate(sorted(set(positions)))
    ]


def _select_grouped_points(points: DataFrame, group: Column | None = None) -> DataFrame:
    group_id = lit(0) if group is None else group.cast("int")
    return points.select(group_id.alias("group"), "x", "y")


def _clamped_mean(axis: str) -> Column:
    """Return the mean clamped to [min, max], so identical points yield their exact coordinate."""
    return least(greatest(avg(axis), F.min(axis)), F.max(axis))


class ClusteringEvaluator:
    """Evaluates multiple clusterings of up to `max_k` centers in one pass, each on its own group.

    `points` must have the columns `group` (zero-based), `x` and `y`.
    """

    def __init__(self, points: DataFrame, max_k: int) -> None:
        self._points = points
        self._max_k = max_k
        self._with_nearest = NearestCenter(col("centers"), max_k)
        self._figures = [
            count("*"),
            F.sum("squared_distance"),
            _clamped_mean("x"),
            _clamped_mean("y"),
        ]

    def _assigned(self, clusterings: Mapping[FitSpec, Sequence[Center]]) -> DataFrame:
        """Return each point once per clustering of its group, with `fit_no` and nearest center."""
        fits_by_group: list[list[dict]] = [
            [] for _ in range(max(f.group for f in clusterings) + 1)
        ]
        for fit_no, (fit, centers) in enumerate(clusterings.items()):
            # Pad arrays to equal length by repeating the last center, which does not affect results.
            padded = [*centers, *centers[-1:] * (self._max_k - len(centers))]
            if padded:
                fits_by_group[fit.group].append(
                    {"fit_no": fit_no, "centers": centers_value(padded)}
                )
        fits = nested_literal(
            fits_by_group, f"array<array<struct<fit_no: int, centers: {CENTERS_TYPE}>>>"
        )
        return self._with_nearest(
            self._points.select("x", "y", inline(get(fits, "group")))
        )

    def measure(
        self, clusterings: Mapping[FitSpec, Sequence[Center]]
    ) -> dict[FitSpec, list[Cluster]]:
        """Compute one `Cluster` per center. An empty cluster uses its center as its mean."""
        grouped = self._assigned(clusterings).groupBy("fit_no", "center_id")
        stats = {row[:2]: row[2:] for row in grouped.agg(*self._figures).collect()}

        def build_cluster(fit_no: int, center: Center) -> Cluster:
            n_points, cost, x, y = stats.get(
                (fit_no, center.center_id), (0, 0.0, *center[1:])
            )
            return Cluster(center, n_points, cost, Center(center.center_id, x, y))

        return {
            fit: [build_cluster(fit_no, center) for center in centers]
            for fit_no, (fit, centers) in enumerate(clusterings.items())
        }

    def farthest(
        self, clusterings: Mapping[FitSpec, Sequence[Center]]
    ) -> dict[FitSpec, tuple[float, float]]:
        """Return the point farthest from its nearest center for each clustering."""
        if not clusterings:
            return {}
        farthest_point = F.max(struct("squared_distance", "x", "y"))
        rows = (
            self._assigned(clusterings).groupBy("fit_no").agg(farthest_point).collect()
        )
        fits = list(clusterings)
        return {fits[fit_no]: (point.x, point.y) for fit_no, point in rows}


def _run_lloyd(
    points: DataFrame, initial_centers: Mapping[FitSpec, list[Center]]
) -> dict[FitSpec, list[Cluster]]:
    """Run Lloyd's algorithm on all fits together, excluding converged fits from later passes.

    Empty clusters are dropped. While a fit has fewer than k clusters and a nonzero cost, its
    farthest point is added as a new center.
    """
    evaluator = ClusteringEvaluator(points, max(fit.k for fit in initial_centers))
    results: dict[FitSpec, list[Cluster]] = {}
    active = dict(initial_centers)
    for _ in range(MAX_ITERATIONS):
        results.update(evaluator.measure(active))
        non_empty = {fit: [c for c in results[fit] if c.n_points] for fit in active}
        fits_below_k = [
            fit
            for fit, fitted in non_empty.items()
            if len(fitted) < fit.k and total_cost(fitted)
        ]
        farthest_points = evaluator.farthest({fit: active[fit] for fit in fits_below_k})
        for fit, clusters in non_empty.items():
            positions = [(cluster.mean.x, cluster.mean.y) for cluster in clusters]
            if fit in farthest_points:
                active[fit] = _to_numbered_centers([*positions, farthest_points[fit]])
            elif len(clusters) < len(active[fit]) or not _has_converged(clusters):
                active[fit] = _to_numbered_centers(positions)
            else:
                del active[fit]
        if not active:
            break
    return results


def fit_many(
    points: DataFrame, fits: Sequence[FitSpec], group: Column | None = None
) -> dict[FitSpec, list[Cluster]]:
    """Run all `fits` on the `x` and `y` of `points`. `group` is each point's zero-based group ID.

    Clusters are numbered from 0, ordered by center x, then y. Each fit has k clusters unless its
    group has fewer than k distinct points.
    """
    with cached(_select_grouped_points(points, group)) as grouped:
        histograms = build_histograms(grouped, max(fit.group for fit in fits) + 1)
        initial_centers = {
            fit: _to_numbered_centers(
                choose_initial_centers(
                    histograms[fit.group], fit.k, fit.seed, fit.draws
                )
            )
            for fit in fits
        }
        return _run_lloyd(grouped, initial_centers)


def fit_clusters(
    points: DataFrame, k: int = N_CLUSTERS, seed: int = SEED
) -> list[Cluster]:
    """Fit k clusters to all points."""
    fit = FitSpec(k, seed)
    return fit_many(points, [fit])[fit]


def fit_centers(
    points: DataFrame, k: int = N_CLUSTERS, seed: int = SEED
) -> list[Center]:
    """Run `fit_clusters` and return only the centers."""
    return [cluster.center for cluster in fit_clusters(points, k, seed)]


def fit_restarts(
    points: DataFrame, n_runs: int = 5, k: int = N_CLUSTERS, seed: int = SEED
) -> list[list[Cluster]]:
    """Fit k clusters `n_runs` times, each from a single, separately seeded initialization."""
    fits = [FitSpec(k, seed + run, draws=1) for run in range(n_runs)]
    results = fit_many(points, fits)
    return [results[fit] for fit in fits]


def fit_each_k(
    points: DataFrame, k_values: Iterable[int], seed: int = SEED
) -> dict[int, list[Cluster]]:
    """Fit one clustering for each k in `k_values`."""
    results = fit_many(points, [FitSpec(k, seed) for k in k_values])
    return {fit.k: clusters for fit, clusters in results.items()}


def fit_per_region(
    points: DataFrame, regions: Sequence[Center], k: int = N_CLUSTERS, seed: int = SEED
) -> dict[int, list[Cluster]]:
    """Fit k clusters to the points of each region, keyed by the region's `center_id`."""
    regions = sorted(regions)
    group_centers = [
        region._replace(center_id=group) for group, region in enumerate(regions)
    ]
    fits = [FitSpec(k, seed, group) for group in range(len(regions))]
    results = fit_many(
        assign_nearest_center(points, group_centers), fits, col("center_id")
    )
    return {regions[fit.group].center_id: clusters for fit, clusters in results.items()}


def fit_on_sample(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    *,
    fraction: float = 0.1,
    min_points: int = 2_000,
    max_regret: float = 0.02,
    refit_if_misled: bool = False,
) -> list[Cluster]:
    """Fit on a random sample keyed by `line_id`, then evaluate the centers on the full dataset.

    Logs a warning if the sample is unrepresentative: it yields fewer than k clusters, or
    recentering on all points would reduce the cost by a fraction greater than `max_regret`. In that
    case, fitting continues on the full dataset only if `refit_if_misled` is set.
    """
    fit = FitSpec(k, seed)
    with cached(
        points.select("x", "y", seeded_fraction(seed, "line_id").alias("draw"))
    ) as all_points:
        sample_fraction = max(fraction, min_points / max(all_points.count(), 1))
        sample_clusters = fit_clusters(
            all_points.where(col("draw") < sample_fraction), k, seed
        )
        initial_centers = {fit: [cluster.center for cluster in sample_clusters]}
        clusters = ClusteringEvaluator(_select_grouped_points(all_points), k).measure(
            initial_centers
        )[fit]
        regret = sum(
            cluster.n_points * cluster.drift * cluster.drift for cluster in clusters
        )
        if len(clusters) == k and regret <= max_regret * total_cost(clusters):
            return clusters
        logger.warning(
            "the sample gave %d clusters, with a regret of %g", len(clusters), regret
        )
        return (
            _run_lloyd(_select_grouped_points(all_points), initial_centers)[fit]
            if refit_if_misled
            else clusters
        )


def refine_clusters(
    points: DataFrame, centers: Sequence[Center]
) -> list[list[Cluster]]:
    """Run k-means from stored centers until convergence and return each iteration's clusters.

    Center IDs are preserved, and centers of empty clusters do not move. The means of the last
    iteration are the refined centers.
    """
    fit = FitSpec(len(centers))
    iterations: list[list[Cluster]] = []
    with cached(_select_grouped_points(points)) as grouped:
        evaluator = ClusteringEvaluator(grouped, fit.k)
        for _ in range(MAX_ITERATIONS):
            iterations.append(evaluator.measure({fit: centers})[fit])
            if _has_converged(iterations[-1]):
                break
            centers = [cluster.mean for cluster in iterations[-1]]
    return iterations


def refine_centers(points: DataFrame, centers: Sequence[Center]) -> list[Center]:
    """Run `refine_clusters` and return only the final centers."""
    return [cluster.mean for cluster in refine_clusters(points, centers)[-1]]
