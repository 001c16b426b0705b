from collections import defaultdict

import numpy as np
import pytest

from feedlens.frames import create_small_dataframe
from feedlens.functions.geometry import Center
from feedlens.operators.clustering import kmeans, movement, regions
from feedlens.plans.inputs import read_points
from feedlens.sources.tables import read_centers, read_table
from tests.brute_force import squared_distances
from tests.support import assert_same_rows, make_post, make_posts_df, collect_rows


def make_points_df(spark, positions):
    rows = [(line_id, float(x), float(y)) for line_id, (x, y) in enumerate(positions)]
    return create_small_dataframe(spark, rows, "line_id bigint, x double, y double")


def collect_positions(points):
    return np.array(collect_rows(points.select("x", "y")))


def group_by_first_column(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[0]].append(row)
    return groups


def check_converged_clusters(clusters, positions, k):
    """Assert that `clusters` converged on `positions` and return each cluster's recomputed cost."""
    clusters = sorted(clusters, key=lambda row: row.cluster_id)
    centers = [(row.center_x, row.center_y) for row in clusters]
    assert [row.cluster_id for row in clusters] == list(range(k))
    assert centers == sorted(centers)
    distances = squared_distances(positions, np.array(centers))
    cluster_masks = [distances.argmin(axis=1) == cluster_id for cluster_id in range(k)]
    for row, center, mask in zip(clusters, centers, cluster_masks, strict=True):
        assert row.n_points == mask.sum() > 0
        assert np.linalg.norm(positions[mask].mean(axis=0) - center) <= kmeans.TOLERANCE
    return [
        distances[mask, cluster_id].sum()
        for cluster_id, mask in enumerate(cluster_masks)
    ]


def test_fit_on_sample_logs_missing_clusters_and_optionally_refits(spark, caplog):
    points = make_points_df(spark, [(0, 0)] * 500 + [(5, 5), (9, 0), (0, 9)])
    [sample_cluster] = kmeans.fit_on_sample(points, fraction=0.01, min_points=1)
    assert (sample_cluster.center[1:], sample_cluster.n_points) == ((0, 0), 503)
    assert "the sample gave 1 clusters" in caplog.text
    clusters = kmeans.fit_on_sample(
        points, fraction=0.01, min_points=1, refit_if_misled=True
    )
    assert sorted(cluster.n_points for cluster in clusters) == [1, 1, 1, 500]


@pytest.mark.parametrize(
    ("positions", "sizes"),
    [
        ([(0.1, 0.7)] * 30, [30]),
        ([(0.1, 0.7)] * 30 + [(0.3, 0.7)], [30, 1]),
        # The outlier forces all other points into one bin of the initialization histogram.
        ([(0, 0)] * 50 + [(1, 0), (2, 0), (1e12, 1e12)], [50, 1, 1, 1]),
        ([(-1e300, 0), (0, 0), (1, 0), (1e308, 1e308), (1e308, 1e308)], [1, 1, 1, 2]),
    ],
)
def test_fit_returns_fewer_than_k_clusters_only_with_too_few_distinct_points(
    spark, positions, sizes
):
    clusters = kmeans.fit_clusters(make_points_df(spark, positions))
    assert [cluster.n_points for cluster in clusters] == sizes
    assert kmeans.total_cost(clusters) == 0


def test_fit_is_independent_of_partitioning(spark, data_dir):
    points = read_points(spark, data_dir)
    original_fit, repartitioned_fit = (
        kmeans.fit_clusters(df) for df in (points, points.repartition(5))
    )
    assert_same_rows(
        [c.center for c in original_fit], [c.center for c in repartitioned_fit]
    )


@pytest.mark.parametrize("n_centers", [1, 2, 12, 40])
def test_assigns_nearest_center_and_breaks_ties_by_lowest_id(spark, n_centers):
    rng = np.random.default_rng(n_centers)
    positions = rng.integers(8, size=(200, 2))
    center_positions = rng.integers(8, size=(n_centers, 2))
    centers = [
        Center(10 * n, float(x), float(y)) for n, (x, y) in enumerate(center_positions)
    ]
    assigned_df = regions.assign_nearest_center(
        make_points_df(spark, positions), centers[::-1]
    )
    expected = 10 * squared_distances(positions, center_positions).argmin(axis=1)
    assert_same_rows(
        assigned_df.select("line_id", "center_id"), enumerate(expected.tolist())
    )


def test_silhouette_scores_match_pairwise_definition(spark):
    centers = [
        Center(1, 0.0, 0.0),
        Center(2, 5.0, 0.0),
        Center(3, 50.0, 0.0),
        Center(4, 0.0, 99.0),
    ]
    positions = np.vstack(
        [np.random.default_rng(0).normal(2, 2, (120, 2)), [[49.0, 1.0]]]
    )
    labels = squared_distances(positions, np.array(centers)[:, 1:]).argmin(axis=1)
    scores = np.zeros(len(positions))
    for index, distances in enumerate(squared_distances(positions, positions)):
        same_cluster = labels == labels[index]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == c].mean() for c in set(labels) - {labels[index]}
            )
            scores[index] = (b - a) / max(a, b)
    expected = [
        (
            c + 1,
            int((labels == c).sum()),
            float(scores[labels == c].mean()),
            float(scores.mean()),
        )
        for c in range(3)
    ]
    assert_same_rows(
        regions.silhouette_scores(make_points_df(spark, positions), centers), expected
    )
    single_cluster_scores = regions.silhouette_scores(
        make_points_df(spark, [(0, 0), (1, 1)]), centers
    )
    assert collect_rows(single_cluster_scores) == [(1, 2, None, None)]


def test_flags_swapped_coordinates_only_when_transposed_cell_is_dense(spark):
    dense_cluster = [(-70.5, 40.5)] * 20
    positions = [
        (40.25, -70.75),
        (5.0, 5.0),
        (1.0, 2.0),
        (2.0, 1.0),
        (1e300, -1e300),
        *dense_cluster,
    ]
    rows = [(line_id, *position) for line_id, position in enumerate(positions)]
    points = create_small_dataframe(spark, rows, "line_id bigint, x double, y double")
    assert collect_rows(regions.find_swapped_coordinates(points)) == [
        (0, 40.25, -70.75, 1, 20)
    ]
    assert regions.find_swapped_coordinates(points, min_ratio=21).isEmpty()


def test_author_moves_are_counted_within_a_second_and_across_days(spark):
    west, east = (0.0, 0.0), (10.0, 0.0)
    route = [
        (0.1, west),
        (0.2, east),
        (0.3, west),
        (40, east),
        (40, west),
        *[(9e5, west)] * 2,
    ]
    rows = [
        make_post(1, "", second, user=user, geo=position)
        for second, position in route
        for user in (1, 2)
    ]
    moves = movement.author_moves(
        make_posts_df(spark, rows), [Center(1, *west), Center(2, *east)]
    )
    assert_same_rows(moves, [(1, 2, 4, 2), (2, 1, 4, 2)])
