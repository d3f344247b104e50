"""Tests for clustering queries with no unique correct result, checked against brute force or ground truth."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from catchment.operators.clustering import balanced, seeding, split_merge
from catchment.queries import training
from catchment.settings import LOCAL_CENTROIDS
from tests.support import (
    pairwise_distances,
    create_centroids_df,
    generate_blobs,
    reference_kmeans,
    create_points_df,
    collect_sorted_rows,
    create_session,
)

FINITE_POINTS_SQL = "point_feed WHERE isfinite(x) AND isfinite(y)"


def load_initial_centroids(tables, set_name: str) -> tuple[np.ndarray, np.ndarray]:
    rows = tables.array(
        f"SELECT cid, x, y FROM start_centroids WHERE set_name = '{set_name}' ORDER BY cid"
    )
    return rows[:, 0].astype(int), rows[:, 1:]


@pytest.mark.parametrize(
    "limits", [{}, {LOCAL_CENTROIDS.key: 3}], ids=["local", "stored"]
)
def test_minibatch_error_is_close_to_full_batch_kmeans(spark, tables, limits):
    tables = replace(tables, spark=create_session(spark, limits)) if limits else tables
    points, (cids, initial_centres) = tables.array(
        f"SELECT x, y FROM {FINITE_POINTS_SQL}"
    ), load_initial_centroids(tables, "grid")
    fitted = np.array(tables.run(training.kmeans_minibatch))
    distances = pairwise_distances(points, fitted[:, 1:3])
    assert fitted[:, 0].tolist() == cids.tolist()
    assert (
        fitted[:, 3].tolist()
        == np.bincount(distances.argmin(axis=1), minlength=len(cids)).tolist()
    )
    full_batch_distances = pairwise_distances(
        points, reference_kmeans(points, initial_centres, 5)
    )
    assert distances.min(axis=1).mean() <= 1.1 * full_batch_distances.min(axis=1).mean()


def test_auto_initialization_sse_is_comparable_to_grid_baseline(tables):
    points = tables.array(f"SELECT x, y FROM {FINITE_POINTS_SQL}")
    cids, x, y, sizes, cluster_sse, reported_baselines = np.array(
        tables.run(training.kmeans_self_started)
    ).T
    distances = pairwise_distances(points, np.column_stack([x, y]))
    baseline_sse = np.square(
        pairwise_distances(
            points,
            reference_kmeans(points, load_initial_centroids(tables, "grid")[1], 5),
        ).min(axis=1)
    ).sum()
    assert cids.tolist() == list(range(100)) and list(zip(x, y)) == sorted(
        set(zip(x, y))
    )
    assert (
        sizes.tolist() == np.bincount(distances.argmin(axis=1), minlength=100).tolist()
    )
    assert cluster_sse.sum() == pytest.approx(np.square(distances.min(axis=1)).sum())
    assert (
        reported_baselines == pytest.approx(baseline_sse)
        and cluster_sse.sum() <= 1.2 * baseline_sse
    )


def test_auto_initialization_with_few_distinct_points_gives_one_centroid_each(spark):
    points_df = create_points_df(
        spark, [(2, 1)] * 50 + [(0, 5)] * 50 + [(0, -0.0), (0, 0)]
    )
    assert seeding.self_started(points_df, 4).positions.tolist() == [
        [0, 0],
        [0, 5],
        [2, 1],
    ]


def compute_cost_lower_bound(
    costs: np.ndarray, capacity: int, achieved_cost: float
) -> float:
    """Return a Lagrangian lower bound on the cost of a capacity-constrained assignment.

    Any non-negative multipliers on the centroids give a valid bound.
    """
    multipliers = np.zeros(costs.shape[1])
    best_bound = 0.0
    for iteration in range(300):
        penalized_costs = costs + multipliers
        bound = penalized_costs.min(axis=1).sum() - capacity * multipliers.sum()
        excess = (
            np.bincount(penalized_costs.argmin(axis=1), minlength=len(multipliers))
            - capacity
        )
        excess[(multipliers == 0) & (excess < 0)] = 0
        best_bound = max(best_bound, bound)
        multipliers = np.maximum(
            0,
            multipliers
            + 0.98**iteration
            * (achieved_cost - bound)
            / max(excess @ excess, 1)
            * excess,
        )
    return best_bound


@pytest.mark.parametrize("region", [3, 1])
def test_balanced_assignment_splits_duplicate_points_across_centroids(spark, region):
    points_df = create_points_df(spark, [(0, 0)] * 10)
    centroids_df = create_centroids_df(spark, [(3, 0), (1, 0), (2, 0)])
    assigned_df = balanced.balanced_assignment(
        points_df, centroids_df, "point_id", slack=1.2, region=region
    )
    assert collect_sorted_rows(assigned_df.groupBy("cid").count()) == [
        (0, 2),
        (1, 4),
        (2, 4),
    ]


@pytest.mark.parametrize("seed", range(10))
def test_min_cost_quotas_match_brute_force_optimum(seed):
    costs = np.random.default_rng(seed).integers(0, 30, (4, 3)).astype(float)
    sizes = np.array([3, 1, 2, 2])
    cell_of_point = np.repeat(np.arange(4), sizes)
    feasible = (
        assignment
        for assignment in product(range(3), repeat=8)
        if np.bincount(assignment).max() <= 3
    )
    quotas = balanced.solve_min_cost_quotas(costs, sizes, limit=3)
    assert (
        quotas.sum(axis=1).tolist() == sizes.tolist()
        and quotas.min() >= 0
        and quotas.sum(axis=0).max() <= 3
    )
    assert (quotas * costs).sum() == min(
        costs[cell_of_point, assignment].sum() for assignment in feasible
    )


@pytest.mark.parametrize(
    "centres",
    [[(0, 0)], list(product(range(0, 20, 4), repeat=2))],
    ids=["one", "field"],
)
def test_cluster_count_is_detected_despite_noise(spark, centres):
    noise = np.vstack(
        [np.random.default_rng(1).uniform(-5, 21, (4 * len(centres), 2)), [(900, -900)]]
    )
    centroid_set = split_merge.choose_centroids(
        create_points_df(spark, np.vstack([generate_blobs(centres, 400), noise]))
    )
    assert len(centroid_set) == len(centres)
    assert (
        pairwise_distances(np.array(centres), centroid_set.positions).min(axis=1).max()
        < 0.15
    )


def test_duplicate_points_are_detected_as_clusters(spark):
    centroid_set = split_merge.choose_centroids(
        create_points_df(spark, [(0, 0), (1, 0), (5, 5)] * 40)
    )
    assert centroid_set.positions.tolist() == [[0, 0], [1, 0], [5, 5]]


def test_choose_cluster_count_assigns_all_points(tables):
    points = tables.array(f"SELECT x, y FROM {FINITE_POINTS_SQL}")
    _, x, y, sizes, _, cluster_counts = np.array(
        tables.run(training.choose_cluster_count)
    ).T
    assert (
        sizes.tolist()
        == np.bincount(
            pairwise_distances(points, np.column_stack([x, y])).argmin(axis=1)
        ).tolist()
    )
    assert set(cluster_counts) == {len(x)} and len(x) == pytest.approx(
        tables.cloud_count, rel=0.15, abs=2
    )


@pytest.mark.parametrize("scale", [1, 1e-5])
def test_many_clusters_are_detected_at_any_scale(spark, scale):
    centres = np.array(list(product(range(0, 160, 4), repeat=2)))
    centroid_set = split_merge.choose_centroids(
        create_points_df(spark, generate_blobs(centres, 60) * scale)
    )
    assert len(centroid_set) == pytest.approx(1600, rel=0.01)
    assert (
        pairwise_distances(centres, centroid_set.positions / scale).min(axis=1).max()
        < 0.5
    )


def test_cluster_spanning_many_tiles_is_not_split(either_spark):
    ridge_df = either_spark.range(-700, 700).selectExpr(
        "struct(id AS x, 0L AS y) AS cell", "900D - abs(id) AS height"
    )
    assert collect_sorted_rows(
        split_merge.with_peaks(ridge_df).groupBy("peak").count()
    ) == [((0, 0), 1400)]


def test_field_cloud_centroids_returns_one_centroid_per_cluster(spark, data_dir):
    _, x, y, sizes, cluster_sse, _ = np.array(
        collect_sorted_rows(
            training.field_cloud_centroids(spark, str(data_dir / "sf0.01"))
        )
    ).T
    centres = np.column_stack([x, y])
    assert np.sort(pairwise_distances(centres, centres))[:, 1].min() > 3
    assert sizes.min() >= 40 and np.quantile(cluster_sse / sizes, 0.9) < 2
