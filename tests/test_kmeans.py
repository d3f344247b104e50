import numpy as np
import pytest

from catchment import (
    assign_nearest,
    cluster_sums,
    fit,
    kmeans,
    kmeans_step,
    merge_sums,
    settings,
)
from catchment.operators.clustering import describe, seeding, variants
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    create_centroids_df,
    generate_blobs,
    reference_kmeans,
    create_points_df,
    collect_sorted_rows,
    create_session,
)

BLOB_POINTS = generate_blobs([(0, 0), (2, 0), (1, 2), (8, 8)], 60, spread=0.8)
INITIAL_CENTROIDS = np.array([(0, 0), (0.1, 0), (0.2, 0), (0, 0), (500, 500), (3, 3)])


def test_step_breaks_ties_by_lowest_cid_and_drops_empty_clusters(spark):
    points_df = create_points_df(
        spark, [(0, 0), (0, 2), (2, 1), (4, 0), (4, 2), (4, 2)]
    )
    centroids_df = create_centroids_df(spark, [(4, 1), (0, 1), (0, 1), (50, 50)])
    assert collect_sorted_rows(kmeans_step(points_df, centroids_df)) == [
        (0, 3.5, 1.25, 4),
        (1, 0.0, 1.0, 2),
    ]


def test_merged_partial_sums_match_single_step_regardless_of_sharding(spark):
    points_df = create_points_df(spark, BLOB_POINTS)
    centroids_df = create_centroids_df(spark, INITIAL_CENTROIDS)
    sharded_df = assign_nearest(points_df.repartition(5), centroids_df).selectExpr(
        "*", "floor(sqrt(point_id)) AS shard"
    )
    merged_df = merge_sums(cluster_sums(sharded_df, by=["shard"])).select(
        "cid", "x", "y", "n"
    )
    assert_same_rows(
        collect_sorted_rows(merged_df),
        collect_sorted_rows(kmeans_step(points_df, centroids_df)),
    )


@pytest.mark.parametrize("local_limit", [100, 0])
def test_kmeans_matches_reference_implementation(spark, local_limit):
    spark = create_session(spark, {settings.LOCAL_CENTROIDS.key: local_limit})
    fitted_df = kmeans(
        create_points_df(spark, BLOB_POINTS),
        create_centroids_df(spark, INITIAL_CENTROIDS),
        steps=3,
    )
    assert_same_rows(
        collect_sorted_rows(fitted_df.select("x", "y")),
        reference_kmeans(BLOB_POINTS, INITIAL_CENTROIDS, 3).tolist(),
    )


def test_cluster_profiles_match_for_local_and_stored_centroids(spark):
    def collect_profiles(session):
        points_df = create_points_df(session, BLOB_POINTS)
        return collect_sorted_rows(
            describe.profile_clusters(
                points_df,
                fit(
                    points_df, create_centroids_df(session, INITIAL_CENTROIDS), steps=1
                ),
                "point_id",
            )
        )

    assert_same_rows(
        collect_profiles(create_session(spark, {settings.LOCAL_CENTROIDS.key: 0})),
        collect_profiles(spark),
    )


def test_fit_stops_on_convergence(spark):
    assert (
        fit(
            create_points_df(spark, [(0, 0), (2, 0)]),
            create_centroids_df(spark, [(5, 5)]),
            steps=50,
        ).number
        == 2
    )
    with pytest.raises(ValueError):
        fit(
            create_points_df(spark, BLOB_POINTS),
            create_centroids_df(spark, INITIAL_CENTROIDS),
            steps=0,
        )


def test_sse_never_increases(spark):
    history_df = variants.step_history(
        create_points_df(spark, BLOB_POINTS),
        create_centroids_df(spark, INITIAL_CENTROIDS),
    )
    sse_values = [
        sse for _, sse in collect_sorted_rows(history_df.select("step_no", "sse"))
    ]
    assert len(sse_values) == 5 and sse_values == sorted(sse_values, reverse=True)


def test_reseeding_keeps_empty_cluster_centroids_when_candidates_run_out(spark):
    points_df = create_points_df(spark, [(1, 0), (1, 0)])
    centroids_df = create_centroids_df(spark, [(0, 0), (7, 7), (9, 9)])
    reseeded_df = variants.fit_with_reseeding(points_df, centroids_df, steps=1)
    assert collect_sorted_rows(reseeded_df) == [
        (0, 1, 0, 2, 0),
        (1, 1, 0, 0, 1),
        (2, 9, 9, 0, 0),
    ]


def test_farthest_first_searches_beyond_initial_candidates(spark):
    positions = np.vstack([generate_blobs([(0, 0)], 6000, spread=3), [(40, 40)] * 2500])
    expected_seeds = [min(positions.tolist())]
    while len(expected_seeds) < 12:
        expected_seeds.append(
            positions[
                pairwise_distances(positions, np.array(expected_seeds))
                .min(axis=1)
                .argmax()
            ].tolist()
        )
    assert [
        [x, y]
        for _, x, y, _ in collect_sorted_rows(
            seeding.farthest_first(create_points_df(spark, positions), 12)
        )
    ] == expected_seeds
