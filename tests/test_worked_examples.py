"""Small test cases with hand-computed results. Each exercises the operator's tie-breaking rule."""

import numpy as np
import pytest

from catchment import fit, partition
from catchment.operators.clustering import (
    bisecting,
    categories,
    mixture,
    per_group,
    regions,
    vectors,
)
from catchment.operators.graph import cuts, paths, side_by_side, voting
from catchment.plans.local import create_local_df
from catchment.sources.snapshots import STATE_SCHEMA
from tests.support import (
    assert_same_rows,
    create_centroids_df,
    create_graph,
    create_vertices_df,
    create_points_df,
    collect_sorted_rows,
)

# Roots 1 and 2 tie for vertex 3 and its successor 6. Vertices 4 and 5 tie as the parent of 7. Vertex 8 is unreachable.
EDGES = [(1, 3), (2, 3), (2, 3), (2, 4), (2, 5), (3, 6), (4, 7), (5, 7), (7, 3), (8, 1)]


@pytest.fixture(scope="module")
def graph(spark):
    return create_graph(spark, range(1, 9), EDGES)


@pytest.fixture(scope="module")
def roots(spark):
    return create_vertices_df(spark, [1, 2])


@pytest.fixture(scope="module")
def state(graph, roots):
    """Return the vertex assignments: partition 1 is {1, 3, 6} and partition 2 is {2, 4, 5, 7}."""
    return partition(graph, roots)


def test_mixture_initially_assigns_equidistant_point_to_first_component(spark):
    points_df = create_points_df(spark, [(-200, 0), (0, 0), (1000, 1), (1000, -1)])
    components_df = mixture.fit_gaussian_mixture(
        points_df, create_centroids_df(spark, [(-500, 0), (500, 0)]), steps=1, ridge=1
    )
    assert_same_rows(
        collect_sorted_rows(components_df),
        [
            (0, 0.5, -100.0, 0.0, 10_001.0, 1.0, 0.0),
            (1, 0.5, 1000.0, 0.0, 1.0, 2.0, 0.0),
        ],
    )


def test_mixture_responsibilities_are_proportional_to_densities(spark):
    points_df = create_points_df(spark, [(-1, 0), (1, 0)])
    components_df = mixture.fit_gaussian_mixture(
        points_df, create_centroids_df(spark, [(-1, 0), (1, 0)]), steps=1, ridge=1
    )
    # With unit variances, the far point's responsibility is e ** -2 times the near point's, so the mean is tanh(1).
    mean = float(np.tanh(1))
    expected = [
        (cid, 0.5, x, 0.0, 2 - mean**2, 1.0, 0.0) for cid, x in enumerate([-mean, mean])
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


def test_bisect_splits_square_on_x_and_assigns_boundary_point_left(spark):
    tree_df = bisecting.bisect(
        create_points_df(spark, [(0, 0), (0, 6), (6, 0), (6, 6), (3, 3)]), levels=1
    )
    assert_same_rows(
        collect_sorted_rows(tree_df),
        [(1, 5, 3.0, 3.0, 72.0), (2, 3, 1.0, 3.0, 24.0), (3, 2, 6.0, 3.0, 18.0)],
    )


def test_bisect_supports_deep_trees(spark):
    tree_df = bisecting.bisect(
        create_points_df(spark, [(100.0**power, 0) for power in range(14)]),
        levels=40,
        refinements=0,
    )
    assert collect_sorted_rows(tree_df.select("node", "n"))[-2:] == [
        (2**13, 1),
        (2**13 + 1, 1),
    ]


def test_equidistant_vector_is_assigned_to_first_centroid(spark):
    vectors_df = create_local_df(
        spark,
        [([0.0, 0.0, 0.0],), ([1.0, 1.0, 1.0],), ([2.0, 2.0, 5.0],)],
        "v array<double>",
    )
    centroids_df = vectors.kmeans_vectors(
        vectors_df, "v", np.array([[0, 0, 0], [2, 2, 2], [2, 2, 2]]), steps=1
    )
    assert collect_sorted_rows(centroids_df) == [
        (0, 0, 0.5, 2),
        (0, 1, 0.5, 2),
        (0, 2, 0.5, 2),
        (1, 0, 2, 1),
        (1, 1, 2, 1),
        (1, 2, 5, 1),
    ]


def test_kmeans_per_group_fits_one_model_per_source(spark):
    rows = [
        (1, 0.0, 0.0),
        (1, 2.0, 0.0),
        (1, 7.0, 0.0),
        (2, 3.0, 0.0),
        (None, 1.0, 0.0),
    ]
    points_df = create_local_df(spark, rows, "source bigint, x double, y double")
    models_df = per_group.kmeans_per_group(
        points_df, create_centroids_df(spark, [(0, 0), (4, 0)]), "source", steps=1
    )
    assert collect_sorted_rows(models_df) == [
        (1, 0, 1, 0, 2),
        (1, 1, 7, 0, 1),
        (2, 1, 3, 0, 1),
    ]


def test_regions_grow_through_dense_cells_only(spark):
    points_df = create_points_df(
        spark, [(0.5, 0.5), (1.5, 1.5), (2.5, 0.5), (4.5, 0.5)] * 2 + [(3.5, 0.5)]
    )
    regions_df = regions.find_dense_regions(
        points_df,
        create_centroids_df(spark, [(2.1, 0.1), (0.1, 0.1), (3.5, 0.5)]),
        side=1,
    )
    assert collect_sorted_rows(regions_df) == [
        (0, 0, 2, 0, 1),
        (1, 1, 2, 1, 0),
        (2, 0, 2, 0, 0),
        (4, 0, 2, None, None),
    ]


def test_cluster_category_ties_are_broken_alphabetically(spark):
    rows = [
        (1, 0.0, "oak"),
        (1, 0.0, "oak"),
        (2, 1.0, "ash"),
        (3, 2.0, None),
        (4, 9.0, None),
    ]
    points_df = create_local_df(
        spark, rows, "id bigint, x double, category string"
    ).selectExpr("*", "0D AS y")
    model = fit(points_df, create_centroids_df(spark, [(0, 0), (9, 0)]))
    predictions_df = categories.predict_categories(
        points_df, model, categories.label_clusters(points_df, model, "id"), "id"
    )
    assert collect_sorted_rows(predictions_df) == [
        (3, 0, "ash", 0.5),
        (4, 1, None, None),
    ]


def test_vertex_takes_majority_label_and_keeps_current_label_on_tie(spark, graph):
    # Vertex 3 is outvoted by 1, 6 and 7, and vertex 7 by 3, 4 and 5. Vertex 6 has a 1-1 tie and keeps its label.
    labels = {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1, 7: 1}
    state_df = create_local_df(
        spark, [(vertex, label, 1) for vertex, label in labels.items()], STATE_SCHEMA
    )
    refined_df = voting.refine_by_majority(graph, state_df, rounds=1)
    assert dict(collect_sorted_rows(refined_df.drop("first_label"))) == labels | {
        3: 1,
        7: 2,
        8: None,
    }


def test_categories_propagate_along_edges(spark, graph):
    seed_categories = {1: "oak", 2: "ash"}
    vertices_df = create_local_df(
        spark,
        [(v, seed_categories.get(v)) for v in range(1, 9)],
        "vertex_id bigint, category string",
    )
    assert collect_sorted_rows(
        voting.propagate_categories(vertices_df, graph.edges, rounds=2)
    ) == [
        (3, "ash", 1, 0.5),
        (4, "ash", 1, 1),
        (5, "ash", 1, 1),
        (6, "ash", 2, 1),
        (7, "ash", 2, 1),
        (8, None, None, None),
    ]


def test_shortest_paths_break_ties_by_smallest_root_and_parent(graph, roots):
    paths_df = paths.find_shortest_paths(graph, roots).filter("depth = 2")
    assert collect_sorted_rows(paths_df) == [
        (6, 1, 2, 3, [1, 3, 6]),
        (7, 2, 2, 4, [2, 4, 7]),
    ]


def test_tied_vertices_widen_partition_size_bounds(graph, roots):
    assert collect_sorted_rows(side_by_side.compute_tie_break_bounds(graph, roots)) == [
        (1, 1, 3, 3, 1),
        (2, 4, 6, 4, 6),
    ]


def test_compare_root_sets(spark, graph):
    root_set_rows = [("both", 1), ("both", 2), ("both", 2), ("tail", 8), ("stale", 99)]
    report_df = side_by_side.compare_root_sets(
        graph,
        create_local_df(spark, root_set_rows, "set_name string, vertex_id bigint"),
    )
    assert collect_sorted_rows(report_df) == [
        ("both", 2, 7, 1, 4, 1, 4),
        ("stale", 0, 0, 8, 0, None, 0),
        ("tail", 1, 4, 4, 4, 1.5, 3),
    ]


def test_edges_within_and_between_partitions(graph, state):
    expected = [
        (-1, 1, 0, 1, 0, 1.0, 0.0),
        (1, 3, 2, 0, 4, 0.0, 0.2 - 0.12),
        (2, 4, 4, 3, 0, 3 / 7, 0.4 - 0.28),
    ]
    assert_same_rows(collect_sorted_rows(cuts.edge_cut(graph, state)), expected)
    assert collect_sorted_rows(cuts.quotient_graph(graph.edges, state)) == [
        (-1, 1, 1, 1),
        (1, 1, 2, 2),
        (2, 1, 3, 2),
        (2, 2, 4, 3),
    ]
    assert collect_sorted_rows(cuts.halo_vertices(graph.edges, state)) == [
        (-1, 1, 1, 1),
        (2, 3, 1, 2),
    ]
