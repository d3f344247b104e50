import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catchment import assign_nearest
from catchment.errors import CentroidError
from catchment.operators.clustering import box_search, tiles
from catchment.operators.clustering.centroids import (
    Centroids,
    StoredCentroids,
    build_centroid_set,
)
from catchment.operators.clustering.grid import CandidateGrid
from catchment.operators.clustering.nearest import PRUNING_SLACK
from catchment.operators.clustering.tiles import assign_by_broadcast, assign_by_tiles
from catchment.plans.local import literal_array, create_local_df
from catchment.queries.training import kmeans_step
from catchment.settings import LOCAL_CENTROIDS, TILE_CANDIDATES
from tests.support import (
    LARGE_DATA_CONF,
    pairwise_distances,
    create_centroids_df,
    generate_blobs,
    get_physical_plan,
    create_points_df,
    collect_sorted_rows,
    create_session,
)

RNG = np.random.default_rng(5)
LATTICE = np.array([(x, y) for x in range(12) for y in range(12)], dtype=float)
ANGLES = np.linspace(0, 2 * np.pi, 90, endpoint=False)
CENTROID_LAYOUTS = {
    "lattice": RNG.permutation(np.vstack([LATTICE, LATTICE[:20]])),
    "circle": 5 * np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "line": np.column_stack([np.arange(80) / 8, np.zeros(80)]),
    "clump and outliers": np.vstack(
        [RNG.normal(3, 1e-6, (70, 2)), RNG.normal(3, 9, (30, 2)), [(1e9, -1e9)]]
    ),
}
POINTS = np.vstack(
    [
        LATTICE / 2,
        RNG.normal(3, 1e-6, (200, 2)),
        RNG.standard_cauchy((800, 2)) * 4,
        [(0, 0)] * 300,
        [(-1e6, 3)],
    ]
)


def expected_nearest(points: np.ndarray, centres: np.ndarray) -> list[tuple]:
    distances = pairwise_distances(points, centres)
    return list(
        zip(range(len(points)), distances.argmin(axis=1), distances.min(axis=1))
    )


def collect_assignments(assigned_df) -> list[tuple]:
    return collect_sorted_rows(assigned_df.select("point_id", "cid", "distance"))


@pytest.mark.parametrize("search", [assign_nearest, assign_by_broadcast])
@pytest.mark.parametrize("layout", CENTROID_LAYOUTS)
def test_shuffle_free_searches_match_brute_force(spark, search, layout):
    assigned_df = search(
        create_points_df(spark, POINTS),
        create_centroids_df(spark, CENTROID_LAYOUTS[layout]),
    )
    assert collect_assignments(assigned_df) == expected_nearest(
        POINTS, CENTROID_LAYOUTS[layout]
    )


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_tile_search_matches_brute_force(spark, plans, monkeypatch):
    monkeypatch.setattr(tiles, "_POINTS_PER_BLOCK", 50)
    spark = create_session(spark, plans | {TILE_CANDIDATES.key: 64})
    centres = np.vstack(list(CENTROID_LAYOUTS.values()))
    points_df = create_points_df(spark, POINTS).selectExpr(
        "*", "timestamp_seconds(point_id) AS seen", "'a' AS note"
    )
    assigned_df = assign_by_tiles(points_df, create_centroids_df(spark, centres))
    assert assigned_df.columns == [*points_df.columns, "cid", "distance"]
    assert collect_assignments(
        assigned_df.filter("unix_seconds(seen) = point_id")
    ) == expected_nearest(POINTS, centres)


def test_tile_search_terminates_with_many_equidistant_centroids(spark):
    spark = create_session(spark, {TILE_CANDIDATES.key: 64})
    points = np.zeros((3, 2))
    centres = CENTROID_LAYOUTS["circle"]
    assigned_df = assign_by_tiles(
        create_points_df(spark, points), create_centroids_df(spark, centres)
    )
    assert collect_assignments(assigned_df) == expected_nearest(points, centres)


def test_box_search_matches_brute_force_after_many_splits():
    rng = np.random.default_rng(3)
    centres = np.vstack([*CENTROID_LAYOUTS.values(), rng.normal(0, 5, (1500, 2))])
    neighbouring_doubles = [(1.0, 1.0), (np.nextafter(1, 2), 1.0)] * 10
    points = np.vstack(
        [POINTS, rng.integers(0, 48, (8000, 2)) / 4, neighbouring_doubles, [(1e100, 0)]]
    )
    result = box_search.with_nearest(
        pa.table(
            {"point_id": range(len(points)), "x": points[:, 0], "y": points[:, 1]}
        ),
        pa.table(
            {
                "cid": range(len(centres)),
                "centre_x": centres[:, 0],
                "centre_y": centres[:, 1],
            }
        )[::-1],
        "sqrt",
        PRUNING_SLACK,
    )
    assert list(
        zip(*result.drop_columns(["x", "y"]).to_pydict().values())
    ) == expected_nearest(points, centres)


def test_box_search_memory_is_bounded_with_many_candidates():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 5, (400_000, 2))
    points = rng.normal(0, 5, (20, 2))
    points_table = pa.table(
        {"point_id": range(len(points)), "x": points[:, 0], "y": points[:, 1]}
    )
    candidates = pa.table(
        {
            "cid": np.arange(len(centres)),
            "centre_x": centres[:, 0],
            "centre_y": centres[:, 1],
        }
    )
    tracemalloc.start()
    try:
        result = box_search.with_nearest(
            points_table, candidates, "sqrt", PRUNING_SLACK
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(
        zip(*result.drop_columns(["x", "y"]).to_pydict().values())
    ) == expected_nearest(points, centres)
    assert peak_bytes < 3 * candidates.nbytes


def test_box_search_does_not_retain_candidate_list_per_outlier():
    rng = np.random.default_rng(9)
    centres = rng.uniform(0, 1, (100_000, 2))
    points = np.vstack(
        [
            [(0, 0), (1, 1)],
            rng.uniform(0, 1, (10, 2)),
            [(-(3.0**exponent), 0.5) for exponent in range(1, 25)],
        ]
    )
    points_table = pa.table(
        {"point_id": range(len(points)), "x": points[:, 0], "y": points[:, 1]}
    )
    candidates = pa.table(
        {
            "cid": np.arange(len(centres)),
            "centre_x": centres[:, 0],
            "centre_y": centres[:, 1],
        }
    )
    tracemalloc.start()
    try:
        result = box_search.with_nearest(
            points_table, candidates, "sqrt", PRUNING_SLACK
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(
        zip(*result.drop_columns(["x", "y"]).to_pydict().values())
    ) == expected_nearest(points, centres)
    assert peak_bytes < 4 * candidates.nbytes


def test_broadcast_search_matches_brute_force_across_many_strips(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_POINTS_PER_STRIP", 100)
    spark = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    centres = np.vstack(list(CENTROID_LAYOUTS.values()))
    assigned_df = assign_by_broadcast(
        create_points_df(spark, POINTS).coalesce(1), create_centroids_df(spark, centres)
    )
    assert collect_assignments(assigned_df) == expected_nearest(POINTS, centres)


coordinates = st.one_of(st.integers(-4, 4).map(float), st.floats(-1e12, 1e12))
positions = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=40).map(
    np.array
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(points=positions, centres=positions)
def test_grid_search_matches_brute_force_at_any_scale(spark, points, centres):
    points = np.vstack([points, centres, (centres + centres[::-1]) / 2])
    assigned_df = Centroids.at(spark, centres).assign(create_points_df(spark, points))
    assert collect_assignments(assigned_df) == expected_nearest(points, centres)


@pytest.mark.parametrize(
    "limits",
    [{}, {LOCAL_CENTROIDS.key: 0}, {LOCAL_CENTROIDS.key: 0, TILE_CANDIDATES.key: 60}],
)
def test_assign_other_with_penalties_matches_brute_force(spark, limits):
    spark = create_session(spark, limits)
    centres = CENTROID_LAYOUTS["lattice"]
    penalties = np.random.default_rng(0).exponential(2, len(centres))
    points_df = (
        create_points_df(spark, POINTS)
        .selectExpr("*", f"point_id % {len(centres)} AS barred")
        .coalesce(1)
    )
    costs = np.square(pairwise_distances(POINTS, centres)) + penalties
    costs[np.arange(len(POINTS)), np.arange(len(POINTS)) % len(centres)] = np.inf
    centroid_set = build_centroid_set(create_centroids_df(spark, centres))
    centroid_set = centroid_set.successor(
        centroid_set.table.withColumn(
            "extra", literal_array(penalties)[F.col("cid").cast("int")]
        )
    )
    assigned_df = centroid_set.assign_other(points_df, "barred", "extra")
    assert [cid for _, cid, _ in collect_assignments(assigned_df)] == costs.argmin(
        axis=1
    ).tolist()


def test_grid_prunes_to_few_candidates_per_cell():
    cells = CandidateGrid(
        np.arange(500), generate_blobs([(0, 0)], 500, spread=9)
    ).candidates["_cell"]
    assert len(cells) < 4 * len(cells.unique())


@pytest.mark.parametrize("spread", [0.5, 1e-4])
def test_dense_centroid_regions_use_nested_grids(spark, spread):
    corners = [(0, 0), (0, 1000), (1000, 0), (1000, 1000)]
    centres = generate_blobs(corners, 500, spread)
    points = generate_blobs(corners, 500, spread, seed=1)
    grid = CandidateGrid(np.arange(2000), centres)
    points_df = create_points_df(spark, points)
    assert grid.with_cell(points_df).join(
        spark.createDataFrame(grid.candidates), "_cell"
    ).count() < 10 * len(points)
    assert collect_assignments(grid.search(points_df)) == expected_nearest(
        points, centres
    )


def test_find_worst_overlap_matches_brute_force():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 30, (1500, 2))
    scatters = rng.pareto(2, 1500)
    clusters_table = pa.table(
        {
            "cid": range(1500),
            "x": centres[:, 0],
            "y": centres[:, 1],
            "scatter": scatters,
        }
    )
    candidates = clusters_table.rename_columns({"x": "centre_x", "y": "centre_y"})
    worst_overlap_cids, _ = box_search.find_worst_overlap(
        clusters_table, candidates, "cid", PRUNING_SLACK
    )
    overlaps = (scatters + scatters[:, None]) / (
        pairwise_distances(centres, centres) + np.diag(np.full(1500, np.inf))
    )
    assert worst_overlap_cids.tolist() == overlaps.argmax(axis=1).tolist()


def test_centroid_count_selects_local_or_stored_representation(spark):
    session = create_session(spark, {LOCAL_CENTROIDS.key: 2})
    assert isinstance(
        build_centroid_set(create_centroids_df(session, LATTICE[:2])), Centroids
    )
    assert isinstance(
        build_centroid_set(create_centroids_df(session, LATTICE[:3])), StoredCentroids
    )


@pytest.mark.parametrize("limit", [0, 10])
@pytest.mark.parametrize(
    "rows",
    [[], [(0, 1.0, None)], [(0, float("nan"), 1.0)], [(0, 1.0, 1.0), (0, 2.0, 2.0)]],
)
def test_invalid_centroids_are_rejected(spark, limit, rows):
    session = create_session(spark, {LOCAL_CENTROIDS.key: limit})
    with pytest.raises(CentroidError):
        build_centroid_set(
            create_local_df(session, rows, "cid bigint, x double, y double")
        )


@pytest.mark.parametrize(
    "search", [assign_nearest, assign_by_broadcast, assign_by_tiles]
)
@pytest.mark.parametrize("x", [None, float("nan"), float("inf")])
def test_search_fails_on_null_or_non_finite_coordinates(spark, search, x):
    points_df = create_local_df(spark, [(x, 1.0)], "x double, y double")
    with pytest.raises(Exception, match="points need finite x and y"):
        search(points_df, create_centroids_df(spark, [(0, 0), (1, 1)])).collect()


def test_step_prunes_scan_avoids_python_udfs_and_shuffles_only_partial_aggregates(
    spark, data_dir
):
    plan = get_physical_plan(kmeans_step(spark, str(data_dir / "sf0.001")))
    assert (
        "ReadSchema: struct<x:double,y:double>" in plan
        and "PushedFilters: [IsNotNull(x)" in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan.split("Exchange hashpartitioning")[1]
    assert not any(
        slow_op in plan
        for slow_op in ("Python", "lambdafunction", "NestedLoop", "Cartesian")
    )
