"""Streaming job tests using handcrafted micro-batches with late and duplicate rows, and a simulated post-write crash."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from catchment.plans.local import create_local_df
from catchment.settings import BUCKET_ROWS
from catchment.sources.snapshots import STATE_SCHEMA
from catchment.sources.tables import SCHEMAS, TableCatalog, save_table
from catchment.streaming.feeds import (
    read_text_stream,
    backfill_from_table,
    read_parquet_stream,
)
from catchment.streaming.graphs import (
    AdjacencyUpsertJob,
    NearestRootJob,
    PartitionTrafficJob,
)
from catchment.streaming.job import StreamJob
from catchment.streaming.models import DecayingKMeansJob, EvolvingClustersJob
from catchment.streaming.points import (
    FileClusterMeansJob,
    HourlyClusterStatsJob,
    PointAssignmentJob,
)
from catchment.streaming.transitions import ClusterTransitionJob
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    create_centroids_df,
    generate_blobs,
    create_graph,
    create_vertices_df,
    collect_sorted_rows,
    measure_input_rows,
    create_session,
    write_text,
)


def crash_after_writing(job: StreamJob, stream_df) -> None:
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(stream_df)


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that restarts the job for each batch; the second batch crashes after writing and is replayed."""

    def run_batches(
        job_factory: Callable[..., StreamJob],
        table: str,
        batches: list[list[tuple]],
        *job_args,
    ) -> StreamJob:
        input_dir = str(tmp_path / "inbox")
        for batch_index, rows in enumerate(batches):
            create_local_df(spark, rows, SCHEMAS[table]).coalesce(1).write.parquet(
                f"{input_dir}/{batch_index}"
            )
            stream_df = read_parquet_stream(spark, input_dir, SCHEMAS[table])
            if batch_index == 1:
                crash_after_writing(
                    job_factory(spark, str(tmp_path / "job"), *job_args), stream_df
                )
            job = job_factory(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(stream_df)
        return job

    return run_batches


@pytest.fixture
def centroids(spark):
    return create_centroids_df(spark, [(0, 0), (10, 0), (20, 0)])


def make_reading(
    point_id: int,
    x: float | None,
    observed: float = 0,
    arrived: float = 0,
    source: int = 1,
    y: float = 0,
):
    return (
        point_id,
        source,
        None if x is None else float(x),
        float(y),
        timestamp_at_hour(observed),
        timestamp_at_hour(arrived),
        None,
    )


def make_edge_change(change_id: int, src: int, dst: int, op: str, changed: float = 0):
    return (
        change_id,
        src,
        dst,
        op,
        timestamp_at_hour(changed),
        timestamp_at_hour(change_id),
    )


def save_readings(spark, table_dir: Path, point_ids: range, hour: int = 0):
    rows = (
        make_reading(point_id, point_id % 21, hour, hour, source=point_id % 3)
        for point_id in point_ids
    )
    return save_table(
        create_local_df(spark, rows, SCHEMAS["point_feed"]), str(table_dir)
    )


def test_file_cluster_means(spark, tmp_path, centroids):
    job = FileClusterMeansJob(spark, str(tmp_path / "job"), centroids)
    write_text(tmp_path / "inbox" / "a.txt", ["1,1", "9,0"])
    stream_df = read_text_stream(spark, str(tmp_path / "inbox"))
    job.catch_up(stream_df)
    assert collect_sorted_rows(job.result()) == [(0, 1, 1, 1), (1, 1, 9, 0)]

    # The malformed line is synthetic test data.
    write_text(tmp_path / "inbox" / "b.txt", ["3,3", "3;3"])
    crash_after_writing(FileClusterMeansJob(spark, job.folder, centroids), stream_df)
    job.catch_up(stream_df)
    assert collect_sorted_rows(job.result()) == [(0, 2, 2, 2), (1, 1, 9, 0)]
    assert collect_sorted_rows(job.quarantine.rows().drop("file_name")) == [
        (1, "3;3", "one_field")
    ]


def test_point_assignments(run, centroids):
    valid_row = make_reading(1, 1)
    invalid_row = make_reading(2, None)
    batches = [
        [valid_row, valid_row, invalid_row],
        [make_reading(3, 12, arrived=9000)],
        [valid_row, invalid_row, make_reading(4, 5)],
    ]
    job = run(PointAssignmentJob, "point_feed", batches, centroids)
    assert collect_sorted_rows(job.result()) == [
        (1, 1, 0, 1),
        (3, 1, 1, 2),
        (4, 1, 0, 5),
    ]
    assert collect_sorted_rows(job.quarantine.rows().select("point_id")) == [(2,)]


def test_assignments_deduplicate_edge_case_rows_and_handle_empty_batches(
    either_spark, tmp_path
):
    job = PointAssignmentJob(
        either_spark,
        str(tmp_path),
        create_centroids_df(either_spark, [(0, 0), (10, 0)]),
    )
    null_ts_row = (1, None, 9.0, 0.0, None, None, None)
    invalid_row = make_reading(2, float("inf"))
    pre_epoch_row = make_reading(3, 1, arrived=-500_000.5)
    newer_row = make_reading(4, 2, arrived=100)
    batches = [
        [],
        [null_ts_row, null_ts_row, invalid_row, pre_epoch_row],
        [],
        [newer_row],
        [null_ts_row, invalid_row, pre_epoch_row, make_reading(5, 3)],
    ]
    for batch_id, rows in enumerate(batches, 1):
        job.apply(create_local_df(either_spark, rows, SCHEMAS["point_feed"]), batch_id)
    assert collect_sorted_rows(job.result()) == [
        (1, None, 1, 1),
        (3, 1, 0, 1),
        (4, 1, 0, 2),
        (5, 1, 0, 3),
    ]
    assert collect_sorted_rows(job.quarantine.rows().select("point_id")) == [(2,)]


def test_assignments_avoid_extra_scan_for_batch_stats(spark, tmp_path, centroids):
    job = PointAssignmentJob(spark, f"{tmp_path}/job", centroids)
    first_df = save_readings(spark, tmp_path / "first", range(1000))
    overlapping_df = save_readings(spark, tmp_path / "later", range(990, 1990))
    assert 1000 <= measure_input_rows(spark, lambda: job.apply(first_df, 2)) <= 4000
    assert (
        1000 <= measure_input_rows(spark, lambda: job.apply(overlapping_df, 3)) < 6100
    )
    assert job.result().count() == 1990


def test_hourly_cluster_stats(run, centroids):
    on_time_row = make_reading(1, 1, observed=0.5, arrived=1.5)
    batches = [
        [on_time_row, make_reading(2, 9, 500, 500)],
        [on_time_row, make_reading(3, 3, observed=0.25, arrived=900)],
    ]
    assert collect_sorted_rows(
        run(HourlyClusterStatsJob, "point_feed", batches, centroids).result()
    ) == [
        (0, datetime(2025, 3, 1), 2, 2, 0, 1),
        (1, datetime(2025, 3, 21, 20), 1, 9, 0, 0),
    ]


def test_cluster_transitions(run, centroids):
    initial_rows = [
        make_reading(1, 0, observed=1),
        make_reading(2, 20, observed=3),
        make_reading(3, 0, observed=80),
    ]
    other_source_rows = [make_reading(5, 10, source=2), make_reading(4, 0, source=2)]
    late_rows = [
        make_reading(6, 10, observed=2),
        initial_rows[0],
        make_reading(7, 20, observed=30),
    ]
    job = run(
        ClusterTransitionJob,
        "point_feed",
        [initial_rows + other_source_rows, late_rows],
        centroids,
    )
    assert collect_sorted_rows(job.result()) == [
        (0, 1, 2, 2),
        (1, 2, 1, 1),
        (2, 0, 1, 1),
    ]


def test_transitions_skip_invalid_readings_and_handle_empty_batches(
    either_spark, tmp_path
):
    job = ClusterTransitionJob(
        either_spark,
        str(tmp_path),
        create_centroids_df(either_spark, [(0, 0), (10, 0)]),
    )
    first_row = make_reading(1, 0, observed=1)
    null_ts_row = (2, 1, 10.0, 0.0, None, timestamp_at_hour(0), None)
    invalid_rows = [
        null_ts_row,
        make_reading(3, 10, source=None),
        make_reading(4, None),
        make_reading(5, float("nan")),
    ]
    batches = [
        invalid_rows,
        [first_row, first_row, make_reading(6, 0, observed=3)],
        [],
        [first_row, make_reading(7, 10, observed=2), *invalid_rows],
    ]
    for batch_id, rows in enumerate(batches, 1):
        job.apply(
            job.prepare(create_local_df(either_spark, rows, SCHEMAS["point_feed"])),
            batch_id,
        )
    assert collect_sorted_rows(job.result()) == [(0, 1, 1, 1), (1, 0, 1, 1)]


def test_transitions_scan_batch_at_most_four_times(spark, tmp_path, centroids):
    job = ClusterTransitionJob(spark, f"{tmp_path}/job", centroids)
    first_df = job.prepare(save_readings(spark, tmp_path / "first", range(1000)))
    second_df = job.prepare(
        save_readings(spark, tmp_path / "later", range(1000, 2000), hour=24)
    )
    assert 1000 <= measure_input_rows(spark, lambda: job.apply(first_df, 2)) <= 3000
    assert 1000 <= measure_input_rows(spark, lambda: job.apply(second_df, 3)) < 4100


def test_decaying_kmeans_daily_window_spans_batches(run, centroids):
    # If the first batch had already moved centroid 0 to x = 4, the point at x = 6 would also be assigned to it.
    batches = [
        [make_reading(1, 4)],
        [make_reading(2, 6, arrived=1), make_reading(3, 1, arrived=72)],
        [make_reading(4, None)],
    ]
    job = run(DecayingKMeansJob, "point_feed", batches, centroids)
    assert_same_rows(
        collect_sorted_rows(job.result()),
        [(0, 2.0, 0.0, 1.5), (1, 6.0, 0.0, 0.5), (2, 20.0, 0.0, 0.0)],
    )


def test_decaying_kmeans_quarantines_readings_for_closed_window(run, centroids):
    job = run(
        DecayingKMeansJob,
        "point_feed",
        [[make_reading(1, 2, arrived=48)], [make_reading(2, 4)]],
        centroids,
    )
    assert collect_sorted_rows(job.result())[0] == (0, 2, 0, 1)
    assert collect_sorted_rows(job.quarantine.rows()) == [(date(2025, 3, 1), 4, 0)]


def test_evolving_clusters_are_created_merged_and_retired(run):
    centres_by_hour = {
        0: [(0, 0), (30, 0), (32, 0)],
        96: [(31, 0), (30.5, 0), (31.5, 0)],
        192: [(31, 0), (0, 30)],
    }
    batches = [
        [
            make_reading(point_id, x, arrived=hour, y=y)
            for point_id, (x, y) in enumerate(generate_blobs(centres, 300, seed=hour))
        ]
        for hour, centres in centres_by_hour.items()
    ]
    clusters = run(EvolvingClustersJob, "point_feed", batches).result().collect()
    clusters_by_position = {
        (round(row.x), round(row.y)): row for row in clusters if row.status != "merged"
    }
    statuses = {position: row.status for position, row in clusters_by_position.items()}
    assert statuses == {(0, 0): "retired", (31, 0): "active", (0, 30): "active"}
    assert [row.merged_into for row in clusters if row.status == "merged"] == [
        clusters_by_position[31, 0].cid
    ]
    assert clusters_by_position[31, 0].opened_on < clusters_by_position[0, 30].opened_on


def test_evolving_cluster_splits_as_points_diverge(spark, tmp_path):
    offset_by_hour = {0: 0, 72: 0.5, 144: 1, 216: 1.5}
    rows = [
        make_reading(0, x, arrived=hour, y=y)
        for hour, offset in offset_by_hour.items()
        for x, y in generate_blobs([(-offset, 0), (offset, 0)], 300)
    ]
    job = EvolvingClustersJob(spark, str(tmp_path), half_life_days=0.5)
    parent, child = (
        backfill_from_table(job, create_local_df(spark, rows, SCHEMAS["point_feed"]), 1)
        .orderBy("cid")
        .collect()
    )
    assert (parent.status, parent.split_from, child.status, child.split_from) == (
        "active",
        None,
        "active",
        parent.cid,
    )
    assert sorted([parent.x, child.x]) == pytest.approx([-1.5, 1.5], abs=0.1)


def test_evolving_clusters_are_independent_of_batch_count(spark, data_dir, tmp_path):
    def run_backfill(num_batches: int) -> list[tuple]:
        job = EvolvingClustersJob(spark, f"{tmp_path}/{num_batches}")
        return collect_sorted_rows(
            backfill_from_table(
                job,
                TableCatalog(spark, str(data_dir / "sf0.01")).read("point_feed"),
                num_batches,
            )
        )

    with ThreadPoolExecutor(3) as pool:
        single_batch_result, *multi_batch_results = pool.map(run_backfill, [1, 14, 40])
    assert 90 <= sum(row[1] == "active" for row in single_batch_result) <= 110
    for result in multi_batch_results:
        assert_same_rows(result, single_batch_result)


def test_hub_edge_change_rewrites_one_slice_and_splits_on_overflow(
    large_data_spark, tmp_path
):
    edges_df = create_graph(
        large_data_spark, [], [(1, 100 * i) for i in range(70)]
    ).edges
    job = AdjacencyUpsertJob(large_data_spark, str(tmp_path), edges_df)
    job.apply(
        create_local_df(
            large_data_spark,
            [make_edge_change(1, 1, 2500, "remove")],
            SCHEMAS["edge_changes"],
        ),
        1,
    )
    assert collect_sorted_rows(job.slices.last().select("low", "high")) == [
        (2000, 3999)
    ]

    additions = [make_edge_change(dst, 1, dst, "add") for dst in range(2, 30)]
    job.apply(create_local_df(large_data_spark, additions, SCHEMAS["edge_changes"]), 2)
    assert [
        len(row.adjacent) for row in job.slices.current().orderBy("low").collect()
    ] == [20, 20, 8, 19, 20, 10]
    assert job.result().first().adjacent == sorted(
        {*range(0, 7000, 100), *range(2, 30)} - {2500}
    )


def test_edge_change_avoids_scanning_initial_edges_or_per_neighbour_rows(
    spark, tmp_path
):
    job = AdjacencyUpsertJob(
        spark, str(tmp_path), spark.range(5000).selectExpr("id % 5 AS src", "id AS dst")
    )
    change_df = create_local_df(
        spark, [make_edge_change(1, 0, 5, "remove")], SCHEMAS["edge_changes"]
    )
    assert 0 < measure_input_rows(spark, lambda: job.apply(change_df, 1)) < 100
    assert job.slices.last().first().adjacent == [0, *range(10, 5000, 5)]


def test_adjacency_handles_invalid_duplicate_and_late_changes_regardless_of_slice_overflow(
    either_spark, tmp_path
):
    initial_edges = [
        (1, 2),
        (1, 2),
        (1, None),
        (None, 3),
        (2, 2),
        *((3, dst) for dst in range(18)),
    ]
    job = AdjacencyUpsertJob(
        either_spark,
        str(tmp_path),
        create_local_df(either_spark, initial_edges, "src bigint, dst bigint"),
    )
    invalid_changes = [
        make_edge_change(1, None, 2, "add"),
        make_edge_change(2, 1, None, "add"),
        make_edge_change(3, 1, 9, None),
        make_edge_change(4, 1, 9, "ADD"),
    ]
    repeated_changes = [
        make_edge_change(5, 1, 2, "add", 5),
        *(
            make_edge_change(5 + src, src, dst, "remove", 5)
            for src, dst in [(2, 2), (3, 0), (4, 1)]
        ),
    ]
    additions = [make_edge_change(dst, 3, dst, "add", 1) for dst in range(15, 25)]
    late_changes = [
        make_edge_change(30, 2, 2, "add", 4),
        make_edge_change(31, 1, -7, "add", 1),
        make_edge_change(32, 3, 1, "remove", 1),
    ]
    for batch_id, rows in enumerate(
        [
            invalid_changes + repeated_changes + repeated_changes + additions,
            [],
            repeated_changes + late_changes,
        ],
        1,
    ):
        job.apply(
            create_local_df(either_spark, rows, SCHEMAS["edge_changes"]), batch_id
        )
    expected_adjacency = {1: [-7, 2], 2: [], 3: [*range(2, 25)], 4: []}
    assert collect_sorted_rows(job.result()) == [
        (src, adjacent, datetime(2025, 3, 1, 5))
        for src, adjacent in expected_adjacency.items()
    ]
    assert collect_sorted_rows(job.store.edges().drop("change_id")) == [
        (src, dst, (src, dst) not in initial_edges)
        for src, adjacent in expected_adjacency.items()
        for dst in adjacent
    ]


def corrupt_files(table_dir: Path, but: set[int]) -> int:
    """Corrupt the Parquet files outside the partitions in `but` so that reading them fails, and return their count."""
    excluded_partitions = {f"part={partition_id}" for partition_id in but}
    files = [
        path
        for path in table_dir.glob("*/part=*/*.parquet")
        if path.parent.name not in excluded_partitions
    ]
    for path in files:
        path.write_text("junk")
    return len(files)


def test_graph_streams_read_only_affected_buckets(spark, tmp_path):
    def get_bucket_ids(*keys: str) -> set[int]:
        return set(
            spark.range(1)
            .selectExpr(*(f"pmod(xxhash64({key}), 10)" for key in keys))
            .first()
        )

    spark = create_session(spark, {BUCKET_ROWS.key: 20})
    graph = create_graph(spark, range(200), [(vertex, vertex) for vertex in range(200)])
    change_df = create_local_df(
        spark, [make_edge_change(1, 0, 7, "add")], SCHEMAS["edge_changes"]
    )
    adjacency_job = AdjacencyUpsertJob(spark, f"{tmp_path}/lists", graph.edges)
    nearest_root_job = NearestRootJob(
        spark, f"{tmp_path}/roots", graph, create_vertices_df(spark, [0])
    )
    lookup_keys_by_table = {
        "lists/edges": ["0L, 7L"],
        "lists/slices": ["0L"],
        "roots/edges": ["7L"],
        "roots/assignment": ["0L", "7L"],
    }
    assert all(
        corrupt_files(tmp_path / table, but=get_bucket_ids(*keys)) >= 8
        for table, keys in lookup_keys_by_table.items()
    )
    adjacency_job.apply(change_df, 1)
    nearest_root_job.apply(change_df, 1)
    assert collect_sorted_rows(
        adjacency_job.slices.last().select("src", "adjacent")
    ) == [(0, [0, 7])]
    assert collect_sorted_rows(nearest_root_job.assignment.last()) == [(7, 0, 1)]


@pytest.mark.parametrize(
    ("build", "table"),
    [(ClusterTransitionJob, "visits"), (PointAssignmentJob, "readings")],
)
def test_late_reading_rescans_only_its_date_partition(
    spark, tmp_path, centroids, build, table
):
    job = build(spark, str(tmp_path), centroids)
    daily_rows = [make_reading(day, 0, 24 * day, 24 * day) for day in range(9)]
    job.apply(job.prepare(create_local_df(spark, daily_rows, SCHEMAS["point_feed"])), 2)
    assert (
        corrupt_files(
            tmp_path / table, but={(date(2025, 3, 1) - date(1970, 1, 1)).days}
        )
        == 8
    )
    job.apply(
        job.prepare(create_local_df(spark, daily_rows[:1], SCHEMAS["point_feed"])), 3
    )
    assert job.result().count() == (9 if build is PointAssignmentJob else 0)


def test_adjacency_upserts(spark, run):
    batches = [
        [
            make_edge_change(1, 1, 2, "remove", changed=5),
            make_edge_change(2, 3, 1, "add", changed=1),
        ],
        [
            make_edge_change(3, 1, 2, "add", changed=4),
            make_edge_change(4, 3, 0, "add", changed=2),
        ],
    ]
    job = run(
        AdjacencyUpsertJob,
        "edge_changes",
        batches,
        create_graph(spark, [], [(1, 2), (1, 2), (2, 2)]).edges,
    )
    assert collect_sorted_rows(job.result()) == [
        (1, [], datetime(2025, 3, 1, 5)),
        (2, [2], None),
        (3, [0, 1], datetime(2025, 3, 1, 2)),
    ]


def test_partition_traffic(spark, run):
    batches = [
        [make_edge_change(1, 1, 9, "add"), make_edge_change(500, 1, 1, "add", 24)],
        [make_edge_change(1, 1, 9, "add"), make_edge_change(900, 1, 8, "remove")],
    ]
    job = run(
        PartitionTrafficJob,
        "edge_changes",
        batches,
        create_local_df(spark, [(1, 1, 0)], STATE_SCHEMA),
    )
    assert collect_sorted_rows(job.result()) == [
        (date(2025, 3, 1), 1, -1, 1, 1),
        (date(2025, 3, 2), 1, 1, 1, 0),
    ]


def test_nearest_roots(spark, run):
    graph = create_graph(spark, range(1, 7), [(2, 3), (3, 4), (4, 5)])
    batches = [
        [make_edge_change(1, 1, 3, "add"), make_edge_change(2, 3, 4, "remove")],
        [make_edge_change(3, 2, 4, "add"), make_edge_change(4, 4, 9, "add")],
    ]
    job = run(
        NearestRootJob,
        "edge_changes",
        batches,
        graph,
        create_vertices_df(spark, [1, 2]),
        2,
    )
    assert collect_sorted_rows(job.result()) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 1),
        (4, 2, 1),
        (5, 2, 2),
        (6, None, None),
        (9, 2, 2),
    ]
