from pathlib import Path

import pytest

from catchment import cli
from catchment.errors import (
    BadLineError,
    BatchOrderError,
    CentroidError,
    OverlappingPathsError,
)
from catchment.jobs import assignment, kmeans, partitioning
from catchment.jobs.edge_store import EdgeStore
from catchment.jobs.loading import PointStore, load_adjacency, load_centroid_sets
from catchment.jobs.options import BadLinePolicy
from catchment.jobs.totals import ClusterTotals
from catchment.plans.local import create_local_df
from catchment.settings import BROADCAST_ROWS, LOCAL_CENTROIDS
from catchment.sources.adjacency import parse_adjacency
from catchment.sources.lines import read_lines
from catchment.sources.points import parse_points
from catchment.sources.snapshots import STATE_SCHEMA
from catchment.sources.tables import SCHEMAS
from tests.support import (
    timestamp_at_hour,
    with_file_basename,
    create_centroids_df,
    create_graph,
    read_output_lines,
    collect_sorted_rows,
    create_session,
    write_text,
)

# The malformed lines in this module are synthetic test data.
POINT_LINES = ["0,0", "0,2", "2,1", "x,y", "4,0", "4,2", "4,2"]
CENTROID_LINES = ["4,1", "0,1", "0,1", "50,50"]
GRAPH_LINES = [
    "1,3,3,1",
    "2,3,4",
    "3,5",
    "4,2,99",
    *(f"{v},{v + 1}" for v in range(5, 12)),
    "12",
    "13,1,98",
]


@pytest.fixture
def paths(tmp_path) -> tuple[str, str, str]:
    write_text(tmp_path / "points" / "a.txt", POINT_LINES[:4])
    write_text(tmp_path / "points" / "b.txt", POINT_LINES[4:])
    return (
        str(tmp_path / "points"),
        write_text(tmp_path / "centroids.txt", CENTROID_LINES),
        str(tmp_path / "out"),
    )


def read_stored_lines(spark, path: Path | str) -> list[tuple]:
    return collect_sorted_rows(with_file_basename(spark.read.parquet(str(path))))


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize("job", [kmeans.run_step, kmeans.run_partial_sums])
def test_step_overwrites_output_ordered_by_previous_centroids(spark, paths, job):
    write_text(Path(paths[2]) / "part-left-over", ["9,9"])
    job(spark, *paths)
    assert read_output_lines(paths[2]) == ["0.0,1.0", "3.5,1.25"]
    assert read_stored_lines(spark, f"{paths[2]}.quarantine/points") == [
        ("a.txt", 3, "x,y", "bad_number")
    ]
    if job is kmeans.run_partial_sums:
        expected_sums = [
            ("a.txt", 0, 1, 2, 1),
            ("a.txt", 1, 2, 0, 2),
            ("b.txt", 0, 3, 12, 4),
        ]
        assert read_stored_lines(spark, f"{paths[2]}.sums") == expected_sums


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["broadcast", "tiles"])
def test_step_handles_large_centroid_files_and_split_point_files(
    spark, paths, broadcast_rows
):
    # The split size also applies to scratch tables, so pad the lines instead of using tiny splits.
    padded_lines = [
        line if line == "x,y" else f"{line},{'0' * 2000}" for line in POINT_LINES
    ]
    write_text(Path(paths[0], "a.txt"), padded_lines[:4])
    write_text(Path(paths[0], "b.txt"), padded_lines[4:])
    conf = {
        LOCAL_CENTROIDS.key: 0,
        BROADCAST_ROWS.key: broadcast_rows,
        "spark.sql.files.maxPartitionBytes": 3000,
    }
    kmeans.run_step(create_session(spark, conf), *paths)
    assert read_output_lines(paths[2]) == ["0.0,1.0", "3.5,1.25"]
    assert read_stored_lines(spark, f"{paths[2]}.quarantine/points") == [
        ("a.txt", 3, "x,y", "bad_number")
    ]


def test_job_fails_before_writing_in_strict_mode_or_without_centroids(
    spark, paths, tmp_path
):
    with pytest.raises(BadLineError):
        kmeans.run_step(spark, *paths, BadLinePolicy(strict=True))
    with pytest.raises(CentroidError):
        kmeans.run_step(
            spark, paths[0], write_text(tmp_path / "header.txt", ["x,y"]), paths[2]
        )
    assert not Path(paths[2]).exists()


def test_job_rejects_overlapping_input_and_output_paths(spark, paths, tmp_path):
    with pytest.raises(OverlappingPathsError):
        kmeans.run_step(spark, paths[0], paths[1], f"file://{tmp_path}/points/..")
    with pytest.raises(OverlappingPathsError):
        partitioning.run_max_label(spark, paths[0], paths[0])


def test_run_steps_avoids_squared_distance_overflow(spark, tmp_path):
    points_path = write_text(tmp_path / "points.txt", ["3e200,0", "-3e200,0"])
    centroids_path = write_text(tmp_path / "centroids.txt", ["-1e200,0", "1e200,0"])
    kmeans.run_steps(spark, points_path, centroids_path, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["(-3.0E200,0.0)", "(3.0E200,0.0)"]


def test_resumed_chain_recomputes_only_incomplete_run(spark, paths):
    output_dir = Path(paths[2])
    kmeans.run_chain(spark, *paths, runs=1)
    first_run_files = list_part_files(output_dir / "run-1")
    write_text(output_dir / "run-2" / "part-00000", ["77,77"])
    final_rows = collect_sorted_rows(
        kmeans.run_chain(spark, *paths, runs=2, resume=True)
    )
    assert list_part_files(
        output_dir / "run-1"
    ) == first_run_files and read_output_lines(output_dir / "run-2") == [
        "0.0,1.0",
        "3.5,1.25",
    ]
    assert final_rows == [(0, 0, 1, 2, 0), (1, 3.5, 1.25, 4, 1)]
    assert (
        collect_sorted_rows(kmeans.run_chain(spark, *paths, runs=2, resume=True))
        == final_rows
    )


def test_fresh_chain_ignores_and_overwrites_previous_runs(spark, paths, tmp_path):
    kmeans.run_chain(spark, *paths, runs=2)
    other_points_path = write_text(tmp_path / "other.txt", ["50,50"])
    assert collect_sorted_rows(
        kmeans.run_chain(spark, other_points_path, *paths[1:], runs=1).select("x", "y")
    ) == [(50, 50)]
    assert read_output_lines(f"{paths[2]}/run-2") == ["50.0,50.0"]
    with pytest.raises(OverlappingPathsError):
        kmeans.run_chain(spark, paths[0], f"{paths[2]}/run-1", paths[2])


def test_partitioning_keeps_snapshots_on_resume_and_overwrites_them_otherwise(
    spark, tmp_path
):
    snapshot_dir = tmp_path / "saved"
    output_dir = tmp_path / "out"
    args = (
        spark,
        write_text(tmp_path / "graph.txt", GRAPH_LINES),
        str(snapshot_dir),
        str(output_dir),
    )
    partitioning.run_breadth_first(*args, rounds=4, roots_per_file=2)
    files_before_resume = list_part_files(snapshot_dir)
    write_text(snapshot_dir / "i5" / "part-00000.parquet", ["half-written"])

    partitioning.run_breadth_first(*args, roots_per_file=2, resume=True)
    assert read_output_lines(output_dir) == ["-1\t2", "1\t9", "2\t3"]
    assert sorted(directory.name for directory in snapshot_dir.iterdir()) == [
        f"i{iteration}" for iteration in range(9)
    ]
    assert files_before_resume < list_part_files(snapshot_dir)

    partitioning.run_breadth_first(*args, rounds=0, roots_per_file=1)
    partitioning.run_breadth_first(*args, rounds=1, roots_per_file=1, resume=True)
    assert read_output_lines(output_dir) == ["-1\t11", "1\t2"]


def test_fresh_partitioning_leaves_no_stale_state_from_longer_run(spark, tmp_path):
    snapshot_dir = tmp_path / "saved"
    output_dir = str(tmp_path / "out")
    partitioning.run_breadth_first(
        spark,
        write_text(tmp_path / "old.txt", GRAPH_LINES),
        str(snapshot_dir),
        output_dir,
        rounds=3,
    )
    partitioning.run_breadth_first(
        spark,
        write_text(tmp_path / "new.txt", ["70"]),
        str(snapshot_dir),
        output_dir,
        rounds=1,
    )
    assert set(collect_sorted_rows(spark.read.parquet(f"{snapshot_dir}/*"))) == {
        (70, 70, 0)
    }
    with pytest.raises(OverlappingPathsError):
        partitioning.run_breadth_first(
            spark,
            write_text(snapshot_dir / "i0" / "graph.txt", ["1"]),
            str(snapshot_dir),
            output_dir,
        )


def test_graph_jobs_select_roots_from_both_file_splits(spark, tmp_path):
    # The lines start at bytes 0, 5, 10, 15 and 20 of 30. The fourth starts exactly on the split boundary.
    graph_path = tmp_path / "graph.txt"
    graph_path.write_bytes(b"1,2\r\n2,3\r\n3,4\r\n4,9\r\n5,2,2,77\r\n")
    common_args = [str(tmp_path / "out"), "--splits", "2", "--roots-per-file", "1"]
    assert (
        cli.main(
            ["bfs-partition", str(graph_path), str(tmp_path / "saved"), *common_args]
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["1\t5", "5\t2"]
    assert cli.main(["max-label-partition", str(graph_path), *common_args]) == 0
    assert sorted(read_output_lines(tmp_path / "out")) == ["(1,1)", "(5,4)"]


@pytest.mark.parametrize("job", [["bfs-partition", "saved"], ["max-label-partition"]])
def test_graph_jobs_quarantine_bad_lines_unless_strict(spark, tmp_path, job):
    graph_path = write_text(tmp_path / "graph.txt", ["1,x", "2,3", "", "3"])
    args = [
        job[0],
        graph_path,
        *(str(tmp_path / name) for name in [*job[1:], "out"]),
        "--rounds",
        "1",
    ]
    assert cli.main([*args, "--strict"]) == 1 and not (tmp_path / "out").exists()
    assert cli.main(args) == 0 and len(read_output_lines(tmp_path / "out")) == 2
    expected_bad_lines = [
        ("graph.txt", 0, "1,x", "bad_id"),
        ("graph.txt", 2, "", "blank"),
    ]
    assert (
        read_stored_lines(spark, tmp_path / "out.quarantine" / "graph")
        == expected_bad_lines
    )


@pytest.mark.parametrize(
    ("load", "parse"),
    [(load_centroid_sets, parse_points), (load_adjacency, parse_adjacency)],
)
def test_loaders_quarantine_unless_strict_and_overwrite_both_tables_on_rerun(
    spark, tmp_path, load, parse
):
    def write_and_parse(*lines: str):
        return read_lines(spark, write_text(tmp_path / "in.txt", lines), parse)

    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(BadLineError, match="in.txt, line 1"):
        load(write_and_parse("1,2", "", "3,4"), table_path, None)
    assert not Path(table_path).exists()
    assert (
        load(write_and_parse("1,2", "", "3,4"), table_path, quarantine_path).count()
        == 2
    )
    assert read_stored_lines(spark, quarantine_path) == [("in.txt", 1, "", "blank")]
    load(write_and_parse("5,6"), table_path, quarantine_path)
    assert (
        spark.read.parquet(table_path).count() == 1
        and read_stored_lines(spark, quarantine_path) == []
    )


def test_high_degree_vertex_adjacency_is_stored_in_chunks(large_data_spark, tmp_path):
    lines = [",".join(map(str, [7, *range(start, 50, 2)])) for start in (1, 0)]
    parsed_lines = read_lines(
        large_data_spark,
        write_text(tmp_path / "in.txt", [*lines, "7", "8"]),
        parse_adjacency,
    )
    assert collect_sorted_rows(
        load_adjacency(parsed_lines, str(tmp_path / "table"), None)
    ) == [(7, list(range(50)), 3), (8, [], 1)]
    assert (
        sorted(
            len(row.adjacent)
            for row in large_data_spark.read.parquet(f"{tmp_path}/table").collect()
        )[-1]
        == 20
    )


def test_files_with_same_name_in_different_directories_are_distinct(spark, tmp_path):
    for dir_index in (1, 2):
        write_text(
            tmp_path / "in" / f"d{dir_index}" / "part-00000",
            [f"{100 * dir_index + i},0" for i in range(12)],
        )
        assert (
            cli.main(
                ["load-points", f"{tmp_path}/in/d{dir_index}", f"{tmp_path}/store"]
            )
            == 0
        )
    assert PointStore(spark, f"{tmp_path}/store").points().count() == 24

    input_glob = f"{tmp_path}/in/*"
    sizes_df = partitioning.run_breadth_first(
        spark, input_glob, f"{tmp_path}/saved", f"{tmp_path}/sizes", rounds=0
    )
    assert sizes_df.filter("label >= 0").count() == 20
    centroids_path = write_text(tmp_path / "centroids.txt", ["0,0"])
    assert (
        kmeans.run_partial_sums(spark, input_glob, centroids_path, f"{tmp_path}/means")
        .first()
        .files
        == 2
    )


def test_compare_centroids_matches_mutual_nearest_neighbours(spark, tmp_path):
    result_path = write_text(tmp_path / "result.txt", ["9,0", "0,0.5", "5,0", "(x,y)"])
    expected_path = write_text(tmp_path / "expected.txt", ["(4,0)", "(0,0)", "4,0"])
    assert (
        cli.main(
            [
                "compare-centroids",
                result_path,
                expected_path,
                f"{tmp_path}/report",
                "--tolerance",
                "0.5",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (None, None, None, 2, 4, 0, None, "missing"),
        (0, 0, 0.5, 0, 0, 0, 0.5, "similar"),
        (1, 5, 0, 1, 4, 0, 1, "moved"),
        (2, 9, 0, None, None, None, None, "extra"),
    ]
    assert read_stored_lines(spark, f"{tmp_path}/report.quarantine/result") == [
        ("result.txt", 3, "(x,y)", "bad_number")
    ]


def test_split_bytes_selects_roots_from_every_file_split(spark, tmp_path):
    graph_path = write_text(
        tmp_path / "graph.txt", [f"{vertex},{vertex + 1}" for vertex in range(1, 7)]
    )
    partitioning.run_max_label(
        spark, graph_path, str(tmp_path / "out"), roots_per_file=1, split_bytes=12
    )
    assert sorted(read_output_lines(tmp_path / "out")) == ["(1,4)", "(5,2)"]


def test_fit_and_assign_partitions_by_cluster_and_quarantines_invalid_points(
    spark, tmp_path
):
    points_df = create_local_df(
        spark,
        [(1, 0.0, 0.0), (2, 8.0, 0.0), (3, None, 1.0)],
        "id int, x double, y double",
    )
    assignment.fit_and_assign(
        points_df, create_centroids_df(spark, [(1, 0), (7, 0)]), "id", str(tmp_path)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "points" / "cid=1"))
    ) == [(2, 8, 0, 0)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "centroids"))) == [
        (0, 0, 0, 1),
        (1, 8, 0, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (3, None, 1)
    ]


def test_cluster_totals_merge_is_idempotent_across_restarts(spark, tmp_path):
    def merge_batch(batch_id: int, *sums: tuple) -> bool:
        sums_df = create_local_df(
            spark, sums, "cid bigint, n bigint, sum_x double, sum_y double"
        )
        return ClusterTotals(spark, str(tmp_path)).merge(sums_df, batch_id)

    assert merge_batch(1, (0, 1, 1.0, 1.0)) and merge_batch(
        3, (0, 3, 7.0, 3.0), (1, 1, 5.0, 5.0)
    )
    assert not merge_batch(1, (0, 1, 1.0, 1.0))
    with pytest.raises(BatchOrderError):
        merge_batch(2, (0, 1, 1.0, 1.0))
    totals_df = ClusterTotals(spark, str(tmp_path)).last()
    assert collect_sorted_rows(totals_df.select("cid", "added", "n", "x", "y")) == [
        (0, 3, 4, 2, 1),
        (1, 1, 1, 5, 5),
    ]


def test_edge_store_ignores_duplicate_and_stale_changes(spark, tmp_path):
    def create_changes_df(*changes: tuple):
        rows = (
            (*change, timestamp_at_hour(hour), timestamp_at_hour(9))
            for *change, hour in changes
        )
        return create_local_df(spark, rows, SCHEMAS["edge_changes"])

    store = EdgeStore(
        spark,
        str(tmp_path),
        create_graph(spark, [], [(1, 2), (1, 2), (2, 3), (3, 4)]).edges,
    )
    changes = [
        (10, 1, 2, "remove", 5),
        (11, 2, 3, "add", 5),
        (12, 5, 6, "add", 5),
        (13, 3, 4, "touch", 5),
    ]
    store.merge(create_changes_df(*changes), 1)
    applied_df = store.merge(
        create_changes_df(*changes, (14, 1, 2, "add", 4), (9, 5, 6, "remove", 5)), 2
    )
    assert collect_sorted_rows(store.edges()) == [
        (2, 3, 11, False),
        (3, 4, None, False),
        (5, 6, 12, True),
    ]
    assert applied_df.isEmpty() and collect_sorted_rows(
        store.quarantine.rows().select("change_id")
    ) == [(13,)]


def test_stored_assignment_upserts_only_changed_vertices(spark, tmp_path):
    store = partitioning.StoredAssignment(spark, str(tmp_path))
    new_state = [(1, 1, 0), (2, None, None), (3, 1, 1)]
    store.upsert(
        create_local_df(spark, [(1, 1, 0), (2, 1, 1), (3, None, None)], STATE_SCHEMA), 0
    )
    store.update_to(create_local_df(spark, new_state, STATE_SCHEMA), 1)
    assert (
        collect_sorted_rows(store.last()) == new_state[1:]
        and collect_sorted_rows(store.current()) == new_state
    )


def test_reloading_file_replaces_its_valid_and_quarantined_rows(spark, paths):
    assert cli.main(["load-points", paths[0], paths[2]]) == 0
    assert PointStore(spark, paths[2]).quarantine().count() == 1
    assert (
        cli.main(
            ["load-points", write_text(Path(paths[0]) / "a.txt", ["9,9"]), paths[2]]
        )
        == 0
    )
    store = PointStore(spark, paths[2])
    points = collect_sorted_rows(with_file_basename(store.points()))
    assert points == [
        ("a.txt", 0, 9, 9),
        ("b.txt", 0, 4, 0),
        ("b.txt", 1, 4, 2),
        ("b.txt", 2, 4, 2),
    ]
    assert store.quarantine().isEmpty()


def test_cli_returns_nonzero_exit_code_for_invalid_input(spark, paths, capsys):
    assert cli.main(["kmeans", *paths, "--strict"]) == 1
    assert "a.txt, line 3" in capsys.readouterr().err
    assert cli.main(["validate", "--kind", "points", paths[0]]) == 1
    assert cli.main(["validate", "--kind", "points", f"{paths[0]}/absent"]) == 1
    assert cli.main(["validate", "--kind", "centroids", paths[1]]) == 0
    assert cli.main(["kmeans", *paths, "--steps", "1"]) == 0
    assert read_output_lines(paths[2]) == ["(3.5,1.25)", "(0.0,1.0)"]
