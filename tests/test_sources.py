import gzip
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment import (
    read_adjacency,
    read_centroids,
    read_points,
    write_adjacency,
    write_centroids,
)
from catchment.errors import BadLineError
from catchment.plans.local import create_local_df
from catchment.sources.adjacency import parse_adjacency
from catchment.sources.archives import restore_files
from catchment.sources.batch_tables import BatchTable, CompactingTable, UpsertTable
from catchment.sources.lines import read_lines
from catchment.sources.snapshots import STATE_SCHEMA, RoundSnapshots
from catchment.sources.tables import SCHEMAS, save_table
from tests.support import (
    with_file_basename,
    create_centroids_df,
    create_graph,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
    write_text,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize(
    ("mark", "ends"), [("", ["\n"]), ("", ["\r\n"]), ("\ufeff", ["\r\n", "\n", "\r"])]
)
def test_line_numbers_and_offsets_are_correct_across_splits(
    spark, tmp_path, mark, ends
):
    lines = [
        ",".join([str(line_no)] * (1 + line_no % 5)) + ends[line_no % len(ends)]
        for line_no in range(400)
    ] + ["400"]
    file_size = (tmp_path / "a.txt").write_bytes((mark + "".join(lines)).encode())
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"7\n8,9\n"))
    parsed_df = with_file_basename(
        read_adjacency(create_session(spark, SMALL_PARTITIONS_CONF), str(tmp_path))
    )
    offsets = accumulate(map(len, lines[:-1]), initial=len(mark.encode()))
    assert collect_sorted_rows(parsed_df.drop("adjacent")) == [
        *(
            ("a.txt", line_no, offset, file_size, line_no)
            for line_no, offset in enumerate(offsets)
        ),
        ("b.txt.gz", 0, 0, 6, 7),
        ("b.txt.gz", 1, 2, 6, 8),
    ]


def test_unused_line_numbers_do_not_trigger_shuffle(spark, tmp_path):
    points_df = read_points(spark, write_text(tmp_path / "points.txt", ["1,2"]))
    assert "Exchange" not in get_physical_plan(points_df.select("file_name", "x", "y"))
    adjacency_df = read_adjacency(spark, str(tmp_path / "points.txt"))
    assert "Exchange" not in get_physical_plan(
        adjacency_df.select("vertex_id", "adjacent")
    )


def test_bad_lines_raise_or_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    path = write_text(tmp_path / "points.txt", ["1,2", "x,y", "", "3,4"])
    with pytest.raises(BadLineError, match="points.txt, line 1: bad_number"):
        read_points(spark, path)
    quarantine_dir = str(tmp_path / "quarantine")
    assert collect_sorted_rows(read_points(spark, path, quarantine_dir)) == [
        (f"file:{path}", 0, 1, 2),
        (f"file:{path}", 3, 3, 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_dir).drop("file_name")
    ) == [(1, "x,y", "bad_number"), (2, "", "blank")]


def test_centroid_files_preserve_order_and_float_precision(spark, tmp_path):
    spark = create_session(spark, SMALL_PARTITIONS_CONF)
    rng = np.random.default_rng(0)
    centroids = create_centroids_df(
        spark, rng.normal(size=(200, 2)) * 10.0 ** rng.integers(-300, 300, (200, 1))
    )
    write_centroids(centroids, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert collect_sorted_rows(
        read_centroids(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(centroids)


@pytest.mark.parametrize(
    ("longest", "expected"),
    [
        (None, [(1, [1, 2, 2, 10, 99]), (2, []), (7, [1])]),
        (2, [(1, [1, 2]), (1, [2, 10]), (1, [99]), (2, []), (7, [1])]),
    ],
)
def test_adjacency_files_round_trip(spark, tmp_path, longest, expected):
    graph = create_graph(
        spark, [1, 2, 2], [(1, 10), (1, 2), (1, 2), (1, 1), (1, 99), (7, 1), (2, None)]
    )
    write_adjacency(graph.adjacency(longest), str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            read_adjacency(spark, str(tmp_path / "out")).select("vertex_id", "adjacent")
        )
        == expected
    )


def test_archived_files_are_restored_as_part_files(spark, tmp_path):
    spark = create_session(spark, SMALL_PARTITIONS_CONF)
    archive = [("large.txt", line_no, str(line_no)) for line_no in range(600)]
    archive += [
        ("odd.txt", 0, "\N{ZERO WIDTH NO-BREAK SPACE}1"),
        ("odd.txt", 1, None),
        ("odd.txt", 2, "2"),
    ]
    restored_dir = restore_files(
        create_local_df(spark, reversed(archive), SCHEMAS["graph_lines"]),
        str(tmp_path / "files"),
    )
    assert len(list((tmp_path / "files" / "file_name=large.txt").glob("part-*"))) > 1
    restored_df = with_file_basename(read_lines(spark, restored_dir, parse_adjacency))
    assert collect_sorted_rows(
        restored_df.select("file_name", "line_no", "vertex_id")
    ) == [
        (file_name, line_no, line_no if line == str(line_no) else None)
        for file_name, line_no, line in archive
    ]


def test_save_table_removes_stale_partitions(spark, tmp_path):
    spark = create_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    for part in (1, 2):
        saved_df = save_table(
            create_local_df(spark, [(part, "a")], "part bigint, v string"),
            str(tmp_path / "t"),
            ["part"],
        )
    assert collect_sorted_rows(saved_df) == [(2, "a")] and saved_df.dtypes[0] == (
        "part",
        "bigint",
    )


def test_last_complete_ignores_incomplete_and_stale_snapshots(spark, tmp_path):
    snapshots = RoundSnapshots(spark, str(tmp_path))
    state = create_local_df(spark, [(1, None, None)], STATE_SCHEMA)
    assert snapshots.last_complete() is None
    for round_no in range(3):
        snapshots.write(state, round_no)
    assert snapshots.last_complete() == 2
    (tmp_path / "i2" / "_SUCCESS").unlink()
    assert snapshots.last_complete() == 1
    snapshots.write(state, 0)
    assert snapshots.last_complete() == 0


def test_batch_table_overwrites_replayed_batches_and_ignores_uncommitted_ones(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.rows()) == []
    for batch_id, value in [(1, 10), (2, 0), (2, 20), (10, 30)]:
        table.write(spark.range(value, value + 1), batch_id)
    (tmp_path / "batch=10" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.history()) == [(10, 1), (20, 2)]
    assert collect_sorted_rows(table.last(before=2)) == [(10,)]


def test_upsert_table_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {2: "c", 3: "d"}, {2: None}, {4: "e"}, {}, {1: "f"}]
    ):
        table.upsert(create_local_df(spark, updates.items(), schema), batch_id)
        expected |= updates
        assert dict(collect_sorted_rows(table.current())) == expected
    assert not any("batch=2" in path for path in table.current().inputFiles())
    assert collect_sorted_rows(
        table.find(create_local_df(spark, [(1,), (2,), (9,)], "key int"), before=5)
    ) == [(1, "a"), (2, None)]


def test_compaction_limits_files_read_as_batches_accumulate(spark, tmp_path):
    table = CompactingTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    batch_ids = [*range(1, 16), *range(17, 41)]
    for batch_id in batch_ids:
        table.append(create_local_df(spark, [(batch_id,)], "id bigint"), batch_id)
    for cutoff in (9, 25, 32, 41):
        pruned_df = table.rows(cutoff, near=spark.range(1))
        assert collect_sorted_rows(pruned_df) == [
            (batch_id,)
            for batch_id in batch_ids
            if batch_id < cutoff and batch_id % 3 == 0
        ]
        assert len(pruned_df.inputFiles()) <= 7
    assert len(table.rows(near=spark.range(1)).inputFiles()) == 2
