"""K-means jobs that read and write text files. Each overwrites its output folder and returns the rows written."""

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.text import format_tuple_line
from catchment.jobs.options import BadLinePolicy, sibling_path, require_no_path_overlap
from catchment.operators.clustering import lloyd
from catchment.operators.clustering.centroids import CentroidSet, build_centroid_set
from catchment.sources.lines import (
    scan_lines,
    quarantine_or_raise,
    aggregate_lines,
    write_lines,
)
from catchment.sources.points import (
    parse_points,
    read_centroids,
    read_points,
    write_centroids,
)
from catchment.sources.snapshots import StepSnapshots
from catchment.sources.tables import save_table


def run_step(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
) -> DataFrame:
    """Run one step, write `x,y` lines sorted by old centroid position, and return `cid`, `x`, `y`, `n`, `out_pos`."""
    centroids = _read_initial_centroids(
        spark, points_path, centroids_path, output_path, bad_lines
    )
    sums = quarantine_or_raise(
        aggregate_point_lines(scan_lines(spark, points_path), centroids),
        bad_lines.table_path(output_path, "points"),
    )
    return _write_sorted_by_old_position(
        lloyd.merge_sums(sums).select("cid", "x", "y", "n"), centroids, output_path
    )


def run_partial_sums(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
) -> DataFrame:
    """Run the same step as `run_step` using per-file partial sums, saved in the table `<output>.sums`.

    That table can be used to compute centroids for any subset of files without rescanning their points.
    """
    centroids = _read_initial_centroids(
        spark, points_path, centroids_path, output_path, bad_lines
    )
    sums = quarantine_or_raise(
        aggregate_point_lines(scan_lines(spark, points_path), centroids),
        bad_lines.table_path(output_path, "points"),
    )
    file_sums = lloyd.merge_sums(sums, by=["file_name"]).select(
        "file_name", "cid", "n", "sum_x", "sum_y"
    )
    totals = lloyd.merge_sums(save_table(file_sums, sibling_path(output_path, "sums")))
    return _write_sorted_by_old_position(
        totals.withColumnRenamed("parts", "files"), centroids, output_path
    )


def run_steps(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
    steps: int = lloyd.DEFAULT_STEPS,
) -> DataFrame:
    """Run several steps with overflow-safe distances, write `(x,y)` lines, and return `cid`, `x`, `y`, `n`."""
    centroids = _read_initial_centroids(
        spark, points_path, centroids_path, output_path, bad_lines
    )
    points = read_points(
        spark, points_path, bad_lines.table_path(output_path, "points")
    )
    final_centroids = lloyd.kmeans(points, centroids, steps, method="hypot")
    write_lines(
        final_centroids, format_tuple_line("x", "y"), output_path, order=["cid"]
    )
    return final_centroids


def run_chain(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
    runs: int = 3,
    resume: bool = False,
) -> DataFrame:
    """Repeat the one-step job, with each run reading the centroid file written by the previous run.

    Run i overwrites `<output>/run-<i>`. Extra runs left by an earlier, longer chain are also recomputed.
    With `resume`, completed runs of the latest chain are skipped. Returns the rows of run number `runs`.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    require_no_path_overlap(spark, output_path, points_path, centroids_path)
    snapshots = StepSnapshots(spark, output_path, prefix="run-", first=1)
    last_completed = (snapshots.last_complete() if resume else None) or 0

    points = None
    for run in range(last_completed + 1, snapshots.last_to_write(runs) + 1):
        if run == 1:
            centroids = _read_initial_centroids(
                spark, points_path, centroids_path, output_path, bad_lines
            )
        else:
            centroids = build_centroid_set(
                read_centroids(spark, snapshots.path(run - 1)), allow_empty=True
            )
        if points is None:
            points = read_points(
                spark, points_path, bad_lines.table_path(output_path, "points")
            )
        # The text format has no count field, so the counts are saved in a sidecar table.
        new_centroids = lloyd.order_by_old_position(
            lloyd.kmeans_step(points, centroids), centroids
        )
        write_centroids(
            save_table(new_centroids, sibling_path(snapshots.path(run), "clusters")),
            snapshots.path(run),
            order=["out_pos"],
        )
        snapshots.mark_complete(run)
    return spark.read.parquet(sibling_path(snapshots.path(runs), "clusters"))


def aggregate_point_lines(raw_lines: DataFrame, centroids: CentroidSet) -> DataFrame:
    """Parse, assign and sum points in one scan. Returns `aggregate_lines` output with `cid`, `n`, `sum_x`, `sum_y`."""

    def parse_and_assign(lines: DataFrame) -> DataFrame:
        # Bad lines get placeholder coordinates (0, 0). They are aggregated separately and never affect cluster sums.
        return centroids.assign(parse_points(lines).fillna(0.0, ["x", "y"]))

    return aggregate_lines(raw_lines, parse_and_assign, ["cid"], lloyd.sum_columns())


def _read_initial_centroids(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    bad_lines: BadLinePolicy,
) -> CentroidSet:
    """Validate the paths and read the centroids, failing fast before the points are scanned."""
    require_no_path_overlap(spark, output_path, points_path, centroids_path)
    return build_centroid_set(
        read_centroids(
            spark, centroids_path, bad_lines.table_path(output_path, "centroids")
        )
    )


def _write_sorted_by_old_position(
    new_centroids: DataFrame, old_centroids: CentroidSet, output_path: str
) -> DataFrame:
    ordered = lloyd.order_by_old_position(new_centroids, old_centroids)
    write_centroids(ordered, output_path, order=["out_pos"])
    return ordered
