"""Compare computed and expected centroids without relying on ids or row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.geometry import XY
from catchment.jobs.options import BadLinePolicy, require_no_path_overlap
from catchment.operators.clustering.centroids import build_centroid_set
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import materialize
from catchment.sources.lines import read_lines, quarantine_or_raise
from catchment.sources.points import parse_points_or_tuples
from catchment.sources.tables import save_table


def compare_centroid_files(
    spark: SparkSession,
    result_path: str,
    expected_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
    tolerance: float = 0.01,
) -> DataFrame:
    """Read two files of `x,y` or `(x,y)` lines and overwrite the output with their `match_centroids` report."""
    require_no_path_overlap(spark, output_path, result_path, expected_path)
    result, expected = (
        quarantine_or_raise(
            read_lines(spark, path, parse_points_or_tuples),
            bad_lines.table_path(output_path, name),
        )
        for name, path in (("result", result_path), ("expected", expected_path))
    )
    return save_table(match_centroids(result, expected, tolerance), output_path)


def match_centroids(
    result: DataFrame, expected: DataFrame, tolerance: float
) -> DataFrame:
    """Match mutual nearest neighbours between two centroid sets of any size.

    Each side is ranked from 0 by x, then y, and ties go to the lower rank. Each matched pair produces one row,
    with `status` set to `similar` if within the tolerance and `moved` otherwise. Each unmatched centroid produces
    one row, with `status` set to `extra` (only in `result`) or `missing` (only in `expected`).
    """
    result, expected = (
        with_rank(df.select(*XY), XY, "cid") for df in (result, expected)
    )

    def find_nearest(query_points: DataFrame, candidates: DataFrame) -> DataFrame:
        assigned = build_centroid_set(candidates, allow_empty=True).assign(
            query_points.withColumnRenamed("cid", "chooser")
        )
        return assigned.select("chooser", "cid", "distance")

    forward = find_nearest(result, expected).toDF(
        "result_pos", "expected_pos", "distance"
    )
    backward = (
        find_nearest(expected, result)
        .drop("distance")
        .toDF("expected_pos", "result_pos")
    )
    matches = materialize(
        forward.join(backward, ["result_pos", "expected_pos"], "left_semi")
    )
    left, right = (
        df.select("cid", *XY).toDF(f"{name}_pos", f"{name}_x", f"{name}_y")
        for name, df in (("result", result), ("expected", expected))
    )
    match_status = F.when(F.col("distance") <= tolerance, "similar").otherwise("moved")
    report = (
        matches.join(left, "result_pos")
        .join(right, "expected_pos")
        .withColumn("status", match_status)
    )
    for df, status in ((left, "extra"), (right, "missing")):
        unmatched = df.join(matches, df.columns[0], "left_anti").withColumn(
            "status", F.lit(status)
        )
        report = report.unionByName(unmatched, allowMissingColumns=True)
    return report.select(*left.columns, *right.columns, "distance", "status")
