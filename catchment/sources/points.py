"""Read and write point and centroid files. Each line is `x,y`; extra fields are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.text import (
    OK,
    format_delimited_line,
    parse_point_fields,
    point_status,
)
from catchment.sources.lines import read_lines, quarantine_or_raise, write_lines


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `x`, `y` and `status`. Both coordinates are null for malformed lines."""
    line = F.col("raw_line")
    x = F.col("x")
    y = F.col("y")
    is_valid = F.col("status") == OK
    return (
        lines.withColumns(dict(zip("xy", parse_point_fields(line))))
        .withColumn("status", point_status(line, x, y))
        .withColumns({"x": F.when(is_valid, x), "y": F.when(is_valid, y)})
    )


def parse_points_or_tuples(lines: DataFrame) -> DataFrame:
    """Like `parse_points`, but also accept lines formatted as `(x,y)`."""
    without_parens = F.regexp_replace("raw_line", r"\A\((.*)\)\z", "$1")
    parsed_df = parse_points(
        lines.withColumns({"_written": F.col("raw_line"), "raw_line": without_parens})
    )
    return parsed_df.withColumn("raw_line", F.col("_written")).drop("_written")


def read_points(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read point files as `file_name`, `line_no`, `x`, `y`. Malformed lines raise unless `quarantine_path` is set."""
    lines = read_lines(spark, path, parse_points)
    return quarantine_or_raise(lines, quarantine_path).select(
        "file_name", "line_no", "x", "y"
    )


def read_centroids(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a centroid file, or a job's output directory, as `cid`, `x`, `y`.

    `cid` is the line number, so distance ties are broken in favour of the earlier line.
    """
    lines = read_lines(spark, path, parse_points, as_one_file=True)
    return quarantine_or_raise(lines, quarantine_path).selectExpr(
        "line_no AS cid", "x", "y"
    )


def write_centroids(
    centroids: DataFrame, path: str, order: Sequence[str] = ("cid",)
) -> None:
    """Overwrite the directory with full-precision `x,y` lines that `read_centroids` can read back."""
    write_lines(centroids, format_delimited_line("x", "y"), path, order)
