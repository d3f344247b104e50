"""Read and write adjacency files. Each line is `id,n1,n2,...`: a vertex followed by its out-neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.text import (
    OK,
    format_adjacency_line,
    adjacency_status,
    parse_id_fields,
)
from catchment.sources.lines import (
    read_lines,
    read_measured_lines,
    quarantine_or_raise,
    write_lines,
)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into `vertex_id`, `adjacent` and `status`. The first two are null for malformed lines."""
    line, ids = F.col("raw_line"), F.col("_ids")
    is_valid = F.col("status") == OK
    return (
        lines.withColumn("_ids", parse_id_fields(line))
        .withColumn("status", adjacency_status(line, ids))
        .withColumns(
            {
                "vertex_id": F.when(is_valid, ids[0]),
                "adjacent": F.when(is_valid, F.slice(ids, 2, F.size(ids))),
            }
        )
        .drop("_ids")
    )


def read_adjacency(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    offsets: bool = True,
) -> DataFrame:
    """Read adjacency files into one row per valid line: `file_name`, `line_no`, `vertex_id` and `adjacent`.

    If `offsets` is true, also include `byte_offset` and `file_bytes`.
    Duplicate neighbours and self-loops are preserved. Malformed lines raise unless `quarantine_path` is set.
    """
    read_fn, offset_cols = (
        (read_measured_lines, ["byte_offset", "file_bytes"])
        if offsets
        else (read_lines, [])
    )
    lines = quarantine_or_raise(read_fn(spark, path, parse_adjacency), quarantine_path)
    return lines.select("file_name", "line_no", *offset_cols, "vertex_id", "adjacent")


def write_adjacency(adjacency_df: DataFrame, path: str) -> None:
    """Overwrite the directory with one line per (`vertex_id`, `adjacent`) row."""
    write_lines(adjacency_df, format_adjacency_line("vertex_id", "adjacent"), path)
