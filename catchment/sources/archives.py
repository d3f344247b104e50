"""Restore job input files from an archive table of `file_name`, `line_no` and `raw_line`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.sources.lines import write_lines

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def restore_files(archive_df: DataFrame, output_dir: str) -> str:
    """Write all archived files to a new directory and return its path. Large files are split into part files.

    Line order is preserved. Lines that could not be decoded (null) are written as blank lines.
    """
    # Readers strip a BOM at the start of a part file, which would shorten a malformed line and make it valid.
    text = F.col("raw_line")
    line = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.overlay(text, F.lit(_REPLACEMENT_CHAR), 1)
    ).otherwise(text)
    sorted_df = archive_df.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    sorted_df.select("file_name", line.alias("value")).write.partitionBy(
        "file_name"
    ).text(output_dir)
    return output_dir


def restore_file(archive_df: DataFrame, file_name: str, output_dir: str) -> str:
    """Write one archived file to `output_dir`, filling gaps with blank lines to preserve line numbers."""
    lines = archive_df.filter(F.col("file_name") == file_name)
    num_lines = lines.agg(F.expr("coalesce(max(line_no) + 1, 0)")).first()[0]
    line_numbers = archive_df.sparkSession.range(num_lines).toDF("line_no")
    path = f"{output_dir}/{file_name}"
    write_lines(
        line_numbers.join(lines, "line_no", "left"), "raw_line", path, order=["line_no"]
    )
    return path
