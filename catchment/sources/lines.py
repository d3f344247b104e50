"""Read and write headerless text files, tracking the source file and line number of each row read.

`file_name` is the full path, since names like `part-00000` are not unique across directories. A large file may also be
stored as part files in a `file_name=<name>` directory; its lines are then numbered consecutively across the parts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from catchment.errors import BadLineError
from catchment.filesystem import SUCCESS_MARKER_OPTIONS, qualify_path
from catchment.functions.text import OK
from catchment.plans.scratch import materialize

# Takes a DataFrame with `raw_line` and adds the typed columns and `status`.
Parser = Callable[[DataFrame], DataFrame]

QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string, status string"

_SPLIT_KEYS = ["file_name", "_part", "_split"]


def read_lines(
    spark: SparkSession, path: str, parse: Parser, as_one_file: bool = False
) -> DataFrame:
    """Return `file_name`, a zero-based `line_no`, the parsed columns, `status`, and `raw_line` for malformed lines.

    The text is parsed once and materialized, so the result is cheap to reuse. If `as_one_file` is true, all files
    under the path are treated as parts of a single file, as in a job's output directory.
    """
    parsed_df = parse_and_materialize(
        _with_index_in_split(scan_lines(spark, path, as_one_file)), parse
    )
    return _with_line_numbers(parsed_df.withColumn("_lines", F.lit(1)))


def read_measured_lines(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    """Like `read_lines`, but add each line's `byte_offset` and the file size `file_bytes`, in uncompressed bytes."""
    # Spark does not expose which line terminator it matched, so split on LF only and handle CR and CRLF here.
    text_df, file_name = _scan_text(spark, path, lineSep="\n")
    raw_df = with_split_metadata(
        text_df, file_name, F.expr("_metadata.file_size AS _part_bytes")
    )
    with_lf = F.concat("raw_line", F.lit("\n"))
    segments = F.when(
        F.col("raw_line").contains("\r"), F.split(with_lf, "(?<=\r)(?!\n)")
    ).otherwise(F.array(with_lf))
    lines = raw_df.withColumn("raw_line", F.explode(segments)).withColumns(
        {
            "_bytes": F.octet_length("raw_line"),
            "raw_line": F.rtrim("raw_line", F.lit("\r\n")),
        }
    )
    return _with_line_numbers(
        _with_byte_offsets(
            parse_and_materialize(_with_index_in_split(lines), parse)
        ).withColumn("_lines", F.lit(1))
    )


def aggregate_lines(
    raw_df: DataFrame, parse: Parser, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Like `read_lines`, for jobs that need only aggregates. Scans the input once without materializing a copy.

    Valid lines are grouped by input split and `keys` and aggregated with `agg_exprs`. Malformed lines keep one row each.
    """
    error_keys = (
        f"if(status = '{OK}', NULL, _index) AS _bad",
        f"if(status = '{OK}', NULL, raw_line) AS raw_line",
    )
    line_range_exprs = ("min(_index) AS _index", "count(*) AS _lines")
    grouped = parse(_with_index_in_split(raw_df)).groupBy(
        *_SPLIT_KEYS, "status", *keys, *map(F.expr, error_keys)
    )
    return _with_line_numbers(
        materialize(grouped.agg(*agg_exprs, *map(F.expr, line_range_exprs)))
    )


def scan_lines(spark: SparkSession, path: str, as_one_file: bool = False) -> DataFrame:
    """Read the unparsed lines under a path, with the columns from `with_split_metadata`."""
    text_df, file_name = _scan_text(spark, path)
    return with_split_metadata(
        text_df, F.lit(qualify_path(spark, path)) if as_one_file else file_name
    )


def with_split_metadata(
    text_df: DataFrame, file_name: Column, *extra_cols: Column
) -> DataFrame:
    """Tag each line of a batch or streaming text scan with the input split it was read from."""
    return text_df.select(
        file_name.alias("file_name"),
        F.expr("_metadata.file_path AS _part"),
        F.expr("_metadata.file_block_start AS _split"),
        F.expr("value AS raw_line"),
        *extra_cols,
    )


def _scan_text(
    spark: SparkSession, path: str, **options: str
) -> tuple[DataFrame, Column]:
    """Return a text DataFrame for the path and a column expression for each line's source file."""
    text_df = spark.read.text(path, **options)
    if "file_name" not in text_df.columns:
        return text_df, F.col("_metadata.file_path")
    if dict(text_df.dtypes)["file_name"] != "string":
        text_df = spark.read.schema("value string, file_name string").text(
            path, **options
        )
    return text_df, F.concat_ws("/", F.lit(qualify_path(spark, path)), "file_name")


def _with_index_in_split(df: DataFrame) -> DataFrame:
    """Add an `_index` column that is consecutive within each input split."""
    return df.withColumn("_index", F.monotonically_increasing_id())


def _cumulative_split_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy(F.length("_part"), "_part", "_split")


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_no` to a materialized DataFrame and drop the internal columns.

    Line numbers are derived from per-split line counts, so no file has to go through a single task, and the
    optimizer prunes the computation when `line_no` is unused.
    """
    split_stats = df.groupBy(*_SPLIT_KEYS).agg(
        F.expr("sum(_lines) AS lines"), F.expr("min(_index) AS first_index")
    )
    index_offset = F.sum("lines").over(_cumulative_split_window()) - F.expr(
        "lines + first_index"
    )
    joined_df = df.join(
        split_stats.select(*_SPLIT_KEYS, index_offset.alias("_shift")),
        _SPLIT_KEYS,
        "left",
    )
    output_cols = (name for name in df.columns if not name.startswith("_"))
    return joined_df.selectExpr(*output_cols, "_index + _shift AS line_no")


def _with_byte_offsets(df: DataFrame) -> DataFrame:
    """Add `byte_offset` and `file_bytes` to a materialized DataFrame, using per-split byte counts.

    The actual part file size is used to detect a stripped BOM (3 bytes more) or no trailing newline (1 byte less).
    """
    part_window = Window.partitionBy("file_name", "_part")
    size_diff = F.col("_part_bytes") - F.sum("bytes").over(part_window)
    bom_bytes = F.when(size_diff.isin(2, 3) & (F.col("_split") == 0), 3).otherwise(0)
    missing_eol = (
        size_diff.isin(-1, 2) & (F.col("_split") == F.max("_split").over(part_window))
    ).cast("int")
    split_stats = df.groupBy(*_SPLIT_KEYS, "_part_bytes").agg(
        F.sum("_bytes").alias("bytes")
    )
    split_offsets = split_stats.withColumns(
        {"mark": bom_bytes, "size": F.col("bytes") + bom_bytes - missing_eol}
    ).select(
        *_SPLIT_KEYS,
        (F.sum("size").over(_cumulative_split_window()) - F.expr("size - mark")).alias(
            "_start"
        ),
        F.sum("size").over(Window.partitionBy("file_name")).alias("file_bytes"),
    )
    # Grouping again tells the optimizer that the join keys are unique, so it can eliminate the join when unused.
    unique_offsets = split_offsets.groupBy(*_SPLIT_KEYS).agg(
        *(F.max(name).alias(name) for name in ("_start", "file_bytes"))
    )
    running_bytes = F.sum("_bytes").over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("_index")
    )
    return df.join(unique_offsets, _SPLIT_KEYS, "left").withColumn(
        "byte_offset", running_bytes + F.expr("_start - _bytes")
    )


def parse_and_materialize(lines: DataFrame, parse: Parser) -> DataFrame:
    """Parse `raw_line` and materialize the result, retaining the raw text only for malformed lines."""
    return materialize(
        parse(lines).withColumn(
            "raw_line", F.when(F.col("status") != OK, F.col("raw_line"))
        )
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, without the `raw_line` and `status` columns."""
    return parsed_df.filter(F.col("status") == OK).drop("raw_line", "status")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines in the quarantine table schema."""
    return parsed_df.filter(F.col("status") != OK).select(
        "file_name", "line_no", "raw_line", "status"
    )


def require_valid_lines(parsed_df: DataFrame) -> None:
    """Raise `BadLineError` for the first malformed line, if any."""
    bad_row = bad_lines(parsed_df).orderBy("file_name", "line_no").first()
    if bad_row is not None:
        raise BadLineError(
            f"{bad_row.file_name}, line {bad_row.line_no}: {bad_row.status}: {bad_row.raw_line!r:.200}"
        )


def quarantine_or_raise(parsed_df: DataFrame, quarantine_path: str | None) -> DataFrame:
    """Return the valid lines. Malformed lines overwrite the quarantine table, or raise if no path is given."""
    if quarantine_path is None:
        require_valid_lines(parsed_df)
    else:
        bad_lines(parsed_df).write.parquet(quarantine_path, mode="overwrite")
    return filter_valid_lines(parsed_df)


def write_lines(
    df: DataFrame, line_col: Column | str, path: str, order: Sequence[str] = ()
) -> None:
    """Overwrite the directory with one line per row. If `order` is given, sort globally across the part files."""
    output_df = df.orderBy(*order) if order else df
    output_df.select(line_col).write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS
    ).text(path)
