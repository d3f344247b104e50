"""Load parsed text lines into typed tables, and validate input files before a run.

The functions take the output of `sources.lines.read_lines`, or of a parser applied to a table of lines.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.text import OK
from catchment.operators.graph.model import concat_slices, merge_adjacency
from catchment.plans.joins import lookup_join
from catchment.plans.ordering import with_previous, with_rank_in_group
from catchment.sources.batch_tables import BatchTable, UpsertTable
from catchment.sources.lines import (
    QUARANTINE_SCHEMA,
    bad_lines,
    filter_valid_lines,
    quarantine_or_raise,
)
from catchment.sources.tables import save_table


class PointStore:
    """Manages the `points` and `quarantine` tables. Reloading a file replaces all of its rows.

    A manifest table, `files`, maps each file to its latest load. It is written last, so a load commits
    atomically across both tables, even if a corrected file no longer has any bad lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._points = BatchTable(
            spark,
            f"{folder}/points",
            "file_name string, line_no bigint, x double, y double",
        )
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._files = UpsertTable(
            spark,
            f"{folder}/files",
            "file_name string, load bigint",
            keys=["file_name"],
        )

    def load(self, parsed: DataFrame) -> None:
        """Write parsed point lines as a new batch."""
        last_batch = self._files.last_batch()
        batch = 0 if last_batch is None else last_batch + 1
        self._points.write(filter_valid_lines(parsed), batch)
        self._quarantine.write(bad_lines(parsed), batch)
        self._files.upsert(
            parsed.selectExpr("file_name", f"{batch}L AS load").distinct(), batch
        )

    def points(self) -> DataFrame:
        return self._current(self._points)

    def quarantine(self) -> DataFrame:
        return self._current(self._quarantine)

    def lines(self) -> DataFrame:
        """Return all valid and quarantined lines as `file_name`, `line_no`, `x`, `y`, `status`."""
        valid_lines = self.points().withColumn("status", F.lit(OK))
        return valid_lines.unionByName(
            self.quarantine().drop("raw_line"), allowMissingColumns=True
        )

    def _current(self, table: BatchTable) -> DataFrame:
        history = lookup_join(table.history(), self._files.current(), "file_name")
        return history.filter("batch = load").select(*table.columns)


def load_centroid_sets(
    parsed: DataFrame, table_path: str, quarantine_path: str | None
) -> DataFrame:
    """Overwrite the table with one ordered centroid set per file. Raises on bad lines if there is no quarantine path.

    `shadowed` flags a centroid that duplicates an earlier line's position and so is never assigned a point.
    `sort_pos` is the centroid's rank within its file by x, then y, then cid.
    """
    centroids = quarantine_or_raise(parsed, quarantine_path).selectExpr(
        "file_name", "line_no AS cid", "x", "y"
    )
    ranked = with_rank_in_group(centroids, "file_name", ["x", "y", "cid"], "sort_pos")
    centroid_sets = with_previous(
        ranked, "file_name", "sort_pos", previous_x="x", previous_y="y"
    ).selectExpr(
        "file_name",
        "cid",
        "x",
        "y",
        "x <=> previous_x AND y <=> previous_y AS shadowed",
        "sort_pos",
    )
    return save_table(centroid_sets, table_path)


def load_adjacency(
    parsed: DataFrame, table_path: str, quarantine_path: str | None
) -> DataFrame:
    """Overwrite the table with each vertex's merged neighbours, and return one adjacency list per vertex.

    A high-degree vertex's list is stored in several slices. Raises on bad lines if there is no quarantine path.
    """
    slices = save_table(
        merge_adjacency(quarantine_or_raise(parsed, quarantine_path)), table_path
    )
    return concat_slices(slices, "vertex_id", F.max("line_count").alias("line_count"))


def validate(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Report the line count, bad line count, first bad line number and `accepted` flag per input `kind` and file."""
    bad_line_no = F.when(F.col("status") != OK, F.col("line_no"))
    line_results = (
        parsed.select(
            F.lit(kind).alias("kind"), "file_name", bad_line_no.alias("bad_line")
        )
        for kind, parsed in inputs.items()
    )
    return (
        reduce(DataFrame.unionByName, line_results)
        .groupBy("kind", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("first_bad"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )
