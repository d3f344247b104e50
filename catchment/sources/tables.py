"""Read Parquet tables from a data directory with explicit schemas, and write job output tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.geometry import has_position
from catchment.operators.graph.model import Graph

_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "point_lines": _LINES_SCHEMA,
    "centroid_lines": _LINES_SCHEMA,
    "graph_lines": _LINES_SCHEMA,
    "point_feed": (
        "point_id bigint, source_id bigint, x double, y double, "
        "observed_at timestamp, arrived_at timestamp, category string"
    ),
    "start_centroids": "set_name string, cid bigint, x double, y double",
    "fine_centroids": "cid bigint, x double, y double",
    "field_points": "point_id bigint, x double, y double",
    "shifting_feed": "point_id bigint, x double, y double, delivered_at timestamp",
    "graph_vertices": "vertex_id bigint, category string",
    "graph_edges": "src bigint, dst bigint",
    "graph_roots": "set_name string, vertex_id bigint",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, op string, changed_at timestamp, arrived_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<double>",
}


@dataclass(frozen=True)
class TableCatalog:
    """A directory of tables, each stored as `<name>.parquet` (a single file or a directory of files)."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def points(self) -> DataFrame:
        """Return the readings with finite coordinates. Redelivered rows are not deduplicated."""
        return self.read("point_feed").filter(has_position())

    def centroids(self, set_name: str) -> DataFrame:
        """Return the named set of initial centroids as `cid`, `x`, `y`."""
        return (
            self.read("start_centroids")
            .filter(F.col("set_name") == set_name)
            .select("cid", "x", "y")
        )

    def graph(self) -> Graph:
        return Graph.from_tables(self.read("graph_vertices"), self.read("graph_edges"))

    def root_list(self, set_name: str) -> DataFrame:
        """Return the named list of roots as stored, including any null, duplicate or unknown IDs."""
        return (
            self.read("graph_roots")
            .filter(F.col("set_name") == set_name)
            .select("vertex_id")
        )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table, including all existing partitions, and return a DataFrame backed by the written files."""
    df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
