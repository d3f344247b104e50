"""Queries over the archived text files `point_lines`, `centroid_lines` and `graph_lines`.

End-to-end jobs restore the archived lines to files and then run exactly as they do from the command line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.text import format_tuple_line
from catchment.jobs import comparison, kmeans, loading, partitioning
from catchment.operators.clustering.lloyd import kmeans_step
from catchment.operators.graph import cuts, labels
from catchment.operators.graph.labels import BREADTH_FIRST, MAX_LABEL, UNREACHED
from catchment.operators.graph.model import Graph
from catchment.operators.graph.roots import first_line_roots
from catchment.plans.scratch import new_output_path
from catchment.sources.adjacency import parse_adjacency
from catchment.sources.archives import restore_file, restore_files
from catchment.sources.lines import (
    filter_valid_lines,
    parse_and_materialize,
    write_lines,
)
from catchment.sources.points import parse_points, write_centroids
from catchment.sources.tables import TableCatalog


def kmeans_step_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one k-means step on the point files, starting from `grid.txt`, and write an ordered centroid file."""
    return kmeans.run_step(
        spark, *_prepare_kmeans_paths(TableCatalog(spark, sf_dir), "grid.txt")
    )


def kmeans_partial_sums_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one k-means step from `grid.txt` by writing partial sums for each point file and merging them."""
    return kmeans.run_partial_sums(
        spark, *_prepare_kmeans_paths(TableCatalog(spark, sf_dir), "grid.txt")
    )


def kmeans_five_steps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five k-means steps on the point files, starting from `grid.txt`, and write centroids as `(x,y)` lines."""
    return kmeans.run_steps(
        spark, *_prepare_kmeans_paths(TableCatalog(spark, sf_dir), "grid.txt"), steps=5
    )


def kmeans_chained_steps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chain three single-step k-means runs from `rough.txt` through files, stopping and resuming after the second."""
    paths = _prepare_kmeans_paths(TableCatalog(spark, sf_dir), "rough.txt")
    kmeans.run_chain(spark, *paths, runs=2)
    return kmeans.run_chain(spark, *paths, runs=3, resume=True).select(
        "out_pos", "x", "y", "n"
    )


def bfs_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run eight checkpointed BFS rounds on the adjacency files and write the partition sizes."""
    folder = new_output_path(spark, "breadth-first")
    graph_path = restore_files(
        TableCatalog(spark, sf_dir).read("graph_lines"), f"{folder}/graph"
    )
    return partitioning.run_breadth_first(
        spark, graph_path, f"{folder}/intermediate", f"{folder}/output"
    )


def max_label_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run six rounds of max-label propagation on the adjacency files and write `(label,size)` lines."""
    folder = new_output_path(spark, "max-label")
    graph_path = restore_files(
        TableCatalog(spark, sf_dir).read("graph_lines"), f"{folder}/graph"
    )
    return partitioning.run_max_label(spark, graph_path, f"{folder}/output")


def split_roots_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the max-label job with eight splits per file and five roots per split to spread partitions more widely."""
    folder = new_output_path(spark, "split-roots")
    graph_path = restore_files(
        TableCatalog(spark, sf_dir).read("graph_lines"), f"{folder}/graph"
    )
    return partitioning.run_max_label(spark, graph_path, f"{folder}/output", splits=8)


def split_count_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return BFS and max-label partition sizes by `method`, with roots selected from two splits per file."""
    folder = new_output_path(spark, "two-splits")
    graph_path = restore_files(
        TableCatalog(spark, sf_dir).read("graph_lines"), f"{folder}/graph"
    )
    bfs_df = partitioning.run_breadth_first(
        spark, graph_path, f"{folder}/intermediate", f"{folder}/bfs", splits=2
    )
    max_label_df = partitioning.run_max_label(
        spark, graph_path, f"{folder}/max-label", splits=2
    )
    return bfs_df.selectExpr("'bfs' AS method", "label", "size").unionByName(
        max_label_df.selectExpr("'max_label' AS method", "label", "size")
    )


def compare_centroid_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write `fine_centroids` before and after one k-means step and report similar, moved, missing or extra ones."""
    tables = TableCatalog(spark, sf_dir)
    folder = new_output_path(spark, "comparison")
    initial_centroids_df = tables.read("fine_centroids")
    write_centroids(
        kmeans_step(tables.points(), initial_centroids_df), f"{folder}/result", order=()
    )
    write_lines(initial_centroids_df, format_tuple_line("x", "y"), f"{folder}/expected")
    return comparison.compare_centroid_files(
        spark,
        f"{folder}/result",
        f"{folder}/expected",
        f"{folder}/report",
        tolerance=0.01,
    )


def bfs_resume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a BFS run after round 4, resume it from its checkpoint, and return the final state of each vertex."""
    lines_df = _read_adjacency_lines(TableCatalog(spark, sf_dir))
    graph = Graph.from_lists(lines_df)
    roots_df = first_line_roots(lines_df, BREADTH_FIRST.roots_per_file)
    folder = new_output_path(spark, "saved-state")
    partitioning.run_checkpointed_rounds(graph, roots_df, folder, rounds=4)
    return partitioning.run_checkpointed_rounds(
        graph, roots_df, folder, BREADTH_FIRST.rounds, resume=True
    )


def load_point_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the point files into a typed table, quarantine invalid lines, and return every line with its status."""
    store = loading.PointStore(spark, new_output_path(spark, "point-store"))
    store.load(
        parse_and_materialize(
            TableCatalog(spark, sf_dir).read("point_lines"), parse_points
        )
    )
    return store.lines()


def load_centroid_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each centroid file as an ordered set, flagging centroids that duplicate an earlier line."""
    folder = new_output_path(spark, "centroid-sets")
    parsed_df = parse_points(TableCatalog(spark, sf_dir).read("centroid_lines"))
    return loading.load_centroid_sets(
        parsed_df, f"{folder}/centroids", f"{folder}/quarantine"
    )


def load_graph_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the adjacency files into a table with one sorted adjacency list per vertex."""
    folder = new_output_path(spark, "adjacency")
    parsed_df = parse_and_materialize(
        TableCatalog(spark, sf_dir).read("graph_lines"), parse_adjacency
    )
    return loading.load_adjacency(
        parsed_df, f"{folder}/adjacency", f"{folder}/quarantine"
    )


def validate_input_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each input file passes strict validation and, if not, its first invalid line."""
    tables = TableCatalog(spark, sf_dir)
    return loading.validate(
        {
            "points": parse_points(tables.read("point_lines")),
            "centroids": parse_points(tables.read("centroid_lines")),
            "graph": parse_adjacency(tables.read("graph_lines")),
        }
    )


def initial_labels_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return initial labels for both graph jobs: the vertex id for roots (a file's first vertices), otherwise null."""
    lines_df = _read_adjacency_lines(TableCatalog(spark, sf_dir))
    vertices_df = Graph.from_lists(lines_df).vertices
    for label_col, rule in (("bfs_label", BREADTH_FIRST), ("max_label", MAX_LABEL)):
        roots_df = labels.root_labels(first_line_roots(lines_df, rule.roots_per_file))
        vertices_df = vertices_df.join(
            roots_df.select("vertex_id", F.col("label").alias(label_col)),
            "vertex_id",
            "left",
        )
    return vertices_df


def partition_quotient_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the quotient graph whose vertices are the BFS partitions of the adjacency files."""
    lines_df = _read_adjacency_lines(TableCatalog(spark, sf_dir))
    return cuts.quotient_graph(
        Graph.from_lists(lines_df).edges,
        partitioning.run_bfs_from_first_lines(lines_df, BREADTH_FIRST),
    )


def partition_methods_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count vertices per (`bfs_label`, `max_label`) pair to show where the two partitioning methods differ."""
    lines_df = _read_adjacency_lines(TableCatalog(spark, sf_dir))
    vertices_df = Graph.from_lists(lines_df).vertices
    for label_col, rule in (("bfs_label", BREADTH_FIRST), ("max_label", MAX_LABEL)):
        reached_df = partitioning.run_bfs_from_first_lines(lines_df, rule)
        vertices_df = vertices_df.join(
            reached_df.select("vertex_id", F.col("label").alias(label_col)),
            "vertex_id",
            "left",
        )
    return (
        vertices_df.fillna(UNREACHED)
        .groupBy("bfs_label", "max_label")
        .agg(F.count("*").alias("n"))
    )


def _prepare_kmeans_paths(
    tables: TableCatalog, centroid_file: str
) -> tuple[str, str, str]:
    """Restore the point files and one centroid file, and return the points, centroids and output paths."""
    folder = new_output_path(tables.spark, "kmeans")
    return (
        restore_files(tables.read("point_lines"), f"{folder}/points"),
        restore_file(tables.read("centroid_lines"), centroid_file, folder),
        f"{folder}/output",
    )


def _read_adjacency_lines(tables: TableCatalog) -> DataFrame:
    return filter_valid_lines(
        parse_and_materialize(tables.read("graph_lines"), parse_adjacency)
    )
