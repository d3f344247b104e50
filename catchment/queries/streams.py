"""Queries that backfill a streaming job from a stored feed and return its final table.

The feed is replayed in several batches, and the job is stopped and restarted from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.graph import labels
from catchment.plans.scratch import new_output_path
from catchment.queries.training import CLOUD_CELL_SIDE
from catchment.sources.archives import restore_file
from catchment.sources.points import read_centroids
from catchment.sources.tables import TableCatalog, save_table
from catchment.streaming.feeds import backfill_from_files, backfill_from_table
from catchment.streaming.graphs import (
    AdjacencyUpsertJob,
    NearestRootJob,
    PartitionTrafficJob,
)
from catchment.streaming.models import DecayingKMeansJob, EvolvingClustersJob
from catchment.streaming.points import (
    FileClusterMeansJob,
    HourlyClusterStatsJob,
    PointAssignmentJob,
)
from catchment.streaming.transitions import ClusterTransitionJob


def stream_point_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean of each `rough.txt` cluster, republished whenever point files arrive."""
    tables = TableCatalog(spark, sf_dir)
    output_dir = new_output_path(spark, "file-means")
    centroid_file = restore_file(tables.read("centroid_lines"), "rough.txt", output_dir)
    job = FileClusterMeansJob(
        spark,
        output_dir,
        read_centroids(spark, centroid_file, f"{output_dir}/centroid-quarantine"),
    )
    return backfill_from_files(job, tables.read("point_lines"))


def stream_assign_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the points and assign each to its nearest `grid` centroid."""
    tables = TableCatalog(spark, sf_dir)
    job = PointAssignmentJob(
        spark, new_output_path(spark, "assignments"), tables.centroids("grid")
    )
    return backfill_from_table(job, tables.read("point_feed"))


def stream_cluster_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, mean and late-arrival count of each `rough` cluster per event-time hour."""
    tables = TableCatalog(spark, sf_dir)
    job = HourlyClusterStatsJob(
        spark, new_output_path(spark, "hourly"), tables.centroids("rough")
    )
    return backfill_from_table(job, tables.read("point_feed"))


def stream_kmeans_decay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the `grid` centroids after daily streaming k-means updates with a decay factor of 0.5."""
    tables = TableCatalog(spark, sf_dir)
    job = DecayingKMeansJob(
        spark, new_output_path(spark, "decaying"), tables.centroids("grid"), decay=0.5
    )
    return backfill_from_table(job, tables.read("point_feed"))


def stream_cluster_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences and distinct sources of each transition between `rough` clusters."""
    tables = TableCatalog(spark, sf_dir)
    job = ClusterTransitionJob(
        spark, new_output_path(spark, "transitions"), tables.centroids("rough")
    )
    return backfill_from_table(job, tables.read("point_feed"))


def stream_evolving_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and status (active, merged or retired) of every cluster the stream has created."""
    job = EvolvingClustersJob(spark, new_output_path(spark, "evolving"))
    return backfill_from_table(job, TableCatalog(spark, sf_dir).read("point_feed"))


def stream_shifting_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the many evolving clusters in `shifting_feed`, which drift, pause, merge and split.

    Redelivered points are not deduplicated.
    """
    output_dir = new_output_path(spark, "shifting")
    job = EvolvingClustersJob(
        spark, output_dir, CLOUD_CELL_SIDE, half_life_days=1.0, arrival="delivered_at"
    )
    return backfill_from_table(
        job, TableCatalog(spark, sf_dir).read("shifting_feed"), arrival="delivered_at"
    )


def stream_adjacency_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's current adjacency list, upserted from the stream of edge changes."""
    tables = TableCatalog(spark, sf_dir)
    job = AdjacencyUpsertJob(
        spark, new_output_path(spark, "adjacency"), tables.read("graph_edges")
    )
    return backfill_from_table(job, tables.read("edge_changes"))


def stream_partition_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily edge additions and removals within and between the BFS partitions of the `main` roots."""
    tables = TableCatalog(spark, sf_dir)
    vertex_labels = save_table(
        labels.reach(tables.graph(), tables.root_list("main")),
        new_output_path(spark, "assignment"),
    )
    return backfill_from_table(
        PartitionTrafficJob(spark, new_output_path(spark, "traffic"), vertex_labels),
        tables.read("edge_changes"),
    )


def stream_bfs_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's nearest `main` root, updated incrementally as new edges create shorter paths."""
    tables = TableCatalog(spark, sf_dir)
    job = NearestRootJob(
        spark,
        new_output_path(spark, "nearest-roots"),
        tables.graph(),
        tables.root_list("main"),
    )
    return backfill_from_table(job, tables.read("edge_changes"))
