"""K-means clustering and root-based graph partitioning on Spark DataFrames."""

from catchment.operators.clustering.centroids import assign_nearest
from catchment.operators.clustering.lloyd import (
    cluster_means,
    cluster_sums,
    fit,
    kmeans,
    kmeans_step,
    merge_sums,
)
from catchment.operators.graph.labels import (
    BREADTH_FIRST,
    MAX_LABEL,
    Rule,
    advance,
    initial_labels,
    partition,
    partition_sizes,
)
from catchment.operators.graph.model import Graph
from catchment.operators.graph.roots import (
    first_line_roots,
    random_roots,
    top_degree_roots,
)
from catchment.sources.adjacency import read_adjacency, write_adjacency
from catchment.sources.points import read_centroids, read_points, write_centroids

__all__ = [
    "BREADTH_FIRST",
    "MAX_LABEL",
    "Graph",
    "Rule",
    "advance",
    "assign_nearest",
    "cluster_means",
    "cluster_sums",
    "first_line_roots",
    "fit",
    "initial_labels",
    "kmeans",
    "kmeans_step",
    "merge_sums",
    "partition",
    "partition_sizes",
    "random_roots",
    "read_adjacency",
    "read_centroids",
    "read_points",
    "top_degree_roots",
    "write_adjacency",
    "write_centroids",
]
