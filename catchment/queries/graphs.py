"""Queries over the graph tables `graph_vertices`, `graph_edges`, `graph_roots` and `edge_changes`.

Unless stated otherwise, queries partition the graph with eight rounds of breadth-first search (BFS) from the
`main` root set.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from catchment.jobs import partitioning
from catchment.jobs.edge_store import EdgeStore
from catchment.operators.graph import (
    balanced,
    changes,
    components,
    cuts,
    labels,
    neighbourhoods,
    paths,
    roots,
    side_by_side,
    voting,
)
from catchment.operators.graph.labels import BREADTH_FIRST, MAX_LABEL
from catchment.operators.graph.model import Graph, compute_degree_profile
from catchment.plans.scratch import materialize, new_output_path
from catchment.sources.adjacency import write_adjacency
from catchment.sources.tables import TableCatalog, save_table


def one_label_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first-round messages from the `wide` roots and the resulting BFS and max-label assignments."""
    return labels.compute_first_round_messages(
        *_load_graph_and_roots(spark, sf_dir, "wide")
    )


def bfs_vertex_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each vertex's nearest root within eight hops and its distance from that root."""
    return save_table(
        labels.partition(*_load_graph_and_roots(spark, sf_dir), BREADTH_FIRST),
        new_output_path(spark, "assignment"),
    )


def max_label_vertex_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each declared vertex's label after six rounds of max-label propagation."""
    return save_table(
        labels.partition(*_load_graph_and_roots(spark, sf_dir), MAX_LABEL),
        new_output_path(spark, "assignment"),
    )


def bfs_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the vertices in each partition, with unreached vertices under label -1."""
    return labels.partition_sizes(
        labels.partition(*_load_graph_and_roots(spark, sf_dir), BREADTH_FIRST)
    )


def max_label_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition sizes after max-label propagation."""
    return labels.partition_sizes(
        labels.partition(*_load_graph_and_roots(spark, sf_dir), MAX_LABEL)
    )


def bfs_until_exhausted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the graph without a round limit, so every reachable vertex is assigned to a root."""
    return labels.partition(
        *_load_graph_and_roots(spark, sf_dir), replace(BREADTH_FIRST, rounds=None)
    )


def bfs_undirected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the graph with edges treated as undirected, so vertices with no incoming edges can be reached."""
    graph, roots_df = _load_graph_and_roots(spark, sf_dir)
    return labels.partition(graph.undirected(), roots_df)


def bfs_round_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count newly labelled vertices and messages sent per partition and round."""
    return paths.compute_round_progress(*_load_and_partition_graph(spark, sf_dir))


def bfs_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a shortest path to each labelled vertex from its root, to explain its assignment."""
    return paths.find_shortest_paths(*_load_graph_and_roots(spark, sf_dir))


def root_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each vertex's hop distance from every root within eight hops, not just the nearest."""
    return side_by_side.compute_root_distances(*_load_graph_and_roots(spark, sf_dir))


def bfs_tie_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each partition's min and max size over all tie-break orders, for validating other systems' results."""
    return side_by_side.compute_tie_break_bounds(*_load_graph_and_roots(spark, sf_dir))


def random_roots_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the state of every declared vertex, using a reproducible random sample of ten vertices as roots."""
    graph = TableCatalog(spark, sf_dir).graph()
    return graph.vertices.join(
        labels.reach(graph, roots.random_roots(graph, 10)), "vertex_id", "left"
    )


def top_degree_roots_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition sizes, using the ten vertices with the most distinct out-neighbours as roots."""
    graph = TableCatalog(spark, sf_dir).graph()
    roots_df = materialize(roots.top_degree_roots(graph, 10))
    sizes_df = labels.partition_sizes(labels.partition(graph, roots_df))
    return sizes_df.join(roots_df.toDF("label", "root_degree"), "label", "left")


def compare_root_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare root sets by coverage, largest partition, mean depth and cut edges."""
    tables = TableCatalog(spark, sf_dir)
    return side_by_side.compare_root_sets(tables.graph(), tables.read("graph_roots"))


def cover_unreached_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete the partitioning by assigning each connected component of unreached vertices to its own partition."""
    return components.label_unreached(*_load_and_partition_graph(spark, sf_dir))


def component_root_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the roots in each connected component. Components without a root are never labelled."""
    return components.root_coverage(*_load_graph_and_roots(spark, sf_dir))


def refine_partition_by_majority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition assignments before and after three rounds of majority voting among neighbours."""
    return voting.refine_by_majority(
        *_load_and_partition_graph(spark, sf_dir), rounds=3
    )


def balanced_graph_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the graph into 16 partitions with a small edge cut, each at most 10% above the mean vertex count."""
    return balanced.balanced_partition(
        TableCatalog(spark, sf_dir).graph(), parts=16, slack=1.1
    )


def vertex_category_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict missing vertex categories by propagating manually assigned labels along edges for six rounds."""
    tables = TableCatalog(spark, sf_dir)
    return voting.propagate_categories(
        tables.read("graph_vertices"), tables.read("graph_edges"), rounds=6
    )


def graph_degree_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile degrees, duplicate edges, self-loops and undeclared ids as a data quality check before partitioning."""
    return compute_degree_profile(TableCatalog(spark, sf_dir).graph())


def approx_vertex_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many ids each vertex reaches within three hops. Vertices with high reach make good roots."""
    return neighbourhoods.approximate_reach(TableCatalog(spark, sf_dir).graph(), hops=3)


def approx_hop_plot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of vertex pairs within 0 to 8 hops. Once the curve flattens, more rounds add little."""
    return neighbourhoods.compute_hop_plot(TableCatalog(spark, sf_dir).graph(), hops=8)


def partition_edge_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size, internal and cut edge counts, and modularity of each partition."""
    return cuts.edge_cut(*_load_and_partition_graph(spark, sf_dir))


def partition_halo_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each partition's halo vertices: external vertices it links to, which its worker must replicate."""
    graph, reached_df = _load_and_partition_graph(spark, sf_dir)
    return cuts.halo_vertices(graph.edges, reached_df)


def export_adjacency_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the graph as adjacency files with one line per vertex, then read the lines back."""
    return _export_and_read_lines(TableCatalog(spark, sf_dir).graph().adjacency())


def export_short_adjacency_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `export_adjacency_files`, but split high-degree vertices across lines of at most 100 neighbours."""
    return _export_and_read_lines(
        TableCatalog(spark, sf_dir).graph().adjacency(longest=100)
    )


def export_graph_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one folder per partition, containing its vertices numbered from 0 and their adjacency lists."""
    return partitioning.export_by_partition(
        *_load_and_partition_graph(spark, sf_dir), new_output_path(spark, "partitions")
    )


def merge_edge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the graph's edges, merge in the change feed of inserts and deletes, and return the current edges."""
    tables = TableCatalog(spark, sf_dir)
    store = EdgeStore(
        spark, new_output_path(spark, "edge-store"), tables.read("graph_edges")
    )
    store.merge(tables.read("edge_changes"), batch=1)
    return store.edges()


def repartition_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the stored assignments after applying edge changes, and return the reassigned declared vertices."""
    graph, roots_df = _load_graph_and_roots(spark, sf_dir)
    updated_graph = replace(
        graph,
        edges=changes.apply_changes(
            graph.edges, TableCatalog(spark, sf_dir).read("edge_changes")
        ),
    )
    before_df, after_df = (
        graph.vertices.join(labels.reach(g, roots_df), "vertex_id", "left")
        for g in (graph, updated_graph)
    )
    store = partitioning.StoredAssignment(spark, new_output_path(spark, "assignment"))
    store.upsert(before_df, batch=0)
    return store.update_to(after_df, batch=1)


def _load_graph_and_roots(
    spark: SparkSession, sf_dir: str, set_name: str = "main"
) -> tuple[Graph, DataFrame]:
    tables = TableCatalog(spark, sf_dir)
    return tables.graph(), tables.root_list(set_name)


def _load_and_partition_graph(
    spark: SparkSession, sf_dir: str
) -> tuple[Graph, DataFrame]:
    graph, roots_df = _load_graph_and_roots(spark, sf_dir)
    return graph, labels.reach(graph, roots_df)


def _export_and_read_lines(adjacency_df: DataFrame) -> DataFrame:
    spark = adjacency_df.sparkSession
    path = new_output_path(spark, "adjacency-files")
    write_adjacency(adjacency_df, path)
    return spark.read.text(path).selectExpr(
        "bigint(substring_index(value, ',', 1)) AS vertex_id", "value AS out_line"
    )
