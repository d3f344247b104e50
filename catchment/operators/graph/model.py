"""A directed graph as two DataFrames, and conversions between edges and adjacency lists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.plans.joins import can_broadcast, lookup_join, lookup_join_many
from catchment.plans.ordering import with_rank_in_group
from catchment.plans.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A directed graph backed by vertex and edge DataFrames.

    `vertices` has one row per declared `vertex_id`, and ids are non-negative. `edges` has non-null `src` and `dst`,
    and may contain duplicates, self-loops or undeclared ids.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(cls, vertices: DataFrame, edges: DataFrame) -> "Graph":
        """Build a graph from raw tables, deduplicating vertices and dropping edges with a null endpoint."""
        return cls(vertices.select("vertex_id").distinct(), drop_null_edges(edges))

    @classmethod
    def from_lists(cls, adjacency_lists: DataFrame) -> "Graph":
        """Build a graph from rows of `vertex_id` and `adjacent`, merging rows for the same vertex."""
        edges = adjacency_lists.selectExpr(
            "vertex_id AS src", "explode(adjacent) AS dst"
        )
        return cls(adjacency_lists.select("vertex_id").distinct(), edges)

    def declared(self, ids: DataFrame) -> DataFrame:
        """Return the distinct values of `ids.vertex_id` that are vertices of this graph."""
        return self.vertices.join(ids, "vertex_id", "left_semi")

    def all_ids(self) -> DataFrame:
        """Return every `vertex_id` that is declared or is an edge endpoint, with a `declared` flag."""
        endpoints = self.edges.selectExpr(
            "explode(array(src, dst)) AS vertex_id", "false AS declared"
        )
        ids = endpoints.unionByName(self.vertices.withColumn("declared", F.lit(True)))
        return ids.groupBy("vertex_id").agg(F.max("declared").alias("declared"))

    def undirected(self) -> "Graph":
        """Return the graph with every edge in both directions."""
        return Graph(self.vertices, symmetrize_edges(self.edges))

    def without_loops(self) -> "Graph":
        """Return the graph without self-loops."""
        return Graph(self.vertices, self.edges.filter("src <> dst"))

    def among_declared(self) -> "Graph":
        """Return the graph without edges that have an undeclared endpoint."""
        vertices = materialize(self.vertices)
        use_broadcast = can_broadcast(vertices)
        lookups = {endpoint: vertices.toDF(endpoint) for endpoint in ("src", "dst")}
        edges = lookup_join_many(
            self.edges, lookups, "left_semi", use_broadcast
        ).select("src", "dst")
        # Broadcast semi-joins are cheap to recompute on every use; shuffle joins are not, so materialize those.
        return Graph(vertices, edges if use_broadcast else materialize(edges))

    def adjacency(self, longest: int | None = None) -> DataFrame:
        """Return `vertex_id` and its sorted out-neighbours (`adjacent`) for every declared id and edge source.

        A high-degree vertex's list is sorted in slices, but the result is a single value and must fit in one task.
        If `longest` is set, the list is instead split across rows of at most that many neighbours.
        """
        padded_edges = self.edges.unionByName(
            self.vertices.selectExpr("vertex_id AS src", "NULL AS dst")
        )
        slices = build_adjacency_slices(
            padded_edges.withColumnRenamed("src", "vertex_id"), "vertex_id", longest
        )
        return (
            concat_slices(slices, "vertex_id")
            if longest is None
            else slices.drop("slice")
        )


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Select `src` and `dst`, dropping rows where either is null."""
    return edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def build_adjacency_slices(
    edges: DataFrame, key: str, longest: int | None = None
) -> DataFrame:
    """Collect each key's `dst` values in ascending order into `adjacent` arrays, numbered by `slice` from 0.

    `longest` (by default the `hotKeyRows` limit) caps both the array length and the values of one key that a task
    processes. A null `dst` adds no element but ensures that its key has a slice.
    """
    longest = longest or settings.HOT_KEY_ROWS.of(edges.sparkSession)
    hot_keys = materialize(
        edges.groupBy(key)
        .agg(F.count("dst").alias("size"))
        .filter(F.col("size") > longest)
        .select(key)
    )
    sliced_edges = edges.selectExpr(key, "dst", "0L AS slice")
    if not hot_keys.isEmpty():
        ranked = with_rank_in_group(
            lookup_join(sliced_edges.dropna(subset="dst"), hot_keys, key, "left_semi"),
            key,
            ["dst"],
            "rank",
        )
        hot_key_edges = ranked.selectExpr(key, "dst", f"rank DIV {longest} AS slice")
        sliced_edges = lookup_join(
            sliced_edges, hot_keys, key, "left_anti"
        ).unionByName(hot_key_edges)
    return sliced_edges.groupBy(key, "slice").agg(
        F.sort_array(F.collect_list("dst")).alias("adjacent")
    )


def concat_slices(
    slices: DataFrame, key: str, *agg_exprs: Column, order: str = "slice"
) -> DataFrame:
    """Concatenate each key's slices in order into one `adjacent` array, for consumers that need one row per vertex."""
    ordered_slices = F.sort_array(F.collect_list(F.struct(order, "adjacent")))
    return slices.groupBy(key).agg(
        F.flatten(ordered_slices["adjacent"]).alias("adjacent"), *agg_exprs
    )


def merge_adjacency(adjacency_lists: DataFrame) -> DataFrame:
    """Merge each vertex's lists with `build_adjacency_slices`, keeping duplicates. Slice 0 has the `line_count`."""
    slices = build_adjacency_slices(
        adjacency_lists.selectExpr("vertex_id", "explode_outer(adjacent) AS dst"),
        "vertex_id",
    )
    line_counts = adjacency_lists.groupBy("vertex_id").agg(
        F.expr("min(0L) AS slice"), F.count("*").alias("line_count")
    )
    return slices.join(line_counts, ["vertex_id", "slice"], "left")


def compute_degree_profile(graph: Graph) -> DataFrame:
    """Count edges and distinct neighbours in each direction, plus self-loops, for every declared or undeclared id.

    A vertex does not count as its own neighbour.
    """
    count_cols = ["out_edges", "in_edges", "out_degree", "in_degree", "self_loops"]
    pair_counts = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    endpoint_counts = pair_counts.selectExpr(
        "*", "bigint(src <> dst) AS other", "if(src = dst, copies, 0L) AS loops"
    ).selectExpr(
        f"""stack(2, src, false, copies, 0L, other, 0L, loops,
                     dst, false, 0L, copies, 0L, other, 0L) AS (vertex_id, declared, {", ".join(count_cols)})"""
    )
    declared = graph.vertices.selectExpr(
        "vertex_id", "true AS declared", *(f"0L AS {name}" for name in count_cols)
    )
    return (
        endpoint_counts.unionByName(declared)
        .groupBy("vertex_id")
        .agg(
            F.max("declared").alias("declared"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
