"""Run multiple breadth-first searches of a graph in a single traversal, with one state row per search and vertex.

Each search is identified by its `lane`. Roots and lanes stay in DataFrames, so there is no limit on their number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph.labels import (
    BREADTH_FIRST,
    label_round,
    root_labels,
    propagate_labels,
)
from catchment.operators.graph.messages import run_rounds
from catchment.operators.graph.model import Graph
from catchment.plans.joins import (
    ColocatedTable,
    Salting,
    colocated,
    can_broadcast,
    lookup_join,
    lookup_join_many,
)
from catchment.plans.scratch import materialize

# Number of lanes whose labels are packed into one row for the join with the edges.
_LANES_PER_BUNDLE = 32
# The joined rows compress so well that sizing partitions by shuffle bytes would give a task too many rows to sort.
_CROSSINGS_PER_TASK = 500_000


def compute_root_distances(
    graph: Graph, roots: DataFrame, rounds: int = BREADTH_FIRST.rounds
) -> DataFrame:
    """Compute the shortest distance in `hops` for every (`root_id`, `vertex_id`) pair within `rounds` hops."""
    with colocated(graph.edges, "src") as colocated_edges:
        reached = _traverse(
            root_labels(graph.declared(roots)).withColumn("lane", F.col("label")),
            colocated_edges,
            rounds,
        )
    return reached.selectExpr("label AS root_id", "vertex_id", "depth AS hops")


def compute_tie_break_bounds(
    graph: Graph, roots: DataFrame, rounds: int = BREADTH_FIRST.rounds
) -> DataFrame:
    """Compute bounds on the size of each partition across all tie-breaking rules.

    For each `label`, `at_least` is its size if it loses all ties and `at_most` if it wins them all. `if_smallest` and
    `if_largest` are its sizes when the smallest or largest root id wins. Roots are propagated only along edges that
    increase the depth by one, so each vertex receives only its nearest roots.
    """
    depths = propagate_labels(
        root_labels(graph.declared(roots)), graph.edges, rounds
    ).drop("label")
    endpoint_depths = {
        endpoint: depths.toDF(endpoint, f"{endpoint}_depth")
        for endpoint in ("src", "dst")
    }
    dag_edges = lookup_join_many(
        graph.edges, endpoint_depths, "inner", can_broadcast(depths)
    ).filter("dst_depth = src_depth + 1")
    nearest = compute_root_distances(
        Graph(graph.vertices, materialize(dag_edges.select("src", "dst"))),
        roots,
        rounds,
    )

    root_bounds = nearest.groupBy("vertex_id").agg(
        F.min("root_id").alias("smallest"), F.max("root_id").alias("largest")
    )
    return (
        lookup_join(nearest, root_bounds, "vertex_id", small=False)
        .groupBy(F.col("root_id").alias("label"))
        .agg(
            F.expr("count_if(smallest = largest) AS at_least"),
            F.expr("count(*) AS at_most"),
            F.expr("count_if(root_id = smallest) AS if_smallest"),
            F.expr("count_if(root_id = largest) AS if_largest"),
        )
    )


def compare_root_sets(
    graph: Graph, root_sets: DataFrame, rounds: int = BREADTH_FIRST.rounds
) -> DataFrame:
    """Compute the coverage, balance and edge cut of the partitioning produced by each `set_name` in `root_sets`.

    Vertex counts include only declared vertices. Sets with no valid roots still appear in the result.
    """
    vertices = materialize(graph.vertices)
    lanes = materialize(
        root_sets.select("set_name")
        .distinct()
        .withColumn("lane", F.monotonically_increasing_id())
    )
    valid_roots = root_sets.join(vertices, "vertex_id", "left_semi").join(
        lanes, "set_name"
    )
    seeds = valid_roots.selectExpr(
        "vertex_id", "vertex_id AS label", "0 AS depth", "lane"
    ).distinct()
    with colocated(graph.edges, "src") as colocated_edges:
        reached = _traverse(seeds, colocated_edges, rounds)
        cut_counts = materialize(
            _count_cut_edges(reached, graph.edges, colocated_edges)
        )
    coverage = (
        reached.join(vertices, "vertex_id", "left_semi")
        .groupBy("lane", "label")
        .agg(F.count("*").alias("size"), F.sum("depth").alias("hops"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("roots"),
            F.sum("size").alias("reached"),
            F.max("size").alias("largest"),
            F.expr("sum(hops) / sum(size) AS mean_depth"),
        )
    )
    report = lanes.join(coverage, "lane", "left").join(cut_counts, "lane", "left")
    report = report.fillna(0, ["roots", "reached", "largest", "cut_edges"])
    unreached_expr = f"{vertices.count()} - reached AS unreached"
    return report.selectExpr(
        "set_name",
        "roots",
        "reached",
        unreached_expr,
        "largest",
        "mean_depth",
        "cut_edges",
    )


def _traverse(seeds: DataFrame, edges: ColocatedTable, rounds: int) -> DataFrame:
    """Return the materialized `label` and `depth` of every `vertex_id` reached from the seeds of each `lane`."""

    def run_round(
        state: DataFrame, colocated_edges: ColocatedTable, round_no: int
    ) -> DataFrame:
        return label_round(state, colocated_edges, round_no, apart_by=["lane"])

    return run_rounds(seeds, edges, run_round, rounds)


def _count_cut_edges(
    reached: DataFrame, edges: DataFrame, colocated_edges: ColocatedTable | None = None
) -> DataFrame:
    """Count `cut_edges` per `lane`, processing each edge once per bundle of lanes that reaches its source.

    Every edge into a reached vertex is initially counted as cut. Each edge from a reached vertex then subtracts one if
    both endpoints have the same label, or adds one if its destination is unreached. Pass `colocated_edges`, the same
    edges colocated by `src`, to avoid a shuffle.
    """
    grouped = reached.groupBy(
        "vertex_id", F.expr(f"lane DIV {_LANES_PER_BUNDLE}").alias("bundle")
    )
    bundles = materialize(
        grouped.agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((lane, label)))) AS labels"
            )
        )
    )
    src_labels = bundles.toDF("src", "bundle", "labels")
    dst_labels = bundles.toDF("dst", "bundle", "far_labels")
    use_broadcast = can_broadcast(reached)
    salting = Salting("dst", None) if use_broadcast else Salting.detect(edges, "dst")
    labelled_edges = salting.split(
        lookup_join(edges, src_labels, "src", small=use_broadcast)
        if use_broadcast or colocated_edges is None
        else colocated_edges.join(src_labels)
    )
    if not use_broadcast:
        num_partitions = (
            edges.count()
            * bundles.select("bundle").distinct().count()
            // _CROSSINGS_PER_TASK
            + 1
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        labelled_edges = labelled_edges.repartition(
            max(num_partitions, parallelism), *salting.keys, "bundle"
        )
    adjustments = (
        labelled_edges.join(
            F.broadcast(dst_labels) if use_broadcast else salting.repeat(dst_labels),
            [*salting.keys, "bundle"],
            "left",
        )
        .selectExpr("explode(labels) AS (lane, label)", "far_labels")
        .selectExpr(
            "lane",
            "coalesce(-bigint(try_element_at(far_labels, lane) = label), 1) AS count",
        )
    )
    in_degrees = edges.groupBy("dst").count()
    incoming_counts = in_degrees.join(dst_labels, "dst").selectExpr(
        "explode(map_keys(far_labels)) AS lane", "count"
    )
    return (
        adjustments.unionByName(incoming_counts)
        .groupBy("lane")
        .agg(F.sum("count").alias("cut_edges"))
    )
