"""Diagnostics for label assignment: shortest paths and per-round partition growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph.labels import BREADTH_FIRST, root_labels
from catchment.operators.graph.messages import (
    frontier_condition,
    run_rounds,
    union_with_messages,
)
from catchment.operators.graph.model import Graph
from catchment.plans.joins import ColocatedTable, colocated


def find_shortest_paths(
    graph: Graph, roots: DataFrame, rounds: int = BREADTH_FIRST.rounds
) -> DataFrame:
    """Return the BFS state of each reached vertex, with its `parent` and the full path (`route`) from its root.

    The parent is the predecessor with the smallest id that is one hop closer to the same root. It is null for roots.
    """
    initial_state = root_labels(graph.declared(roots)).selectExpr(
        "*", "bigint(NULL) AS parent", "array(vertex_id) AS route"
    )
    with colocated(graph.edges, "src") as edges:
        return run_rounds(initial_state, edges, _shortest_path_round, rounds).select(
            *initial_state.columns
        )


def _shortest_path_round(
    state: DataFrame, edges: ColocatedTable, round_no: int
) -> DataFrame:
    candidates = union_with_messages(
        state,
        edges,
        frontier_condition(round_no),
        depth=("depth", "depth + 1"),
        label=("label", "label"),
        parent=("parent", "holder.src"),
        route=("route", "array_append(route, edge.dst)"),
    )
    best = candidates.groupBy("vertex_id").agg(
        F.expr("min(struct(depth, label, parent, route)) AS best")
    )
    return best.selectExpr("vertex_id", "best.*")


def compute_round_progress(
    graph: Graph, reached: DataFrame, rounds: int = BREADTH_FIRST.rounds
) -> DataFrame:
    """Compute the vertices `gained`, cumulative `size` and messages sent (`offers`) per `label` and `round_no`."""
    out_degrees = graph.edges.groupBy(F.col("src").alias("vertex_id")).agg(
        F.count("*").alias("sent")
    )
    layers = (
        reached.join(out_degrees, "vertex_id", "left")
        .groupBy("label", "depth")
        .agg(F.count("*").alias("members"), F.expr("coalesce(sum(sent), 0) AS sent"))
    )
    return (
        layers.withColumn("round_no", F.expr(f"explode(sequence(depth, {rounds}))"))
        .groupBy("label", "round_no")
        .agg(
            F.expr("sum(if(depth = round_no, members, 0)) AS gained"),
            F.expr("sum(members) AS size"),
            F.expr("sum(if(depth = round_no - 1, sent, 0)) AS offers"),
        )
    )
