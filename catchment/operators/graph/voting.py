"""Label propagation by majority vote. Votes are aggregated before the shuffle, so hubs do not cause skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph.messages import (
    frontier_condition,
    run_rounds,
    union_with_messages,
)
from catchment.operators.graph.model import Graph
from catchment.plans.joins import ColocatedTable, colocated
from catchment.plans.scratch import materialize


def refine_by_majority(graph: Graph, reached: DataFrame, rounds: int) -> DataFrame:
    """Refine a partitioning, returning each declared vertex with its initial `first_label` and its final `label`.

    In each round, every labelled non-root vertex adopts the most frequent label among itself and its distinct
    neighbours in either direction. Ties are broken in favour of its current label, then the smallest label.
    """
    refined = reached.select("vertex_id", "label")
    with colocated(
        graph.without_loops().undirected().edges, "src", distinct=True
    ) as edges:
        for _ in range(rounds):
            refined = materialize(_majority_round(refined, edges), replacing=refined)
    initial_labels = reached.selectExpr("vertex_id", "label AS first_label")
    return graph.vertices.join(initial_labels, "vertex_id", "left").join(
        refined, "vertex_id", "left"
    )


def _majority_round(state: DataFrame, edges: ColocatedTable) -> DataFrame:
    messages = edges.join(state.withColumnRenamed("vertex_id", "src")).selectExpr(
        "dst", "label", "false"
    )
    vote_counts = (
        state.selectExpr("vertex_id", "label", "true AS own")
        .union(messages)
        .groupBy("vertex_id", "label")
        .agg(F.expr("count(*) AS votes"), F.expr("max(own) AS own"))
    )
    is_root = "own AND label = vertex_id"
    top_label = F.expr(f"max_by(label, struct({is_root}, votes, own, -label)) AS label")
    return (
        vote_counts.groupBy("vertex_id")
        .agg(top_label, F.expr("max(own) AS labelled"))
        .filter("labelled")
        .drop("labelled")
    )


def propagate_categories(
    vertices: DataFrame, edges: DataFrame, rounds: int
) -> DataFrame:
    """Return the `predicted` category, `round_no` and `confidence` for each vertex with a null `category`.

    In each round, an unlabelled vertex is permanently assigned the most frequent category among its distinct
    in-neighbours. Ties go to the first category in code point order. Edges with an undeclared endpoint are ignored.
    """
    categories = vertices.select("vertex_id", "category").distinct()
    initial_state = categories.filter("category IS NOT NULL").selectExpr(
        "*", "0 AS depth", "1D AS confidence"
    )
    with colocated(
        Graph.from_tables(vertices, edges).among_declared().edges, "src", distinct=True
    ) as colocated_edges:
        state = run_rounds(initial_state, colocated_edges, _category_round, rounds)
    predictions = state.selectExpr(
        "vertex_id", "category AS predicted", "depth AS round_no", "confidence"
    )
    return (
        categories.filter("category IS NULL")
        .drop("category")
        .join(predictions, "vertex_id", "left")
    )


def _category_round(
    state: DataFrame, edges: ColocatedTable, round_no: int
) -> DataFrame:
    """Run one voting round. Only the frontier votes, since earlier vertices' out-neighbours are already labelled."""
    candidates = union_with_messages(
        state,
        edges,
        frontier_condition(round_no),
        category=("category", "category"),
        depth=("depth", "depth + 1"),
        confidence=("confidence", "NULL"),
    )
    vote_counts = candidates.groupBy("vertex_id", "category").agg(
        F.expr("min(depth) AS depth"),
        F.expr("max(confidence) AS confidence"),
        F.expr("count(*) AS votes"),
    )
    return vote_counts.groupBy("vertex_id").agg(
        F.expr("min(struct(depth, -votes, category)).category AS category"),
        F.expr("min(depth) AS depth"),
        F.expr("coalesce(max(confidence), max(votes) / sum(votes)) AS confidence"),
    )
