"""Graph partitioning by label propagation from roots (multi-source BFS), one hop per round.

In round r, the frontier (the vertices labelled in round r - 1) sends its labels to its out-neighbours. An
unlabelled vertex takes the best label it receives and never changes it, so earlier vertices need not send again.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph.messages import (
    ROUNDS_PER_CHECKPOINT,
    frontier_condition,
    run_rounds,
    union_with_messages,
)
from catchment.operators.graph.model import Graph
from catchment.plans.joins import ColocatedTable, colocated, lookup_join
from catchment.plans.scratch import materialize

_log = logging.getLogger(__name__)

# Sentinel for "no label" wherever the label is a grouping key.
UNREACHED = -1


@dataclass(frozen=True)
class Rule:
    """Configuration for label propagation.

    `tie_break` is `min` or `max`, the aggregate that chooses among labels received in the same round. If `rounds`
    is None, propagation runs until convergence. `adopts_undeclared` controls whether undeclared ids receive and
    forward labels or are ignored. `roots_per_file` applies when roots are read from the first lines of files.
    """

    tie_break: str
    rounds: int | None
    adopts_undeclared: bool
    roots_per_file: int

    def usable_edges(self, graph: Graph) -> DataFrame:
        """Return the edges that labels may propagate along."""
        return graph.edges if self.adopts_undeclared else graph.among_declared().edges


BREADTH_FIRST = Rule(
    tie_break="min", rounds=8, adopts_undeclared=True, roots_per_file=10
)
MAX_LABEL = Rule(tie_break="max", rounds=6, adopts_undeclared=False, roots_per_file=5)


def root_labels(roots: DataFrame) -> DataFrame:
    """Label each root with its own id at depth 0. Negative ids fail the job, as they could collide with `UNREACHED`."""
    label_expr = (
        "if(vertex_id < 0, raise_error('root ids must not be negative'), vertex_id)"
    )
    return roots.selectExpr("vertex_id", f"{label_expr} AS label", "0 AS depth")


def with_unreached(graph: Graph, reached: DataFrame) -> DataFrame:
    """Add the declared vertices missing from a state, with null label and depth."""
    return graph.vertices.join(reached, "vertex_id", "full")


def initial_labels(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return the state before round 1, in which only declared roots are labelled, each with its own id."""
    return with_unreached(graph, root_labels(graph.declared(roots)))


def advance(
    graph: Graph, state: DataFrame, round_no: int, rule: Rule = BREADTH_FIRST
) -> DataFrame:
    """Run one round and return the materialized state, for stepping through a partitioning manually."""
    with colocated(rule.usable_edges(graph), "src") as edges:
        return materialize(run_frontier_round(state, edges, round_no, rule.tie_break))


def label_round(
    state: DataFrame,
    edges: ColocatedTable,
    round_no: int,
    tie_break: str = "min",
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Return the state after round `round_no`, with a new row for any id that receives its first message.

    The state is read only once, so rounds can be chained. Rows that differ in `apart_by` belong to separate searches.
    """
    candidates = union_with_messages(
        state,
        edges,
        frontier_condition(round_no),
        held=("label", "NULL"),
        offered=("NULL", "label"),
        depth=("depth", "depth + 1"),
        **{name: (name, name) for name in apart_by},
    )
    return _resolve_labels(candidates, tie_break, apart_by)


def run_frontier_round(
    state: DataFrame, edges: ColocatedTable, round_no: int, tie_break: str = "min"
) -> DataFrame:
    """Run a round like `label_round`, but join only the frontier to the edges.

    Expects a materialized state, which is cheap to read twice.
    """
    frontier = state.filter(frontier_condition(round_no)).withColumnRenamed(
        "vertex_id", "src"
    )
    messages = edges.join(frontier).selectExpr(
        "dst AS vertex_id", "label AS offered", "depth + 1 AS depth"
    )
    return _resolve_labels(
        state.withColumnRenamed("label", "held").unionByName(
            messages, allowMissingColumns=True
        ),
        tie_break,
    )


def _resolve_labels(
    candidates: DataFrame, tie_break: str, apart_by: Sequence[str] = ()
) -> DataFrame:
    return candidates.groupBy("vertex_id", *apart_by).agg(
        F.expr(f"coalesce(min(held), {tie_break}(offered)) AS label"),
        F.expr("min(depth) AS depth"),
    )


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, rounds: int | None, tie_break: str = "min"
) -> DataFrame:
    """Return the materialized state of every id within `rounds` hops of `seeds`, a state at depth 0.

    Long runs are split into checkpoint intervals. After each, labelled vertices and their in-edges are pruned from
    the working set, so the many rounds spent on a few long paths do not process the whole graph.
    """
    round_fn = partial(label_round, tie_break=tie_break)
    finalized_states = []
    remaining_edges = None
    rounds_done = 0
    while True:
        last_round = (
            rounds_done + ROUNDS_PER_CHECKPOINT
            if rounds is None
            else min(rounds_done + ROUNDS_PER_CHECKPOINT, rounds)
        )
        with colocated(edges, "src") as edges_by_src:
            state = run_rounds(
                seeds, edges_by_src, round_fn, last_round, first_round=rounds_done + 1
            )
        seeds = state.filter(f"depth = {last_round}")
        rounds_done = last_round
        _log.info("labels have spread for %d hops", rounds_done)
        if rounds_done == rounds or seeds.isEmpty():
            return (
                materialize(reduce(DataFrame.unionByName, finalized_states, state))
                if finalized_states
                else state
            )
        finalized_states.append(state.filter(f"depth < {last_round}"))
        pruned_edges = lookup_join(
            edges, state.selectExpr("vertex_id AS dst"), "dst", "left_anti"
        )
        edges = remaining_edges = materialize(pruned_edges, replacing=remaining_edges)


def reach(graph: Graph, roots: DataFrame, rule: Rule = BREADTH_FIRST) -> DataFrame:
    """Return the materialized state of the vertices that receive a label. Undeclared roots are ignored."""
    return propagate_labels(
        root_labels(graph.declared(roots)),
        rule.usable_edges(graph),
        rule.rounds,
        rule.tie_break,
    )


def partition(graph: Graph, roots: DataFrame, rule: Rule = BREADTH_FIRST) -> DataFrame:
    """Partition the graph and return the state of every declared or labelled id."""
    return with_unreached(graph, reach(graph, roots, rule))


def partition_sizes(state: DataFrame) -> DataFrame:
    """Return the `size` of each `label`, including roots. Unlabelled vertices are counted under -1."""
    return (
        state.fillna(UNREACHED, "label")
        .groupBy("label")
        .agg(F.count("*").alias("size"))
    )


def compute_first_round_messages(graph: Graph, roots: DataFrame) -> DataFrame:
    """Summarize the messages each id receives in round 1 (one per edge) and its resulting label under each rule."""
    roots = materialize(graph.declared(roots))
    message_stats = (
        lookup_join(graph.edges, roots.toDF("src"), "src", "left_semi")
        .groupBy(F.col("dst").alias("vertex_id"))
        .agg(
            F.count("*").alias("offers"),
            F.min("src").alias("smallest_offer"),
            F.max("src").alias("largest_offer"),
        )
    )
    initial_state = with_unreached(graph, root_labels(roots)).withColumn(
        "declared", F.lit(True)
    )
    return initial_state.join(message_stats, "vertex_id", "full").selectExpr(
        "vertex_id",
        "coalesce(offers, 0) AS offers",
        "smallest_offer",
        "largest_offer",
        "coalesce(label, smallest_offer) AS bfs_label",
        "coalesce(label, if(declared, largest_offer, NULL)) AS max_label",
    )
