"""Iterative message passing along edges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.plans.joins import ColocatedTable
from catchment.plans.scratch import materialize
from catchment.session import reuse_compiled_code

# Takes the state, the edges and the round number, and returns the next state.
RoundFunction = Callable[[DataFrame, ColocatedTable, int], DataFrame]

# Rounds chained into one Spark query before the state is materialized, which bounds recomputation after a failure.
ROUNDS_PER_CHECKPOINT = 8


def union_with_messages(
    state: DataFrame,
    edges: ColocatedTable,
    sender_condition: str,
    **columns: tuple[str, str],
) -> DataFrame:
    """Return the state rows plus one message per out-edge of each sender, keyed by the receiving `vertex_id`.

    `edges` is colocated by `src`, and `sender_condition` is a SQL predicate on the state. Each keyword argument
    maps an output column to two expressions over the state: the value a vertex keeps and the value it sends.
    A sender's state row may be duplicated, so aggregate the kept values with `min` or `max`.

    The state appears in the plan only once. Rounds can therefore be chained without the plan doubling each
    time, and each costs a single shuffle of partially aggregated messages, with no shuffle of the edges.
    """
    salted_state = edges.salting.repeat(
        state.withColumnRenamed("vertex_id", "src")
    ).alias("holder")
    join_condition = " AND ".join(
        [
            *(f"holder.{key} = edge.{key}" for key in edges.salting.keys),
            f"({sender_condition})",
        ]
    )
    column_exprs = {"vertex_id": ("holder.src", "edge.dst"), **columns}
    return (
        salted_state.join(edges.rows.alias("edge"), F.expr(join_condition), "left")
        .selectExpr("*", "explode(array(false, true)) AS is_message")
        .filter("NOT is_message OR edge.dst IS NOT NULL")
        .selectExpr(
            *(
                f"if(is_message, {message_expr}, {state_expr}) AS {name}"
                for name, (state_expr, message_expr) in column_exprs.items()
            )
        )
    )


def frontier_condition(round_no: int, depth_col: str = "depth") -> str:
    """Build a SQL predicate that matches vertices reached in the previous round.

    Spark inlines numeric literals into generated code but not arrays, so an array lets all rounds reuse the same code.
    """
    return f"array_contains(array({round_no - 1}), {depth_col})"


def run_rounds(
    state: DataFrame,
    edges: ColocatedTable,
    round_fn: RoundFunction,
    last_round: int,
    first_round: int = 1,
) -> DataFrame:
    """Run rounds `first_round` through `last_round` and return the materialized final state."""
    checkpoint = None
    with reuse_compiled_code(state.sparkSession):
        for rounds_done, round_no in enumerate(range(first_round, last_round + 1)):
            if rounds_done and rounds_done % ROUNDS_PER_CHECKPOINT == 0:
                state = checkpoint = materialize(state, replacing=checkpoint)
            state = round_fn(state, edges, round_no)
        return materialize(state, replacing=checkpoint)
