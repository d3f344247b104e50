"""Apply edge changes to a graph and update its partitioning incrementally.

A change record has `change_id`, `src`, `dst`, `op` and `changed_at`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.plans.joins import can_broadcast, lookup_join
from catchment.plans.scratch import materialize

# Takes a DataFrame of ids and returns the matching rows of a large table.
Fetch = Callable[[DataFrame], DataFrame]


def is_valid_change() -> Column:
    """Check that a change has both endpoints, a timestamp and an `op` of exactly `add` or `remove`. Never null."""
    return F.expr("""src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
           AND op IS NOT NULL AND op IN ('add', 'remove')""")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per edge by `changed_at`, breaking ties by highest `change_id`.

    `present` indicates whether the edge exists after the change. Arrival order and duplicates do not affect the result.
    """
    latest = F.expr(
        "max(struct(changed_at, change_id, op = 'add' AS present)) AS latest"
    )
    return (
        changes.filter(is_valid_change())
        .groupBy("src", "dst")
        .agg(latest)
        .select("src", "dst", "latest.*")
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edges (`src`, `dst`) after applying the changes. Unchanged edges are kept but may be deduplicated."""
    latest_changes = materialize(get_latest_changes(changes))
    if can_broadcast(latest_changes):
        unchanged = edges.join(F.broadcast(latest_changes), ["src", "dst"], "left_anti")
    else:
        # Deduplicate first so that a heavily duplicated edge does not skew the join.
        unchanged = materialize(
            edges.distinct().join(latest_changes, ["src", "dst"], "left_anti")
        )
    return unchanged.unionByName(latest_changes.filter("present").select("src", "dst"))


def relabel_after_additions(
    added_edges: DataFrame, states_of: Fetch, edges_from: Fetch, rounds: int
) -> DataFrame:
    """Return the BFS state rows that are updated or inserted because of the materialized `added_edges`.

    New edges can only give a vertex a closer root or a smaller root id, so only vertices that have just improved
    send messages, and only the affected rows are fetched. `states_of` looks up the old state by `vertex_id`.
    `edges_from` returns at least the out-edges of the given `src` values, including the added ones.
    """
    frontier = materialize(
        states_of(added_edges.selectExpr("src AS vertex_id").distinct())
    )
    updates = [frontier.limit(0)]
    while True:
        senders = frontier.filter(f"depth < {rounds}").withColumnRenamed(
            "vertex_id", "src"
        )
        if not (sender_count := senders.count()):
            return _select_best_states(reduce(DataFrame.unionByName, updates))
        out_edges = edges_from(senders) if len(updates) > 1 else added_edges
        messages = lookup_join(
            out_edges,
            senders,
            "src",
            small=sender_count <= settings.BROADCAST_ROWS.of(added_edges.sparkSession),
        )
        candidates = materialize(
            _select_best_states(
                messages.selectExpr("dst AS vertex_id", "label", "depth + 1 AS depth")
            )
        )
        existing = reduce(DataFrame.unionByName, updates, states_of(candidates)).toDF(
            "holder", "held_label", "held_depth"
        )
        not_improved = "holder = vertex_id AND (held_depth < depth OR held_depth = depth AND held_label <= label)"
        frontier = materialize(
            candidates.join(existing, F.expr(not_improved), "left_anti"),
            replacing=candidates,
        )
        updates.append(frontier)


def _select_best_states(states: DataFrame) -> DataFrame:
    best = states.groupBy("vertex_id").agg(F.expr("min(struct(depth, label)) AS best"))
    return best.select("vertex_id", "best.label", "best.depth")
