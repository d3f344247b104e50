"""Balanced label propagation, which produces partitions of nearly equal size with a small edge cut.

Vertices start evenly distributed and in each round request a move to the partition with most of their
neighbours. Spark counts the requests by origin, target and priority. The size of that aggregate depends only on
the number of partitions, and the driver uses it to set priority thresholds that keep every partition within
capacity (based on Ugander and Backstrom, 2013).
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.draws import random_sort_key, uniform
from catchment.operators.graph import post, tallies
from catchment.operators.graph.model import Graph
from catchment.plans.joins import ColocatedTable, lookup_join
from catchment.plans.local import create_local_df
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import materialize

cloudpickle.register_pickle_by_value(tallies)

# Only this fraction of vertices is active per round, which stops neighbours from repeatedly swapping partitions.
_ACTIVE_SHARE = 0.85
# Priority is the capped gain in internal edges, split into random buckets so that capacity can be filled closely.
_TOP_GAIN = 7
_LOTS = 8
# Use dense label counts up to this many partitions. Above it, a vertex only counts partitions it has edges to.
_FEW_PARTS = 32
_SPARSE_TALLIES = "array<struct<part: int, links: bigint>>"


def balanced_partition(
    graph: Graph,
    parts: int,
    slack: float = 1.1,
    least_progress: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Assign every declared vertex a `label` from 0 to `parts` - 1.

    No partition ever exceeds `slack` times the average size, rounded up. Iteration stops once a round increases
    the number of intra-partition edges by no more than the fraction `least_progress`.
    """
    if slack < 1 or parts < 1 or least_progress < 0:
        raise ValueError(
            "slack and parts must be at least 1, and least_progress must not be negative"
        )
    shuffled = with_rank(
        graph.vertices, [random_sort_key(seed, "vertex_id"), "vertex_id"], "rank"
    )
    vertex_count = shuffled.count()
    capacity = math.ceil(Fraction(str(slack)) * vertex_count / parts)
    state = shuffled.selectExpr(
        "vertex_id",
        f"int(rank % {parts}) AS label",
        "-1 AS former",
        f"array()::{_SPARSE_TALLIES} AS tallies",
    )

    requests, prev_internal_edges = None, 0
    # Undeclared ids have no label, so they send no messages and get no label counts.
    with post.neighbour_lists(
        graph.without_loops().undirected().edges, "src", "dst"
    ) as neighbours:
        message_count = vertex_count + (
            neighbours.rows.agg(F.sum(F.size("adjacent"))).first()[0] or 0
        )
        for round_no in count():
            round_seed = seed + 2 * round_no + 1
            if parts <= _FEW_PARTS:
                label_counts = _count_labels_dense(
                    state, neighbours, round_seed, parts, message_count
                )
            else:
                label_counts = _count_labels_sparse(state, neighbours, round_seed)
            new_requests = _build_move_requests(label_counts, round_seed + 1)
            requests = materialize(new_requests, replacing=requests)
            request_stats = requests.groupBy("label", "target", "priority").agg(
                F.count("*"), F.sum("kept")
            )
            *moves, internal_edges = (
                column.to_numpy().astype(np.int64)
                for column in request_stats.toArrow().columns
            )
            state = _apply_granted_moves(
                requests, _compute_priority_thresholds(*moves, parts, capacity), parts
            )
            if (
                round_no
                and internal_edges.sum() <= (1 + least_progress) * prev_internal_edges
            ):
                return state.select("vertex_id", "label")
            prev_internal_edges = internal_edges.sum()


def _tie_breaker_sql(part: int | str, seed: int) -> str:
    """Build a SQL hash that breaks ties between a vertex's label counts without favouring any partition."""
    return f"xxhash64('{seed}', vertex_id, {part})"


def _count_labels_dense(
    state: DataFrame,
    neighbours: ColocatedTable,
    seed: int,
    parts: int,
    message_count: int,
) -> DataFrame:
    """Recount neighbour labels from scratch using batched messages.

    Returns each vertex's `label`, its most frequent neighbour label with that label's count (`favourite`), and its
    current number of intra-partition edges (`kept`).
    """
    neighbour_messages = neighbours.join(state.select("vertex_id", "label")).selectExpr(
        "adjacent", "tinyint(label) AS code"
    )
    self_messages = state.selectExpr(
        "array(bigint(vertex_id)) AS adjacent", f"tinyint(label + {parts}) AS code"
    )
    label_counts = post.deliver(
        neighbour_messages.unionByName(self_messages),
        post.MessageStats(message_count, content=message_count, longest=1),
        tallies.counted,
        lambda blocks: tallies.tally_top_partitions(blocks, parts),
        tallies.SCHEMA,
    )
    tie_breakers = ", ".join(
        f"if(bit_get(tied, {part}) = 1, {_tie_breaker_sql(part, seed)}, NULL)"
        for part in range(parts)
    )
    top_label_expr = "struct(most AS links, int(array_position(lots, array_max(lots))) - 1 AS part) AS favourite"
    return (
        label_counts.withColumn(
            "vertex_id", F.col("vertex_id").cast(state.schema["vertex_id"].dataType)
        )
        .selectExpr("*", f"array({tie_breakers}) AS lots")
        .selectExpr("vertex_id", "label", top_label_expr, "kept")
    )


def _count_labels_sparse(
    state: DataFrame, neighbours: ColocatedTable, seed: int
) -> DataFrame:
    """Count neighbour labels like `_count_labels_dense`, but for any number of partitions.

    This takes two shuffles of one row per vertex and partition. Each vertex's `tallies` are updated incrementally,
    so only vertices that have just moved from `former` to `label` send messages.
    """
    moves = neighbours.join(
        state.filter("label <> former").select("vertex_id", "label", "former")
    )
    deltas = moves.selectExpr("explode(adjacent) AS dst", "label", "former").select(
        F.col("dst").try_cast(state.schema["vertex_id"].dataType).alias("vertex_id"),
        F.expr("stack(2, label, 1L, former, -1L) AS (part, links)"),
    )
    prev_counts = state.selectExpr(
        "vertex_id",
        "label",
        "inline(array_append(tallies, struct(label AS part, 0L AS links)))",
    )
    sort_key = f"struct(t.links AS links, {_tie_breaker_sql('t.part', seed)} AS lot, t.part AS part)"
    return (
        prev_counts.unionByName(deltas.filter("part >= 0"), allowMissingColumns=True)
        .groupBy("vertex_id", "part")
        .agg(F.max("label").alias("label"), F.sum("links").alias("links"))
        .groupBy("vertex_id")
        .agg(
            F.max("label").alias("label"),
            F.expr("collect_list(if(links > 0, struct(part, links), NULL)) AS tallies"),
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "*",
            f"array_max(transform(tallies, t -> {sort_key})) AS favourite",
            "coalesce(try_element_at(map_from_entries(tallies), label), 0) AS kept",
        )
    )


def _build_move_requests(label_counts: DataFrame, seed: int) -> DataFrame:
    """Replace each vertex's `favourite` with its requested `target` partition and the move's `priority`."""
    return label_counts.withColumn(
        "draw", uniform(seed, "vertex_id") / _ACTIVE_SHARE
    ).selectExpr(
        "* EXCEPT (favourite, draw)",
        "coalesce(if(draw < 1, favourite.part, NULL), label) AS target",
        f"int((least(coalesce(favourite.links, 0) - kept, {_TOP_GAIN}) + draw % 1) * {_LOTS}) AS priority",
    )


def _apply_granted_moves(
    requests: DataFrame, thresholds: dict[int, int], parts: int
) -> DataFrame:
    """Return the next state, applying every move except those below their route's priority threshold."""
    spark = requests.sparkSession
    thresholds_df = create_local_df(
        spark, thresholds.items(), "route bigint, needed int"
    )
    with_route = requests.withColumn("route", F.expr(f"label * {parts}L + target"))
    joined = lookup_join(
        with_route,
        thresholds_df,
        "route",
        "left",
        small=len(thresholds) <= settings.BROADCAST_ROWS.of(spark),
    )
    updated = joined.withColumns(
        {
            "label": F.expr("if(priority < needed, label, target)"),
            "former": F.col("label"),
        }
    )
    return updated.drop("route", "needed", "target", "priority", "kept")


def _compute_priority_thresholds(
    origins: np.ndarray,
    targets: np.ndarray,
    priorities: np.ndarray,
    counts: np.ndarray,
    parts: int,
    limit: int,
) -> dict[int, int]:
    """Return the minimum priority a move needs on each restricted route, keyed by `origin * parts + target`.

    All requests are granted initially. While a partition exceeds `limit`, its lowest-priority incoming moves are
    rejected. This always terminates within the limit, since rejecting every move restores the previous sizes.
    """
    sizes = np.bincount(targets, counts, parts)
    sorted_indices = np.lexsort((origins, -priorities, targets))
    move_indices = sorted_indices[origins[sorted_indices] != targets[sorted_indices]]
    incoming = [
        group.tolist()
        for group in np.split(
            move_indices, np.searchsorted(targets[move_indices], range(1, parts))
        )
    ]
    thresholds = {}
    while sizes.max() > limit:
        largest_part = sizes.argmax()
        rejected = incoming[largest_part].pop()
        thresholds[int(origins[rejected] * parts + largest_part)] = (
            int(priorities[rejected]) + 1
        )
        sizes[largest_part] -= counts[rejected]
        sizes[origins[rejected]] += counts[rejected]
    return thresholds
