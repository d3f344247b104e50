import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from catchment import (
    BREADTH_FIRST,
    MAX_LABEL,
    advance,
    initial_labels,
    partition,
    partition_sizes,
)
from catchment.operators.graph.balanced import balanced_partition
from catchment.operators.graph.changes import relabel_after_additions
from catchment.operators.graph.components import connected_components
from catchment.operators.graph.labels import (
    run_frontier_round,
    label_round,
    root_labels,
)
from catchment.operators.graph.side_by_side import compute_root_distances
from catchment.plans.joins import colocated
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize
from catchment.queries import graphs
from catchment.sources.snapshots import STATE_SCHEMA
from tests.support import (
    create_graph,
    compute_hop_distances,
    create_vertices_df,
    nearest_roots,
    build_adjacency_sets,
    get_physical_plan,
    collect_sorted_rows,
)

# Both roots reach vertex 3, which starts a chain longer than either rule's round limit. Vertex 13 has only
# outgoing edges, and 98 and 99 are undeclared (missing from VERTICES).
VERTICES = range(1, 14)
EDGES = [
    (1, 3),
    (1, 3),
    (1, 1),
    (2, 3),
    (2, 4),
    (3, 5),
    (4, 2),
    (4, 99),
    (13, 1),
    (13, 98),
]
EDGES += [(vertex, vertex + 1) for vertex in range(5, 12)]

NON_NULL_EDGES_SQL = (
    "SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL"
)
DECLARED_VERTICES_SQL = (
    "SELECT DISTINCT vertex_id FROM graph_vertices ORDER BY vertex_id"
)


def generate_random_edges(
    num_edges: int, num_vertices: int, seed: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


@pytest.mark.parametrize(
    ("rule", "sizes"),
    [
        (BREADTH_FIRST, [(-1, 2), (1, 9), (2, 3)]),
        (MAX_LABEL, [(-1, 4), (1, 1), (2, 8)]),
        (replace(BREADTH_FIRST, rounds=None), [(-1, 1), (1, 10), (2, 3)]),
        (replace(BREADTH_FIRST, rounds=0), [(-1, 11), (1, 1), (2, 1)]),
    ],
)
def test_rules_differ_in_tie_breaking_round_limits_and_undeclared_vertices(
    spark, rule, sizes
):
    state = partition(
        create_graph(spark, VERTICES, EDGES),
        create_vertices_df(spark, [1, 2, 2, 98, None]),
        rule,
    )
    assert collect_sorted_rows(partition_sizes(state)) == sizes


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (BREADTH_FIRST, [(3, 1, 1), (4, 2, 1), (5, 1, 2), (99, 2, 2)]),
        (MAX_LABEL, [(3, 2, 1), (4, 2, 1), (5, 2, 2)]),
    ],
)
def test_advance_propagates_labels_one_round_at_a_time(spark, rule, expected):
    graph = create_graph(spark, VERTICES, EDGES)
    state = initial_labels(graph, create_vertices_df(spark, [1, 2]))
    for round_no in (1, 2):
        state = advance(graph, state, round_no, rule)
    assert (
        collect_sorted_rows(state.filter("depth > 0")) == expected
        and state.filter("label IS NULL").count() == 8
    )


def test_partition_accepts_root_zero_and_rejects_negative_roots(spark):
    graph = create_graph(spark, [-1, 0, 1], [(0, 1)])
    rule = replace(BREADTH_FIRST, rounds=1)
    assert collect_sorted_rows(
        partition(graph, create_vertices_df(spark, [0]), rule)
    ) == [(-1, None, None), (0, 0, 0), (1, 0, 1)]
    with pytest.raises(Exception, match="must not be negative"):
        partition(graph, create_vertices_df(spark, [-1]), rule)


def test_each_round_adds_one_shuffle_without_reshuffling_edges(large_data_spark):
    state = root_labels(create_vertices_df(large_data_spark, [1]))
    shuffle_counts = []
    with colocated(
        create_graph(large_data_spark, VERTICES, EDGES).edges, "src"
    ) as edges:
        for round_no in (1, 2, 3):
            state = label_round(state, edges, round_no)
            shuffle_counts.append(get_physical_plan(state).count("ENSURE_REQUIREMENTS"))
    assert shuffle_counts == [2, 3, 4]


def test_frontier_round_joins_only_frontier_vertices_to_edges(large_data_spark):
    graph = create_graph(large_data_spark, VERTICES, EDGES)
    state = materialize(
        initial_labels(graph, create_vertices_df(large_data_spark, [1, 2]))
    )
    with colocated(graph.edges, "src") as edges:
        _, join_marker, plan_below_join = get_physical_plan(
            run_frontier_round(state, edges, 1)
        ).partition("], Inner\n")
        assert join_marker and re.search(
            r"Filter .*array_contains\(\[0\], depth", plan_below_join
        )
        assert collect_sorted_rows(
            run_frontier_round(state, edges, 1)
        ) == collect_sorted_rows(label_round(state, edges, 1))


def test_balanced_partition_supports_hundreds_of_partitions(spark):
    edges = [(vertex, vertex + 1) for vertex in range(0, 1200, 2)]
    labels = dict(
        collect_sorted_rows(
            balanced_partition(
                create_graph(spark, range(1200), edges), parts=200, slack=1.5
            )
        )
    )
    assert len(labels) == 1200 and max(Counter(labels.values()).values()) <= 9
    assert sum(labels[src] == labels[dst] for src, dst in edges) > 300


def test_root_distances_support_thousands_of_roots(spark):
    edges = generate_random_edges(24_000, 24_000, seed=1)
    roots = range(0, 24_000, 2)
    distances = compute_root_distances(
        create_graph(spark, range(24_000), edges),
        create_vertices_df(spark, roots),
        rounds=3,
    )
    neighbours = build_adjacency_sets(edges)
    expected = [
        (root, *vertex_distance)
        for root in roots
        for vertex_distance in compute_hop_distances(neighbours, root, 3).items()
    ]
    assert collect_sorted_rows(distances) == sorted(expected)


def test_connected_components_handles_long_chains(either_spark):
    ids = random.Random(2).sample(range(1000), 300)
    chains = [ids[:200], sorted(ids[200:]), [2000, 2000]]
    edges = create_graph(
        either_spark, [], (edge for chain in chains for edge in zip(chain, chain[1:]))
    ).edges
    expected = {(vertex, min(chain)) for chain in chains for vertex in chain}
    assert collect_sorted_rows(connected_components(edges)) == sorted(expected)


def test_relabel_after_additions_returns_only_changed_vertices(spark):
    old_edges = generate_random_edges(260, 200, seed=3)
    new_edges = generate_random_edges(25, 200, seed=4)
    roots = [5, 50, 150]
    old_state = nearest_roots(old_edges, roots)
    changed_df = relabel_after_additions(
        create_graph(spark, [], new_edges).edges,
        states_of=lambda ids: create_local_df(spark, old_state, STATE_SCHEMA).join(
            ids, "vertex_id", "left_semi"
        ),
        edges_from=lambda _: create_graph(spark, [], old_edges + new_edges).edges,
        rounds=8,
    )
    assert (
        collect_sorted_rows(changed_df)
        == sorted(set(nearest_roots(old_edges + new_edges, roots)) - set(old_state))
        != []
    )


def test_random_roots_partition_matches_reference_and_is_deterministic(tables):
    rows = tables.run(graphs.random_roots_partition)
    roots = [vertex for vertex, _, depth in rows if depth == 0]
    expected = {
        vertex: state
        for vertex, *state in nearest_roots(tables.rows(NON_NULL_EDGES_SQL), roots)
    }
    assert rows == [
        (vertex, *expected.get(vertex, (None, None)))
        for (vertex,) in tables.rows(DECLARED_VERTICES_SQL)
    ]
    assert len(roots) == 10 and rows == tables.run(graphs.random_roots_partition)


def test_balanced_partition_bounds_partition_size_and_edge_cut(tables):
    rows = tables.run(graphs.balanced_graph_partition)
    labels = dict(rows)
    edges = {
        (src, dst)
        for src, dst in tables.rows(NON_NULL_EDGES_SQL)
        if src != dst and src in labels and dst in labels
    }
    assert [row[:1] for row in rows] == tables.rows(DECLARED_VERTICES_SQL) and set(
        labels.values()
    ) <= set(range(16))
    assert max(Counter(labels.values()).values()) <= math.ceil(1.1 * len(labels) / 16)
    assert sum(labels[src] != labels[dst] for src, dst in edges) <= 0.75 * len(edges)


def test_approx_vertex_reach_is_close_to_exact_reach(tables):
    neighbours = build_adjacency_sets(tables.rows(NON_NULL_EDGES_SQL))
    rows = tables.run(graphs.approx_vertex_reach)
    reach_pairs = [
        (estimate, len(compute_hop_distances(neighbours, vertex, 3)))
        for vertex, estimate in rows
    ]
    assert [row[:1] for row in rows] == tables.rows(DECLARED_VERTICES_SQL)
    assert all(
        estimate >= 1 and estimate == pytest.approx(exact, rel=0.3, abs=2)
        for estimate, exact in reach_pairs
    )
    assert sum(
        estimate == pytest.approx(exact, rel=0.1, abs=2)
        for estimate, exact in reach_pairs
    ) >= 0.95 * len(reach_pairs)


def test_approx_hop_plot_is_within_ten_percent_of_exact_counts(tables):
    neighbours = build_adjacency_sets(tables.rows(NON_NULL_EDGES_SQL))
    distance_counts = Counter()
    for (vertex,) in tables.rows(DECLARED_VERTICES_SQL):
        distance_counts.update(compute_hop_distances(neighbours, vertex, 8).values())
    hops, pair_counts = zip(*tables.run(graphs.approx_hop_plot))
    assert hops == tuple(range(9)) and list(pair_counts) == sorted(pair_counts)
    assert pair_counts == pytest.approx(
        [sum(distance_counts[hop] for hop in range(max_hops + 1)) for max_hops in hops],
        rel=0.1,
    )
