from random import Random

import pytest

from catchment.operators.graph import neighbourhoods, post, sketches
from catchment.operators.graph.neighbourhoods import approximate_reach
from catchment.plans.scratch import materialize
from tests.support import (
    create_graph,
    compute_hop_distances,
    build_adjacency_sets,
    collect_sorted_rows,
    create_session,
    measure_shuffle_write,
)


def test_last_hop_stores_only_estimates_and_salting_preserves_them(
    spark, large_data_spark
):
    edges = [(0, 1), (1, 2), (2, 3), (4, 5), *((3, leaf) for leaf in range(10, 2010))]
    edges += [(5, leaf) for leaf in range(10, 110)]
    unsalted_df, salted_df = (
        approximate_reach(create_graph(session, range(6), edges), hops=3)
        for session in (spark, large_data_spark)
    )
    estimates = dict(collect_sorted_rows(unsalted_df))
    assert spark.read.parquet(*unsalted_df.inputFiles()).columns == [
        "vertex_id",
        "declared",
        "reach",
    ]
    assert [estimates[0], estimates[4], estimates[5]] == [4, 102, 101]
    assert [estimates[1], estimates[2], estimates[3]] == pytest.approx(
        [2003, 2002, 2001], rel=0.1
    )
    assert dict(collect_sorted_rows(salted_df)) == estimates


def test_sparse_sketches_are_compressed_in_shuffle(spark, monkeypatch):
    spark, shuffle_bytes = (
        create_session(spark, {"spark.sql.adaptive.enabled": "false"}),
        [],
    )

    def materialize_spy(df, *args):
        shuffle_bytes.append(measure_shuffle_write(df, "shuffleBytesWritten"))
        return materialize(df, *args)

    monkeypatch.setattr(neighbourhoods, "materialize", materialize_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    edges = [(root, 500 + root) for root in range(500)] + [
        (500 + leaf % 500, leaf) for leaf in range(1000, 51_000)
    ]
    estimates = [
        reach
        for _, reach in collect_sorted_rows(
            approximate_reach(create_graph(spark, range(500), edges), hops=2)
        )
    ]
    assert estimates == pytest.approx([102] * 500, abs=1)
    # In the second hop, each of 500 sparse sketches (300-byte coupon lists) is sent to its vertex and one in-neighbour.
    assert shuffle_bytes[-1] < 0.8 * 1000 * 300


def build_hub_edges(num_leaves: int) -> list[tuple[int, int]]:
    """Build edges from each of 1,000 vertices to hub 0 and six random peers, and from the hub to each leaf."""
    rng = Random(0)
    edges = [
        (src, dst)
        for src in range(1, 1001)
        for dst in (0, *rng.sample(range(1, 1001), 6))
    ]
    return edges + [(0, 2000 + leaf) for leaf in range(num_leaves)]


def test_message_payload_does_not_grow_with_hub_reach(either_spark, monkeypatch):
    original_deliver, payload_bytes = post.deliver, []

    def deliver_spy(senders, stats, *args, **kwargs):
        payload_bytes[-1] += stats.content
        return original_deliver(senders, stats, *args, **kwargs)

    monkeypatch.setattr(post, "deliver", deliver_spy)
    for num_leaves in (20, 200):
        payload_bytes.append(0)
        estimates = dict(
            collect_sorted_rows(
                approximate_reach(
                    create_graph(
                        either_spark, range(1001), build_hub_edges(num_leaves)
                    ),
                    hops=3,
                )
            )
        )
        neighbours = build_adjacency_sets(build_hub_edges(num_leaves))
        assert estimates == pytest.approx(
            {
                vertex: len(compute_hop_distances(neighbours, vertex, 3))
                for vertex in range(1001)
            },
            rel=0.1,
        )
    assert payload_bytes[1] < 1.05 * payload_bytes[0]


@pytest.mark.parametrize(
    ("hops", "bits", "room"), [(3, 11, 63), (5, 8, 63), (4, 11, 1)]
)
def test_broadcasting_hub_sketches_preserves_estimates(
    spark, monkeypatch, hops, bits, room
):
    edges = (
        build_hub_edges(30)
        + [(src, 5000) for src in range(300)]
        + [(5000, leaf) for leaf in range(900, 1500)]
    )
    graph = create_graph(spark, range(1001), edges)
    monkeypatch.setattr(sketches, "MOST_POSTED", room)
    estimates_with_broadcast = collect_sorted_rows(approximate_reach(graph, hops, bits))
    monkeypatch.setattr(neighbourhoods, "_HUB_LISTENERS", len(edges))
    assert estimates_with_broadcast == collect_sorted_rows(
        approximate_reach(graph, hops, bits)
    )
