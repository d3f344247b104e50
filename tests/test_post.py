from collections import Counter

import pytest
from pyspark.sql import functions as F

from catchment.operators.graph import post
from tests.support import create_graph, collect_sorted_rows


def test_neighbour_lists_are_deduplicated_even_for_hubs(either_spark):
    edges = [(0, leaf) for leaf in range(300)] + [(1, 2), (2, 1)]
    with post.neighbour_lists(
        create_graph(either_spark, [], edges * 3).edges, "src", "dst"
    ) as adjacency:
        assert (
            collect_sorted_rows(
                adjacency.rows.selectExpr("vertex_id", "explode(adjacent)")
            )
            == edges
        )


@pytest.mark.parametrize("count", [5000, 20_000])
def test_delivers_all_messages_with_bounded_load_per_task(spark, monkeypatch, count):
    monkeypatch.setattr(post, "BYTES_PER_TASK", 40_000)
    senders = spark.range(count).selectExpr(
        "array(id * 1024, id * 1024 + 1024) AS adjacent", "id AS sender"
    )

    def identity(batches):
        return batches

    stats = post.MessageStats(2 * count, content=16 * count, longest=8)
    messages = post.deliver(
        senders, stats, identity, identity, "sender bigint, vertex_id bigint"
    )
    rows = collect_sorted_rows(messages.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows] == [
        (sender, (sender + offset) * 1024)
        for sender in range(count)
        for offset in (0, 1)
    ]
    assert len({row[1:] for row in rows}) == count + 1
    assert max(Counter(task for *_, task in rows).values()) < 1200
