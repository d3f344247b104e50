import random

from catchment.operators.graph import balanced
from catchment.plans.scratch import materialize
from tests.support import (
    create_graph,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
    measure_shuffle_write,
)


def test_small_partition_count_avoids_collect_list_and_gives_same_labels(
    either_spark, monkeypatch
):
    rng, plans = random.Random(8), []
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(400)] + [
        (0, leaf) for leaf in range(100)
    ]
    graph = create_graph(either_spark, range(160), edges)

    def materialize_spy(df, replacing):
        plans.append(get_physical_plan(df))
        return materialize(df, replacing)

    monkeypatch.setattr(balanced, "materialize", materialize_spy)
    labels = collect_sorted_rows(
        balanced.balanced_partition(graph, parts=16, least_progress=0.5)
    )
    assert len(plans) > 1 and not any("collect_list" in plan for plan in plans)
    monkeypatch.setattr(balanced, "_FEW_PARTS", 0)
    assert (
        collect_sorted_rows(
            balanced.balanced_partition(graph, parts=16, least_progress=0.5)
        )
        == labels
    )


def test_iteration_does_not_shuffle_one_row_per_edge(spark, monkeypatch):
    spark = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    shuffle_counts = []
    edges = [(src, dst) for src in range(300) for dst in range(src)]

    def materialize_spy(df, replacing):
        shuffle_counts.append(measure_shuffle_write(df, "shuffleRecordsWritten"))
        return materialize(df, replacing)

    monkeypatch.setattr(balanced, "materialize", materialize_spy)
    labels = collect_sorted_rows(
        balanced.balanced_partition(create_graph(spark, range(290), edges), parts=16)
    )
    assert [vertex for vertex, _ in labels] == list(range(290))
    assert 0 < max(shuffle_counts) < len(edges) / 4
