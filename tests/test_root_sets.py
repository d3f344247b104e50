import random

import pytest

from catchment import settings
from catchment.operators.graph import side_by_side
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    create_graph,
    collect_sorted_rows,
    create_session,
    measure_shuffle_write,
)

RNG = random.Random(6)
EDGES = [(RNG.randrange(20), RNG.randrange(20)) for _ in range(3000)]
LANES = [
    {vertex: RNG.randrange(3) for vertex in RNG.sample(range(20), 1 + set_index % 20)}
    for set_index in range(35)
]


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.mark.parametrize(
    "plans",
    [{}, LARGE_DATA_CONF | {settings.HOT_KEY_ROWS.key: 150}],
    ids=["broadcast", "salted"],
)
def test_counting_cut_edges_does_not_shuffle_edges_per_root_set(spark, plans):
    spark = create_session(spark, plans | {"spark.sql.adaptive.enabled": "false"})
    rows = [
        (vertex, set_index, label)
        for set_index, labels in enumerate(LANES)
        for vertex, label in labels.items()
    ]
    labels_df = create_local_df(
        spark, rows, "vertex_id bigint, lane bigint, label bigint"
    )
    cut_counts_df = side_by_side._count_cut_edges(
        labels_df, create_graph(spark, [], EDGES).edges
    )
    expected = [
        sum(labels.get(src) != labels.get(dst) for src, dst in EDGES)
        for labels in LANES
    ]
    assert collect_sorted_rows(cut_counts_df) == list(enumerate(expected))
    assert count_shuffled_rows(
        cut_counts_df._jdf.queryExecution().executedPlan()
    ) < 5 * len(EDGES)


def test_counting_cut_edges_shuffles_edges_only_once(spark, monkeypatch):
    conf = LARGE_DATA_CONF | {
        settings.HOT_KEY_ROWS.key: len(EDGES),
        "spark.sql.adaptive.enabled": "false",
    }
    spark = create_session(spark, conf)
    shuffle_row_counts = []

    def materialize_spy(df):
        if "cut_edges" in df.columns:
            shuffle_row_counts.append(
                measure_shuffle_write(df, "shuffleRecordsWritten")
            )
        return materialize(df)

    monkeypatch.setattr(side_by_side, "materialize", materialize_spy)
    roots = create_local_df(
        spark,
        [("all", vertex) for vertex in range(20)],
        "set_name string, vertex_id bigint",
    )
    report = materialize_spy(
        side_by_side.compare_root_sets(
            create_graph(spark, range(20), EDGES), roots, rounds=1
        )
    )
    assert collect_sorted_rows(report) == [
        ("all", 20, 20, 0, 1, 0, sum(src != dst for src, dst in EDGES))
    ]
    assert sum(shuffle_row_counts) < 1.5 * len(EDGES)
