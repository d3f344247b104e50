import numpy as np
import pyarrow as pa
import pytest

from catchment.operators.graph import neighbourhoods, sketches
from catchment.plans.scratch import materialize
from tests.support import (
    create_graph,
    collect_sorted_rows,
    create_session,
    measure_shuffle_write,
)


def merged(partial_sketches: list[bytes], bits: int, batch_size: int) -> dict:
    table = pa.table(
        {"vertex_id": [7] * len(partial_sketches), "sketch": partial_sketches}
    )
    (row,) = pa.Table.from_batches(
        sketches.merge_sorted_sketches(table.to_batches(batch_size), bits)
    ).to_pylist()
    return row


@pytest.mark.parametrize("bits", [4, 10, 13])
def test_packing_preserves_high_ranks_regardless_of_merge_order(bits):
    num_registers = 2**bits
    coupon_width = sketches.coupon_bytes(bits)
    ranks = np.random.default_rng(0).integers(17, 32, num_registers).tolist()
    coupons = [
        (register_index << sketches.RANK_BITS | rank).to_bytes(coupon_width)
        for register_index, rank in enumerate(ranks)
    ]
    partial_sketches = [
        merged(coupons[start::3], bits, 50)["sketch"] for start in range(3)
    ]
    single_pass_result = merged(coupons, bits, num_registers)
    assert (
        merged(partial_sketches + partial_sketches[:2], bits, 5) == single_pass_result
    )
    assert single_pass_result["reach"] == pytest.approx(
        num_registers
        * num_registers
        / (2 * np.log(2) * sum(2.0**-rank for rank in ranks))
    )


def test_hop_plot_sketches_use_four_bits_per_register(spark, monkeypatch):
    max_sketch_sizes = []

    def materialize_spy(df, *args, **kwargs):
        materialized_df = materialize(df, *args, **kwargs)
        if "sketch" in materialized_df.columns:
            max_sketch_sizes.append(
                materialized_df.selectExpr("max(length(sketch))").first()[0]
            )
        return materialized_df

    monkeypatch.setattr(neighbourhoods, "materialize", materialize_spy)
    star_graph = create_graph(
        spark, range(3000), [(0, leaf) for leaf in range(1, 3000)]
    ).undirected()
    pair_counts = [
        count
        for _, count in collect_sorted_rows(
            neighbourhoods.compute_hop_plot(star_graph, hops=5)
        )
    ]
    assert pair_counts == pytest.approx([3000, 8998, *[9_000_000] * 4], rel=0.1)
    assert len(max_sketch_sizes) == 3 and max(max_sketch_sizes) < 540


def test_hop_shuffles_less_than_one_full_sketch_per_edge(spark, monkeypatch):
    spark, shuffle_bytes = (
        create_session(spark, {"spark.sql.adaptive.enabled": "false"}),
        [],
    )

    def materialize_spy(df, *args):
        shuffle_bytes.append(measure_shuffle_write(df, "shuffleBytesWritten"))
        return materialize(df, *args)

    monkeypatch.setattr(neighbourhoods, "materialize", materialize_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    edges = [(root, 100 + root) for root in range(100)] + [
        (100 + leaf % 100, leaf) for leaf in range(200, 200_200)
    ]
    pair_counts = [
        count
        for _, count in collect_sorted_rows(
            neighbourhoods.compute_hop_plot(
                create_graph(spark, range(100), edges), hops=2
            )
        )
    ]
    assert pair_counts == pytest.approx([100, 200, 200_200], rel=0.02)
    # In the second hop, each of 100 sketches (513 bytes) is sent to its vertex and one in-neighbour.
    assert shuffle_bytes[-1] < 200 * 513
