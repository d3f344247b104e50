"""Estimate the number of vertices reachable from each vertex within a given number of hops, without enumerating them.

Each vertex stores a HyperLogLog sketch of its reachable set, and each hop merges in the sketches of its
out-neighbours (HyperANF; Boldi, Rosa and Vigna, 2011). The cost per hop is linear in the number of edges.

A hub's sketch would be merged into all its in-neighbours and then shuffled along most edges. To avoid this, the
largest hubs' sketches are shared with every task and referenced by a bitmask. This does not change the estimates.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph import parcels, post, sketches
from catchment.operators.graph.model import Graph
from catchment.plans.joins import SALT_COLUMN
from catchment.plans.local import collect_top_n, create_local_df
from catchment.plans.scratch import materialize
from catchment.session import eager_shuffle_cleanup

cloudpickle.register_pickle_by_value(sketches)

_MERGED = "sketch binary, cited bigint, declared boolean, before bigint, vertex_id bigint, reach bigint, whole binary"

# Minimum in-degree for a vertex to be treated as a hub.
_HUB_LISTENERS = 256


def _iter_sketches_by_hop(
    graph: Graph, hops: int, sketch_bits: int
) -> Iterator[DataFrame]:
    """Yield `vertex_id`, `declared` and `reach` for hops 1 to `hops`, stopping early if the sketches converge.

    Each materialized DataFrame replaces the previous one.
    """
    if not 4 <= sketch_bits <= 21:
        raise ValueError("sketch_bits must be from 4 to 21")
    spark = graph.edges.sparkSession
    initial_columns = {
        "sketch": _singleton_sketch("vertex_id", sketch_bits),
        "bytes": F.lit(sketches.coupon_bytes(sketch_bits)),
        "cited": F.expr("0L"),
    }
    state = materialize(
        graph.vertices.selectExpr("bigint(vertex_id) AS vertex_id", "true AS declared")
    )
    with post.neighbour_lists(
        graph.without_loops().edges, sender="dst", receiver="src"
    ) as in_neighbours:
        # An undeclared vertex can be left out of its own sketch: its in-neighbours receive its id in the first hop.
        current, updates = state.withColumns(
            initial_columns
        ), in_neighbours.rows.withColumns(initial_columns)
        current, shared = current.withColumn("digest", F.xxhash64("sketch")), []
        hub_ids = _find_hubs(
            in_neighbours.rows, max(1, sketches.MOST_POSTED // max(1, hops - 1))
        )
        for hop in range(1, hops + 1):
            columns = ["vertex_id", "declared IS TRUE AS declared", "reach"]
            if hop < hops:
                columns += ["sketch", "length(sketch) AS bytes", "cited"]
                columns += [
                    "xxhash64(whole) AS digest",
                    "xxhash64(whole) IS DISTINCT FROM before AS grew",
                ]
            with eager_shuffle_cleanup(spark):
                state = materialize(
                    _merge_incoming_sketches(
                        current, updates, shared, sketch_bits
                    ).selectExpr(*columns),
                    state,
                    "zstd",
                )
            yield state.select("vertex_id", "declared", "reach")
            if hop == hops or state.filter("grew").isEmpty():
                return
            # Only sketches that changed need to be propagated.
            changed, shared = _share_hub_sketches(
                state.filter("grew").select("vertex_id", *initial_columns),
                hub_ids,
                shared,
            )
            current, updates = state, in_neighbours.join(changed)


def _find_hubs(in_neighbours: DataFrame, most: int) -> list[int]:
    """Return the ids of up to `most` hubs with the highest in-degree."""
    is_salted = (
        F.col(SALT_COLUMN) > 0 if SALT_COLUMN in in_neighbours.columns else F.lit(False)
    )
    candidates = in_neighbours.filter(
        is_salted | (F.size("adjacent") >= _HUB_LISTENERS)
    )
    degrees = (
        candidates.groupBy("vertex_id")
        .agg(F.expr("sum(size(adjacent)) AS n"))
        .filter(F.col("n") >= _HUB_LISTENERS)
    )
    return [
        hub_id for hub_id, _ in collect_top_n(degrees, [F.desc("n"), "vertex_id"], most)
    ]


def _share_hub_sketches(
    senders: DataFrame, hub_ids: list[int], shared: list[bytes]
) -> tuple[DataFrame, list[bytes]]:
    """Replace hub sketches with references, and return the updated senders and all shared sketches.

    Once the shared list is full, the remaining hubs keep their sketches inline.
    """
    hub_rows = (
        senders.filter(F.col("vertex_id").isin(hub_ids))
        .select("vertex_id", "sketch")
        .collect()
    )
    hub_sketches = dict(sorted(hub_rows)[: sketches.MOST_POSTED - len(shared)])
    if not hub_sketches:
        return senders, shared
    cases = " ".join(
        f"WHEN {hub_id}L THEN {1 << index}L"
        for index, hub_id in enumerate(hub_sketches, len(shared))
    )
    bit = f"CASE vertex_id {cases} ELSE 0L END"
    columns = (
        f"if({bit} = 0, sketch, X'') AS sketch",
        f"if({bit} = 0, bytes, 0) AS bytes",
        f"cited | {bit} AS cited",
    )
    return senders.selectExpr("vertex_id", *columns), [
        *shared,
        *map(bytes, hub_sketches.values()),
    ]


def _singleton_sketch(id_column: str, sketch_bits: int) -> Column:
    """Build the sketch of a single id, taking the address from the low 32 hash bits and the rank from the high 32."""
    width = sketches.coupon_bytes(sketch_bits)
    hash_expr = f"xxhash64(bigint({id_column}))"
    num_ranks = 2**sketches.RANK_BITS
    rank_hash = f"(shiftrightunsigned({hash_expr}, 32) | {2 ** (num_ranks - 2)})"
    coupon = f"({hash_expr} & {256**width - num_ranks}L) + bit_count({rank_hash} ^ ({rank_hash} - 1))"
    return F.expr(f"unhex(lpad(hex({coupon}), {2 * width}, '0'))")


def _merge_incoming_sketches(
    held: DataFrame, updates: DataFrame, shared: Sequence[bytes], sketch_bits: int
) -> DataFrame:
    """Merge incoming updates into each vertex's `sketch`, adding its `reach` and its previous digest (`before`)."""
    self_messages = held.selectExpr(
        "array(vertex_id) AS adjacent",
        "sketch",
        "bytes",
        "cited",
        "declared",
        "digest AS before",
    )
    senders = self_messages.unionByName(
        updates.select("adjacent", "sketch", "bytes", "cited"), allowMissingColumns=True
    )
    stats = senders.selectExpr(
        "sum(size(adjacent))", "sum(size(adjacent) * bigint(bytes))", "max(bytes)"
    ).first()
    merge_batch_bytes = 2 * post.BYTES_PER_TASK

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = parcels.coalesce_batches(
            map(sketches.join_coupons, batches), merge_batch_bytes
        )
        return (
            sketches.resolve_sketch_references(batch, shared, sketch_bits)
            for batch in sketches.merge_unsorted_sketches(coalesced, sketch_bits)
        )

    return post.deliver(
        senders.drop("bytes"),
        post.MessageStats(*(value or 0 for value in stats)),
        lambda messages: sketches.merge_hub_sketches(messages, sketch_bits),
        merge_partition,
        _MERGED,
        encode=lambda messages: sketches.split_coupons(messages, sketch_bits),
    )


def approximate_reach(graph: Graph, hops: int, sketch_bits: int = 11) -> DataFrame:
    """Estimate the number of vertices within `hops` hops (at least 1) of each declared vertex, including itself.

    The standard error is 1.04 / sqrt(2 ** sketch_bits); small counts are practically exact.
    """
    *_, final_state = _iter_sketches_by_hop(graph, hops, sketch_bits)
    return final_state.filter("declared").select(
        F.col("vertex_id").cast(graph.vertices.schema["vertex_id"].dataType), "reach"
    )


def compute_hop_plot(graph: Graph, hops: int, sketch_bits: int = 10) -> DataFrame:
    """Estimate the number of (declared vertex, reachable vertex) `pairs` within each hop count from 0 to `hops`."""
    totals = [graph.vertices.count()]
    for state in _iter_sketches_by_hop(graph, hops, sketch_bits):
        totals.append(
            int(
                state.filter("declared").agg(F.expr("sum(double(reach))")).first()[0]
                or 0
            )
        )
    totals += totals[-1:] * (hops + 1 - len(totals))
    return create_local_df(
        graph.edges.sparkSession,
        enumerate(accumulate(totals, max)),
        "hops int, pairs bigint",
    )
