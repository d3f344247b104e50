"""Self-join of 64-bit fingerprints on Hamming distance, partitioned across tasks by subtrie.

The bits are split into more blocks than the maximum distance, so two matching fingerprints are identical on some
blocks. Each combination of such blocks gets a trie that branches on them first, requiring an exact match. The
subtries below that prefix are independent, so Spark distributes them across tasks. A subtrie too large for one task
is split into sorted runs of leaves; Spark traverses the levels above those runs pairwise, with the same distance
pruning, and each remaining pair of runs becomes a task.
"""

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.llm.hamming_trie import find_spanning_edges
from catchment.plans.joins import lookup_join
from catchment.plans.local import literal_array
from catchment.plans.ordering import with_rank_in_group
from catchment.plans.scratch import materialize

TASK_ROWS = 100_000

# More blocks mean smaller subtries but more tries. This many unrelated fingerprints per subtrie balances the two.
_TYPICAL_SUBTRIE_SIZE = 64
_MAX_EXACT_BLOCKS = 4
_BITS_PER_LEVEL = 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = TASK_ROWS
) -> DataFrame:
    """Return `src`, `dst` edges that span the connected components of near-duplicate fingerprints.

    Two fingerprints are connected if and only if a path joins them in which each step differs by at most
    `max_distance` bits. `fingerprints` must be materialized and hold distinct bigint values in `fingerprint`.
    Each task processes about `rows_per_task` of them.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    num_fingerprints = fingerprints.count()
    masks = compute_root_masks(num_fingerprints, max_distance)
    members = fingerprints.select(
        "fingerprint", F.explode(literal_array(masks, "bigint")).alias("mask")
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS trie", "fingerprint")
    skewed_tries = materialize(
        members.groupBy("trie").count().filter(F.col("count") > rows_per_task)
    )
    num_tasks = max(1, ceil(num_fingerprints * len(masks) / rows_per_task))
    task_inputs = lookup_join(members, skewed_tries, "trie", "left_anti").withColumn(
        "task", F.pmod("trie", num_tasks)
    )
    if max_trie_size := skewed_tries.agg(F.max("count")).first()[0]:
        run_pairs = _build_candidate_run_pairs(
            lookup_join(members, skewed_tries, "trie", "left_semi"),
            max_trie_size,
            max_distance,
            ceil(rows_per_task / 2),
        )
        task_inputs = task_inputs.unionByName(run_pairs)

    def find_task_edges(table: pa.Table) -> pa.Table:
        src, dst = find_spanning_edges(
            table["trie"].to_numpy(),
            table["fingerprint"].to_numpy().view(np.uint64),
            max_distance,
        )
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return (
        task_inputs.groupBy("task")
        .applyInArrow(find_task_edges, "src bigint, dst bigint")
        .distinct()
    )


def compute_root_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per trie, selecting the bits that must match exactly."""
    exact_blocks = 1
    while (
        exact_blocks < _MAX_EXACT_BLOCKS
        and num_fingerprints
        > _TYPICAL_SUBTRIE_SIZE
        * 2 ** (64 * exact_blocks / (max_distance + exact_blocks))
    ):
        exact_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, max_distance + exact_blocks))
        for first_bit in range(max_distance + exact_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, exact_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _build_candidate_run_pairs(
    members: DataFrame, max_trie_size: int, max_distance: int, run_length: int
) -> DataFrame:
    """Return the fingerprints of every run pair that may contain a match, with one `trie` and `task` id per pair."""
    ranked = with_rank_in_group(members, "trie", ["fingerprint"], "rank")
    members = ranked.selectExpr("trie", f"rank DIV {run_length} AS run", "fingerprint")
    runs = materialize(
        members.groupBy("trie", "run").agg(
            F.expr("bit_and(fingerprint) ones"), F.expr("bit_and(~fingerprint) zeros")
        )
    )
    pairs = runs.filter("run = 0").selectExpr("trie", "run AS a", "run AS b")
    for shift in reversed(
        range(0, (max_trie_size // run_length).bit_length(), _BITS_PER_LEVEL)
    ):
        nodes = runs.groupBy("trie", F.shiftright("run", shift).alias("node")).agg(
            F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")
        )
        for side in "ab":
            child_expr = f"struct(node, ones, zeros) AS child_{side}"
            children = nodes.selectExpr(
                "trie", f"shiftright(node, {_BITS_PER_LEVEL}) AS {side}", child_expr
            )
            pairs = pairs.join(children, ["trie", side])
        min_distance_expr = (
            "bit_count((child_a.ones & child_b.zeros) | (child_a.zeros & child_b.ones))"
        )
        candidates = pairs.filter(
            f"child_a.node <= child_b.node AND {min_distance_expr} <= {max_distance}"
        )
        pairs = candidates.selectExpr("trie", "child_a.node AS a", "child_b.node AS b")
    task_runs = pairs.selectExpr(
        "trie",
        "xxhash64(trie, a, b) AS task",
        "explode(array_distinct(array(a, b))) AS run",
    )
    return task_runs.join(members, ["trie", "run"]).selectExpr(
        "task AS trie", "fingerprint", "task"
    )
