"""Message passing from each vertex to its neighbours, without shuffling one row per edge.

Each vertex is joined to its adjacency list. Tasks then pack their messages into one compressed payload per target
partition, and Spark shuffles the payloads. The task count scales with data volume to keep per-task memory bounded.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph import parcels
from catchment.plans.joins import ColocatedTable, Salting, lookup_join
from catchment.plans.scratch import cached

cloudpickle.register_pickle_by_value(parcels)

# Target size of the messages a task receives in total, or packs in one batch.
BYTES_PER_TASK = 2**25

_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MessageStats:
    """Message count, total payload bytes (`content`) and maximum payload bytes (`longest`)."""

    messages: int
    content: int
    longest: int


@contextmanager
def neighbour_lists(
    edges: DataFrame, sender: str, receiver: str
) -> Iterator[ColocatedTable]:
    """Yield cached adjacency lists: each sender's `vertex_id` with its distinct receivers in `adjacent`.

    A hub's list is salted across several rows.
    """
    pairs = edges.selectExpr(
        f"bigint({sender}) AS vertex_id", f"bigint({receiver}) AS neighbour"
    )
    salting = Salting.detect(pairs, "vertex_id")
    num_partitions = _choose_task_count(pairs, pairs.count() / _EDGES_PER_TASK)
    if (hubs := salting.shard_counts) is not None:
        # Deduplicate hub edges first, since duplicates could land in different salt buckets.
        hub_pairs, other_pairs = (
            lookup_join(pairs, hubs, "vertex_id", how, small=True)
            for how in ("left_semi", "left_anti")
        )
        pairs = other_pairs.unionByName(hub_pairs.distinct())
    partitioned = salting.split(pairs).repartition(num_partitions, *salting.keys)
    adjacency = partitioned.groupBy(*salting.keys).agg(
        F.collect_set("neighbour").alias("adjacent")
    )
    with cached(adjacency.sortWithinPartitions(*salting.keys)) as cached_df:
        cached_df.count()
        yield ColocatedTable(cached_df, salting)


def deliver(
    senders: DataFrame,
    volume: MessageStats,
    combine: parcels.BatchTransform,
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    encode: parcels.BatchTransform | None = None,
) -> DataFrame:
    """Send each row's payload columns to every `vertex_id` in its `adjacent` list.

    Before the shuffle, `combine` pre-aggregates the messages to hubs, and the optional `encode` transforms each message
    for better compression. `read` receives all messages for a partition's vertices and returns rows matching `schema`.
    """
    num_partitions = _choose_task_count(
        senders,
        (volume.content + volume.messages * parcels.BYTES_PER_MESSAGE) / BYTES_PER_TASK,
    )
    max_payload_bytes, encode = volume.longest, encode or (lambda batch: batch)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced = parcels.coalesce_batches(
            map(combine, parcels.fan_out_messages(batches, max_payload_bytes)),
            BYTES_PER_TASK,
        )
        return chain.from_iterable(
            map(
                lambda batch: parcels.pack_messages(batch, num_partitions, encode),
                coalesced,
            )
        )

    shuffled = senders.mapInArrow(pack_partition, parcels.SCHEMA).repartitionById(
        num_partitions, "address"
    )
    return shuffled.mapInArrow(
        lambda batches: read(parcels.unpack_messages(batches)), schema
    )


def _choose_task_count(df: DataFrame, min_tasks: float) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(min_tasks))
