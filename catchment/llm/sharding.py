"""Seeded, uniformly random shuffling and sharding of a corpus, using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of the corpus. Records
cross the network once and never leave the JVM, and the driver collects only one count per bucket.
"""

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.draws import random_sort_key
from catchment.llm.batches import counts_to_offsets
from catchment.llm.rows import unused_column_name, with_struct_fields
from catchment.plans.scratch import materialize, temporary_tables

BUCKET_BYTES = 32 << 20

_RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the text size in bytes plus a fixed overhead for the id and length."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _RECORD_OVERHEAD
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both contiguous from 0. Shards differ by at most one row.

    The order depends only on the ids, texts and arguments, not on the input partitioning. Identical texts with
    different ids are bucketed independently; rows with the same id and text share a bucket and get different slots.
    With fewer rows than shards, some shards are empty. The input is read twice and must not change between reads.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = random_sort_key(seed, "doc_id", "text")
    bucket_sizes = _count_rows_per_bucket(docs, sort_key, bucket_bytes)
    num_partitions = min(
        len(bucket_sizes),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucket_col, partition_col, index_col = (
        unused_column_name(docs, prefix) for prefix in ("bucket", "task", "index")
    )

    # Each partition holds consecutive buckets, so it writes to few shards and its files follow the previous partition's.
    bucketed_df = (
        docs.withColumn(bucket_col, F.pmod(sort_key, len(bucket_sizes)))
        .withColumn(
            partition_col,
            F.expr(f"int({bucket_col} * {num_partitions} DIV {len(bucket_sizes)})"),
        )
        .repartitionById(num_partitions, partition_col)
    )
    # Row arrival order is nondeterministic, so number rows by content to get the same permutation on task retries.
    indexed_df = bucketed_df.withColumn(
        index_col,
        F.row_number().over(
            Window.partitionBy(partition_col, bucket_col).orderBy(sort_key)
        )
        - 1,
    )
    sharded_df = with_struct_fields(
        indexed_df, _place(bucket_sizes, shards, seed, F.struct(bucket_col, index_col))
    )
    return sharded_df.drop(bucket_col, partition_col, index_col).sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to a new directory and read it back.

    Within each `shard=<n>` subdirectory, reading the files in name order yields rows in ascending slot order.
    """
    sharded_df = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sharded_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(size: int, *seed: int) -> np.ndarray:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    swap_indices = (
        np.random.default_rng([part % 2**64 for part in seed])
        .integers(np.arange(1, size + 1))
        .tolist()
    )
    for i in reversed(range(size)):
        j = swap_indices[i]
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _count_rows_per_bucket(
    docs: DataFrame, sort_key: Column, bucket_bytes: int
) -> np.ndarray:
    with temporary_tables():
        sizes_df = materialize(
            docs.select(sort_key.alias("draw"), record_size().alias("size"))
        )
        num_buckets = ceil((sizes_df.agg(F.sum("size")).first()[0] or 1) / bucket_bytes)
        counts = dict(sizes_df.groupBy(F.pmod("draw", num_buckets)).count().collect())
    return np.array([counts.get(bucket, 0) for bucket in range(num_buckets)])


def _place(
    bucket_sizes: np.ndarray, shards: int, seed: int, bucket_and_index: Column
) -> Column:
    bucket_starts = counts_to_offsets(bucket_sizes)
    shard_starts = -(np.arange(shards) * -bucket_starts[-1] // shards)

    def assign_slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_permutation = lru_cache(maxsize=1)(
            lambda bucket: fisher_yates(bucket_sizes[bucket], seed, bucket)
        )
        for batch in batches:
            buckets, indices = (column.to_numpy() for column in batch.flatten())
            positions = bucket_starts[buckets]
            for bucket in np.unique(buckets).tolist():
                positions[buckets == bucket] += get_permutation(bucket)[
                    indices[buckets == bucket]
                ]
            shard_ids = np.searchsorted(shard_starts, positions, side="right") - 1
            columns = {
                "shard": shard_ids.astype(np.int32),
                "slot": positions - shard_starts[shard_ids],
            }
            yield pa.record_batch(columns).to_struct_array()

    return F.arrow_udf(assign_slots, "shard int, slot bigint").asNondeterministic()(
        bucket_and_index
    )
