"""Helpers for broadcasting a table of any size, one chunk at a time."""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.plans.scratch import materialize


def split_into_chunks(df: DataFrame, key_col: str) -> list[DataFrame]:
    """Split a materialized table into one or more chunks of about `tileCandidates` rows by hashing its unique key."""
    num_chunks = max(
        1, ceil(df.count() / max(1, settings.TILE_CANDIDATES.of(df.sparkSession)))
    )
    return [
        df.filter(F.pmod(F.xxhash64(key_col), num_chunks) == chunk_id)
        for chunk_id in range(num_chunks)
    ]


def broadcast_each(chunks: list[DataFrame]) -> Iterator[Broadcast]:
    """Yield each chunk as a broadcast Arrow table, unpersisting it when the iterator advances."""
    for chunk in chunks:
        broadcast_chunk = chunk.sparkSession.sparkContext.broadcast(chunk.toArrow())
        try:
            yield broadcast_chunk
        finally:
            broadcast_chunk.unpersist()


def fold_chunks(
    df: DataFrame,
    chunks: list[DataFrame],
    step_fn: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Apply `step_fn` cumulatively to `df`, once per broadcast chunk, materializing the result of each step."""
    materialized_df = None
    for broadcast_chunk in broadcast_each(chunks):
        df = materialized_df = materialize(
            step_fn(df, broadcast_chunk), replacing=materialized_df
        )
    return df
