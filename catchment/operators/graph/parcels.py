"""Worker-side helpers that pack many small messages into a few compressed payloads and unpack them after the shuffle.

This module is pickled by value for Spark workers, so it must not import anything else from the library.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "address int, parcel binary"

# Memory overhead of processing one message, excluding its payload.
BYTES_PER_MESSAGE = 32

# Chunk size for copying and encoding messages.
_PIECE_BYTES = 2**22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def fan_out_messages(
    senders: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Explode `adjacent` into one message per `vertex_id`, carrying the sender's payload of up to `longest` bytes."""
    chunk_size = max(1, _PIECE_BYTES // (longest + BYTES_PER_MESSAGE))
    for batch in senders:
        payloads = batch.drop_columns("adjacent")
        sender_indices = pc.list_parent_indices(batch["adjacent"])
        receivers = batch["adjacent"].flatten()
        for start in range(0, len(sender_indices), chunk_size):
            yield payloads.take(sender_indices.slice(start, chunk_size)).append_column(
                "vertex_id", receivers.slice(start, chunk_size)
            )


def pack_messages(
    messages: pa.RecordBatch, num_partitions: int, encode: BatchTransform
) -> Iterator[pa.RecordBatch]:
    """Hash-partition messages by `vertex_id` into one compressed `parcel` per non-empty partition (`address`).

    `encode` is applied before serialization and must preserve row count and order.
    """
    hashes = (
        messages["vertex_id"].fill_null(0).to_numpy().view(np.uint64) * _GOLDEN_RATIO
    )
    partition_ids = (
        ((hashes ^ hashes >> 32) * _GOLDEN_RATIO >> 32) * num_partitions >> 32
    ).astype(np.min_scalar_type(num_partitions))
    sort_indices = partition_ids.argsort(kind="stable")
    counts = np.bincount(partition_ids)
    non_empty = np.flatnonzero(counts)
    offsets = [0, *counts.cumsum().tolist()]
    for group in np.array_split(
        non_empty,
        min(len(non_empty), 1 + messages.get_total_buffer_size() // _PIECE_BYTES),
    ):
        start = offsets[group[0]]
        encoded = encode(messages.take(sort_indices[start : offsets[group[-1] + 1]]))
        payloads = [
            _serialize_compressed(
                encoded[
                    offsets[partition_id] - start : offsets[partition_id + 1] - start
                ]
            )
            for partition_id in group
        ]
        yield pa.record_batch(
            {
                "address": pa.array(group, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def unpack_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the compressed payloads into small batches of messages."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffers = (payload.as_buffer() for batch in batches for payload in batch["parcel"])
    return coalesce_batches(
        (
            pa.ipc.open_stream(buffer, options=options).read_next_batch()
            for buffer in buffers
        ),
        _PIECE_BYTES,
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate message batches into batches of about `target_bytes`, including per-message overhead."""
    buffered, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffered)
        buffered.clear()
        return combined

    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.get_total_buffer_size() + len(batch) * BYTES_PER_MESSAGE
        if buffered_bytes >= target_bytes:
            buffered_bytes = 0
            yield flush()
    if buffered:
        yield flush()


def _serialize_compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
