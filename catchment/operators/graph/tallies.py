"""Worker-side helpers that count each vertex's edges to a small number of graph partitions.

Each message identifies a partition by its `code`. A code below the partition count is a neighbour's label. A vertex
also sends itself its own label, offset by the partition count.

This module is pickled by value for Spark workers, so it must not import anything else from the library.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "vertex_id bigint, label int, most bigint, tied bigint, kept bigint"


def counted(messages: pa.RecordBatch) -> pa.RecordBatch:
    """Pre-aggregate duplicate messages into a `count`, so a hub receives at most one per partition."""
    encoded_ids = messages["vertex_id"].dictionary_encode("encode")
    packed_keys = (
        encoded_ids.indices.to_numpy().astype(np.int64) << 8
        | messages["code"].to_numpy()
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    columns = [
        encoded_ids.dictionary.take(packed_keys >> 8),
        packed_keys.astype(np.int8),
        counts.astype(np.int32),
    ]
    return pa.record_batch(columns, names=["vertex_id", "code", "count"])


def tally_top_partitions(
    batches: Iterable[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Find the partitions that each vertex with a `label` has the most edges to.

    `most` is the highest edge count to any partition, `tied` is a bitmask of the partitions with that count, and `kept`
    is the edge count to the vertex's own partition. `batches` must contain all `counted` messages for these vertices.
    """
    if not (batches := list(batches)):
        return
    messages = pa.concat_batches(batches)
    encoded_ids = messages["vertex_id"].dictionary_encode("encode")
    vertex_indices, codes, counts = (
        column.to_numpy()
        for column in (encoded_ids.indices, messages["code"], messages["count"])
    )
    labels = np.full(len(encoded_ids.dictionary), -1, np.int32)
    self_rows = np.flatnonzero(codes >= parts)
    labels[vertex_indices[self_rows]] = codes[self_rows] - parts
    max_counts, tie_masks, internal_counts = np.zeros((3, len(labels)), np.int64)
    for partition in range(parts):
        partition_rows = np.flatnonzero(codes == partition)
        edge_counts = np.bincount(
            vertex_indices[partition_rows], counts[partition_rows], len(labels)
        ).astype(np.int64)
        tie_masks = (
            tie_masks * (edge_counts <= max_counts)
            | (edge_counts >= np.maximum(max_counts, 1)).astype(np.int64) << partition
        )
        max_counts = np.maximum(max_counts, edge_counts)
        internal_counts = np.where(labels == partition, edge_counts, internal_counts)
    columns = {
        "vertex_id": encoded_ids.dictionary,
        "label": labels,
        "most": max_counts,
        "tied": tie_masks,
        "kept": internal_counts,
    }
    yield pa.record_batch(columns).filter(labels >= 0)
