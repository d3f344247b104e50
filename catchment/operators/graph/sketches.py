"""Worker-side helpers that merge HyperLogLog sketches per vertex and encode them compactly for the shuffle.

A sparse sketch is a list of coupons, one per element, each holding a hashed address and a five-bit rank. Its count is
practically exact. A sketch becomes dense once that is smaller: it stores the minimum register value, a four-bit offset
per register, and a coupon for each register that overflows. No rank is lost, so merge order does not matter.

A few sketches may be shared with all tasks. A row then represents the union of its `sketch` and the shared sketches
referenced by its `cited` bitmask.

This module is pickled by value for Spark workers, so it must not import anything else from the library.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RANK_BITS = 5
# Maximum number of shared sketches: one per bit of a bigint, excluding the sign bit.
MOST_POSTED = 63

_REGISTERS_AT_ONCE = 2**22
# If a vertex has more sketches than this, they are merged before the shuffle.
_MOST_UNMERGED = 16


def coupon_bytes(bits: int) -> int:
    """Return the coupon width in bytes for a sketch with 2 ** `bits` registers."""
    return 3 if bits <= 12 else 4


def merge_sorted_sketches(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Merge the sketches of consecutive rows with the same `vertex_id`.

    Yield the first row of each run, with the union in `sketch` and its estimated cardinality in `reach`.
    """
    chunk_size, pending = max(1, _REGISTERS_AT_ONCE >> bits), []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            rows = pa.concat_batches(
                [
                    *(row.drop_columns("reach") for row in pending),
                    batch.slice(start, chunk_size),
                ]
            )
            run_lengths = np.diff(
                pc.run_end_encode(rows["vertex_id"]).run_ends.to_numpy(), prepend=0
            )
            unions, cardinalities = _union_sketches(
                rows["sketch"],
                np.repeat(np.arange(len(run_lengths)), run_lengths),
                bits,
            )
            run_starts = run_lengths.cumsum() - run_lengths
            merged = _with_columns(rows.take(run_starts), sketch=unions).append_column(
                "reach", pa.array(cardinalities)
            )
            if "cited" in rows.column_names:
                merged = _with_columns(
                    merged,
                    cited=pa.array(
                        np.bitwise_or.reduceat(rows["cited"].to_numpy(), run_starts)
                    ),
                )
            pending = [merged[-1:]]
            if len(merged) > 1:
                yield merged[:-1]
    yield from pending


def merge_unsorted_sketches(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Sort rows and apply `merge_sorted_sketches`, preferring each vertex's row with a non-null `declared`."""
    merged = iter(())
    for batch in batches:
        previous = [rows.drop_columns("reach") for rows in merged]
        merged = merge_sorted_sketches(
            _iter_sorted_batches(
                pa.concat_batches([*previous, batch]) if previous else batch, bits
            ),
            bits,
        )
    yield from merged


def merge_hub_sketches(rows: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    """Pre-aggregate each `vertex_id` with more than `_MOST_UNMERGED` rows into a single row."""
    vertex_indices = rows["vertex_id"].dictionary_encode("encode").indices.to_numpy()
    is_hub = (np.bincount(vertex_indices) > _MOST_UNMERGED)[vertex_indices]
    merged = (
        batch.drop_columns("reach")
        for batch in merge_unsorted_sketches([rows.filter(is_hub)], bits)
    )
    return pa.concat_batches([rows.filter(~is_hub), *merged])


def resolve_sketch_references(
    rows: pa.RecordBatch, shared: Sequence[bytes], bits: int
) -> pa.RecordBatch:
    """Add `whole`, the union of each merged row's own and referenced sketches, and set `reach` to its cardinality.

    References are also inlined into a dense `sketch`, since that takes no extra space.
    """
    bitmasks = rows["cited"].to_numpy()
    if not len(referencing_rows := np.flatnonzero(bitmasks)):
        return rows.append_column("whole", rows["sketch"])
    all_sketches = pa.concat_arrays(
        [rows["sketch"], pa.array(shared, rows["sketch"].type)]
    )
    row_indices, shared_indices = np.nonzero(
        bitmasks[:, None] >> np.arange(len(shared)) & 1
    )
    row_indices, sketch_indices = np.concatenate(
        [referencing_rows, row_indices]
    ), np.concatenate([referencing_rows, len(rows) + shared_indices])
    chunks = np.array_split(
        row_indices.argsort(), 1 + (len(row_indices) << bits) // _REGISTERS_AT_ONCE
    )
    batches = (
        pa.record_batch(
            {
                "vertex_id": row_indices[chunk],
                "sketch": all_sketches.take(sketch_indices[chunk]),
            }
        )
        for chunk in chunks
    )
    unions = pa.concat_batches(list(merge_sorted_sketches(batches, bits)))
    resolved, reach = (
        pc.replace_with_mask(rows[name], bitmasks != 0, unions[name])
        for name in ("sketch", "reach")
    )
    is_dense = pc.greater(pc.binary_length(rows["sketch"]), 2**bits // 2)
    updates = {
        "sketch": pc.if_else(is_dense, resolved, rows["sketch"]),
        "cited": pc.if_else(is_dense, 0, rows["cited"]),
    }
    return _with_columns(rows, reach=reach, **updates).append_column("whole", resolved)


def split_coupons(rows: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    """Move each sparse `sketch` into a `coupons` column with one struct field per coupon byte.

    This layout compresses well: high ranks are rare, and the leading bytes of the sorted coupons are delta-encoded.
    """
    width = coupon_bytes(bits)
    sketches = rows["sketch"]
    is_dense = pc.greater(pc.binary_length(sketches), 2**bits // 2)
    empty = pa.scalar(b"", sketches.type)
    sparse = pc.if_else(is_dense, empty, sketches)
    counts = pc.binary_length(sparse).to_numpy() // width
    offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
    leading_bytes, *other_bytes = _get_data_buffer(sparse).reshape(-1, width).T.copy()
    deltas = np.diff(leading_bytes, prepend=np.uint8(0))
    starts = offsets[:-1][counts > 0]
    deltas[starts] = leading_bytes[starts]
    coupons = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([deltas, *other_bytes], list("abcd"[:width])),
    )
    return _with_columns(
        rows, sketch=pc.if_else(is_dense, sketches, empty)
    ).append_column("coupons", coupons)


def join_coupons(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Decode `coupons` back into sparse sketches, reversing `split_coupons`."""
    counts, (deltas, *other_bytes) = (
        rows["coupons"].value_lengths().to_numpy(),
        rows["coupons"].flatten().flatten(),
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint8), deltas.to_numpy().cumsum(dtype=np.uint8)]
    )
    byte_matrix = np.column_stack(
        [
            prefix_sums[1:] - np.repeat(prefix_sums[counts.cumsum() - counts], counts),
            *other_bytes,
        ]
    )
    sparse = _cut(byte_matrix, counts * byte_matrix.shape[1]).cast(rows["sketch"].type)
    return _with_columns(
        rows.drop_columns("coupons"),
        sketch=pc.if_else(counts > 0, sparse, rows["sketch"]),
    )


def _with_columns(rows: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    for name, values in columns.items():
        field = rows.schema.field(name)
        rows = rows.set_column(
            rows.schema.get_field_index(name), field, values.cast(field.type)
        )
    return rows


def _iter_sorted_batches(rows: pa.RecordBatch, bits: int) -> Iterator[pa.RecordBatch]:
    sort_indices = pc.sort_indices(
        rows, [("vertex_id", "ascending"), ("declared", "descending")]
    )
    chunk_size = max(1, _REGISTERS_AT_ONCE >> bits)
    return (
        rows.take(sort_indices.slice(start, chunk_size))
        for start in range(0, len(rows), chunk_size)
    )


def _union_sketches(
    sketches: pa.Array, runs: np.ndarray, bits: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the merged sketch and estimated cardinality of each run. `runs` holds run ids ascending from 0."""
    num_registers = 2**bits
    width = coupon_bytes(bits)
    num_runs = runs[-1] + 1
    coupons, dense_registers, dense_runs = _unpack_sketches(
        sketches, runs, num_registers, width
    )
    counts = np.bincount(coupons >> 32, minlength=num_runs)
    is_dense = counts * width > num_registers // 2
    is_dense[dense_runs] = True
    dense_indices = is_dense.cumsum() - 1
    in_dense_run = np.repeat(is_dense, counts)

    registers = np.zeros((is_dense.sum(), num_registers), np.uint8)
    while len(
        odd := np.flatnonzero(
            (np.arange(len(dense_registers)) - np.searchsorted(dense_runs, dense_runs))
            % 2
        )
    ):
        dense_registers[odd - 1] = np.maximum(
            dense_registers[odd - 1], dense_registers[odd]
        )
        dense_registers = np.delete(dense_registers, odd, axis=0)
        dense_runs = np.delete(dense_runs, odd)
    registers[dense_indices[dense_runs]] = dense_registers
    dense_coupons = coupons[in_dense_run]
    register_indices = dense_indices[dense_coupons >> 32] * num_registers + (
        (dense_coupons >> RANK_BITS) & (num_registers - 1)
    )
    np.maximum.at(
        registers.ravel(),
        register_indices,
        dense_coupons.astype(np.uint8) & (2**RANK_BITS - 1),
    )

    counts[is_dense] = np.rint(_estimate_cardinalities(registers))
    return _pack_sketches(coupons[~in_dense_run], registers, is_dense, width), counts


def _unpack_sketches(
    sketches: pa.Array, runs: np.ndarray, size: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct coupons (run id in the high 32 bits) and the dense sketches' registers and run ids."""
    prefix_bytes = 1 + size // 2
    is_dense = pc.binary_length(sketches).to_numpy() >= prefix_bytes
    dense = sketches.filter(is_dense)
    prefixes = _get_data_buffer(pc.binary_slice(dense, 0, prefix_bytes)).reshape(
        -1, prefix_bytes
    )
    registers = (
        np.hstack([prefixes[:, 1:] >> 4, prefixes[:, 1:] & 15]) + prefixes[:, :1]
    )

    coupon_lists = pa.concat_arrays(
        [
            sketches.filter(~is_dense),
            pc.binary_slice(dense, prefix_bytes, prefix_bytes + size * width),
        ]
    )
    run_ids = np.concatenate([runs[~is_dense], runs[is_dense]])
    coupons = np.repeat(
        run_ids << (32 - 8 * width), pc.binary_length(coupon_lists).to_numpy() // width
    )
    for byte in _get_data_buffer(coupon_lists).reshape(-1, width).T:
        coupons <<= 8
        coupons |= byte
    coupons.sort()
    return coupons[np.diff(coupons, prepend=-1) > 0], registers, runs[is_dense]


def _pack_sketches(
    coupons: np.ndarray, registers: np.ndarray, is_dense: np.ndarray, width: int
) -> pa.Array:
    num_registers = registers.shape[1]
    min_ranks = registers.min(axis=1, keepdims=True)
    deltas = registers - min_ranks
    dense_indices, register_indices = np.divmod(
        np.flatnonzero(deltas > 15), num_registers
    )
    overflow = (
        np.flatnonzero(is_dense)[dense_indices] << 32
        | register_indices << RANK_BITS
        | registers[dense_indices, register_indices]
    )
    coupons = np.sort(np.concatenate([coupons, overflow]))
    high_nibbles, low_nibbles = np.hsplit(np.minimum(deltas, 15), 2)
    prefixes = _cut(
        np.hstack([min_ranks, high_nibbles << 4 | low_nibbles]),
        is_dense * (1 + num_registers // 2),
    )
    byte_matrix = coupons.astype(">u4").view(np.uint8).reshape(-1, 4)[:, -width:]
    coupon_lists = _cut(
        byte_matrix, np.bincount(coupons >> 32, minlength=len(is_dense)) * width
    )
    return pc.binary_join_element_wise(prefixes, coupon_lists, b"")


def _estimate_cardinalities(registers: np.ndarray) -> np.ndarray:
    """Apply Ertl's estimator (2017), which needs no bias correction while some registers are still empty."""
    num_registers = registers.shape[1]
    num_empty = (registers == 0).sum(axis=1)
    total = np.ldexp(np.float32(1), -registers.view(np.int8)).sum(axis=1, dtype=float)
    empty_term = num_empty / num_registers
    for exponent in range(32):
        empty_term = empty_term * empty_term
        total += num_registers * empty_term * 2.0**exponent
    return num_registers * num_registers / (2 * np.log(2) * total)


def _get_data_buffer(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a binary array, which must be newly built rather than a slice."""
    return np.frombuffer(
        values.buffers()[2] or b"", np.uint8, values.total_values_length
    )


def _cut(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
