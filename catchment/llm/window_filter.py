"""A Bloom filter over windows (n-grams) of normalised words. It has no false negatives.

All bits for a window are in one 64-bit slot, so a lookup is one memory access. Spark merges the slots, and the client
receives each at most once. An undersized filter only produces more false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import SLICE_BYTES, to_bytes_list, get_byte_lengths, slices
from catchment.llm.words import Words
from catchment.plans.scratch import materialize, temporary_tables

# Offsets of the six-bit fields in a window's hash. Each field selects one bit in the window's slot.
_HASH_SHIFTS = np.arange(28, 64, 6, dtype=np.uint64)


@dataclass(frozen=True)
class WindowFilter:
    """A blocked Bloom filter, holding the window `lengths` in use and the 64-bit `slots`."""

    lengths: list[int]
    slots: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, window_length: Callable[[int], int], size_bytes: int
    ) -> "WindowFilter":
        """Build a filter from all windows in `text`. `window_length` maps a text's word count to its window length."""
        slots = np.zeros(max(1, size_bytes // 8), np.int64)
        compute_bits = partial(_compute_filter_bits, window_length, len(slots))
        with temporary_tables():
            bits_df = materialize(
                texts.select("text").mapInArrow(
                    compute_bits, "length bigint, slot bigint, bits bigint"
                )
            )
            lengths = sorted(
                length for (length,) in bits_df.select("length").distinct().collect()
            )
            merged_slots = (
                bits_df.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
            )
        slots[merged_slots["slot"].to_numpy()] = merged_slots["bits"].to_numpy()
        return cls(lengths, slots)

    def suspects(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that might contain a window in the filter."""
        might_contain = np.zeros(len(words.counts), bool)
        for length in self.lengths:
            starts = words.window_starts(length)
            slot, bits = _slots_and_bits(
                words.window_hashes(starts, length), len(self.slots)
            )
            might_contain[words.owner[starts[self.slots[slot] & bits == bits]]] = True
        return might_contain


def _compute_filter_bits(
    window_length: Callable[[int], int],
    slot_count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(get_byte_lengths(batch["text"]), SLICE_BYTES):
            words = Words.normalised(to_bytes_list(batch["text"][row_slice]))
            lengths = np.array(
                [window_length(count) for count in words.counts.tolist()]
            )[words.owner]
            for length in np.unique(lengths).tolist():
                starts = words.window_starts(length)
                slot, bits = _slots_and_bits(
                    words.window_hashes(starts[lengths[starts] == length], length),
                    slot_count,
                )
                yield pa.record_batch(
                    {"length": np.full(len(slot), length), "slot": slot, "bits": bits}
                )


def _slots_and_bits(
    hashes: np.ndarray, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros_like(hashes)
    for shift in _HASH_SHIFTS:
        bits |= np.uint64(1) << (hashes >> shift & np.uint64(63))
    return (hashes % np.uint64(slot_count)).view(np.int64), bits.view(np.int64)
