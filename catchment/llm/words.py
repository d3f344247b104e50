"""Vectorized word splitting and sliding windows over a batch of texts, using flat NumPy arrays."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from catchment.llm.batches import to_bytes_list, counts_to_offsets, to_list_array

WHITESPACE = b" \t\n\v\f\r"

# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Span offsets are zero-based within their text, and `stop` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_COMBINE = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """A batch of texts split into words on separator bytes. A word's position is its index across the whole batch."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self._data = b" ".join([*texts, b""]).translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        self._inside = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._first_byte = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._first_byte, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def normalised(cls, texts: Sequence[bytes]) -> "Words":
        """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
        return cls([text.lower() for text in texts], NON_ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def vocabulary(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """The distinct words, and the dictionary index of the word at each position."""
        offsets = counts_to_offsets(self.lengths).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._data.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocab, codes = self.vocabulary
        return np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(vocab)), np.uint64, len(vocab)
        )[codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all windows of `length` words that fit within a single text."""
        return np.flatnonzero(
            np.arange(length, len(self) + length) <= self.bounds[1:][self.owner]
        )

    def window_hashes(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of each window by combining the hashes of its two halves."""
        hashes = self._hashes + np.uint64(seed)
        hashed_length = 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = hashes[:-step] * _COMBINE + hashes[step:]
            hashes ^= hashes >> np.uint64(30)
            hashes *= _SCRAMBLE
            hashes ^= hashes >> np.uint64(27)
            hashed_length += step
        return hashes[starts]

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions covered by at least one range."""
        start_counts, stop_counts = (
            np.bincount(endpoints, minlength=len(self) + 1)
            for endpoints in (starts, stops)
        )
        return np.cumsum(start_counts - stop_counts)[:-1] > 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the maximal runs of true values in `mask`, split at text boundaries."""
        continues_run = mask[:-1] & mask[1:] & (self.owner[:-1] == self.owner[1:])
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~continues_run
        is_end[:-1] &= ~continues_run
        return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions in each text. `positions` can be indices or a boolean mask."""
        return np.bincount(self.owner[positions], minlength=len(self.counts))

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Join the words of each non-empty range with single spaces."""
        byte_mask = self._inside.copy()
        byte_mask[self._first_byte + self.lengths] = True
        buffer = np.frombuffer(self._data, np.uint8)[byte_mask].tobytes()
        offsets = counts_to_offsets(self.lengths + 1)
        return [
            buffer[start:stop]
            for start, stop in zip(
                offsets[starts].tolist(), (offsets[stops] - 1).tolist()
            )
        ]

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (text index, start byte, stop byte) for each non-empty range, with offsets relative to its text."""
        text_indices = self.owner[starts]
        byte_starts = self._first_byte[starts] - self._text_starts[text_indices]
        byte_stops = (
            self._first_byte[stops - 1]
            + self.lengths[stops - 1]
            - self._text_starts[text_indices]
        )
        return list(
            zip(text_indices.tolist(), byte_starts.tolist(), byte_stops.tolist())
        )

    def to_spans(
        self, starts: np.ndarray, stops: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert ascending position ranges to a list of spans per text, including any extra `fields`."""
        text_offsets = self.bounds[self.owner[starts]]
        spans = pa.record_batch(
            {"start": starts - text_offsets, "stop": stops - text_offsets, **fields}
        ).to_struct_array()
        return to_list_array(spans, self.count_per_text(starts))

    def from_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert spans back to position ranges (the inverse of `to_spans`). Null lists are treated as empty."""
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            text_offsets + spans.flatten().field(name).to_numpy()
            for name in ("start", "stop")
        )
        return starts, stops
