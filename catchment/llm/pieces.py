"""Tokenisation with per-piece deduplication and caching.

Texts are split into pieces at word boundaries, where the tokenizer would split them anyway. A worker encodes each
distinct piece once and reassembles documents with array lookups, which is many times faster than encoding every word.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from catchment.llm.batches import to_bytes_list, counts_to_offsets

_MOST_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 40

# The standard split pattern for tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a client-side file. `directory` defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It defaults to one thread because a Spark task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece with `encode_pieces`, storing the results in a bounded cache.

    If the tokenizer is not known to split at word boundaries, each text is treated as a single piece.
    """

    def __init__(
        self,
        tokenizer_json: str,
        encode_pieces: Callable[[list[str]], Iterable[Sequence[int]]],
    ):
        self._cuts_words = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._encode_pieces = encode_pieces
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count of each text."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        # The next text in the buffer must not introduce a boundary before the last byte of the current one.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_array = pieces.dictionary_encode()

        packed = pa.array(
            self._packed_ids(to_bytes_list(dict_array.dictionary)), pa.large_binary()
        ).take(dict_array.indices)
        _, byte_offsets, ids = packed.buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(ids, np.int32, id_offsets[-1]), np.diff(id_offsets)

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = self._encode_pieces(
            [pieces[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, encoded):
            packed[index] = array("i", ids).tobytes()
            if len(pieces[index]) <= _LONGEST_REMEMBERED:
                self._known[pieces[index]] = packed[index]
        if len(self._known) > _MOST_REMEMBERED:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for piece in list(
                islice(
                    reversed(self._known), len(self._known) - _MOST_REMEMBERED * 3 // 4
                )
            ):
                del self._known[piece]
        return packed


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of split points: before whitespace next to visible ASCII, or punctuation after an ASCII letter.

    Only ASCII neighbours are considered, because any other character could itself be whitespace.
    """

    def match_bytes(byte_values: Iterable[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(np.isin(np.arange(256), list(byte_values)).tobytes()), bool
        )

    is_visible = match_bytes(range(33, 127))
    is_space = match_bytes(whitespace.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & is_visible[:-1]
        | match_bytes(b".,:;!?")[1:] & match_bytes(ascii_letters.encode())[:-1]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return is_boundary


def _splits_at_word_boundaries(spec: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return spec[name].get(sequence_key, [spec[name]]) if spec.get(name) else []

    def is_split_safe(token: dict) -> bool:
        content = token["content"].encode()
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            not is_context_sensitive
            and content.split() == [content]
            and not _find_word_boundaries(content).any()
        )

    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalizers
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            is_supported = split == _WORD_SPLIT and all(
                step in _WORDWISE_NORMALIZERS for step in normalizers
            )
        case _:
            is_supported = False
    return is_supported and all(map(is_split_safe, spec["added_tokens"]))
