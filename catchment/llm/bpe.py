"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the encoding of its own text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens. Of all tokens that end at a position, only one is therefore
compatible with the last token of the preceding prefix. A suffix automaton over the vocabulary lists the candidates,
the compatible one is stored for each prefix, and the ids are recovered by backtracking. This is linear in word length.

Encoding and decoding are both narrow transformations. When encoding, the tokenizers library is used only for
normalisation and pre-tokenisation.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catchment.llm.batches import (
    SLICE_BYTES,
    Columns,
    WorkerSingleton,
    to_list_array,
    apply_text_udf,
    slices,
)
from catchment.llm.pieces import PieceEncoder, load_tokenizer
from catchment.llm.rows import with_struct_fields
from catchment.llm.suffix_automaton import SuffixAutomaton

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_json: str, round_trip: bool = False) -> DataFrame:
    """Add a `token_ids` column by encoding `text` with the given BPE tokenizer. Null text yields no tokens.

    Special tokens are recognised in the text but not added, and no truncation or padding is applied. Raises
    ValueError if the tokenizer uses options other than plain merges and an end-of-word suffix.

    If `round_trip` is set, also add `decoded` as `decode` would, without needing a second Python worker per task.
    """
    _require_plain_bpe(json.loads(tokenizer_json))
    encoder = WorkerSingleton(
        docs.sparkSession,
        lambda: PieceEncoder(
            tokenizer_json, partial(map, TextEncoder(tokenizer_json).ids)
        ),
    )
    decoder = (
        WorkerSingleton(docs.sparkSession, partial(_TextDecoder, tokenizer_json))
        if round_trip
        else None
    )

    def encode_batch(texts: list[bytes]) -> Columns:
        ids, counts = encoder.get().encode(texts)
        id_lists = to_list_array(pa.array(ids), counts)
        return {"token_ids": id_lists} | (
            {"decoded": decoder.get().texts(id_lists)} if round_trip else {}
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            encode_batch,
            "token_ids array<int>" + (", decoded string" if round_trip else ""),
        ),
    )


def decode(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a `decoded` column by decoding `token_ids`, keeping special tokens and skipping null or unknown ids.

    Tokens are joined by the tokenizer's decoder, or by single spaces if it has none. A null list yields an empty
    string.
    """
    decoder = WorkerSingleton(df.sparkSession, partial(_TextDecoder, tokenizer_json))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
            ):
                yield decoder.get().texts(id_lists[row_slice])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")("token_ids"))


class PrefixEncoder:
    """Applies BPE merges to a single word, given as a sequence of character ids."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        merged_ids = [vocabulary[left + right] for left, right in merges]
        self._pairs = pairs
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        self._rank = dict.fromkeys(vocabulary.values(), -1) | {
            token: rank for rank, token in enumerate(merged_ids)
        }

        token_to_chars = {
            token: (token,) for token, rank in self._rank.items() if rank < 0
        }
        for rank, (token, (left, right)) in enumerate(zip(merged_ids, pairs)):
            if (
                self._rank[token] != rank
                or max(self._rank[left], self._rank[right]) > rank
            ):
                raise ValueError(
                    "every token must come from one merge, which follows the merges of its parts"
                )
            # A token is unreachable if an earlier merge applies across the boundary between its two parts.
            if (
                left in token_to_chars
                and right in token_to_chars
                and self._stay_apart(left, right, until=rank)
            ):
                token_to_chars[token] = token_to_chars[left] + token_to_chars[right]

        self._automaton = SuffixAutomaton(token_to_chars.values())
        tokens_by_state = {
            next(self._automaton.window_states(char_ids, len(char_ids))): [
                (token, len(char_ids))
            ]
            for token, char_ids in token_to_chars.items()
        }
        self._ending_at = self._automaton.with_suffixes(tokens_by_state)
        self._compatible = lru_cache(maxsize=1 << 16)(self._stay_apart)

    def encode(self, char_ids: Sequence[int]) -> list[int]:
        last_tokens = [(-1, 0)]
        is_compatible = self._compatible
        candidates_by_state = self._ending_at
        for end, (state, match_length) in enumerate(self._automaton.scan(char_ids), 1):
            for candidate in candidates_by_state[state]:
                token, length = candidate
                if length <= match_length and (
                    length == end or is_compatible(last_tokens[end - length][0], token)
                ):
                    last_tokens.append(candidate)
                    break
        ids, end = [], len(char_ids)
        while end:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return True if no merge ranked below `until` applies across the boundary of two adjacent tokens.

        The tokens' merges are undone in reverse rank order. When ranks tie, BPE applies the leftmost merge first.
        """
        rank = self._rank
        while self._rank_of_pair.get((left, right), inf) >= until:
            if rank[left] > rank[right]:
                until = rank[left]
                left = self._pairs[rank[left]][1]
            elif rank[right] >= 0:
                until = rank[right] + 1
                right = self._pairs[rank[right]][0]
            else:
                return True
        return False


class TextEncoder:
    """Splits a text into special tokens and words, and encodes the words."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._words = PrefixEncoder(vocabulary, merges)
        self._vocabulary = vocabulary
        self._suffix = suffix
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = _build_tokenizer_without_model(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def ids(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            for word in self._split(segment):
                char_ids = map(
                    self._vocabulary.get, [*word[:-1], word[-1] + self._suffix]
                )
                ids += self._words.encode(
                    [char_id for char_id in char_ids if char_id is not None]
                )
        return ids

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


class _TextDecoder:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._decoder = _build_tokenizer_without_model(spec).decoder

    def texts(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 1)
        )
        is_known = self._known[ids]
        row_indices = np.repeat(
            np.arange(len(id_lists)), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        tokens = to_list_array(
            self._tokens.take(ids[is_known]),
            np.bincount(row_indices[is_known], minlength=len(id_lists)),
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )


def _build_tokenizer_without_model(spec: dict) -> Tokenizer:
    """Build a tokenizer with an empty BPE model, keeping only its pre- and post-processing steps."""
    return load_tokenizer(
        json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
    )


def _require_plain_bpe(spec: dict) -> None:
    if spec["model"].get("type") != "BPE":
        raise ValueError("the tokenizer's model is not BPE")
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
