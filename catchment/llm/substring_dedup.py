"""Substring deduplication: remove long repeated word sequences, found by doubling the window length at each level.

A window can be repeated only if every shorter window inside it is. Each level therefore keeps only the passages
made of repeated windows, and the next level searches just those passages for windows of twice the length.

Within a level, passages are hash-partitioned into blocks. Each block sends every distinct window hash once to its
hash bucket and receives one duplicate flag per hash. No positions are shuffled, and even a very frequent window
costs one entry per block. Early levels only prefilter, so they send 32 bits per window; the final level sends 96.
"""

from collections import deque
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_bytes_list,
    to_string_array,
    counts_to_offsets,
    get_byte_lengths,
    apply_text_udf,
    pack_rows,
    to_record_batch,
    unpack_rows,
)
from catchment.llm.rows import KEY_TYPE, row_key, join_derived_fields
from catchment.llm.words import SPANS_TYPE, Words
from catchment.plans.ordering import top_n_per_group
from catchment.plans.scratch import materialize
from catchment.session import eager_shuffle_cleanup

BLOCK_BYTES = 3 << 20

_BLOCKS_PER_BUCKET = 3
_PASSAGE_SCHEMA = f"key {KEY_TYPE}, start int, stop int, text string"
_LOOKUP_REQUEST_SCHEMA = "block bigint, bucket bigint, hashes binary, checks binary"
_LOOKUP_RESPONSE_SCHEMA = "block bigint, bucket bigint, repeated binary"
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 35,
    first_length: int = 9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of `length` words that also occurs at another position in any document.

    All occurrences are removed, including the first. Words are split on ASCII whitespace. `text` becomes the remaining
    words joined with single spaces, or empty for a null text; `n_words`, `n_removed` and `removed_spans` are added.
    Duplicate rows count as separate occurrences. `first_length` and `block_bytes` affect only performance.
    """
    _, passages_df = deque(
        find_repeats_by_level(docs, min(first_length, length), length, block_bytes),
        maxlen=1,
    ).pop()
    spans_df = passages_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )

    def remove_matched_spans(matched_row: Column) -> Column:
        return apply_text_udf(_remove_spans, _RESULT_SCHEMA, matched_row["spans"])

    return join_derived_fields(docs, row_key(), spans_df, remove_matched_spans)


def find_repeats_by_level(
    docs: DataFrame,
    first_length: int,
    last_length: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its passages: the maximal runs in which every window of that length is repeated.

    Each passage has its document's `key`, the word offsets `start` and `stop`, and its `text`. The length doubles
    until no passages remain or it reaches `last_length`, which caps the final step. Each level's table is deleted
    once the next one is materialized.
    """
    candidates_df, total_bytes = _cap_duplicate_rows(
        docs.select(row_key().alias("key"), F.lit(0).alias("start"), "text")
    )
    length, passages_df = first_length, None
    while True:
        level = _RepeatedWindowSearch(
            length,
            ceil((total_bytes or 1) / block_bytes),
            decides=last_length in (None, length),
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            passages_df = materialize(
                level.passages(candidates_df), replacing=passages_df
            )
        yield length, passages_df
        if length == last_length or passages_df.isEmpty():
            return
        length = min(2 * length, last_length or 2 * length)
        candidates_df = passages_df.filter(
            F.col("stop") - F.col("start") >= length
        ).drop("stop")
        total_bytes = candidates_df.agg(F.sum(F.octet_length("text"))).first()[0]


def _cap_duplicate_rows(texts: DataFrame) -> tuple[DataFrame, int | None]:
    """Return at most two copies of each row, and their total text bytes. Two reveal all repeats without block skew."""
    key_counts_df = texts.groupBy("key", F.octet_length("text").alias("bytes")).count()
    total_bytes, max_copies = key_counts_df.agg(
        F.expr("sum(bytes * least(count, 2))"), F.max("count")
    ).first()
    if (max_copies or 0) > 2:
        texts = materialize(
            top_n_per_group(texts, ["key"], ["key"], 2, "copy").drop("copy")
        )
    return texts, total_bytes


class _RepeatedWindowSearch:
    """Distributed search for repeated windows of a single length."""

    def __init__(self, length: int, num_blocks: int, decides: bool):
        self.length = length
        self.blocks = num_blocks
        self.decides = decides
        self.buckets = ceil(num_blocks / _BLOCKS_PER_BUCKET)
        self._schemas = {
            ddl: ddl_to_arrow_schema(ddl)
            for ddl in (
                _PASSAGE_SCHEMA,
                _LOOKUP_REQUEST_SCHEMA,
                _LOOKUP_RESPONSE_SCHEMA,
            )
        }

    def passages(self, candidates_df: DataFrame) -> DataFrame:
        blocks = candidates_df.withColumn(
            "block", F.pmod(F.xxhash64("key", "start"), self.blocks)
        ).groupBy("block")
        # Wrap the methods in lambdas: Spark decides what to pass from a function's parameter count, and would count `self`.
        requests_df = blocks.applyInArrow(
            lambda block: self._ask(block), _LOOKUP_REQUEST_SCHEMA
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            lambda bucket: self._answer(bucket), _LOOKUP_RESPONSE_SCHEMA
        )
        cogrouped = blocks.cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, responses: self._survivors(block, responses), _PASSAGE_SCHEMA
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self)
        buckets, bucket_starts = np.unique(
            windows.names >> np.uint64(32), return_index=True
        )
        offsets = np.append(bucket_starts, len(windows.names))
        requests = {
            "block": np.full(len(buckets), block["block"][0].as_py()),
            "bucket": buckets,
            "hashes": pack_rows(windows.names.astype(np.uint32), offsets),
            "checks": pack_rows(
                windows.checks, offsets if self.decides else np.zeros_like(offsets)
            ),
        }
        return self._table(requests, _LOOKUP_REQUEST_SCHEMA)

    def _answer(self, requests: pa.Table) -> pa.Table:
        _, group_ids = _group_duplicates(
            unpack_rows(requests["hashes"], np.uint32),
            unpack_rows(requests["checks"], np.uint64),
        )
        offsets = counts_to_offsets(get_byte_lengths(requests["hashes"]) // 4)
        responses = {name: requests[name].to_numpy() for name in ("block", "bucket")}
        responses["repeated"] = pack_rows(
            (np.bincount(group_ids) > 1)[group_ids], offsets
        )
        return self._table(responses, _LOOKUP_RESPONSE_SCHEMA)

    def _survivors(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self)
        words = windows.words
        in_other_blocks = unpack_rows(responses.sort_by("bucket")["repeated"], np.bool_)
        is_repeated = np.zeros(len(words), bool)
        is_repeated[windows.starts] = (
            in_other_blocks | (np.bincount(windows.group) > 1)
        )[windows.group]

        starts, stops = words.runs(is_repeated)
        stops += self.length - 1
        row_indices = words.owner[starts]
        shift = block["start"].to_numpy()[row_indices] - words.bounds[row_indices]
        passages = {
            "key": block["key"].combine_chunks().take(row_indices),
            "start": starts + shift,
            "stop": stops + shift,
            "text": to_string_array(words.joined(starts, stops)),
        }
        return self._table(passages, _PASSAGE_SCHEMA)

    def _table(self, columns: Columns, ddl: str) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(columns, self._schemas[ddl])])


class _BlockWindows:
    """The distinct windows of a block, ordered independently of its row order.

    `names` holds hash keys with the bucket id in the high 32 bits and 32 bits of the window hash in the low bits.
    `checks` holds secondary 64-bit hashes, or is empty on prefilter levels.
    """

    def __init__(self, block: pa.Table, level: _RepeatedWindowSearch):
        self.words = Words(to_bytes_list(block["text"]))
        self.starts = self.words.window_starts(level.length)
        hashes = self.words.window_hashes(self.starts, level.length)
        buckets = (hashes >> np.uint64(32)) * np.uint64(level.buckets) >> np.uint64(32)
        keys = buckets << np.uint64(32) | hashes.astype(np.uint32)
        secondary_hashes = (
            self.words.window_hashes(self.starts, level.length, seed=1)
            if level.decides
            else hashes[:0]
        )
        unique_indices, self.group = _group_duplicates(keys, secondary_hashes)
        self.names = keys[unique_indices]
        self.checks = (
            secondary_hashes[unique_indices] if level.decides else secondary_hashes
        )


def _group_duplicates(
    keys: np.ndarray, secondary_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal entries and return one index per group, in ascending key order, and each entry's group id."""
    order = (
        np.lexsort((secondary_hashes, keys))
        if len(secondary_hashes)
        else np.argsort(keys)
    )
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(keys[order]) != 0
    if len(secondary_hashes):
        is_group_start[1:] |= np.diff(secondary_hashes[order]) != 0
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> Columns:
    words = Words(texts)
    is_removed = words.covered(*words.from_spans(spans))
    starts, stops = words.runs(~is_removed)
    remaining_runs: list[list[bytes]] = [[] for _ in texts]
    for text_index, run in zip(
        words.owner[starts].tolist(), words.joined(starts, stops)
    ):
        remaining_runs[text_index].append(run)
    return {
        "text": to_string_array([b" ".join(runs) for runs in remaining_runs]),
        "n_words": words.counts,
        "n_removed": words.count_per_text(is_removed),
        "removed_spans": words.to_spans(*words.runs(is_removed)),
    }
