"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a word-level generalised suffix automaton. Streaming a document through
it gives the longest match ending at each word in constant time per word. The documents are never shuffled.

A large benchmark is sharded into several automata, applied in sequential passes. A Bloom filter first rules out
documents that cannot match, so only the few remaining candidates go through every pass.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import (
    Columns,
    WorkerSingleton,
    to_bytes_list,
    to_string_array,
    apply_text_udf,
)
from catchment.llm.rows import unused_column_name, with_struct_fields
from catchment.llm.suffix_automaton import SuffixAutomaton
from catchment.llm.window_filter import WindowFilter
from catchment.llm.words import SPANS_TYPE, Words
from catchment.plans.scratch import materialize

_HITS_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, "
    f"hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
)

# Keeps the Bloom filter's false positive rate below 1 in 100,000 windows of typical prose.
_FILTER_BYTES_PER_ITEM_BYTE = 4


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    length: int = 10,
    coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Find all benchmark matches that span at least `length` words or a `coverage` fraction of the item.

    `items` must have `item_id` and `text` columns. Matching ignores ASCII punctuation and case. Adds `n_words`,
    `n_hit` (number of matched words), `longest_match` (0 if there is no hit), the merged `hit_spans`, the distinct
    `item_ids` as sorted strings, `contaminated`, and `clean_text` (the text with the spans removed).

    Null text has no words and stays null. Items without words never match, duplicate items count once, and
    items with a null id are matched but omitted from `item_ids`.

    Each automaton indexes about `automaton_bytes` of item text. For larger benchmarks, the documents are read twice
    through a Bloom filter of at most `filter_bytes`. Both limits bound broadcast size and do not affect the result.
    """
    items = (
        items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = ceil(item_bytes / automaton_bytes)
    window_length = partial(_window_length, length, coverage)
    hits_col = unused_column_name(docs, "hits")

    def match_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).collect()
        matcher = WorkerSingleton(
            docs.sparkSession,
            partial(_Matcher, list(map(tuple, shard_items)), window_length),
        )
        return df.withColumn(
            hits_col,
            apply_text_udf(partial(_add_hits, matcher), _HITS_SCHEMA, F.col(hits_col)),
        )

    if num_shards == 1:
        result = match_shard(
            docs.withColumn(hits_col, F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")), 0
        )
    else:
        bloom_filter = WindowFilter.of(
            items,
            window_length,
            min(filter_bytes, _FILTER_BYTES_PER_ITEM_BYTE * item_bytes),
        )
        (candidate_docs, clean_docs), checkpoint = (
            _prefilter_docs(docs, bloom_filter, hits_col),
            None,
        )
        for shard_id in range(num_shards):
            checkpoint = materialize(candidate_docs, replacing=checkpoint)
            candidate_docs = match_shard(checkpoint, shard_id)
        result = clean_docs.union(candidate_docs)
    result = with_struct_fields(result, F.col(hits_col)).drop(hits_col)
    return result.withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def _window_length(length: int, coverage: float, item_words: int) -> int:
    return max(1, min(length, ceil(coverage * item_words)))


def _prefilter_docs(
    docs: DataFrame, bloom_filter: WindowFilter, hits_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (candidate, clean) using the Bloom filter, initialising `hits_col` to zero hits in both."""
    shared_filter = WorkerSingleton(docs.sparkSession, lambda: bloom_filter)

    def flag_candidates(texts: list[bytes]) -> Columns:
        words = Words.normalised(texts)
        return {"n_words": words.counts, "suspect": shared_filter.get().suspects(words)}

    flagged = docs.withColumn(
        hits_col, apply_text_udf(flag_candidates, "n_words bigint, suspect boolean")
    )
    no_hits = F.expr(f"struct({hits_col}.n_words, 0, 0, array(), array(), NULL)").cast(
        f"struct<{_HITS_SCHEMA}>"
    )
    is_candidate = F.col(hits_col)["suspect"]
    return flagged.filter(is_candidate).withColumn(hits_col, no_hits), flagged.filter(
        ~is_candidate
    ).withColumn(hits_col, no_hits)


class _Matcher:
    """Suffix automaton over one shard of items. Each state lists the windows ending there as (length, window id)."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, bytes]],
        window_length: Callable[[int], int],
    ):
        words = Words.normalised([bytes(text) for _, text in items])
        distinct_words, codes = words.vocabulary
        self._symbol_of = {
            word: symbol for symbol, word in enumerate(to_bytes_list(distinct_words))
        }
        sequences = [
            item_codes.tolist() for item_codes in np.split(codes, words.bounds[1:-1])
        ]
        self._automaton = SuffixAutomaton(sequences)

        item_ids_by_window = defaultdict(set)
        for (item_id, _), sequence in zip(items, sequences):
            length = window_length(len(sequence))
            for state in self._automaton.window_states(sequence, length):
                item_ids_by_window[state, length].add(item_id)
        windows_by_state = defaultdict(list)
        for window_id, (state, length) in enumerate(item_ids_by_window):
            windows_by_state[state].append((length, window_id))
        self._windows_at = self._automaton.with_suffixes(windows_by_state)
        self._shortest = min((length for _, length in item_ids_by_window), default=1)
        self.items_of = [tuple(ids - {None}) for ids in item_ids_by_window.values()]

    def occurrences(self, words: Words) -> np.ndarray:
        """Return one row per window occurrence: (start, stop, window id, length of the longest match at stop)."""
        distinct_words, codes = words.vocabulary
        symbols = np.array(
            [self._symbol_of.get(word, -1) for word in to_bytes_list(distinct_words)],
            np.int64,
        )[codes]
        # An out-of-vocabulary word resets the automaton, so runs shorter than the shortest window can be skipped.
        starts, stops = words.runs(symbols >= 0)
        is_long_enough = stops - starts >= self._shortest
        matches = [
            (end - length, end, window_id, match_length)
            for start, stop in zip(
                starts[is_long_enough].tolist(), stops[is_long_enough].tolist()
            )
            for end, (state, match_length) in enumerate(
                self._automaton.scan(symbols[start:stop].tolist()), start + 1
            )
            for length, window_id in self._windows_at[state]
            if length <= match_length
        ]
        return np.array(matches, np.int64).reshape(-1, 4)


def _add_hits(
    shared: WorkerSingleton, texts: list[bytes], earlier: pa.StructArray
) -> Columns:
    """Merge one automaton's hits with those from earlier passes.

    `clean_text` is null for texts without hits, to avoid sending them back to the JVM.
    """
    matcher = shared.get()
    words = Words.normalised(texts)
    previous_hits = dict(zip(earlier.type.names, earlier.flatten()))
    starts, stops, window_ids, match_lengths = matcher.occurrences(words).T
    doc_indices = words.owner[starts]

    longest_match = previous_hits["longest_match"].fill_null(0).to_numpy().copy()
    np.maximum.at(longest_match, doc_indices, match_lengths)
    item_ids = [set(ids or ()) for ids in previous_hits["item_ids"].to_pylist()]
    for doc_index, window_id in set(zip(doc_indices.tolist(), window_ids.tolist())):
        item_ids[doc_index].update(matcher.items_of[window_id])
    is_hit = words.covered(starts, stops) | words.covered(
        *words.from_spans(previous_hits["hit_spans"])
    )
    spans = words.runs(is_hit)
    return {
        "n_words": words.counts,
        "n_hit": words.count_per_text(is_hit),
        "longest_match": longest_match,
        "hit_spans": words.to_spans(*spans),
        "item_ids": [sorted(ids) for ids in item_ids],
        "clean_text": to_string_array(_remove_ranges(texts, words.byte_ranges(*spans))),
    }


def _remove_ranges(
    texts: list[bytes], ranges: list[tuple[int, int, int]]
) -> list[bytes | None]:
    offsets_by_doc = defaultdict(lambda: [0])
    for doc_index, start, end in ranges:
        offsets_by_doc[doc_index] += [start, end]
    cleaned: list[bytes | None] = [None] * len(texts)
    for doc_index, offsets in offsets_by_doc.items():
        cleaned[doc_index] = b"".join(
            texts[doc_index][start:end]
            for start, end in zip(offsets[::2], [*offsets[1::2], None])
        )
    return cleaned
