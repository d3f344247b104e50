"""Brute-force reference implementations of the corpus operators, on (doc_id, text) pairs."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

import xxhash

Document = tuple[int | None, str | None]


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sliding_windows(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def without_repeated_lines(
    docs: Sequence[Document], window_size: int = 3
) -> list[tuple]:
    """Return (doc_id, deduplicated text, line count, removed line count) per document. IDs must be unique."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines = [] if text is None else text.split("\n")
        removed = set()
        for indices in sliding_windows(
            [i for i, line in enumerate(lines) if split_words(line)], window_size
        ):
            content = tuple(lines[i].strip(" \t\v\f\r") for i in indices)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, text and deduped_text, len(lines), len(removed)))
    return results


def without_repeated_passages(docs: Sequence[Document], ngram_size: int) -> list[tuple]:
    """Return (doc_id, text without repeated n-grams, word count, removed word count) per document."""
    counts = Counter(
        ngram
        for _, text in docs
        for ngram in sliding_windows(split_words(text), ngram_size)
    )
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        removed = _find_repeated_positions(words, ngram_size, counts)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, deduped_text, len(words), len(removed)))
    return results


def compute_rule_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    repeated_positions = _find_repeated_positions(
        words, 8, Counter(sliding_windows(words, 8))
    )
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _find_repeated_positions(
    words: list[str], ngram_size: int, counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(sliding_windows(words, ngram_size))
        if counts[ngram] > 1
    )
    return {start + offset for start in starts for offset in range(ngram_size)}


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    hashes: Sequence[int], max_distance: int
) -> set[frozenset[int]]:
    edges = [
        (a, b)
        for a, b in combinations(set(hashes), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(hashes, edges)


def find_connected_components(
    vertices: Sequence[int], edges: Sequence[Sequence[int]]
) -> set[frozenset[int]]:
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if component_by_vertex[a] is not component_by_vertex[b]:
            smaller, larger = sorted(
                (component_by_vertex[a], component_by_vertex[b]), key=len
            )
            larger |= smaller
            component_by_vertex.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, component_by_vertex.values()))


def find_benchmark_hits(
    docs: Sequence[Document], benchmark_items: Sequence[Document], ngram_size: int
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item IDs as sorted strings) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := split_normalized_words(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_max_scoring_segments(
    scores: Sequence[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = combinations(range(len(scores) + 1), 2)
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:stop])) <= 0:
        return []
    best = (offset + start, offset + stop, total)
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best,
        *find_max_scoring_segments(scores[stop:], offset + stop),
    ]
