import pytest

from catchment.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeats_by_level,
)
from tests.llm.brute_force import without_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_docs,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_removes_only_duplicates_that_meet_minimum_length(spark):
    docs = [
        (1, numbered_words(0, 100)),
        (2, f"a {numbered_words(10, 45)}\nb"),
        (3, numbered_words(60, 94)),
    ]
    result = remove_repeated_passages(documents(spark, docs))
    assert collect_sorted_rows(result.drop("text")) == [
        (1, 100, 35, [(10, 45)]),
        (2, 37, 35, [(1, 36)]),
        (3, 34, 0, []),
    ]


def test_partial_matches_in_different_documents_are_not_combined(spark):
    docs = [
        (1, numbered_words(0, 35)),
        (2, numbered_words(0, 34)),
        (3, numbered_words(1, 35)),
    ]
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, docs)).select("doc_id", "text")
        )
        == docs
    )


@pytest.mark.parametrize(
    ("length", "first_length", "block_bytes"),
    [(35, 9, 700), (6, 1, 1 << 20), (3, 9, 2000)],
)
def test_substring_dedup_matches_brute_force(spark, length, first_length, block_bytes):
    parts = [generate_text(seed, 1 + seed * length // 8) for seed in range(8)]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_overlapping_docs(length, 60, parts, [" ", "\n", " \t"]),
        (50, "la " * 80),
    ]
    docs += [(51, generate_text(20, 50))] * (length - 1) + [
        (51, generate_text(21, 50)),
        (None, generate_text(22, 50)),
    ]
    result = remove_repeated_passages(
        documents(spark, docs), length, first_length, block_bytes
    )
    expected = without_repeated_passages(docs, length)
    assert any(0 < n_removed < n_words for *_, n_words, n_removed in expected)
    assert_same_rows(collect_sorted_rows(result.drop("removed_spans")), expected)


def test_window_length_doubles_until_no_candidates_remain(spark):
    docs = [
        (1, numbered_words(0, 50)),
        (2, numbered_words(30, 60)),
        (3, numbered_words(0, 5)),
    ]
    levels = find_repeats_by_level(documents(spark, docs), first_length=4)
    assert [
        (length, collect_sorted_rows(spans_df.select("key.id", "start", "stop")))
        for length, spans_df in levels
    ] == [
        (4, [(1, 0, 5), (1, 30, 50), (2, 0, 20), (3, 0, 5)]),
        (8, [(1, 30, 50), (2, 0, 20)]),
        (16, [(1, 30, 50), (2, 0, 20)]),
        (32, []),
    ]
