import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm.decontamination import decontaminate
from catchment.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_items_df,
    generate_overlapping_docs,
)
from tests.support import collect_sorted_rows


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
@settings(deadline=None)
def test_suffix_automaton_finds_longest_match_at_each_position(sequences, text):
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in sequence for sequence in [*sequences, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    assert [
        match_length for _, match_length in automaton.scan(text.encode())
    ] == expected_lengths


def test_removes_matched_spans_and_preserves_remaining_text(spark):
    items_df = make_items_df(
        spark, [(10, "What is the capital of Zembla?"), (9, "Pale fire")]
    )
    docs = [
        (1, "Né: WHAT is the... capital of it? (pale-fire) Ö"),
        (2, "what is the pale"),
        (3, None),
    ]
    assert collect_sorted_rows(
        decontaminate(documents(spark, docs), items_df, length=4).drop("text")
    ) == [
        (1, 10, 7, 5, [(1, 6), (7, 9)], ["10", "9"], "Né:  it? () Ö", True),
        (2, 4, 0, 0, [], [], "what is the pale", False),
        (3, 0, 0, 0, [], [], None, False),
    ]


def test_short_match_counts_when_it_meets_coverage_threshold(spark):
    docs_df = documents(spark, [(1, "x b c d x"), (2, "x b c x")])
    items_df = make_items_df(spark, [(1, "a b c d e f")])
    assert collect_sorted_rows(
        decontaminate(docs_df, items_df, coverage=0.5).select("doc_id", "n_hit")
    ) == [(1, 3), (2, 0)]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    parts = ["a", "B", "é", "É", "b a", "7"]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_overlapping_docs(1, 200, parts, [" ", ", ", "\n", "_"]),
    ]
    items = [
        *generate_overlapping_docs(2, 25, parts, [" "]),
        (100, "two words"),
        (None, "one"),
        (5, None),
        (6, "?!"),
    ]
    result = decontaminate(
        documents(spark, docs),
        make_items_df(spark, items * 2),
        5,
        automaton_bytes=automaton_bytes,
    )
    assert collect_sorted_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == find_benchmark_hits(docs, items, 5)


def test_empty_benchmark_flags_no_documents(spark):
    result = decontaminate(documents(spark, [(1, "a b")]), make_items_df(spark, []))
    assert collect_sorted_rows(result.select("clean_text", "contaminated")) == [
        ("a b", False)
    ]
