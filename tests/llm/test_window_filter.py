import pytest

from catchment.llm.decontamination import decontaminate
from catchment.llm.window_filter import WindowFilter
from catchment.llm.words import Words
from tests.llm.corpora import (
    documents,
    make_items_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [(item_id, generate_text(item_id, 40)) for item_id in range(50)]
BENCHMARK_BYTES = sum(len(text.encode()) for _, text in BENCHMARK_ITEMS)
CONTAMINATED_TEXTS = [
    f"{generate_text(100 + item_id, 30)} {' '.join(text.upper().split()[item_id % 31 :][:10])}"
    for item_id, text in BENCHMARK_ITEMS
]
CLEAN_TEXTS = [generate_text(seed, 200) for seed in range(1000, 1200)]


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    window_filter = WindowFilter.of(
        make_items_df(spark, [*BENCHMARK_ITEMS, (98, ""), (99, None)]),
        lambda _: 10,
        4 * BENCHMARK_BYTES,
    )
    is_candidate = window_filter.suspects(
        Words.normalised(
            [text.encode() for text in [*CONTAMINATED_TEXTS, *CLEAN_TEXTS, ""]]
        )
    )
    assert (
        is_candidate[: len(CONTAMINATED_TEXTS)].all()
        and is_candidate[len(CONTAMINATED_TEXTS) :].sum() <= 2
    )


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20], ids=["saturated", "roomy"])
def test_prefilter_does_not_change_decontamination_results(spark, filter_bytes):
    edge_case_docs = [
        (None, CONTAMINATED_TEXTS[0]),
        (0, CONTAMINATED_TEXTS[0]),
        (-1, None),
        (-2, ""),
        (-3, "a Short, item!"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(CONTAMINATED_TEXTS + CLEAN_TEXTS), *edge_case_docs]
        ),
        "suspect",
        "N_HIT",
    )
    items_df = make_items_df(
        spark, [*BENCHMARK_ITEMS, (None, "short item"), (99, "...")]
    )
    actual = decontaminate(
        docs_df,
        items_df,
        automaton_bytes=BENCHMARK_BYTES // 2,
        filter_bytes=filter_bytes,
    ).collect()
    assert sorted(actual, key=str) == sorted(
        decontaminate(docs_df, items_df).collect(), key=str
    )
    assert sum(row.contaminated for row in actual) == len(CONTAMINATED_TEXTS) + 3


def test_items_without_words_flag_no_documents(spark):
    items_df = make_items_df(spark, [(1, "...")])
    for docs in ([], [(1, "some words")]):
        result = decontaminate(documents(spark, docs), items_df, automaton_bytes=2)
        assert (
            result.filter("NOT contaminated").select("doc_id", "clean_text").collect()
            == docs
        )
