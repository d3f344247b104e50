from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from catchment.llm.segments import find_maximal_segments
from catchment.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.brute_force import find_max_scoring_segments
from tests.llm.corpora import (
    documents,
    make_labels_df,
    generate_text,
    insert_toxic_words,
)
from tests.support import collect_sorted_rows

DUPLICATED_TEXT = generate_text(9000, 100) + " quaint harmless phrase"


def corpus(doc_ids: range) -> list[tuple[int, str]]:
    """Generate (doc_id, text) pairs in which every tenth document is toxic."""
    texts = ((doc_id, generate_text(doc_id, 50 + doc_id % 200)) for doc_id in doc_ids)
    return [
        (doc_id, text if doc_id % 10 else insert_toxic_words(text, doc_id))
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = corpus(range(500)) + [
        (doc_id, insert_toxic_words(DUPLICATED_TEXT, 0))
        for doc_id in range(5000, 5300, 10)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id, _ in docs]
    )
    return fit_toxicity(documents(spark, docs), labels_df)


@given(st.lists(st.integers(-5, 5), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    gains = [
        (position, prefix_sums[position], prefix_sums[position + 1])
        for position, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(gains) == find_max_scoring_segments(scores)


def test_classifies_unseen_documents(spark, model):
    rows = model.score(documents(spark, corpus(range(1000, 1300)))).collect()
    assert all(
        row.predicted == (row.doc_id % 10 == 0) == (row.score >= 0.5) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.toxic_spans) == row.predicted for row in rows
    )


def test_finds_every_toxic_span_in_long_text(spark, model):
    toxic_phrase = "grox wibbler snargle grox"
    text = " ".join(
        [generate_text(1, 5000), toxic_phrase, generate_text(2, 20_000), toxic_phrase]
    )
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [span[:2] for span in row.toxic_spans] == [(5000, 5004), (25_004, 25_008)]


def test_learns_toxic_stems_without_overfitting_to_duplicates(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "you snargly snarglers, groxish snarglers"),
            (2, DUPLICATED_TEXT),
            (3, None),
            (4, ""),
        ],
    )
    scored_df = model.score(docs_df)
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert (
        collect_sorted_rows(scored_df.filter("doc_id > 2").select("score"))
        == [(model.floor,)] * 2
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_single_class_or_null_labels_yield_no_toxic_predictions(spark, label):
    docs_df = documents(spark, corpus(range(30)))
    fitted_model = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, 1, label) for doc_id in range(30)])
    )
    assert fitted_model.score(docs_df).filter("predicted = 1").isEmpty()
