import numpy as np

from catchment.llm.isolation_forest import IsolationForest
from catchment.llm.quality import fit_quality, with_statistics
from tests.llm.brute_force import compute_rule_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    generate_overlapping_docs,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace("a", "$%"),
]


def test_statistics_match_brute_force(spark):
    parts = ["a b c", "d é <f>", "g", "😀 h i j", ""]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_overlapping_docs(0, 150, parts, [" ", "\n", "\r\n"]),
        (50, "la " * 9),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_rows(
        with_statistics(documents(spark, docs)).select(*columns)
    )
    assert actual == sorted(
        (doc_id, *compute_rule_statistics(text)) for doc_id, text in docs
    )


def test_anomaly_score_increases_with_distance_from_mean():
    forest = IsolationForest(
        np.random.default_rng(0).normal(size=(1000, 2)),
        trees=100,
        tree_rows=128,
        seed=0,
    )
    scores = forest.anomaly(np.array([[0.0, 0], [2, 0], [5, 0], [50, 0]]))
    assert scores[0] < 0.5 and scores[-1] > 0.75 and (np.diff(scores) > 0).all()


def test_separates_clean_from_corrupted_unlabelled_documents(spark):
    texts = [generate_text(seed, 60 + seed) for seed in range(400)]
    docs = [
        (doc_id, text if doc_id % 7 else TEXT_CORRUPTIONS[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 7 > 0), 0) for doc_id in range(0, 400, 2)]
    )
    stats_df = with_statistics(documents(spark, docs))
    unlabelled_df = (
        fit_quality(stats_df, labels_df, most_examples=100)
        .judge(stats_df)
        .filter("doc_id % 2 = 1")
    )
    assert sum(row.kept != (row.doc_id % 7 > 0) for row in unlabelled_df.collect()) <= 2


def test_only_base_rules_apply_without_labels(spark):
    def make_text(count: int, repeated: int = 0) -> str:
        return " ".join(f"w{i}" for i in [*range(count - repeated), *range(repeated)])

    docs = [
        (1, make_text(19)),
        (2, make_text(20)),
        (3, make_text(60, repeated=9)),
        (4, make_text(59, repeated=9)),
        (5, None),
    ]
    stats_df = with_statistics(documents(spark, docs))
    classified_df = fit_quality(stats_df, make_labels_df(spark, [])).judge(stats_df)
    assert collect_sorted_rows(classified_df.filter("kept").select("doc_id")) == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        classified_df.filter("base_failed").select("doc_id")
    ) == [(1,), (4,), (5,)]
