"""Test every operator on empty tables, null and duplicate IDs, long texts and column name collisions."""

import pytest

from catchment.llm import bpe
from catchment.llm.decontamination import decontaminate
from catchment.llm.line_dedup import remove_repeated_lines
from catchment.llm.pieces import read_tokenizer
from catchment.llm.quality import fit_quality, with_statistics
from catchment.llm.queries import WORD_TOKENIZER
from catchment.llm.sharding import shuffle_into_shards
from catchment.llm.substring_dedup import remove_repeated_passages
from catchment.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_items_df,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_LABELS = [
    (1, 1, 0),
    (1, 0, 1),
    (2, None, None),
    (None, 1, 1),
    (4, 1, 0),
    (4, 1, 0),
    (99, 0, 1),
]
EDGE_CASE_ITEMS = [(1, None), (2, ""), (None, "ba ke"), (3, "li"), (3, "li")]


def judge_quality(docs):
    stats_df = with_statistics(docs)
    return fit_quality(
        stats_df, make_labels_df(docs.sparkSession, EDGE_CASE_LABELS)
    ).judge(stats_df)


def score_toxicity(docs):
    return fit_toxicity(
        docs, make_labels_df(docs.sparkSession, EDGE_CASE_LABELS)
    ).score(docs)


def encode_and_decode(docs):
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    return bpe.decode(bpe.encode(docs, tokenizer_json), tokenizer_json)


# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "n_lines": remove_repeated_lines,
    "n_removed": remove_repeated_passages,
    "kept": judge_quality,
    "score": score_toxicity,
    "token_ids": encode_and_decode,
    "n_hit": lambda docs: decontaminate(
        docs, make_items_df(docs.sparkSession, EDGE_CASE_ITEMS)
    ),
    "shard": lambda docs: shuffle_into_shards(docs, 3),
}


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_no_rows(spark, column):
    result = OPERATORS[column](documents(spark, []))
    assert column in result.columns
    assert result.collect() == []


@pytest.mark.parametrize("column", OPERATORS)
def test_handles_edge_case_rows_and_preserves_passthrough_columns(spark, column):
    duplicate_row = (1, generate_text(1, 60))
    docs = [
        duplicate_row,
        duplicate_row,
        (1, "other"),
        (2, None),
        (3, ""),
        (None, None),
        (None, "x"),
        (4, generate_text(2, 450_000)),
    ]
    rows = OPERATORS[column](
        with_conflicting_columns(documents(spark, docs), column.upper())
    ).collect()
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        (doc_id for doc_id, _ in docs), key=str
    )
    for row in rows:
        assert row[column] not in (None, "theirs")
        assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == ["theirs"] * len(
            CONFLICTING_COLUMN_NAMES
        )
