import pytest

import corpus_pipeline
from catchment.llm.pieces import load_tokenizer, read_tokenizer
from catchment.llm.queries import WORD_TOKENIZER
from catchment.llm.tables import SCHEMAS
from catchment.plans.local import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
    insert_toxic_words,
    write_tables,
)

QUESTION = generate_text(7000, 30).replace("\n", " ")
BOILERPLATE_FOOTER = generate_text(7001, 36)
TOXIC_DOC_IDS = range(0, 200, 10)
NEAR_COPY, COPY, LEAK, FIRST_FOOTER, LATER_FOOTER, UNLABELLED_TOXIC = range(301, 307)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    base_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(200)}
    base_texts |= {
        doc_id: insert_toxic_words(base_texts[doc_id], doc_id)
        for doc_id in TOXIC_DOC_IDS
    }
    long_line = generate_text(7002, 3000).replace("\n", " ")
    return base_texts | {
        300: long_line,
        NEAR_COPY: f"{long_line} ba",
        COPY: base_texts[1],
        LEAK: f"{generate_text(7003, 50)} {QUESTION.upper()}",
        FIRST_FOOTER: f"{generate_text(7004, 50)}\n{BOILERPLATE_FOOTER}",
        LATER_FOOTER: f"{generate_text(7005, 50)}\n{BOILERPLATE_FOOTER}",
        UNLABELLED_TOXIC: insert_toxic_words(generate_text(7006, 120), 0),
    }


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)],
        benchmark=[(1, QUESTION)],
    )


def test_pipeline_filters_corpus_and_tokenizes_clean_documents(spark, folder, texts):
    dropped_ids = {*TOXIC_DOC_IDS, UNLABELLED_TOXIC, NEAR_COPY, COPY, LEAK}
    clean_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
    } | {LATER_FOOTER: generate_text(7005, 50)}
    reference = load_tokenizer(read_tokenizer(WORD_TOKENIZER))
    expected = {
        doc_id: reference.encode(text, add_special_tokens=False).ids
        for doc_id, text in clean_texts.items()
    }
    assert {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, folder).collect()
    } == expected


def test_line_dedup_updates_length_of_modified_text(spark, folder):
    rows = [
        (1, "a\nb\nc", None, None, None),
        (2, "é\na\nb\nc", "fr", "web", 7),
        (3, "a\nb\nc\n", "en", "web", 6),
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_lines(
        spark, create_local_df(spark, rows, SCHEMAS["documents"]), folder
    )
    assert sorted(deduplicated_df.collect()) == [rows[0], (2, "é", "fr", "web", 1)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    duplicate_row = (1, "said twice", "en", None, 10)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, "", None, "web", 0),
        (None,) * 5,
        (3, generate_text(8000, 50_000), "", "", None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"]),
        "original",
        "score",
        "n_removed",
    )
    result = stage(spark, docs_df, folder)
    if name != "bpe":
        assert result.dtypes == docs_df.dtypes
    output_rows = result.collect()
    assert sorted((row.doc_id for row in output_rows), key=str) == (
        [1, 2, 3] if "simhash" in name else [1, 1, 2, 3, None]
    )
    assert all(
        row[column] == "theirs"
        for row in output_rows
        for column in [*CONFLICTING_COLUMN_NAMES, "score", "n_removed"]
    )
    assert stage(spark, docs_df.limit(0), folder).collect() == []
