import pytest

from catchment.llm.line_dedup import remove_repeated_lines
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_overlapping_docs
from tests.support import get_physical_plan, collect_sorted_rows


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    docs = [(2, "new\na\nb\n\n c\r\nd\nend\na\nb"), (1, "a\nb\nc\nd"), (3, "b\nc\nd")]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, docs))) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "new\nend\na\nb", 9, 5, [(1, 6)]),
        (3, "", 3, 3, [(0, 3)]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_brute_force(either_spark, window):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *generate_overlapping_docs(
            window, 150, ["a", "b", "é c", " a", ""], ["\n", "\r\n"]
        ),
    ]
    result = remove_repeated_lines(documents(either_spark, docs), window).drop(
        "removed_spans"
    )
    assert collect_sorted_rows(result) == without_repeated_lines(docs, window)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "a\nb\nc"
    result = remove_repeated_lines(
        documents(spark, [(None, text), (7, text), (7, text), (8, text)])
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, ""),
        (7, text),
        (7, text),
        (8, ""),
    ]
    assert "Python" not in get_physical_plan(result)
