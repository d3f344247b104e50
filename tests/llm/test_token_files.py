import json
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from catchment.llm import varbyte
from catchment.llm.pieces import load_tokenizer, read_tokenizer
from catchment.llm.queries import BYTE_TOKENIZER
from catchment.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_session


def read_token_ids(spark, path) -> list[tuple[int | None, list[int]]]:
    """Return (doc_id, token IDs) pairs ordered by start offset, asserting that the documents are contiguous."""
    rows = read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def reference_token_ids(
    tokenizer_json: str, docs: list[tuple], end_id: int = 0
) -> list[tuple[int | None, list[int]]]:
    reference = load_tokenizer(tokenizer_json)
    return [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in docs
    ]


def test_control_bytes_encode_value_lengths():
    control, data = varbyte.pack(np.array([255, 256, 1 << 16, 1 << 24, 5]))
    assert control.tolist() == [0b11100100, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 5, 0, 0, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    assert (
        varbyte.unpack(*varbyte.pack(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_files_contain_reference_tokens_in_doc_id_order(spark, tmp_path):
    small_frame_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark, tokenizer_json = create_session(spark, small_frame_conf), read_tokenizer(
        BYTE_TOKENIZER
    )
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 40) for seed in range(40)),
                generate_text(0, 60_000),
            ],
            -3,
        )
    )
    docs += [(2**62, "twice"), (2**62, "twice"), (None, "last")]
    docs_df = with_conflicting_columns(documents(spark, docs[::-1]), "ids")
    write_token_files(docs_df, str(tmp_path), tokenizer_json, frames_per_file=2)
    expected = reference_token_ids(tokenizer_json, docs)
    assert read_token_ids(spark, tmp_path) == expected

    counts = Counter(token for _, ids in expected for token in ids)
    by_frequency = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    assert [
        row[1:]
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "ranks")))
    ] == by_frequency

    files = [path.read_bytes() for path in sorted((tmp_path / "frames").glob("part-*"))]
    headers = [struct.unpack_from("<4sIq", content) for content in files]
    assert len(files) > 8 and headers == sorted(headers)
    assert sum(map(len, files)) < 1.5 * counts.total()


def test_encodes_whole_texts_when_tokenizer_cannot_split_on_words(spark, tmp_path):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    docs = list(enumerate(EDGE_CASE_TEXTS))
    write_token_files(
        documents(spark, docs), str(tmp_path), json.dumps(spec), end_id=70_000
    )
    assert read_token_ids(spark, tmp_path) == reference_token_ids(
        json.dumps(spec), docs, end_id=70_000
    )


def test_empty_corpus_can_be_read_back_but_not_overwritten(spark, tmp_path):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_json)
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), tokenizer_json)
