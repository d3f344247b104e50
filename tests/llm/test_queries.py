"""Validate the built-in queries on full tables against SQL, brute force, the tokenizers library or held-out labels."""

import hashlib
import inspect
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from catchment.llm import queries, queries_sql
from catchment.llm.pieces import load_tokenizer, read_tokenizer
from catchment.llm.tables import SCHEMAS
from tests.llm.brute_force import compute_rule_statistics, simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, write_tables
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, list[tuple]]:
    """Load the source tables and append edge-case documents and pages."""
    source_tables = {
        name: pq.read_table(data_dir / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    rows = {
        name: sorted(tuple(row.values()) for row in records)
        for name, records in source_tables.items()
    }
    rows["documents"] += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10**9)
    ]
    rows["pages"] += [
        (10**9, "https://www.example.com/en/", None),
        (10**9 + 1, None, None),
    ]
    return rows


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text, *_ in tables["documents"]}


def reference_token_ids(name: str, texts: dict[int, str]) -> list[list[int]]:
    encodings = load_tokenizer(read_tokenizer(name)).encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["line_dedup", "substring_dedup", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.execute(getattr(queries_sql, name.upper()))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())


def test_every_page_gets_a_verdict(spark, folder, tables):
    rows = queries.url_verdicts(spark, folder).orderBy("page_id").collect()
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    assert [row.page_id for row in rows] == [page[0] for page in tables["pages"]]
    assert {row.rule for row in rows} == {None, *verdict_by_rule}
    assert all(
        row.verdict == verdict_by_rule.get(row.rule, row.verdict) in ("allow", "block")
        for row in rows
    )


def test_token_files_match_reference_tokenizer(spark, folder, texts):
    token_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(queries.BYTE_TOKENIZER, texts)
    ]
    offsets = np.cumsum([0, *map(len, token_arrays)]).tolist()
    expected = list(
        zip(texts, offsets, map(len, token_arrays), map(zlib.crc32, token_arrays))
    )
    assert collect_sorted_rows(queries.token_file_round_trip(spark, folder)) == expected


def test_bpe_digests_match_reference_tokenizer(spark, folder, texts):
    reference = load_tokenizer(read_tokenizer(queries.WORD_TOKENIZER))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            texts, reference_token_ids(queries.WORD_TOKENIZER, texts)
        )
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == expected


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_cluster(
    spark, folder, texts
):
    rows = collect_sorted_rows(queries.simhash_classes(spark, folder))
    assert [row[:2] for row in rows] == [
        (doc_id, f"{simhash(text):016x}") for doc_id, text in texts.items()
    ]
    assert len({(texts[doc_id], cluster_id) for doc_id, _, cluster_id in rows}) == len(
        set(texts.values())
    )


def test_quality_verdicts_match_labels(spark, folder, tables, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        key: compute_rule_statistics(texts[key]) for key in texts
    }
    is_correct = [
        rows_by_id[doc_id].kept == label
        for doc_id, label, _ in tables["labels"]
        if not rows_by_id[doc_id].base_failed
    ]
    assert np.mean(is_correct) > 0.97


def test_toxicity_predictions_match_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 15 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_shards_contain_each_document_exactly_once(spark, folder, texts):
    rows = collect_sorted_rows(queries.shuffled_shards(spark, folder))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert [row[:4] for row in rows] == expected
    shard_sizes = Counter(row[4] for row in rows)
    assert (
        sorted(shard_sizes) == list(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {row[4:] for row in rows} == {
        (shard, slot, None)
        for shard in shard_sizes
        for slot in range(shard_sizes[shard])
    }


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    folder = write_tables(tmp_path)
    functions = inspect.getmembers(
        queries, lambda member: getattr(member, "__module__", None) == queries.__name__
    )
    public_queries = [
        function for name, function in functions if not name.startswith("_")
    ]
    with ThreadPoolExecutor(5) as pool:
        assert (
            list(
                pool.map(
                    lambda query: query(spark.newSession(), folder).collect(),
                    public_queries,
                )
            )
            == [[]] * 10
        )
