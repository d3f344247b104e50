import json
from functools import cache, partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from catchment.llm import bpe, pieces
from catchment.llm.pieces import PieceEncoder, load_tokenizer, read_tokenizer
from catchment.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from catchment.plans.local import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\x1c",
    "\u0301",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "a",
    "Σ",
    "the",
    "7",
]
PARTS = st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=25).map("".join)


@cache
def encoders(name: str) -> tuple[PieceEncoder, Tokenizer]:
    tokenizer_json = read_tokenizer(name)
    return PieceEncoder(
        tokenizer_json, partial(map, bpe.TextEncoder(tokenizer_json).ids)
    ), load_tokenizer(tokenizer_json)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    encoder, reference = encoders(name)
    ids, counts = encoder.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_encoding_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "_MOST_REMEMBERED", 20)
    for seed in range(3):
        assert_matches_reference_tokenizer(WORD_TOKENIZER, [generate_text(seed, 200)])


@given(
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=12),
    st.text("ab", max_size=30),
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_merges_match_reference_bpe(index_pairs, word):
    tokens, merges = ["a", "b"], []
    for pair in index_pairs:
        left, right = (tokens[index % len(tokens)] for index in pair)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    expected = [token.id for token in models.BPE(vocabulary, merges).tokenize(word)]
    assert (
        bpe.PrefixEncoder(vocabulary, merges).encode(
            [vocabulary[char] for char in word]
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_spark_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer_json = read_tokenizer(name)
    docs = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 3000), "ab" * 20_000]))
    reference = load_tokenizer(tokenizer_json)
    ids_per_doc = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in docs
    ]
    expected = [
        (*doc, ids, reference.decode(ids, skip_special_tokens=False))
        for doc, ids in zip(docs, ids_per_doc)
    ]
    assert (
        collect_sorted_rows(
            bpe.decode(
                bpe.encode(documents(spark, docs), tokenizer_json), tokenizer_json
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            bpe.encode(documents(spark, docs), tokenizer_json, round_trip=True)
        )
        == expected
    )


def test_decode_skips_null_and_invalid_token_ids(spark):
    df = create_local_df(
        spark,
        [(1, None), (2, [0, None, -7, 10**6, 256])],
        "doc_id int, token_ids array<int>",
    )
    assert collect_sorted_rows(
        bpe.decode(df, read_tokenizer(WORD_TOKENIZER)).drop("token_ids")
    ) == [(1, ""), (2, "! !</w>")]


def test_rejects_unsupported_tokenizer_options(spark):
    spec = json.loads(read_tokenizer(WORD_TOKENIZER))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), json.dumps(spec))
