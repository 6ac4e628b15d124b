"""Test BPE encoding, decoding and token counts against the ``tokenizers`` library."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddspend.llm import bpe, queries
from oddspend.llm.pair_index import MergeTable
from oddspend.llm.pre_tokens import tokenizer_path
from oddspend.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from oddspend.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_conflicting_columns,
    sha256,
    with_conflicting_columns,
)
from tests.support import physical_plan

EDGE_CASE_FRAGMENTS = [
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'", "'s", "'LL", "re"),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000", "\u200b"),
    *("a", "aaaaa", "!", "1", "²", "Σ", "İ", "e\u0301", "\u0338", "😀", "\x00", "the"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=30)


@cache
def read_tokenizer_json(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json(name))


@cache
def load_codec(name: str) -> bpe.Codec:
    return bpe.Codec(json.loads(read_tokenizer_json(name)))


def reference_token_ids(name: str, text: str) -> list[int]:
    return load_reference_tokenizer(name).encode(text, add_special_tokens=False).ids


def check_codec(name: str, texts: list[str]) -> None:
    actual_ids = pa.concat_arrays(list(load_codec(name).encode(pa.array(texts))))
    expected_ids = [reference_token_ids(name, text) for text in texts]
    assert actual_ids.to_pylist() == expected_ids
    expected_decoded = [
        load_reference_tokenizer(name).decode(ids, skip_special_tokens=False).encode()
        for ids in expected_ids
    ]
    assert load_codec(name).decode(actual_ids).to_pylist() == expected_decoded


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    check_codec(name, texts)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_unicode_tokenization_matches_reference_tokenizer(name):
    code_points = [*range(0x600), *range(0x2000, 0x2200), *range(0xE000, 0x20000, 97)]
    check_codec(name, [f"A{c}b {c}{c} 1{c}! {c}" for c in map(chr, code_points)])


@pytest.fixture(scope="module")
def counter_and_table():
    counter = TokenCounter(read_tokenizer_json(BYTE_TOKENIZER))
    return counter, counter.frequent_table(
        pa.array([" the a\x00 a abcdefghijklmn abcdefghijklmno"] * 2)
    )


@settings(deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_token_counts_match_reference_tokenizer(counter_and_table, texts):
    counter, table = counter_and_table
    texts = [*texts, " abcdefghijklmn abcdefghijklmnzq abcdefghijklmz\x00\x00"]
    assert counter.count(pa.array(texts), table).to_pylist() == [
        len(reference_token_ids(BYTE_TOKENIZER, t)) for t in texts
    ]


def test_round_trip_report(spark, corpus_dir, corpus):
    def summarize(ids: list[int]) -> tuple:
        return (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(load_reference_tokenizer(WORD_TOKENIZER).decode(ids, False)),
        )

    expected = Counter(
        (doc_id, *summarize(reference_token_ids(WORD_TOKENIZER, text)))
        for doc_id, text in corpus
    )
    assert Counter(queries.bpe_round_trip(spark, corpus_dir).collect()) == expected


def test_length_report(spark, corpus_dir, corpus):
    counts = (
        (doc_id, len(text.encode()), len(reference_token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in corpus
    )
    expected = Counter((*row, row[2] > 512) for row in counts)
    assert Counter(queries.token_lengths(spark, corpus_dir).collect()) == expected


def test_byte_level_round_trip_is_lossless_and_avoids_shuffle(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    path = tokenizer_path(BYTE_TOKENIZER)
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs_df, path, block_bytes=500), f"file://{path}"),
        path,
        sample_docs=2,
    )
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        EDGE_CASE_ROWS
    ) and "Exchange" not in physical_plan(result_df)
    for row in rows:
        assert row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)
        assert preserves_conflicting_columns(row, "n_tokens")
    assert (
        count_tokens(bpe.encode_and_decode(docs_df.limit(0), path), path).collect()
        == []
    )


def test_decode_skips_null_and_invalid_token_ids(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 99_999, 65],), ([127],)],
        "token_ids array<long>",
    )
    decoded_df = bpe.decode(tokens_df, tokenizer_path(BYTE_TOKENIZER))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="neither"):
        bpe.Codec(
            json.loads(read_tokenizer_json(BYTE_TOKENIZER))
            | {"normalizer": {"type": "NFKC"}}
        )
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(read_tokenizer_json(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
