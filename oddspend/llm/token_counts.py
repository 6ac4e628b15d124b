"""Count the tokens in each text without materializing them and without a shuffle.

A text's token count is the sum over its pre-tokens. Most are looked up in a small broadcast table of frequent
pre-tokens; the rest are encoded on the worker, which keeps an LRU cache across tasks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddspend.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    apply_block_udf,
    to_byte_buffer,
)
from oddspend.llm.columns import text_or_empty
from oddspend.llm.pre_tokens import (
    ByteLevelSplitter,
    read_tokenizer,
    bytes_to_token,
    create_splitter,
)

# The lookup table has 2 ** 19 slots of 17 bytes, regardless of corpus size.
_SLOT_BITS = 19
_KEY_BYTES = 15
_MAX_CACHED_PRE_TOKENS = 1 << 18
_MAX_CACHED_LENGTH = 256
_MAX_SAMPLED_LENGTH = 1 << 14
# Masks of the key bytes used at each pre-token length. Pre-tokens over _KEY_BYTES get a key that is never stored.
_KEY_MASKS = (
    np.tril(np.full((_KEY_BYTES + 2, _KEY_BYTES + 1), 0xFF, np.uint8), -1)
    .view("<u8")
    .T.copy()
)


def _compute_hash_keys(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's key and hash slot. The key packs its bytes and length in two longs, so hits are exact."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES + 1, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    starts = boundaries[:-1]
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES + 1)
    low = uint64_view[starts] & _KEY_MASKS[0][lengths]
    high = (
        uint64_view[starts + 8] & _KEY_MASKS[1][lengths] | lengths.view(np.uint64) << 56
    )
    hashes = (low ^ low >> 29) * np.uint64(0x9E3779B97F4A7C15) + (
        high ^ high >> 29
    ) * np.uint64(0xBF58476D1CE4E5B9)
    return low, high, (hashes >> (64 - _SLOT_BITS)).view(np.int64)


@dataclass(frozen=True)
class LengthTable:
    """A direct-mapped hash table of token counts. On a collision, the most frequent pre-token keeps the slot."""

    low: np.ndarray
    high: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, token_counts: np.ndarray) -> LengthTable:
        """Build a table from ``pre_tokens``, sorted by descending frequency, and their ``token_counts``."""
        data, boundaries = to_byte_buffer(pre_tokens)
        low, high, slots = _compute_hash_keys(data, boundaries)
        eligible_indices = np.flatnonzero(np.diff(boundaries) <= _KEY_BYTES)
        occupied_slots, first_indices = np.unique(
            slots[eligible_indices], return_index=True
        )
        table = cls(
            *(
                np.zeros(1 << _SLOT_BITS, dtype)
                for dtype in (np.uint64, np.uint64, np.uint8)
            )
        )
        for column, values in (
            (table.low, low),
            (table.high, high),
            (table.tokens, token_counts),
        ):
            column[occupied_slots] = values[eligible_indices[first_indices]]
        return table

    def find(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high, slots = _compute_hash_keys(data, boundaries)
        return (
            self.tokens[slots] * ((self.low[slots] == low) & (self.high[slots] == high))
        ).astype(np.int64)


class TokenCounter:
    def __init__(self, content: str):
        self._splitter = create_splitter(json.loads(content))
        if not isinstance(self._splitter, ByteLevelSplitter):
            raise ValueError("Token counts need a byte-level tokenizer")
        self._model = Tokenizer.from_str(content).model
        self._remembered = lru_cache(_MAX_CACHED_PRE_TOKENS)(self._encoded)

    def _encoded(self, pre_token: bytes) -> int:
        return (
            1
            if pre_token in self._splitter.specials
            else len(self._model.tokenize(bytes_to_token(pre_token)))
        )

    def _lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        values = pre_tokens.to_numpy(zero_copy_only=False)
        token_counts = (
            (
                self._remembered(value)
                if len(value) <= _MAX_CACHED_LENGTH
                else self._encoded(value)
            )
            for value in values
        )
        return np.fromiter(token_counts, np.int64, len(pre_tokens))

    def frequent_table(self, sample: pa.Array) -> LengthTable:
        """Build a lookup table from the pre-tokens that occur more than once in the ``sample`` of texts."""
        pre_token_chunks = [chunk.flatten() for chunk in self._splitter.cut(sample)]
        frequencies = (
            pa.chunked_array(pre_token_chunks, pa.binary())
            .value_counts()
            .sort("descending", by="counts")
        )
        frequent = frequencies.field("values").filter(
            frequencies.field("counts").to_numpy() > 1
        )
        return LengthTable.of(frequent, self._lengths(frequent))

    def count(self, texts: pa.Array, table: LengthTable) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundaries = self._splitter.borders(data, offsets)
        token_counts = table.find(data, boundaries)
        miss_indices = np.flatnonzero(token_counts == 0)
        misses = (
            to_binary_array(data, boundaries).take(miss_indices).dictionary_encode()
        )
        token_counts[miss_indices] = self._lengths(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        return pa.array(
            np.diff(
                lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
            )
        )


@lru_cache(maxsize=1)
def _get_cached_counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, sample_docs: int = 4096
) -> DataFrame:
    """Add or replace ``n_tokens``, the exact token count of the full ``text`` under a byte-level tokenizer.

    The lookup table is built from at most ``sample_docs`` texts of up to 16 KB each. The sample affects only speed,
    never the counts. BOS and EOS tokens are not added, and a special token inside a text counts as one token. A null
    or empty text has 0 tokens. Every row is counted, including duplicates, and all other columns are preserved.
    """
    sc = docs.sparkSession.sparkContext
    text = F.make_valid_utf8(text_or_empty())
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_path)
    # A minimum sampling fraction lets the scan of a very large corpus stop early, once the sample is full.
    fraction = min(1.0, max(1e-3, sample_docs / max(docs.count(), 1)))
    sample_df = (
        docs.select("text")
        .sample(fraction, seed=0)
        .filter(F.octet_length("text") <= _MAX_SAMPLED_LENGTH)
    )
    sample = pa.array(
        [row[0] for row in sample_df.select(text).take(sample_docs)], pa.string()
    )
    table_broadcast = sc.broadcast(TokenCounter(tokenizer_json).frequent_table(sample))
    tokenizer_broadcast = sc.broadcast(tokenizer_json)

    def count_block_tokens(block: pa.RecordBatch) -> pa.Array:
        return _get_cached_counter(tokenizer_broadcast.value).count(
            block["text"], table_broadcast.value
        )

    return docs.withColumn(
        "n_tokens", apply_block_udf(count_block_tokens, "long", {"text": text})
    )
