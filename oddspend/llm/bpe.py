"""BPE encoding and decoding with a pretrained vocabulary, matching the output of the ``tokenizers`` library.

Each task processes its partition in blocks, deduplicates a block's pre-tokens and applies the merges to all
of them through a single pair index. There is no shuffle, and only the tokenizer file is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.blocks import (
    to_list_array,
    lengths_to_offsets,
    apply_block_udf,
    to_byte_buffer,
    release_memory,
)
from oddspend.llm.columns import pack_doc_struct, unpack_doc_struct, text_or_empty
from oddspend.llm.pair_index import MergeTable, PairIndex
from oddspend.llm.pre_tokens import (
    read_tokenizer,
    bytes_to_token,
    create_splitter,
    token_to_bytes,
)

# Each active merge rank adds a fixed overhead per block, so use the largest blocks that safely fit in worker memory.
INDEX_BLOCK_BYTES = 8 << 20


class Codec:
    """Array-backed BPE encoder and decoder built from a parsed tokenizer file."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._splitter = create_splitter(spec)
        alphabet = bytes_to_token(bytes(range(256)))
        self._inner_bytes = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_bytes = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        # If the tokenizer has no decoder, decoding joins the raw vocabulary tokens with spaces.
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"The decoder {spec['decoder']['type']} is not supported")
        to_bytes, self._separator = (
            (token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: special_token
            for special_token, token_id in self._splitter.specials.items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        release_memory()
        data, offsets = to_byte_buffer(pre_tokens)
        symbols = self._inner_bytes[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_bytes[data[last_indices]]
        merged = to_list_array(*PairIndex(symbols, offsets, self._table).merge_all())
        release_memory()
        special_tokens = self._splitter.specials
        special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], merged.type
        )
        special_indices = (
            pc.index_in(pre_tokens, pa.array(list(special_tokens), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        take_indices = np.where(
            special_indices < 0,
            np.arange(len(pre_tokens)),
            len(pre_tokens) + special_indices,
        )
        return pa.concat_arrays([merged, special_ids]).take(take_indices)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode all texts in one merge pass, yielding token ids in slices to limit worker memory."""
        return self._splitter.flat_map(texts, self._merge)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(self._separator)
        )

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        for token_ids in self.encode(texts):
            yield pa.StructArray.from_arrays(
                [token_ids, self.decode(token_ids)], ["token_ids", "decoded"]
            )


@lru_cache(maxsize=2)
def _get_cached_codec(content: str) -> Codec:
    return Codec(json.loads(content))


def _apply_codec(
    df: DataFrame,
    tokenizer: str,
    method: Callable,
    input_col: Column,
    return_type: str,
    block_size: int,
) -> Column:
    spec_broadcast = df.sparkSession.sparkContext.broadcast(
        read_tokenizer(df.sparkSession, tokenizer)
    )
    return apply_block_udf(
        lambda block: method(_get_cached_codec(spec_broadcast.value), block["given"]),
        return_type,
        {"given": input_col},
        block_size,
    )


def _decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def encode(
    docs: DataFrame, tokenizer: str, *, block_bytes: int = INDEX_BLOCK_BYTES
) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text`` with the ``tokenizer`` file.

    No BOS or EOS token is added, but special token strings in the text are encoded as special tokens. Null or
    empty text produces no tokens. All rows are encoded, including duplicates, and other columns are preserved.
    """
    token_ids = _apply_codec(
        docs,
        tokenizer,
        Codec.encode,
        _decode_utf8(text_or_empty()),
        "array<int>",
        block_bytes,
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded_bytes = _apply_codec(
        df,
        tokenizer,
        Codec.decode,
        F.col("token_ids").cast("array<int>"),
        "binary",
        1 << 20,
    )
    return df.withColumn("decoded", _decode_utf8(decoded_bytes))


def encode_and_decode(
    docs: DataFrame, tokenizer: str, *, block_bytes: int = INDEX_BLOCK_BYTES
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass through one Python worker."""
    return_type = "token_ids array<int>, decoded binary"
    round_trip_col = _apply_codec(
        docs,
        tokenizer,
        Codec.round_trip,
        _decode_utf8(text_or_empty()),
        return_type,
        block_bytes,
    )
    encoded_df = docs.select(
        pack_doc_struct(docs.columns), round_trip_col.alias("both")
    )
    return unpack_doc_struct(
        encoded_df.select(
            "doc",
            "both.token_ids",
            _decode_utf8(F.col("both.decoded")).alias("decoded"),
        ),
        "token_ids",
        "decoded",
    )
