"""Exact per-text statistics. Words are delimited by ASCII whitespace: space, and tab through carriage return."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from oddspend.llm.blocks import (
    dictionary_encode_words,
    word_byte_mask,
    offsets_to_segment_ids,
    apply_block_udf,
    to_byte_buffer,
    splitmix64,
    find_word_starts,
)
from oddspend.llm.columns import text_or_empty

_WINDOW_WORDS = 8
_CHARACTER_SETS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_CHARACTER_SET_MASKS = {
    name: np.isin(np.arange(256), list(chars.encode()))
    for name, chars in _CHARACTER_SETS.items()
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_SETS,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)


def _count_per_segment(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _count_distinct(
    codes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    pairs = np.sort(text_ids << 32 | codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=num_texts
    )


def _repeated_window_mask(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the indices of words in windows that repeat within a text. Hash matches are verified word by word."""
    word_keys = text_ids << 32 | codes
    last_offset = _WINDOW_WORDS - 1
    hashes = splitmix64(word_keys.view(np.uint64))
    width = 1
    while width < _WINDOW_WORDS:
        hashes = splitmix64(hashes[:-width]) + hashes[width:]
        width = 2 * width
    window_starts = np.flatnonzero(text_ids[:-last_offset] == text_ids[last_offset:])
    window_starts = window_starts[np.argsort(hashes[window_starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[window_starts]) == 0)
    left = window_starts[hash_matches]
    right = window_starts[hash_matches + 1]
    is_repeated = np.zeros(len(word_keys), bool)
    is_equal = np.all(
        [
            word_keys[left + offset] == word_keys[right + offset]
            for offset in range(_WINDOW_WORDS)
        ],
        axis=0,
    )
    for offset in range(_WINDOW_WORDS):
        is_repeated[left[is_equal] + offset] = is_repeated[right[is_equal] + offset] = (
            True
        )
    return np.flatnonzero(is_repeated)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.cast(pa.binary()), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    line_counts = np.bincount(text_ids, minlength=len(texts))
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - _count_distinct(codes, text_ids, len(texts)),
    }


def _compute_block_counts(block: pa.RecordBatch) -> pa.Array:
    data, offsets = to_byte_buffer(block["text"])
    encoded_words, word_offsets = dictionary_encode_words(block["text"])
    codes = encoded_words.indices.to_numpy()
    text_ids = offsets_to_segment_ids(word_offsets)
    excluded_positions = np.flatnonzero(~word_byte_mask(data) | (data & 0xC0 == 0x80))
    counts = {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(offsets)
        - _count_per_segment(excluded_positions, offsets),
        "n_distinct_words": _count_distinct(codes, text_ids, len(block)),
        "n_repeat_words": _count_per_segment(
            _repeated_window_mask(codes, text_ids), word_offsets
        ),
        **{
            name: _count_per_segment(np.flatnonzero(mask.take(data)), offsets)
            for name, mask in _CHARACTER_SET_MASKS.items()
        },
        **_count_lines(block["text"]),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_words(block: pa.RecordBatch) -> pa.Array:
    data, offsets = to_byte_buffer(block["text"])
    return pa.array(
        _count_per_segment(find_word_starts(word_byte_mask(data), offsets), offsets)
    )


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return apply_block_udf(_count_words, "long", {"text": text_or_empty()})


def text_counts() -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for ``text``. All counts are 0 for a null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words in eight-word windows that occur more
    than once in the text, including the first occurrence.
    """
    return apply_block_udf(
        _compute_block_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        {"text": text_or_empty()},
    )
