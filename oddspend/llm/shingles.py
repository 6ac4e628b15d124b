"""Compute 64-bit word shingle hashes, MinHash sketches and exact shingle set intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from oddspend.llm.blocks import (
    dictionary_encode_words,
    iter_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)

SKETCH_TOKENS = 128
_HASH_BASE = 0x9E3779B97F4A7C15
_PERMUTATIONS = (
    splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) >> 32
).astype(np.uint32) | 1
_CELLS_PER_PRODUCT = 1 << 22


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, and each text's offset into that array.

    A text with fewer than ``width`` words, including an empty one, is padded to a single shingle.
    """
    encoded_words, word_offsets = dictionary_encode_words(texts)
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded_words.indices.to_numpy()]
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(padded_offsets[:-1] - word_offsets[:-1], word_counts)
    ] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * np.uint64(_HASH_BASE)
            + padded[shift : shift + len(window_hashes)]
        )
    offsets = lengths_to_offsets(np.diff(padded_offsets) - width + 1)
    return (
        splitmix64(
            window_hashes[
                np.arange(offsets[-1]) + offsets_to_segment_ids(offsets) * (width - 1)
            ]
        ),
        offsets,
    )


def compute_minhash_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit MinHash tokens per text. A token's match probability is the Jaccard similarity."""
    hashes32 = (hashes >> 32).astype(np.uint32)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * factor, offsets[:-1])
            for factor in _PERMUTATIONS
        ],
        axis=1,
    )
    return splitmix64(min_hashes.astype(np.uint64)).astype(np.uint16)


def iter_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text."""
    for block in iter_blocks(pa.table({"text": texts}).to_batches(), "text"):
        hashes, offsets = compute_shingle_hashes(block["text"], width)
        for shingles in map(np.sort, np.split(hashes, offsets[1:-1])):
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def overlaps(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets[left]`` and ``sets[right]``. Not valid for self-pairs."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    rows = offsets_to_segment_ids(
        lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order[is_shared]]
    columns = np.cumsum(np.append(True, ~equals_next)[is_shared]) - 1

    sizes = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    chunk_size = max(1, _CELLS_PER_PRODUCT // len(sets))
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
