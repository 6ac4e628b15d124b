"""Texts in blocks of bounded size, as the byte arrays that vectorised code inside tasks works on."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from oddspend.runtime import ship_package

# Small enough for the arrays that are derived from a block to stay in the processor's cache.
DEFAULT_BLOCK_SIZE = 1 << 19
_ROW_OVERHEAD = 16


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and its allocators would keep the peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = DEFAULT_BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks with about ``size`` bytes, or list items, in ``column``. No row is ever cut."""
    held, room = [], size
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        ends = lengths_to_offsets(
            length(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def apply_block_udf(
    kernel: Callable[[pa.RecordBatch], pa.Array | Iterator[pa.Array]],
    returns: str,
    columns: dict[str, Column],
    size: int = DEFAULT_BLOCK_SIZE,
) -> Column:
    """The column that ``kernel`` computes, whole or in slices, from blocks of ``columns``, sized by the first of them.

    All other columns stay in the JVM.
    """
    ship_package(SparkSession.active())
    measured = next(iter(columns))

    def apply(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(
            kernel,
            iter_blocks(map(pa.RecordBatch.from_struct_array, rows), measured, size),
        ):
            yield from [result] if isinstance(result, pa.Array) else result
        release_memory()

    # The optimiser would evaluate a deterministic function once more for each filter on its result.
    function = F.arrow_udf(apply, returns).asNondeterministic()
    return function(F.struct(*(column.alias(name) for name, column in columns.items())))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The piece that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and the offsets of the texts in them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """True for every byte but the space and the controls from tab to carriage return."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def find_word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each run of ``inside`` bytes starts; no run crosses from one text into the next."""
    continued = np.concatenate([[False], inside])
    continued[offsets] = False
    return np.flatnonzero(inside & ~continued[:-1])


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, end to end and numbered by their bytes, and the offsets of the texts in them."""
    data, offsets = to_byte_buffer(texts)
    inside = word_byte_mask(data)
    continued = np.concatenate([inside, [False]])
    continued[offsets] = False
    starts = find_word_starts(inside, offsets)
    ends = np.flatnonzero(inside & ~continued[1:]) + 1
    return to_binary_array(
        data[inside], lengths_to_offsets(ends - starts)
    ).dictionary_encode(), np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: a one-to-one map of unsigned longs that spreads every bit over all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
