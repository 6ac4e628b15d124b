"""Select a sparse set of suffixes sufficient to find every repeated window, and detect repeats from their sort order.

Each window of the repeat length is anchored at its minimizer, the lowest-ranking n-gram, which depends only on the
window's bytes (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows therefore have their anchors at the
same offset, and adjacent windows usually share one. Only the suffixes at anchors are sorted, each with the left and
right context that its windows cover, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddspend.llm.blocks import iter_blocks, to_byte_buffer
from oddspend.llm.columns import TEXT_KEY_COLUMNS
from oddspend.llm.suffix_runs import (
    END,
    START,
    SortedRun,
    compute_lcp_array,
    string_lengths,
)

GRAM_SLOTS = 1 << 24
_MAX_GRAM_LENGTH = 32
_WINDOWS_PER_BATCH = 1 << 16


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it extends it. The spans of each text must be in order."""
    previous, current = spans[:-1], spans[1:]
    is_boundary = (current[:, :START] != previous[:, :START]).any(axis=1) | (
        current[:, START] > previous[:, END]
    )
    is_boundary |= (current[:, START:] < previous[:, START:]).any(axis=1)
    merged = spans[np.append(True, is_boundary)[: len(spans)]]
    merged[:, END] = spans[np.append(is_boundary, True)[: len(spans)], END]
    return merged


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors. N-grams in the ``frequent`` hash slots rank last, so that boilerplate does not cause skew."""

    length: int
    frequent: np.ndarray

    @property
    def gram(self) -> int:
        return min(_MAX_GRAM_LENGTH, 1 << (self.length // 2).bit_length() - 1)

    def gram_hashes(self, data: np.ndarray) -> np.ndarray:
        hashes, width = data.astype(np.uint32), 1
        while width < self.gram:
            hashes = (
                hashes[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
                + hashes[width:]
            )
            width *= 2
        hashes = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B)
        return hashes ^ hashes >> 13

    def _anchors(self, data: np.ndarray, frequent_bitmap: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, using a sliding minimum by doubling. Ties go to the leftmost."""
        hashes = self.gram_hashes(data)
        slots = hashes % GRAM_SLOTS
        ranks = (
            (frequent_bitmap.take(slots >> 3) >> (slots & 7)) << 31 | hashes >> 1
        ).astype(np.uint64)
        minima = ranks << 32 | np.arange(len(ranks), dtype=np.uint64)
        width = 1
        grams_per_window = self.length - self.gram + 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.int32)

    def entries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list[tuple[bytes, bytes]], np.ndarray]]:
        """Yield the ``(suffix, reversed left context)`` pairs and the spans of the anchors in each chunk of text."""
        frequent_bitmap = np.zeros(GRAM_SLOTS >> 3, np.uint8)
        np.bitwise_or.at(
            frequent_bitmap,
            self.frequent >> 3,
            (1 << (self.frequent & 7)).astype(np.uint8),
        )
        for block in iter_blocks(batches, "text"):
            data, offsets = to_byte_buffer(block["text"])
            content, keys = data.tobytes(), np.column_stack(
                [block[name].to_numpy() for name in TEXT_KEY_COLUMNS]
            )
            for chunk_start in range(
                0, len(data) - self.length + 1, _WINDOWS_PER_BATCH
            ):
                anchors = (
                    self._anchors(
                        data[
                            chunk_start : chunk_start
                            + _WINDOWS_PER_BATCH
                            + self.length
                            - 1
                        ],
                        frequent_bitmap,
                    )
                    + chunk_start
                )
                chunk_end = chunk_start + len(anchors)
                text_ends = np.repeat(
                    offsets[1:], np.diff(offsets.clip(chunk_start, chunk_end))
                )
                anchors[
                    np.arange(chunk_start + self.length, chunk_end + self.length)
                    > text_ends
                ] = -1
                boundaries = np.concatenate(
                    [
                        [0],
                        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                        [len(anchors)],
                    ]
                )
                is_valid = anchors[boundaries[:-1]] >= 0
                starts = chunk_start + boundaries[:-1][is_valid]
                ends = chunk_start + boundaries[1:][is_valid] + self.length - 1
                rows = np.searchsorted(offsets, starts, "right") - 1
                positions = zip(
                    starts.tolist(),
                    anchors[starts - chunk_start].tolist(),
                    ends.tolist(),
                )
                entries = [
                    (content[anchor:end], content[start:anchor][::-1])
                    for start, anchor, end in positions
                ]
                yield entries, np.column_stack(
                    [keys[rows], starts - offsets[rows], ends - offsets[rows]]
                )

    def sorted_runs(
        self, batches: Iterable[pa.RecordBatch], entries_per_run: int
    ) -> Iterator[SortedRun]:
        """Sort a partition's anchors into runs, deduplicating identical entries and recording them as repeats."""
        chunks = self.entries(batches)
        while True:
            first_index_by_entry, first_indices, spans = {}, [], []
            for entries, chunk_spans in chunks:
                first_indices += [
                    first_index_by_entry.setdefault(entry, len(first_indices) + i)
                    for i, entry in enumerate(entries)
                ]
                spans.append(chunk_spans)
                if len(first_indices) >= entries_per_run:
                    break
            if not first_index_by_entry:
                return
            spans, sorted_entries = np.concatenate(spans), sorted(first_index_by_entry)
            suffixes, left_contexts = map(list, zip(*sorted_entries))
            duplicate_spans = _merge_adjacent_spans(
                spans[np.bincount(first_indices)[first_indices] > 1]
            )
            yield SortedRun(
                suffixes,
                compute_lcp_array(suffixes),
                left_contexts,
                spans[[first_index_by_entry[e] for e in sorted_entries]],
                duplicate_spans,
            )

    def repeated_spans(self, run: SortedRun) -> np.ndarray:
        """Return the spans covered by repeated windows. ``run`` must hold every suffix for each of its anchor n-grams.

        A window that extends ``depth`` bytes from its anchor is repeated if another entry shares that many bytes of
        the suffix and the rest of the window as left context. Each condition holds within contiguous groups of the
        corresponding sort order.
        """
        shares_gram = run.lcps >= self.gram
        rows = np.flatnonzero(shares_gram | np.append(shares_gram[1:], False))
        right_lcps = run.lcps[rows]
        left_contexts = [run.befores[row] for row in rows]
        spans = run.places[rows]
        order = sorted(range(len(rows)), key=left_contexts.__getitem__)
        left_lcps = compute_lcp_array([left_contexts[i] for i in order])
        ranks = np.argsort(order)
        left_lengths = string_lengths(left_contexts)
        anchors = spans[:, START] + left_lengths
        right_lengths = spans[:, END] - anchors

        # A range of repeated windows ends where either common prefix ends, so only those depths need checking.
        depths = np.union1d(right_lcps, self.length - left_lcps)
        min_depth, max_depth = np.zeros((2, len(rows)), np.int64)
        for depth in depths[depths >= self.gram]:
            left_depth = self.length - depth
            candidates = np.flatnonzero(
                (right_lengths >= depth) & (left_lengths >= left_depth)
            )
            group_keys = (
                np.cumsum(right_lcps < depth)[candidates] << 32
                | np.cumsum(left_lcps < left_depth)[ranks[candidates]]
            )
            group_order = np.argsort(group_keys, kind="stable")
            ties = np.flatnonzero(np.diff(group_keys[group_order]) == 0)
            repeated = candidates[group_order[np.concatenate([ties, ties + 1])]]
            min_depth[repeated[max_depth[repeated] == 0]] = max_depth[repeated] = depth
        spans[:, START], spans[:, END] = (
            anchors + min_depth - self.length,
            anchors + max_depth,
        )
        return np.concatenate([run.settled, spans[max_depth > 0]])
