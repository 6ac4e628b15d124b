"""Sorted runs of suffixes, with front coding and a k-way loser tree merge that tracks longest common prefixes (LCPs).

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from oddspend.llm.blocks import lengths_to_offsets

# A span is a row of four longs: the two text key columns, a start and an exclusive end.
SPAN_FIELDS = 4
START, END = 2, 3
_EXHAUSTED = -1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming that the first ``known`` bytes match."""
    diff_bits = int.from_bytes(a[known : known + 8]) ^ int.from_bytes(
        b[known : known + 8]
    )
    end = known + 8
    if not diff_bits or end > len(a) or end > len(b):
        end = min(len(a), len(b))
        diff_bits = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (diff_bits.bit_length() + 7 >> 3)


def compute_lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with its predecessor, or 0 for the first string."""
    return np.fromiter(
        map(common_prefix, [b"", *strings], strings), np.int64, len(strings)
    )


def string_lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


@dataclass(frozen=True)
class SortedRun:
    """Suffixes in ascending order, each truncated to the bytes needed to detect repeats.

    ``lcps`` holds each suffix's LCP length with its predecessor, ``befores`` its reversed left context, and
    ``places`` the span covering both context and suffix. ``settled`` carries the spans already known to repeat.
    """

    suffixes: list[bytes]
    lcps: np.ndarray
    befores: list[bytes]
    places: np.ndarray
    settled: np.ndarray

    def front_coded(self, start: int, end: int) -> bytes:
        """Front-code and compress a slice of the run, along with a proportional share of the ``settled`` spans."""
        lcps = np.append(0, self.lcps[start + 1 : end])
        left_contexts = self.befores[start:end]
        tails = [
            suffix[lcp:] for suffix, lcp in zip(self.suffixes[start:end], lcps.tolist())
        ]
        settled_start, settled_end = (
            i * len(self.settled) // len(self.suffixes) for i in (start, end)
        )
        spans = np.concatenate(
            [self.places[start:end], self.settled[settled_start:settled_end]]
        )
        header = np.concatenate(
            [
                [end - start, len(spans)],
                lcps,
                string_lengths(tails + left_contexts),
                spans.T.ravel(),
            ]
        )
        return zstandard.compress(
            b"".join([header.tobytes(), *tails, *left_contexts]), 3
        )

    @classmethod
    def decoded(cls, encoded: bytes) -> SortedRun:
        payload = zstandard.decompress(encoded)
        suffix_count, span_count = np.frombuffer(payload, np.int64, 2)
        header = np.frombuffer(
            payload, np.int64, 2 + 3 * suffix_count + SPAN_FIELDS * span_count
        ).copy()
        lcps, lengths, spans = np.split(header[2:], [suffix_count, 3 * suffix_count])
        parts = [
            payload[start:end]
            for start, end in pairwise(
                (lengths_to_offsets(lengths) + header.nbytes).tolist()
            )
        ]
        suffix = b""
        suffixes = [
            suffix := suffix[:lcp] + tail for lcp, tail in zip(lcps.tolist(), parts)
        ]
        spans = spans.reshape(SPAN_FIELDS, -1).T
        return cls(
            suffixes,
            lcps,
            parts[suffix_count:],
            spans[:suffix_count],
            spans[suffix_count:],
        )

    def without_twins(self) -> SortedRun:
        """Deduplicate entries by suffix and left context, adding every occurrence of a duplicate to ``settled``."""
        first_index_by_entry: dict[tuple[bytes, bytes], int] = {}
        first_indices = np.array(
            [
                first_index_by_entry.setdefault(entry, i)
                for i, entry in enumerate(zip(self.suffixes, self.befores))
            ]
        )
        settled = np.concatenate(
            [self.settled, self.places[np.bincount(first_indices)[first_indices] > 1]]
        )
        unique_indices = list(first_index_by_entry.values())
        suffixes, left_contexts = map(list, zip(*first_index_by_entry))
        return SortedRun(
            suffixes,
            self.lcps[unique_indices],
            left_contexts,
            self.places[unique_indices],
            settled,
        )


def tournament_merge(
    strings: list[bytes], lcps: list[int], offsets: list[int]
) -> Iterator[tuple[int, int]]:
    """Merge the sorted, non-empty runs delimited by ``offsets``, yielding each string's index and new LCP length.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Once the winner is emitted,
    all LCPs on its path are relative to it. The string with the longer LCP is then the smaller one, so no bytes
    need comparing. If the LCPs are equal, the comparison resumes at the first byte after the common prefix.
    """
    num_runs = len(offsets) - 1
    heads = offsets[:-1]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int] | None:
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                if other_run is None:
                    losers[node] = run
                    return None
                current = strings[heads[run]]
                other = strings[heads[other_run]]
                pos = lcp
                if current[pos : pos + 1] == other[pos : pos + 1]:
                    pos = loser_lcps[node] = common_prefix(current, other, lcp)
                if other[pos : pos + 1] < current[pos : pos + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    # A node stores the first run to reach it until the other subtree has a winner, so the last run completes the tree.
    run, lcp = [sift_up(run, 0) for run in range(num_runs)][-1]
    while lcp != _EXHAUSTED:
        yield heads[run], lcp
        heads[run] = next_index = heads[run] + 1
        run, lcp = sift_up(
            run, lcps[next_index] if next_index < offsets[run + 1] else _EXHAUSTED
        )


def merge(runs: Sequence[SortedRun]) -> SortedRun:
    suffixes = [suffix for run in runs for suffix in run.suffixes]
    left_contexts = [context for run in runs for context in run.befores]
    input_lcps = np.concatenate([run.lcps for run in runs])
    offsets = lengths_to_offsets([len(run.suffixes) for run in runs])
    order, lcps = map(
        list, zip(*tournament_merge(suffixes, input_lcps.tolist(), offsets.tolist()))
    )
    spans = np.concatenate([run.places for run in runs])
    settled = np.concatenate([run.settled for run in runs])
    return SortedRun(
        [suffixes[i] for i in order],
        np.array(lcps),
        [left_contexts[i] for i in order],
        spans[order],
        settled,
    )
