"""Apply BPE merges to many words at once, using an inverted index from each pair to its positions."""

from __future__ import annotations

import heapq

import numpy as np

_TOMBSTONE = -1
_POSITIONS_PER_BATCH = 1 << 17


class MergeTable:
    """A vocabulary's BPE merges in rank order, as rows of token ids ``(left, right, merged)``."""

    def __init__(self, merges: np.ndarray):
        ranks = np.arange(len(merges))
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], ranks)
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "A merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )
        self.merges = merges
        pair_keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the merge ranks of those pairs."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class PairIndex:
    """Words stored as doubly linked lists of symbols, with an index from each active rank to its pair's positions.

    A merge leaves stale index entries for the adjacent pairs; these are discarded lazily when their rank is applied.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        # One extra position with no symbol acts as the sentinel before and after every word.
        sentinel = len(symbols)
        self._table, self._offsets = table, offsets
        self._symbols = np.append(symbols, _TOMBSTONE).astype(np.int32)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, sentinel, _POSITIONS_PER_BATCH):
            self._register(
                np.arange(start, min(start + _POSITIONS_PER_BATCH, sentinel))
            )

    def _register(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by rank."""
        is_mergeable, ranks = self._table.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol by keeping every other pair, starting from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        symbols, (left, right, merged) = (
            self._symbols,
            self._table.merges[rank].tolist(),
        )
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        symbols[positions], symbols[right_positions] = merged, _TOMBSTONE
        # A tombstoned predecessor was just merged into another position, which registers the new pair itself.
        predecessors = self._previous[positions]
        self._next[positions], self._previous[successors] = successors, positions
        self._register(
            np.concatenate(
                [positions, predecessors[symbols[predecessors] != _TOMBSTONE]]
            )
        )

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in ascending rank order and return the token ids and each word's offset into them."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != _TOMBSTONE)
        return self._symbols[remaining], np.searchsorted(remaining, self._offsets)
