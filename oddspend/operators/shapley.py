"""Exact Shapley values of the mean path length for one batch (path-dependent TreeSHAP; Lundberg et al., 2020).

A leaf's contribution depends only on the direction a row takes at each split on the leaf's path.
Contributions are therefore precomputed per direction pattern (Yang, 2021), with one lookup table
shared by all leaves attached to the same path. Bit ``k`` of a pattern is set for a right branch at depth ``k``.
"""

from __future__ import annotations

from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from oddspend.operators.trees import CompiledTrees, gather

# If the tables for one depth would exceed this many cells, its leaves are evaluated per row instead.
_TABLE_CELLS = 1 << 25
_CHUNK_CELLS = 1 << 16
_CHUNK_ROWS = 4096


class _NodePaths(NamedTuple):
    """Nodes at one depth and their paths from the root: split columns, cover fractions and branch directions."""

    nodes: np.ndarray
    columns: np.ndarray
    shares: np.ndarray
    directions: np.ndarray

    def subset(self, rows) -> _NodePaths:
        return _NodePaths(*(field[rows] for field in self))

    def children(self, trees: CompiledTrees) -> _NodePaths:
        parents = self.subset(np.arange(len(self.nodes)).repeat(2))
        is_right = np.tile([0, 1], len(self.nodes))
        nodes = trees.first_child[parents.nodes] + is_right
        return _NodePaths(
            nodes,
            np.column_stack([parents.columns, trees.column[parents.nodes]]),
            np.column_stack([parents.shares, trees.share[nodes]]),
            parents.directions | (is_right << self.columns.shape[1]),
        )


@cache
def _quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    return (points + 1) / 2, weights / 2


def _compute_leaf_contributions(
    leaves: _NodePaths, path_lengths: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Compute each leaf's contribution at each depth of its path, for each pattern.

    A feature that is split on more than once is attributed to its first depth. The weighted sum over
    coalitions is the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly with a few points.
    """
    depth = leaves.columns.shape[1]
    same_feature = leaves.columns[:, :, None] == leaves.columns[:, None, :]
    same_feature &= (same_feature.argmax(axis=2) == np.arange(depth))[:, :, None]
    cover_fraction = np.where(same_feature, leaves.shares[:, None, :], 1.0).prod(
        axis=2, keepdims=True
    )
    feature_bitmasks = (same_feature @ 2 ** np.arange(depth))[:, :, None]
    is_off_path = (
        (leaves.directions[:, None, None] ^ patterns) & feature_bitmasks
    ) != 0

    points, weights = _quadrature(depth)
    off_path_factor = cover_fraction * (1 - points)
    on_path_factor = off_path_factor + points
    products = np.exp(
        np.log(off_path_factor / on_path_factor).swapaxes(1, 2)
        @ is_off_path.astype(float)
    )
    weights = (
        path_lengths[:, None, None]
        * weights
        * on_path_factor.prod(axis=1, keepdims=True)
    )
    return np.where(
        is_off_path,
        weights / (points - 1) @ products,
        weights * (1 - cover_fraction) / on_path_factor @ products,
    )


class _ContributionTable(NamedTuple):
    """Contributions by depth (rows) and pattern (columns) for the path ending at node ``split``."""

    split: int
    columns: np.ndarray
    cells: np.ndarray

    def plus(self, prefix_table: _ContributionTable | None) -> _ContributionTable:
        """Return the sum of this table and ``prefix_table``, which covers the same path or a prefix of it."""
        cells = self.cells.copy()
        if prefix_table:
            cells.reshape(len(cells), -1, prefix_table.cells.shape[1])[
                : len(prefix_table.cells)
            ] += prefix_table.cells[:, None]
        return _ContributionTable(self.split, self.columns, cells)

    def per_feature(self) -> _ContributionTable:
        """Return one row per feature, dropping the all-zero rows of repeated features."""
        columns = self.columns.tolist()
        first_indices = [columns.index(column) for column in set(columns)]
        return _ContributionTable(
            self.split, self.columns[first_indices], self.cells[first_indices]
        )


class TreeShapley:
    """TreeSHAP explainer that builds its lookup tables once and reuses them across batches."""

    def __init__(self, trees: CompiledTrees):
        self._trees = trees
        self._levels: list[np.ndarray] = []
        self._deep_leaves: list[tuple[int, _NodePaths]] = []
        tables: dict[int, _ContributionTable] = {}
        roots = np.flatnonzero(~trees.is_leaf(np.arange(trees.count)))
        splits = _NodePaths(
            roots,
            np.empty((len(roots), 0), int),
            np.empty((len(roots), 0)),
            np.zeros_like(roots),
        )
        for depth in range(1, trees.height + 1):
            self._levels.append(splits.nodes)
            children, parents = splits.children(trees), splits.nodes.repeat(2)
            is_leaf, cell_count = (
                trees.is_leaf(children.nodes),
                len(parents) * depth * 2**depth,
            )
            if cell_count > _TABLE_CELLS:
                self._deep_leaves += [
                    (parents[i], children.subset([i])) for i in np.flatnonzero(is_leaf)
                ]
            else:
                for chunk in np.array_split(
                    np.flatnonzero(is_leaf), 1 + cell_count // _CHUNK_CELLS
                ):
                    leaves = children.subset(chunk)
                    contributions = _compute_leaf_contributions(
                        leaves, trees.path_length[leaves.nodes], np.arange(2**depth)
                    )
                    for table in map(
                        _ContributionTable,
                        parents[chunk].tolist(),
                        leaves.columns,
                        contributions,
                    ):
                        tables[table.split] = table.plus(tables.get(table.split))
            # Propagate each table down a single branch so it can be merged with the next leaf's table.
            for parent, child in zip(
                parents[~is_leaf].tolist(), children.nodes[~is_leaf].tolist()
            ):
                if parent in tables:
                    tables[child] = tables.pop(parent)
            splits = children.subset(~is_leaf)
        self._tables = [table.per_feature() for table in tables.values()]

    def values(self, matrix: np.ndarray) -> np.ndarray:
        """Return one SHAP value per matrix entry. A row's values plus the base value sum to its mean path length."""
        chunks = np.array_split(matrix, 1 + len(matrix) // _CHUNK_ROWS)
        return np.vstack(
            [self._by_column(np.ascontiguousarray(chunk.T)).T for chunk in chunks]
        )

    def _by_column(self, columns: np.ndarray) -> np.ndarray:
        trees = self._trees
        totals = np.zeros_like(columns)
        patterns = np.zeros(
            (len(trees.column), columns.shape[1]),
            np.min_scalar_type(2**trees.height - 1),
        )
        for depth, splits in enumerate(self._levels):
            for chunk in np.array_split(
                splits, 1 + len(splits) * columns.shape[1] // _CHUNK_CELLS
            ):
                goes_right = columns[trees.column[chunk]] > trees.threshold[chunk, None]
                patterns[chunk] |= goes_right.view(np.uint8) * patterns.dtype.type(
                    2**depth
                )
                patterns[trees.first_child[chunk]] = patterns[
                    trees.first_child[chunk] + 1
                ] = patterns[chunk]
        for table in self._tables:
            totals[table.columns] += gather(table.cells, patterns[table.split], axis=1)
        for split, leaf in self._deep_leaves:
            row_contributions = _compute_leaf_contributions(
                leaf, trees.path_length[leaf.nodes], patterns[split]
            )[0]
            _, features, contributions = _ContributionTable(
                split, leaf.columns[0], row_contributions
            ).per_feature()
            totals[features] += contributions
        return totals / trees.count


@lru_cache(maxsize=1)
def get_cached_tree_shapley(trees: CompiledTrees) -> TreeShapley:
    """Return the explainer for ``trees``. Each Python worker caches the most recent one across batches and tasks."""
    return TreeShapley(trees)
