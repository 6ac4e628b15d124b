"""Flat array representation of isolation trees, for broadcasting to executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from oddspend.operators.batches import to_matrix
from oddspend.operators.matrix import MatrixLayout

NODE_SCHEMA = (
    "tree_id bigint, node_id bigint, depth int, n_samples int,"
    " feature_pos int, category string, threshold double, left_id bigint, right_id bigint"
)
_SPLIT_COLUMNS = ["feature_pos", "threshold", "left_id", "right_id"]
_CACHE_FRIENDLY_CELLS = 25_000

# Use only with indices that are valid by construction. Skipping the bounds check doubles the speed.
gather = partial(np.ndarray.take, mode="wrap")


def average_path_length(n_samples: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` samples."""
    n_clipped = np.maximum(n_samples, 3)
    return np.where(
        np.less_equal(n_samples, 2),
        np.equal(n_samples, 2),
        2 * (np.log(n_clipped - 1) + np.euler_gamma) - 2 * (n_clipped - 1) / n_clipped,
    )


def build_dense_matrix(
    numeric: pa.Array, categorical: pa.Array, indicators: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return the numeric features followed by a one-hot column for each category listed in ``indicators``."""
    blocks = [to_matrix(numeric)]
    for idx, values in enumerate(indicators):
        codes = pc.index_in(
            pc.list_element(categorical, idx), pa.array(values, pa.string())
        ).fill_null(-1)
        blocks.append(
            np.asarray(codes)[:, None] == np.arange(len(values), dtype=np.int32)
        )
    return np.hstack(blocks, dtype=float)


@dataclass(frozen=True, eq=False)
class CompiledTrees:
    """Isolation trees stored as flat arrays, with the nodes in level order.

    Node ``t`` is the root of tree ``t``, and a right child directly follows its left sibling. A leaf
    is its own first child and has an infinite threshold. ``share`` is the fraction of the parent's
    training samples that reach a node, and ``base_value`` is the mean path length of the training
    samples. ``column`` indexes the output of ``build_dense_matrix`` for ``indicators``, which lists
    only the categories that the trees split on, regardless of the cardinality of the data.
    """

    count: int
    height: int
    indicators: tuple[tuple[str, ...], ...]
    column: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray
    share: np.ndarray
    path_length: np.ndarray
    base_value: float

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == nodes

    def mean_path_lengths(
        self, matrix: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Return each row's mean path length over the first ``n`` trees, for each ``n`` in ``tree_counts``."""
        chunk_size = max(_CACHE_FRIENDLY_CELLS // self.count, 1)
        means = np.empty((len(matrix), len(tree_counts)))
        for start in range(0, len(matrix), chunk_size):
            chunk = np.ascontiguousarray(matrix[start : start + chunk_size])
            row_offsets = np.arange(len(chunk)) * chunk.shape[1]
            node = np.arange(self.count)[:, None]
            for _ in range(self.height):
                goes_right = gather(
                    chunk, row_offsets + gather(self.column, node)
                ) > gather(self.threshold, node)
                node = gather(self.first_child, node) + goes_right
            running_totals = gather(self.path_length, node).cumsum(axis=0)
            means[start : start + chunk_size] = (
                running_totals[np.subtract(tree_counts, 1)].T / tree_counts
            )
        return means


def _levels(nodes: pd.DataFrame, is_split: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each level in breadth-first order: the roots, then their children in pairs."""
    node_index = pd.Index(nodes.node_id)
    num_visited = 0
    level = np.flatnonzero(nodes.depth == 0)
    while len(level):
        num_visited += len(level)
        if (level < 0).any() or num_visited > len(nodes):
            raise ValueError(
                "The model lacks part of a tree: a split leads to a missing or repeated node"
            )
        yield level
        parents = nodes.iloc[level[is_split[level]]]
        level = node_index.get_indexer(
            parents[["left_id", "right_id"]].to_numpy(np.int64).ravel()
        )


def _to_node_frame(table: pa.Table) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the nodes sorted by tree, a mask of split nodes and a mask of damaged nodes.

    A node is damaged if some, but not all, of its split columns are null.
    """
    nodes = table.sort_by("tree_id").to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    not_null = nodes[_SPLIT_COLUMNS].notna().to_numpy()
    return nodes, not_null.all(axis=1), not_null.any(axis=1) & ~not_null.all(axis=1)


def find_invalid_nodes(table: pa.Table) -> pa.Table:
    """Return the invalid nodes with a ``reject_reason``: ``damaged`` (incomplete split) or ``cut_off`` (unreachable)."""
    nodes, is_split, is_damaged = _to_node_frame(table)
    is_unreachable = ~np.isin(
        np.arange(len(nodes)), np.concatenate(list(_levels(nodes, is_split)))
    )
    reasons = pa.array(np.where(is_damaged, "damaged", "cut_off"))
    return (
        table.sort_by("tree_id")
        .append_column("reject_reason", reasons)
        .filter(is_damaged | is_unreachable)
    )


def compile_trees(
    table: pa.Table,
    layout: MatrixLayout,
    expected_trees: int,
    allow_damaged: bool = False,
) -> CompiledTrees:
    """Validate a node table against the feature matrix layout and compile it to flat arrays.

    If ``allow_damaged`` is set, a node with an incomplete split is treated as a leaf.
    """
    nodes, is_split, is_damaged = _to_node_frame(table)
    roots = nodes.tree_id[nodes.depth == 0]
    if not len(roots) == roots.nunique() == expected_trees > 0:
        raise ValueError(
            f"The model should have {expected_trees} trees but has {roots.nunique()}"
        )
    num_features = len(layout.numeric) + len(layout.categorical)
    if ((nodes.feature_pos < 0) | (nodes.feature_pos >= num_features)).any():
        raise ValueError(
            f"The model uses a feature that the matrix, with its {num_features} columns, lacks"
        )
    if is_damaged.any() and not allow_damaged:
        raise ValueError(
            f"The model has {is_damaged.sum()} damaged nodes; pass allow_damaged to read them as leaves"
        )

    levels = list(_levels(nodes, is_split))
    sample_counts = nodes.n_samples.to_numpy(float)
    branch_probs = [np.ones(len(roots))]
    reach_probs = [np.ones(len(roots))]
    for parent_level, level in zip(levels, levels[1:]):
        sibling_counts = sample_counts[level].reshape(-1, 2)
        branch_probs.append(
            (sibling_counts / sibling_counts.sum(axis=1, keepdims=True)).ravel()
        )
        reach_probs.append(
            reach_probs[-1][is_split[parent_level]].repeat(2) * branch_probs[-1]
        )

    level_order = np.concatenate(levels)
    nodes = nodes.iloc[level_order]
    is_split = is_split[level_order]
    split_keys = list(
        zip(
            np.where(is_split, nodes.feature_pos, 0).astype(int),
            nodes.category.where(is_split, None),
        )
    )
    categorical_keys = sorted({key for key in split_keys if key[1] is not None})
    column_by_key = {
        key: idx for idx, key in enumerate(categorical_keys, len(layout.numeric))
    }
    path_length = nodes.depth.to_numpy(float) + average_path_length(
        sample_counts[level_order]
    )
    return CompiledTrees(
        count=len(roots),
        height=len(levels) - 1,
        indicators=tuple(
            tuple(value for pos, value in categorical_keys if pos == idx)
            for idx in range(len(layout.numeric), num_features)
        ),
        column=np.array(
            [column_by_key.get(key, key[0]) for key in split_keys], np.intp
        ),
        threshold=np.where(is_split, nodes.threshold, np.inf),
        first_child=np.where(
            is_split,
            len(roots) + 2 * (np.cumsum(is_split) - 1),
            np.arange(len(level_order)),
        ),
        share=np.concatenate(branch_probs),
        path_length=path_length,
        base_value=float(
            (np.concatenate(reach_probs) * path_length)[~is_split].sum() / len(roots)
        ),
    )
