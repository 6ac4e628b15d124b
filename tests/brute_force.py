"""Brute-force reference implementations of the models, used to verify the library's results."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np


def average_path_length(n_samples: int) -> float:
    return (
        n_samples - 1
        if n_samples <= 2
        else 2 * (math.log(n_samples - 1) + 0.5772156649015329)
        - 2 * (n_samples - 1) / n_samples
    )


def _conditional_path_length(
    nodes: dict, node: dict, row: list, known_features
) -> float:
    """Return the expected path length from ``node``, conditioned on the row's ``known_features`` (all if None)."""
    if node["left_id"] is None:
        return node["depth"] + average_path_length(node["n_samples"])
    left = nodes[node["left_id"]]
    right = nodes[node["right_id"]]
    feature_pos = node["feature_pos"]
    category = node.get("category")
    if known_features is None or (feature_pos, category) in known_features:
        value = row[feature_pos] if category is None else row[feature_pos] == category
        return _conditional_path_length(
            nodes, left if value <= node["threshold"] else right, row, known_features
        )
    return (
        sum(
            child["n_samples"]
            * _conditional_path_length(nodes, child, row, known_features)
            for child in (left, right)
        )
        / node["n_samples"]
    )


def mean_path_length(node_rows: list[dict], row: list) -> float:
    nodes = {node["node_id"]: node for node in node_rows}
    return float(
        np.mean(
            [
                _conditional_path_length(nodes, node, row, None)
                for node in node_rows
                if node["depth"] == 0
            ]
        )
    )


def isolation_scores(
    points: np.ndarray, sample_size: int = 128, num_trees: int = 600
) -> np.ndarray:
    """Compute raw scores with a large isolation forest that shares no code or random draws with the library."""
    rng, path_lengths, sample_size = (
        np.random.default_rng(7),
        np.zeros(len(points)),
        min(sample_size, len(points)),
    )

    def grow_tree(
        train_points: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> None:
        low = train_points.min(axis=0)
        high = train_points.max(axis=0)
        if 2**depth >= sample_size or (low == high).all():
            path_lengths[row_indices] += depth + average_path_length(len(train_points))
            return
        feature = rng.choice(np.flatnonzero(low < high))
        threshold = rng.uniform(low[feature], high[feature])
        for compare in (np.less_equal, np.greater):
            if len(
                subset := train_points[compare(train_points[:, feature], threshold)]
            ):
                grow_tree(
                    subset,
                    row_indices[compare(points[row_indices, feature], threshold)],
                    depth + 1,
                )

    for _ in range(num_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))


def shapley_values(node_rows: list[dict], row: list) -> dict[tuple, float]:
    """Compute the Shapley value of each ``(feature_pos, category)`` by enumerating all coalitions of each tree."""
    nodes = {node["node_id"]: node for node in node_rows}
    values = {}
    roots = [node for node in node_rows if node["depth"] == 0]
    for root in roots:
        split_nodes = (
            node
            for node in node_rows
            if node["tree_id"] == root["tree_id"] and node["left_id"] is not None
        )
        features = {(node["feature_pos"], node.get("category")) for node in split_nodes}
        coalitions = (
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        coalition_values = {
            coalition: _conditional_path_length(nodes, root, row, coalition)
            for coalition in coalitions
        }
        for coalition, value_without in coalition_values.items():
            for feature in features - coalition:
                weight = 1 / (
                    len(features)
                    * math.comb(len(features) - 1, len(coalition))
                    * len(roots)
                )
                values[feature] = values.get(feature, 0.0) + weight * (
                    coalition_values[coalition | {feature}] - value_without
                )
    return values


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(np.square(points - point).sum(axis=1)) for point in points]
    )


def dbscan(
    points: np.ndarray, radius: float, min_samples: int = 4
) -> tuple[list[str], np.ndarray]:
    """Return each point's type (core, border or noise) and cluster label. Points must be sorted by ID."""
    adjacency = pairwise_distances(points) <= radius
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            labels[start], stack = labels.max() + 1, [start]
            while stack:
                neighbors = np.flatnonzero(adjacency[stack.pop()] & (labels < 0))
                labels[neighbors] = labels[start]
                stack += list(neighbors[is_core[neighbors]])
    return (
        np.where(is_core, "core", np.where(labels >= 0, "border", "noise")).tolist(),
        labels,
    )


def principal_components(points: np.ndarray) -> np.ndarray:
    centered = points - points.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:2]
    return (
        centered
        @ np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components]
        ).T
    )
