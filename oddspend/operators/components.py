"""Connected components of a graph of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.operators.joins import lookup_join
from oddspend.runtime import materialize, materialize_with_count, ship_package
from oddspend.session import MAX_GROUP_ROWS


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]`` (union-find). ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(node, component)`` for the nodes linked by ``edges (a, b)``. A component's ID is its smallest node.

    While the graph is too large for one task, each node is contracted into the neighbour with the lowest
    random priority, which shrinks even a long chain by a constant factor (Bögeholz et al., 2020).
    """
    spark = edges.sparkSession
    edges, edge_count = materialize_with_count(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if not edge_count:
        return edges.toDF("node", "component").limit(0)
    if edge_count <= MAX_GROUP_ROWS.of(spark):
        ship_package(spark)
        return materialize(
            edges.groupBy().applyInArrow(
                _compute_local_components, "node bigint, component bigint"
            )
        )

    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    leaders = materialize(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader")
        )
    )
    contracted = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"], ["b"])
    contracted = lookup_join(contracted, leaders.toDF("b", "leader_b"), ["b"], ["a"])
    leader_components = connected_components(
        contracted.selectExpr("leader_a AS a", "leader_b AS b"), seed + 1
    )
    assignments = lookup_join(
        leaders, leader_components.toDF("leader", "merged"), ["leader"], ["node"]
    )
    assignments = materialize(
        assignments.selectExpr("node", "coalesce(merged, leader) AS leader")
    )
    component_ids = assignments.groupBy("leader").agg(F.expr("min(node) AS component"))
    return lookup_join(assignments, component_ids, ["leader"], ["node"]).select(
        "node", "component"
    )
