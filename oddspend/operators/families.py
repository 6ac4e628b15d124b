"""Cluster flagged rows into anomaly families by their feature attributions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal
from oddspend.operators.attribution import ATTRIBUTIONS_COLUMN, with_attributions
from oddspend.operators.forest import Forest
from oddspend.operators.matrix import FeatureMatrix
from oddspend.operators.statistics import create_local_df
from oddspend.runtime import materialize_with_count

_FAMILY_SCHEMA = "_cluster bigint, family_id int, family_size bigint, family_causes string, family_mark string"
_NUM_TOP_CAUSES = 3
# Unit vectors are quantized to integers so that their sums do not depend on row order.
_UNIT_VECTOR_SCALE = 1 << 20


def _compute_centroids(
    df: DataFrame, cluster_col: Column, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, sizes and centroids of the non-empty clusters."""
    components_df = df.withColumn("_cluster", cluster_col).selectExpr(
        "_cluster", "posexplode(_direction) AS (at, part)"
    )
    totals = (
        components_df.groupBy("_cluster", "at")
        .agg(F.count("*"), F.sum("part"))
        .collect()
    )
    cluster_ids, _, sizes, sums = (
        np.array(sorted(totals), np.int64)
        .reshape(-1, num_features, 4)
        .transpose(2, 0, 1)
    )
    return cluster_ids[:, 0], sizes[:, 0], sums / sizes


def _nearest_centroid(centroids: np.ndarray) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(map(double_literal, centroid))})" for centroid in centroids
    )
    distance_sql = "aggregate(zip_with(_direction, center, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part)"
    distances_sql = f"transform(CAST(array({centroids_sql}) AS array<array<double>>), center -> {distance_sql})"
    return F.expr(
        f"bigint(array_min(transform({distances_sql}, (distance, at) -> struct(distance, at AS at))).at)"
    )


def with_families(
    flagged: FeatureMatrix,
    forest: Forest,
    keep_cols: Sequence[str],
    min_share: float = 0.03,
    max_iter: int = 8,
) -> DataFrame:
    """Return ``keep_cols`` with ``family_id`` (0 is the largest), ``family_size`` and a family description.

    ``family_causes`` lists the features that contribute most to isolating the family's rows, and
    ``family_mark`` is the feature that best distinguishes it from the other families.

    Rows are clustered by k-means on their normalized negative attributions, so rows isolated by the
    same features are grouped together regardless of their other values. One cluster is initialized
    from the most common top feature, and one from every other feature that ranks first for at least
    ``min_share`` of the rows. The result is independent of row order and partitioning.
    """
    contributions_sql = (
        f"transform({ATTRIBUTIONS_COLUMN}, attribution -> greatest(-attribution, 0D))"
    )
    norm_sql = "greatest(sqrt(aggregate(_suspicion, 0D, (total, part) -> total + part * part)), 1e-12)"
    vectors_df, row_count = materialize_with_count(
        with_attributions(flagged.rows, forest)
        .withColumn("_suspicion", F.expr(contributions_sql))
        .withColumn("_length", F.expr(norm_sql))
        .select(
            *keep_cols,
            F.expr(
                f"transform(_suspicion, part -> int({_UNIT_VECTOR_SCALE} * part / _length)) AS _direction"
            ),
        )
    )
    num_features = len(forest.feature_names)
    _, sizes, means = _compute_centroids(
        vectors_df,
        F.expr("array_position(_direction, array_max(_direction))"),
        num_features,
    )
    means = means[sizes >= min(min_share * row_count, sizes.max(initial=0))]
    for _ in range(1 + max_iter):
        centroids = means
        cluster_ids, sizes, means = _compute_centroids(
            vectors_df, _nearest_centroid(centroids), num_features
        )
        if np.array_equal(means, centroids):
            break

    def describe_cluster(mean: np.ndarray) -> tuple[str, str | None]:
        top_indices = np.argsort(-mean, kind="stable")[:_NUM_TOP_CAUSES].tolist()
        distinctive_feature = (
            forest.feature_names[np.argmax(mean - means.mean(axis=0))]
            if len(means) > 1
            else None
        )
        return (
            ", ".join(
                forest.feature_names[i]
                for i in top_indices
                if mean[i] >= mean.max() / 2
            ),
            distinctive_feature,
        )

    ranked_clusters = sorted(
        zip((-sizes).tolist(), map(describe_cluster, means), cluster_ids.tolist())
    )
    records = [
        (cluster_id, family_id, -neg_size, *description)
        for family_id, (neg_size, description, cluster_id) in enumerate(ranked_clusters)
    ]
    families_df = F.broadcast(create_local_df(forest.spark, records, _FAMILY_SCHEMA))
    return (
        vectors_df.withColumn("_cluster", _nearest_centroid(centroids))
        .join(families_df, "_cluster")
        .drop("_cluster", "_direction")
    )
