"""Attribute each row's path length to its features, and rank the features by importance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, string_literal
from oddspend.operators.batches import to_lists
from oddspend.operators.encoding import FEATURE_NAME_SQL, index_indicators
from oddspend.operators.forest import Forest
from oddspend.operators.matrix import (
    CATEGORICAL_ARRAY_COL,
    NUMERIC_ARRAY_COL,
    FeatureMatrix,
)
from oddspend.operators.sampling import sampling_hash, is_sampled
from oddspend.operators.shapley import get_cached_tree_shapley
from oddspend.operators.statistics import (
    clamp_correlation,
    position_to_name_expr,
    create_local_df,
)
from oddspend.operators.trees import build_dense_matrix

ATTRIBUTIONS_COLUMN = "_attributions"

_FIRST_SAMPLE = 8192
_CONFIDENCE_Z_SCORE = 4.5
# Per-feature aggregate columns, where ``v`` is the feature value and ``a`` is its attribution.
_SUM_COLUMNS = ("n", "abs_a", "a", "aa", "v", "vv", "va")
_MIN_MAX_COLUMNS = ("min_a", "max_a", "min_v", "max_v")


def with_attributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add an array column of attributions: numeric features first, then the indicators the forest splits on.

    This is far more expensive than scoring, so filter the rows first. Negative attributions mean more anomalous.
    """
    broadcast_trees = forest.broadcast

    @F.arrow_udf("array<double>")
    def tree_shapley_values(
        numeric_values: pa.Array, categorical_values: pa.Array
    ) -> pa.Array:
        trees = broadcast_trees.value
        return to_lists(
            get_cached_tree_shapley(trees).values(
                build_dense_matrix(numeric_values, categorical_values, trees.indicators)
            )
        )

    return rows.withColumn(
        ATTRIBUTIONS_COLUMN,
        tree_shapley_values.asNondeterministic()(
            NUMERIC_ARRAY_COL, CATEGORICAL_ARRAY_COL
        ),
    )


def attribution_table(matrix: FeatureMatrix, forest: Forest) -> DataFrame:
    """Return ``(*ids, feature_pos, feature, value, attribution, base_value)`` for every row and feature."""
    value_exprs = [NUMERIC_ARRAY_COL]
    for column_index, categories in enumerate(forest.trees.indicators):
        value_exprs += [
            f"array(double({CATEGORICAL_ARRAY_COL}[{column_index}] <=> {string_literal(category)}))"
            for category in categories
        ]
    attributions_df = with_attributions(matrix.rows, forest).withColumn(
        "cells", F.expr(f"concat({', '.join(value_exprs)})")
    )
    explode_expr = f"posexplode({ATTRIBUTIONS_COLUMN}) AS (feature_pos, attribution)"
    return attributions_df.selectExpr(*matrix.ids, "cells", explode_expr).selectExpr(
        *matrix.ids,
        "feature_pos",
        f"{position_to_name_expr(forest.feature_names, 'feature_pos')} AS feature",
        "cells[feature_pos] AS value",
        "attribution",
        f"{double_literal(forest.trees.base_value)} AS base_value",
    )


def _aggregate_attributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Compute the ``_SUM_COLUMNS`` and ``_MIN_MAX_COLUMNS`` aggregates for each ``feature_pos``.

    Each Arrow batch is pre-aggregated to one row per feature, regardless of its size.
    """
    broadcast_trees = forest.broadcast

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = broadcast_trees.value
        # Shift each feature by one of its split thresholds to avoid losing precision in the sums of squares.
        is_split = np.isfinite(trees.threshold)
        for batch in batches:
            values = build_dense_matrix(
                batch[NUMERIC_ARRAY_COL], batch[CATEGORICAL_ARRAY_COL], trees.indicators
            )
            attributions, offsets = get_cached_tree_shapley(trees).values(
                values
            ), np.zeros(values.shape[1])
            offsets[trees.column[is_split]] = trees.threshold[is_split]
            values -= offsets
            sums = [
                term.sum(axis=0)
                for term in (
                    np.ones_like(attributions),
                    np.abs(attributions),
                    attributions,
                    attributions * attributions,
                    values,
                    values * values,
                    values * attributions,
                )
            ]
            min_max = [
                agg_func(array, axis=0)
                for array in (attributions, values)
                for agg_func in (np.min, np.max)
            ]
            yield pa.record_batch(
                [np.arange(values.shape[1]), *sums, *min_max],
                ["feature_pos", *_SUM_COLUMNS, *_MIN_MAX_COLUMNS],
            )

    schema = ", ".join(
        [
            "feature_pos bigint",
            *(f"{name} double" for name in (*_SUM_COLUMNS, *_MIN_MAX_COLUMNS)),
        ]
    )
    agg_exprs = [
        *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS),
        *(f"{name[:3]}({name}) AS {name}" for name in _MIN_MAX_COLUMNS),
    ]
    partial_aggs_df = rows.select(NUMERIC_ARRAY_COL, CATEGORICAL_ARRAY_COL).mapInArrow(
        aggregate_batches, schema
    )
    return partial_aggs_df.groupBy("feature_pos").agg(*map(F.expr, agg_exprs))


def _ranked(importance_df: DataFrame) -> DataFrame:
    """Add ``importance_rank``. The unpartitioned window is safe because there is only one row per feature."""
    return importance_df.selectExpr(
        "*",
        "row_number() OVER (ORDER BY importance DESC, feature_pos) AS importance_rank",
    )


def feature_importance(matrix: FeatureMatrix, forest: Forest) -> DataFrame:
    """Compute each feature's mean absolute and signed attribution, and its value-attribution correlation, over all rows."""
    correlation_expr = "try_divide(va - v * a / n, sqrt(greatest((vv - v * v / n) * (aa - a * a / n), 0)))"
    importance_df = _aggregate_attributions(matrix.rows, forest).selectExpr(
        "feature_pos",
        f"{position_to_name_expr(forest.feature_names, 'feature_pos')} AS feature",
        "abs_a / n AS importance",
        "a / n AS mean_attribution",
        f"if(min_v < max_v AND min_a < max_a, {clamp_correlation(correlation_expr)}, NULL) AS value_correlation",
    )
    return _ranked(importance_df).select(
        "feature",
        "importance",
        "importance_rank",
        "mean_attribution",
        "value_correlation",
    )


def with_unused_indicators(
    importance_df: DataFrame, forest: Forest, vocabulary: DataFrame
) -> DataFrame:
    """Append the indicators in ``vocabulary`` that no tree splits on. They have zero importance and rank last."""
    used_df = create_local_df(
        forest.spark, [(name,) for name in forest.feature_names], "feature string"
    )
    unused_df = vocabulary.selectExpr("*", FEATURE_NAME_SQL).join(
        F.broadcast(used_df), "feature", "left_anti"
    )
    ranked_df = index_indicators(
        unused_df, "importance_rank", start=len(forest.feature_names) + 1
    )
    zero_importance_df = ranked_df.selectExpr(
        "feature", "0D AS importance", "importance_rank", "0D AS mean_attribution"
    )
    return importance_df.unionByName(zero_importance_df, allowMissingColumns=True)


def estimate_importance(
    matrix: FeatureMatrix,
    forest: Forest,
    relative_tolerance: float = 0.05,
    tolerance_of_max: float = 0.01,
) -> DataFrame:
    """Estimate the mean absolute attributions, growing the sample until the error is within tolerance.

    Each estimate's margin of error is ``relative_tolerance`` times that estimate or ``tolerance_of_max`` times the
    largest estimate, whichever is greater.
    """
    row_hash = sampling_hash(matrix.ids, "importance")
    previous_size = 0
    sample_size = _FIRST_SAMPLE
    sums = np.zeros((len(forest.feature_names), 3))
    while True:
        is_newly_sampled = is_sampled(row_hash, sample_size, matrix.size) & ~is_sampled(
            row_hash, previous_size, matrix.size
        )
        incremental_sums_df = _aggregate_attributions(
            matrix.rows.filter(is_newly_sampled), forest
        ).select("feature_pos", "n", "abs_a", "aa")
        for feature_pos, *feature_sums in incremental_sums_df.collect():
            sums[feature_pos] += feature_sums
        importance, mean_square = sums[:, 1:].T / np.maximum(sums[:, 0], 1)
        margin_of_error = np.maximum(
            relative_tolerance * importance,
            max(tolerance_of_max * importance.max(), 1e-12),
        )
        infinite_population_sample_size = (
            _CONFIDENCE_Z_SCORE**2 * (mean_square - importance**2) / margin_of_error**2
        ).max()
        required_size = infinite_population_sample_size / (
            1 + infinite_population_sample_size / max(matrix.size, 1)
        )
        if sample_size >= required_size:
            records = list(zip(range(len(sums)), forest.feature_names, importance))
            return _ranked(
                create_local_df(
                    forest.spark,
                    records,
                    "feature_pos int, feature string, importance double",
                )
            )
        previous_size = sample_size
        sample_size = 1.25 * required_size
