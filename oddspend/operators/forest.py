"""Isolation forests (Liu, Ting and Zhou, 2008) with per-tree parallel training and batch scoring.

Each tree is trained in a single task on its own small sample. The fitted forest's size depends
only on its parameters, and it is broadcast, so scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal
from oddspend.operators.batches import arrow_schema, to_lists
from oddspend.operators.matrix import (
    CATEGORICAL_ARRAY_COL,
    NUMERIC_ARRAY_COL,
    MatrixLayout,
    FeatureMatrix,
)
from oddspend.operators.quantiles import compute_exact_quantiles
from oddspend.operators.sampling import sampling_hash, is_sampled
from oddspend.operators.trees import (
    NODE_SCHEMA,
    CompiledTrees,
    compile_trees,
    build_dense_matrix,
    average_path_length,
)
from oddspend.runtime import materialize, materialize_with_count, ship_package
from oddspend.schema import ANOMALY, NORMAL
from oddspend.session import MAX_FOREST_NODES

# Size of the shared sampling pool, as a multiple of the total rows needed by all trees.
_POOL_FACTOR = 5
_CUTOFF_SAMPLE_ROWS = 8192


@dataclass(frozen=True)
class ForestParams:
    """Train ``n_estimators`` trees on ``max_samples`` rows each; ``contamination`` is the fraction of rows to flag."""

    n_estimators: int = 100
    max_samples: int = 128
    contamination: float = 0.01
    seed: int = 42


class Forest:
    """A validated forest for feature matrices with ``layout``. ``params.max_samples`` is the effective sample size."""

    def __init__(
        self,
        spark: SparkSession,
        nodes: pa.Table,
        layout: MatrixLayout,
        params: ForestParams,
        allow_damaged: bool = False,
    ):
        self.spark = spark
        self.nodes = nodes
        self.layout = layout
        self.params = params
        self.trees: CompiledTrees = compile_trees(
            nodes, layout, params.n_estimators, allow_damaged
        )

    @classmethod
    def from_table(
        cls,
        nodes_df: DataFrame,
        layout: MatrixLayout,
        params: ForestParams,
        allow_damaged: bool = False,
    ) -> Forest:
        """Build a forest by collecting a node table, which must be small enough to broadcast."""
        max_nodes = MAX_FOREST_NODES.of(nodes_df.sparkSession)
        if "category" not in nodes_df.columns:
            nodes_df = nodes_df.withColumn("category", F.expr("string(NULL)"))
        nodes = nodes_df.limit(max_nodes + 1).toArrow()
        if len(nodes) > max_nodes:
            raise ValueError(
                f"The forest has more than {max_nodes} nodes; raise {MAX_FOREST_NODES.key} to allow that"
            )
        return cls(nodes_df.sparkSession, nodes, layout, params, allow_damaged)

    @cached_property
    def feature_names(self) -> list[str]:
        """The numeric feature names, followed by the one-hot indicators used in at least one split."""
        indicators = zip(self.layout.categorical, self.trees.indicators)
        return [
            *self.layout.numeric,
            *(f"{column}_{value}" for column, values in indicators for value in values),
        ]

    @cached_property
    def broadcast(self) -> Broadcast:
        ship_package(self.spark)
        return self.spark.sparkContext.broadcast(self.trees)

    def check_layout(self, layout: MatrixLayout) -> None:
        """Raise ``ValueError`` unless ``layout`` has the features this forest was trained on, in the same order."""
        if layout != self.layout:
            raise ValueError(
                f"The forest takes {self.layout}, but the matrix has {layout}"
            )

    def reduced(self, num_trees: int, contamination: float) -> Forest:
        """Return the first ``num_trees`` trees as a forest, equivalent to refitting with that size and ``contamination``."""
        nodes = self.nodes.filter(pc.field("tree_id") < num_trees)
        params = replace(
            self.params, n_estimators=num_trees, contamination=contamination
        )
        return Forest(self.spark, nodes, self.layout, params)

    def mean_path_lengths(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column with the mean path length over the first n trees, for each n in ``tree_counts``."""
        broadcast_trees = self.broadcast
        counts = tuple(tree_counts)

        @F.arrow_udf("array<double>")
        def isolation_path_lengths(
            numeric_values: pa.Array, categorical_values: pa.Array
        ) -> pa.Array:
            trees = broadcast_trees.value
            return to_lists(
                trees.mean_path_lengths(
                    build_dense_matrix(
                        numeric_values, categorical_values, trees.indicators
                    ),
                    counts,
                )
            )

        # Mark the UDF nondeterministic so the optimiser does not duplicate the call into filters on the score.
        return isolation_path_lengths.asNondeterministic()(
            NUMERIC_ARRAY_COL, CATEGORICAL_ARRAY_COL
        )

    def raw_score(self, path_length_sql: str) -> str:
        """Return the SQL expression for the raw score, between -1 and 0; lower is more anomalous."""
        return f"-pow(2, -{path_length_sql} / {double_literal(max(float(average_path_length(self.params.max_samples)), 1.0))})"

    def with_raw_scores(self, df: DataFrame) -> DataFrame:
        """Add ``mean_path_length`` and ``raw_score`` to a batch or streaming DataFrame."""
        path_lengths_df = df.withColumn(
            "mean_path_length", F.get(self.mean_path_lengths([self.trees.count]), 0)
        )
        return path_lengths_df.selectExpr(
            "*", f"{self.raw_score('mean_path_length')} AS raw_score"
        )


@dataclass(frozen=True)
class Detector:
    """A forest and the raw score threshold below which a row is flagged as an anomaly."""

    forest: Forest
    offset: float

    def label(self, scored_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (negative for anomalies) and ``anomaly_label`` to rows with a ``raw_score``."""
        score_sql = f"raw_score - {double_literal(self.offset)}"
        return scored_df.selectExpr(
            "*",
            f"{score_sql} AS anomaly_score",
            f"if({score_sql} < 0, {ANOMALY}, {NORMAL}) AS anomaly_label",
        )

    def score(self, df: DataFrame) -> DataFrame:
        return self.label(self.forest.with_raw_scores(df))

    def anomalies(self, df: DataFrame) -> DataFrame:
        return self.score(df).filter(f"anomaly_label = {ANOMALY}")


def _grow_tree(
    features: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int, int, int | None, float | None]]:
    """Yield ``(node_idx, depth, n_samples, feature_idx, threshold)``; node ``k`` has children ``2k`` and ``2k + 1``."""
    max_depth = math.ceil(math.log2(len(features)))
    stack = [(1, 0, features)]
    while stack:
        node_idx, depth, samples = stack.pop()
        splittable_features = (
            np.flatnonzero((samples != samples[0]).any(axis=0))
            if depth < max_depth and len(samples) > 1
            else ()
        )
        if not len(splittable_features):
            yield node_idx, depth, len(samples), None, None
            continue
        feature_idx = splittable_features[rng.integers(len(splittable_features))]
        values = samples[:, feature_idx]
        threshold = min(
            rng.uniform(values.min(), values.max()), np.nextafter(values.max(), -np.inf)
        )
        yield node_idx, depth, len(samples), feature_idx, threshold
        left_mask = values <= threshold
        stack += [
            (2 * node_idx, depth + 1, samples[left_mask]),
            (2 * node_idx + 1, depth + 1, samples[~left_mask]),
        ]


def _sample_tree_candidates(matrix: FeatureMatrix, params: ForestParams) -> DataFrame:
    """Sample candidate training rows per tree; those with a tree's lowest ``_draw`` are a uniform sample of all rows.

    The input is first downsampled to a pool that scales with the forest, so only the pool is replicated per tree.
    """
    pool_size = min(
        _POOL_FACTOR * params.n_estimators * params.max_samples + 1000, matrix.size
    )
    hashed_df = matrix.rows.select(
        NUMERIC_ARRAY_COL,
        CATEGORICAL_ARRAY_COL,
        sampling_hash(matrix.ids, params.seed).alias("_row"),
    )
    candidates_df = hashed_df.filter(
        is_sampled(F.col("_row"), pool_size, matrix.size)
    ).withColumn(
        "tree_id", F.expr(f"explode(sequence(0L, {params.n_estimators - 1}L))")
    )
    candidates_df = candidates_df.withColumn(
        "_draw", sampling_hash(["tree_id", "_row"], params.seed)
    )
    return candidates_df.filter(
        is_sampled(F.col("_draw"), 2 * params.max_samples + 100, pool_size)
    )


def grow_trees(
    matrix: FeatureMatrix, params: ForestParams = ForestParams()
) -> DataFrame:
    """Train a forest and return its node table, which is independent of row order and partitioning.

    A split on a one-hot indicator stores the categorical column's position in ``feature_pos`` and its value in ``category``.
    """
    if params.n_estimators < 1 or params.max_samples < 1:
        raise ValueError(
            f"A forest needs at least one tree and one row per tree: {params}"
        )
    if not matrix.size:
        raise ValueError("Cannot fit a forest on an empty matrix")
    spark = matrix.rows.sparkSession
    layout = matrix.layout
    ship_package(spark)
    node_schema = arrow_schema(NODE_SCHEMA)

    def grow_tree(key: tuple, candidates: pa.Table) -> pa.Table:
        tree_id = key[0].as_py()
        sample = candidates.sort_by("_draw").slice(0, params.max_samples)
        indicators = [
            sorted(set(column) - {None})
            for column in zip(*sample[CATEGORICAL_ARRAY_COL].to_pylist())
        ]
        feature_specs = [(pos, None) for pos in range(len(layout.numeric))]
        feature_specs += [
            (pos, value)
            for pos, values in enumerate(indicators, len(layout.numeric))
            for value in values
        ]
        features = build_dense_matrix(
            sample[NUMERIC_ARRAY_COL], sample[CATEGORICAL_ARRAY_COL], indicators
        )
        id_offset, nodes = tree_id * 4 * len(sample), []
        for node_idx, depth, n_samples, feature_idx, threshold in _grow_tree(
            features, np.random.default_rng([params.seed, tree_id])
        ):
            node = {
                "tree_id": tree_id,
                "node_id": id_offset + node_idx,
                "depth": depth,
                "n_samples": n_samples,
            }
            if feature_idx is not None:
                node["feature_pos"], node["category"] = feature_specs[feature_idx]
                node.update(
                    threshold=threshold,
                    left_id=id_offset + 2 * node_idx,
                    right_id=id_offset + 2 * node_idx + 1,
                )
            nodes.append(node)
        return pa.Table.from_pylist(nodes, node_schema)

    num_partitions = min(params.n_estimators, spark.sparkContext.defaultParallelism)
    return (
        _sample_tree_candidates(matrix, params)
        .repartition(num_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(grow_tree, NODE_SCHEMA)
    )


def fit_forest(matrix: FeatureMatrix, params: ForestParams = ForestParams()) -> Forest:
    effective_params = replace(params, max_samples=min(params.max_samples, matrix.size))
    return Forest.from_table(
        grow_trees(matrix, params), matrix.layout, effective_params
    )


def check_scorable(matrix: FeatureMatrix, contaminations: Sequence[float]) -> None:
    if matrix.size < 2:
        raise ValueError(
            f"Scoring needs at least two rows, but the matrix has {matrix.size}"
        )
    if not all(0 < contamination <= 0.5 for contamination in contaminations):
        raise ValueError(
            f"Contamination must be above 0 and at most 0.5: {contaminations}"
        )


def _materialize_lowest_scores(
    matrix: FeatureMatrix, forest: Forest, min_rows: int
) -> tuple[DataFrame, int]:
    """Materialize and count the lowest-scoring rows: at least ``min_rows``, but not many more.

    The cutoff is estimated from a sample, so the table is normally scored once and only its tail is written.
    """
    sample_scores = []
    if matrix.size > _CUTOFF_SAMPLE_ROWS:
        sample_df = matrix.rows.filter(
            is_sampled(
                sampling_hash(matrix.ids, "cut"), _CUTOFF_SAMPLE_ROWS, matrix.size
            )
        )
        sample_scores = np.sort(
            forest.with_raw_scores(sample_df).select("raw_score").toArrow()[0]
        )
    expected_rank = min_rows / matrix.size * len(sample_scores)
    cutoff_idx = math.ceil(expected_rank + 5 * math.sqrt(expected_rank) + 5)
    while True:
        cutoff = sample_scores[cutoff_idx] if cutoff_idx < len(sample_scores) else 0.0
        tail_df, tail_count = materialize_with_count(
            forest.with_raw_scores(matrix.rows).filter(
                f"raw_score <= {double_literal(cutoff)}"
            )
        )
        if tail_count >= min_rows or cutoff_idx >= len(sample_scores):
            return tail_df, tail_count
        cutoff_idx *= 2


def fit_detector(
    matrix: FeatureMatrix, params: ForestParams = ForestParams()
) -> tuple[Detector, DataFrame]:
    """Fit a forest and set its threshold to the exact ``contamination`` quantile of all raw scores.

    Returns the detector and the flagged rows, materialized with their scores.
    """
    check_scorable(matrix, [params.contamination])
    forest = fit_forest(matrix, params)
    quantile_pos = Fraction(str(params.contamination)) * (matrix.size - 1)
    tail_df, tail_count = _materialize_lowest_scores(
        matrix, forest, math.ceil(quantile_pos) + 1
    )
    (offset,) = compute_exact_quantiles(
        tail_df,
        ["raw_score"],
        [quantile_pos / (tail_count - 1)],
        {"raw_score": tail_count},
    )["raw_score"]
    detector = Detector(forest, offset)
    return detector, detector.label(tail_df).filter(f"anomaly_label = {ANOMALY}")


def fit_and_score(
    matrix: FeatureMatrix,
    keep_cols: Sequence[str],
    params: ForestParams = ForestParams(),
) -> tuple[Detector, DataFrame]:
    """Return the same detector as ``fit_detector``, plus ``keep_cols`` and scores for all rows, in one scoring pass."""
    check_scorable(matrix, [params.contamination])
    forest = fit_forest(matrix, params)
    scored_df = materialize(
        forest.with_raw_scores(matrix.rows).select(*keep_cols, "raw_score")
    )
    (offset,) = compute_exact_quantiles(
        scored_df, ["raw_score"], [params.contamination], {"raw_score": matrix.size}
    )["raw_score"]
    detector = Detector(forest, offset)
    return detector, detector.label(scored_df)
