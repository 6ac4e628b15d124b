"""Jobs that compute feature attributions for anomaly scores and generate text explanations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions import sentences
from oddspend.operators import attribution
from oddspend.operators.explanation import (
    RANKED_COLUMN,
    explode_top_entries,
    validate_requests,
    with_explanations,
    with_ranked_entries,
)
from oddspend.operators.families import with_families
from oddspend.operators.forest import Detector, fit_forest
from oddspend.operators.matrix import FeatureMatrix
from oddspend.operators.preparation import fit_feature_state
from oddspend.operators.recipes import EXPLORATORY_CONFIG, build_features
from oddspend.plans.common import read_history, load_matrix_and_detector
from oddspend.runtime import materialize, resolve_output_dir
from oddspend.sources.sinks import write_csv, write_table
from oddspend.sources.tables import read_table


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for every row and feature using the saved model."""
    matrix, detector = load_matrix_and_detector(spark, data_dir, spread=True)
    return attribution.attribution_table(matrix, detector.forest)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by SHAP importance and report the direction of effect of high values."""
    matrix, detector = load_matrix_and_detector(spark, data_dir, spread=True)
    return attribution.feature_importance(matrix, detector.forest)


def shap_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the SHAP importance ranking from a sample just large enough for the required precision."""
    matrix, detector = load_matrix_and_detector(spark, data_dir, spread=True)
    return attribution.estimate_importance(matrix, detector.forest).select(
        "feature", "feature_pos", "importance", "importance_rank"
    )


def exploratory_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the history's exploratory matrix and rank all features by importance."""
    features = build_features(read_history(spark, data_dir), recipe=EXPLORATORY_CONFIG)
    state = fit_feature_state(features)
    matrix = state.matrix(features.rows, features.ids, features.size)
    forest = fit_forest(matrix)
    return attribution.with_unused_indicators(
        attribution.feature_importance(matrix, forest), forest, state.vocabulary
    )


def explain_matrix(
    matrix: FeatureMatrix,
    detector: Detector,
    output_dir: str,
    top_n: int = sentences.DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Detect and explain anomalies with a fitted detector, write them to ``report`` and return them."""
    detector.forest.check_layout(matrix.layout)
    explained_df = with_explanations(
        detector.anomalies(matrix.rows), detector.forest, top_n
    )
    report_df = materialize(
        explained_df.select(
            *matrix.ids,
            "user_id",
            "timestamp",
            "anomaly_score",
            "anomaly_label",
            "explanation",
        )
    )
    write_csv(
        report_df.orderBy("user_id", "timestamp", *matrix.ids), f"{output_dir}/report"
    )
    return report_df


def explain_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = sentences.DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Return the rows flagged by the saved model, each with a text explanation. Nothing is refitted."""
    matrix, detector = load_matrix_and_detector(spark, data_dir)
    return explain_matrix(
        matrix,
        detector,
        resolve_output_dir(spark, output_dir, "stored-model-report"),
        top_n,
    )


def leading_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature is among the top reasons for the saved model's alerts."""
    matrix, detector = load_matrix_and_detector(spark, data_dir)
    reasons_df = explode_top_entries(
        with_ranked_entries(detector.anomalies(matrix.rows), detector.forest),
        F.lit(sentences.DEFAULT_NUM_REASONS),
    )
    return reasons_df.groupBy("feature").agg(
        F.expr("count(*) AS times_cited"),
        F.expr("count_if(reason_rank = 1) AS times_first"),
        F.expr("count_if(attribution <= 0) AS times_decreased"),
        F.expr("avg(attribution) AS mean_attribution"),
    )


def anomaly_families(
    spark: SparkSession, data_dir: str, min_share: float = 0.03
) -> DataFrame:
    """Assign each flagged row to a family, a group of anomalies flagged for the same reasons.

    A lower ``min_share`` allows less frequent causes to form their own families.
    """
    matrix, detector = load_matrix_and_detector(spark, data_dir)
    passthrough_cols = ("row_id", "user_id", "timestamp", "anomaly_score")
    return with_families(
        replace(matrix, rows=detector.anomalies(matrix.rows)),
        detector.forest,
        passthrough_cols,
        min_share,
    )


def _load_valid_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    valid_df, invalid_df = validate_requests(
        read_table(spark, data_dir, "explain_requests")
    )
    write_table(
        invalid_df,
        f"{resolve_output_dir(spark, output_dir, 'explain-requests')}/quarantine",
    )
    return valid_df


def top_contributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top contributing features for each external model request. Invalid requests are quarantined."""
    return explode_top_entries(
        _load_valid_requests(spark, data_dir, output_dir), F.col("top_n"), "request_id"
    )


def explain_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a one-sentence explanation for each external model request. Invalid requests are quarantined."""
    explanation = sentences.format_explanation(F.col(RANKED_COLUMN), F.col("top_n"))
    return _load_valid_requests(spark, data_dir, output_dir).select(
        "request_id", explanation.alias("explanation")
    )


def explain_text_exploratory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain each request for analysts, including inactive one-hot categories. Invalid requests are quarantined."""
    explanation = sentences.format_exploratory_explanation(
        F.col(RANKED_COLUMN), F.col("top_n")
    )
    return _load_valid_requests(spark, data_dir, output_dir).select(
        "request_id", explanation.alias("explanation")
    )
