"""Jobs that score new rows with saved models and aggregate the resulting alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier, string_literal
from oddspend.operators.density import noise_rows
from oddspend.operators.explanation import get_indicator_source_column
from oddspend.operators.forest import Detector
from oddspend.operators.ordering import with_row_number
from oddspend.operators.statistics import create_local_df
from oddspend.plans.common import (
    load_matrix_and_detector,
    load_model_archive,
    load_scaled_matrix,
)
from oddspend.runtime import run_concurrently, materialize, materialize_with_count
from oddspend.schema import ANOMALY, FLAG_FEATURES, NORMAL

_IS_FLAGGED = f"anomaly_label = {ANOMALY}"
_FORESTS_PER_SCAN = 8
_COMPARISON_SCHEMA = (
    "old_model_id bigint, old_label int, new_label int, row_count bigint, user_count bigint,"
    " old_mean_score double, new_mean_score double"
)


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    allow_damaged: bool = True,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return each row's path length, score and label from the latest saved model. See ``ModelArchive`` for the options."""
    matrix = load_scaled_matrix(spark, data_dir)
    detector = load_model_archive(
        spark, data_dir, matrix.layout, allow_damaged, quarantine_dir
    ).newest()
    return detector.score(matrix.rows).select(
        "row_id", "mean_path_length", "raw_score", "anomaly_score", "anomaly_label"
    )


def _compare_labels(
    df: DataFrame, latest_detector: Detector, older_detectors: Mapping[int, Detector]
) -> DataFrame:
    """Compare the labels of ``latest_detector`` with each of ``older_detectors`` (keyed by model id) in one scan."""
    detectors = {
        f"_lengths{i}": detector
        for i, detector in enumerate([latest_detector, *older_detectors.values()])
    }
    path_length_cols = {
        name: model.forest.mean_path_lengths([model.forest.trees.count])
        for name, model in detectors.items()
    }
    new_score_expr, *old_score_exprs = (
        f"{model.forest.raw_score(f'{name}[0]')} - {double_literal(model.offset)}"
        for name, model in detectors.items()
    )
    stack_args = ", ".join(
        f"{model_id}L, {score_expr}"
        for model_id, score_expr in zip(older_detectors, old_score_exprs)
    )
    score_pairs_df = df.withColumns(path_length_cols).selectExpr(
        "user_id",
        f"{new_score_expr} AS new_score",
        f"stack({len(old_score_exprs)}, {stack_args}) AS (old_model_id, old_score)",
    )
    label_cols = (
        F.expr(f"if({prefix}_score < 0, {ANOMALY}, {NORMAL}) AS {prefix}_label")
        for prefix in ("old", "new")
    )
    return score_pairs_df.groupBy("old_model_id", *label_cols).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("avg(old_score) AS old_mean_score"),
        F.expr("avg(new_score) AS new_mean_score"),
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label agreement between each older saved model and the latest. Models are batched to limit memory use."""
    matrix = load_scaled_matrix(spark, data_dir, spread=True)
    archive = load_model_archive(spark, data_dir, matrix.layout)
    latest_entry, *older_entries = archive.entries()
    latest_detector = archive.load(latest_entry)
    comparison_df = create_local_df(spark, [], _COMPARISON_SCHEMA)
    for batch_index, batch in enumerate(batched(older_entries, _FORESTS_PER_SCAN)):
        older_detectors = {entry.model_id: archive.load(entry) for entry in batch}
        comparison_df = (
            materialize(comparison_df) if batch_index else comparison_df
        ).union(_compare_labels(matrix.rows, latest_detector, older_detectors))
    return comparison_df


def score_threshold_approx(
    spark: SparkSession,
    data_dir: str,
    contaminations: Sequence[float] = (0.01, 0.02),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the saved model's score threshold on new rows for each contamination rate, using a quantile sketch."""
    matrix, detector = load_matrix_and_detector(spark, data_dir)
    scores_df, row_count = materialize_with_count(
        detector.score(matrix.rows).select("raw_score")
    )
    offsets = scores_df.approxQuantile(
        "raw_score", list(contaminations), rank_error
    ) or [None] * len(contaminations)
    threshold_structs = ", ".join(
        f"struct({double_literal(contamination)} AS contamination, {row_count}L AS row_count, {double_literal(detector.offset)} AS stored_offset,"
        f" {double_literal(offset)} AS new_offset, count_if(raw_score < {double_literal(offset)}) AS num_flagged)"
        for contamination, offset in zip(contaminations, offsets)
    )
    return scores_df.selectExpr(f"inline(array({threshold_structs}))")


def anomalies_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users with alerts by alert count, and count the alerts that density clustering also labels as noise."""
    matrix, detector = load_matrix_and_detector(spark, data_dir)

    def rank_users() -> DataFrame:
        user_stats_df = (
            detector.score(matrix.rows)
            .groupBy("user_id")
            .agg(
                F.expr("count(*) AS txn_count"),
                F.expr(f"count_if({_IS_FLAGGED}) AS flagged_count"),
                F.expr("min(anomaly_score) AS lowest_score"),
            )
        )
        ranked_df = with_row_number(
            user_stats_df.filter("flagged_count > 0"),
            [F.desc("flagged_count"), "user_id"],
            "user_rank",
        )
        total_flagged = ranked_df.agg(F.sum("flagged_count")).first()[0]
        return ranked_df.withColumn(
            "share_of_flagged",
            F.expr(f"flagged_count / {double_literal(total_flagged)}"),
        )

    ranked_df, noise_df = run_concurrently(
        spark, rank_users, lambda: noise_rows(matrix)
    )
    consensus_df = (
        detector.anomalies(noise_df)
        .groupBy("user_id")
        .agg(F.expr("count(*) AS confirmed"))
    )
    return ranked_df.join(consensus_df, "user_id", "left").selectExpr(
        "user_id",
        "txn_count",
        "flagged_count",
        "coalesce(confirmed, 0) AS consensus_count",
        "flagged_count / txn_count AS flagged_rate",
        "share_of_flagged",
        "lowest_score",
        "user_rank",
    )


def anomaly_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate inside and outside each segment (category or behavior flag) in a single aggregation."""
    matrix, detector = load_matrix_and_detector(spark, data_dir)
    segment_structs = ", ".join(
        f"struct({string_literal(name)} AS segment, count_if({quote_identifier(name)} = 1) AS txn_count,"
        f" count_if({quote_identifier(name)} = 1 AND {_IS_FLAGGED}) AS flagged_count)"
        for name in matrix.layout.numeric
        if name in FLAG_FEATURES or get_indicator_source_column(name)
    )
    totals_df = detector.score(matrix.rows).selectExpr(
        "count(*) AS all_rows",
        f"count_if({_IS_FLAGGED}) AS all_flagged",
        f"array({segment_structs}) AS segments",
    )
    return totals_df.selectExpr(
        "all_rows", "all_flagged", "inline(segments)"
    ).selectExpr(
        "segment",
        "txn_count",
        "flagged_count",
        "try_divide(flagged_count, txn_count) AS flagged_rate",
        "try_divide(all_flagged - flagged_count, all_rows - txn_count) AS rate_outside",
        "try_divide(try_divide(flagged_count, txn_count), try_divide(all_flagged, all_rows)) AS lift",
    )
