"""End-to-end jobs that score transactions and explain the detected anomalies."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.functions.sentences import DEFAULT_NUM_REASONS
from oddspend.operators.changes import (
    upsert_versions,
    compute_feed_features,
    get_latest_versions,
)
from oddspend.operators.density import MIN_SAMPLES, RADIUS, noise_rows
from oddspend.operators.detection import TransactionModel, fit_model
from oddspend.operators.distributions import count_values, describe
from oddspend.operators.explanation import with_explanations
from oddspend.operators.forest import ForestParams, fit_and_score, fit_detector
from oddspend.operators.ordering import sort_table
from oddspend.operators.preparation import FeatureState, fit_feature_state
from oddspend.operators.recipes import (
    EXPLORATORY_CONFIG,
    STANDARD_CONFIG,
    FeatureSet,
    build_features,
)
from oddspend.operators.statistics import create_local_df
from oddspend.operators.validation import filter_valid
from oddspend.plans.common import (
    build_features_with_quarantine,
    read_feed,
    read_history,
)
from oddspend.runtime import (
    run_concurrently,
    materialize,
    materialize_with_count,
    resolve_output_dir,
    new_scratch_path,
    scratch_scope,
)
from oddspend.schema import LINE_KEY, NOISE, TRANSACTION_COLUMNS, TXN_ID
from oddspend.sources import files
from oddspend.sources.landing import read_landing_folder
from oddspend.sources.model_store import load_model, save_model
from oddspend.sources.raw_logs import METADATA_LINES
from oddspend.sources.sinks import write_csv, write_table

TOP_ANOMALIES = 50
_REGISTRY_SCHEMA = "month_start date, train_rows bigint, kept_features int, num_flagged bigint, score_offset double, model_path string"


def _write_report(
    features: FeatureSet,
    output_dir: str,
    top_n: int,
    params: ForestParams,
    persist_result: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    model, flagged_df = fit_model(features, params)

    def explain_and_write() -> DataFrame:
        explained_df = with_explanations(flagged_df, model.detector.forest, top_n)
        report_df = persist_result(
            explained_df.select(
                "transaction.*", "anomaly_score", "anomaly_label", "explanation"
            )
        )
        write_csv(
            sort_table(report_df, "user_id", "timestamp", *features.ids),
            f"{output_dir}/report",
        )
        return report_df

    return run_concurrently(
        features.rows.sparkSession,
        explain_and_write,
        lambda: save_model(model, f"{output_dir}/model"),
    )[0]


def detect_and_explain(
    transactions_df: DataFrame,
    output_dir: str,
    top_n: int = DEFAULT_NUM_REASONS,
    ids: Sequence[str] = TXN_ID,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Fit a model, flag the most anomalous transactions and explain each with ``top_n`` reasons.

    The ``ids`` columns uniquely identify a row and break timestamp ties within a user. Any extra
    column becomes a feature. Writes the ``report`` as CSV sorted by user and timestamp, the ``model``
    and the ``quarantine`` table, and returns the report.
    """
    with scratch_scope(transactions_df.sparkSession) as persist_result:
        features = build_features_with_quarantine(
            transactions_df,
            output_dir,
            ids,
            STANDARD_CONFIG.with_extras_of(transactions_df, ids),
        )
        return _write_report(features, output_dir, top_n, params, persist_result)


def detect_and_explain_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    top_n: int = DEFAULT_NUM_REASONS,
    extras: Mapping[str, str] | None = None,
    skip_lines: int = METADATA_LINES,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Run ``detect_and_explain`` on raw logs or CSV exports. Lines that yield no record go to ``rejected_lines``."""
    with scratch_scope(spark) as persist_result:
        landing_data = read_landing_folder(spark, input_path, extras, skip_lines)
        records_df = landing_data.records_by_line()
        config = STANDARD_CONFIG.with_extras_of(records_df, LINE_KEY)
        features, _ = run_concurrently(
            spark,
            lambda: build_features_with_quarantine(
                records_df, output_dir, LINE_KEY, config, landing_data.line_count
            ),
            lambda: write_table(
                landing_data.rejected_lines, f"{output_dir}/rejected_lines"
            ),
        )
        return _write_report(features, output_dir, top_n, params, persist_result)


def detect_and_explain_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_NUM_REASONS,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Return the most anomalous transactions in the history (1% by default), each with a one-sentence explanation."""
    output_path = resolve_output_dir(spark, output_dir, "detection")
    return detect_and_explain(
        read_history(spark, data_dir), output_path, top_n, params=params
    )


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Score and label every valid transaction in the history and write the result to ``scored``."""
    output_path = resolve_output_dir(spark, output_dir, "scoring")
    with scratch_scope(spark):
        features = build_features_with_quarantine(
            read_history(spark, data_dir), output_path, TXN_ID
        )
        matrix = fit_feature_state(features).matrix(
            features.rows, TXN_ID, features.size
        )
        return write_table(
            fit_and_score(matrix, ["transaction.*"], params)[1], f"{output_path}/scored"
        )


def top_anomalies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = TOP_ANOMALIES,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Fit a model on the exploratory features and export the top ``count`` anomalies with those features as CSV."""
    features = build_features(read_history(spark, data_dir), recipe=EXPLORATORY_CONFIG)
    _, flagged_df = fit_model(features, params)
    top_df = flagged_df.orderBy("anomaly_score", "txn_id").limit(count)
    derived_columns = [
        name
        for name in (*EXPLORATORY_CONFIG.numeric, *EXPLORATORY_CONFIG.categorical)
        if name not in TRANSACTION_COLUMNS
    ]
    rank_expr = "row_number() OVER (ORDER BY anomaly_score, txn_id) AS score_rank"
    raw_columns = (f"transaction.{column}" for column in TRANSACTION_COLUMNS)
    ranked_df = materialize(
        top_df.selectExpr(
            "txn_id", rank_expr, *raw_columns, "anomaly_score", *derived_columns
        )
    )
    path = f"{resolve_output_dir(spark, output_dir, 'top-anomalies')}/top_anomalies"
    write_csv(ranked_df.coalesce(1).sortWithinPartitions("score_rank"), path)
    return ranked_df.drop(*derived_columns)


def consensus_investigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: ForestParams = ForestParams(),
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return the transactions flagged by both the isolation forest and DBSCAN, with explanations for analysts.

    Also writes the flagged, noise and consensus ``counts``, plus a ``numeric_summary`` of the unscaled
    features and the ``category_counts`` for the returned transactions.
    """
    output_path = resolve_output_dir(spark, output_dir, "consensus-investigation")
    features = build_features_with_quarantine(
        read_history(spark, data_dir), output_path, TXN_ID, EXPLORATORY_CONFIG
    )
    matrix = fit_feature_state(features).matrix(features.rows, TXN_ID, features.size)
    (detector, flagged_df), (noise_df, noise_count) = run_concurrently(
        spark,
        lambda: fit_detector(matrix, params),
        lambda: materialize_with_count(noise_rows(matrix, radius, min_samples)),
    )
    # Materialize first: scoring and explaining in the same task would start a second Python worker on every core.
    explained_df = with_explanations(
        materialize(detector.anomalies(noise_df)), detector.forest, exploratory=True
    )
    consensus_df, consensus_count = materialize_with_count(explained_df)

    counts_df = flagged_df.selectExpr(
        "count(*) AS flagged_count",
        f"{noise_count}L AS noise_count",
        f"{consensus_count}L AS consensus_count",
    )
    run_concurrently(
        spark,
        lambda: write_table(
            describe(consensus_df, EXPLORATORY_CONFIG.numeric).coalesce(1),
            f"{output_path}/numeric_summary",
        ),
        lambda: write_table(
            count_values(consensus_df, ("user_id", *EXPLORATORY_CONFIG.categorical)),
            f"{output_path}/category_counts",
        ),
        lambda: write_table(counts_df, f"{output_path}/counts"),
    )
    return consensus_df.selectExpr(
        "transaction.*",
        "anomaly_score",
        "anomaly_label",
        f"{NOISE}L AS anomaly_label_dbscan",
        "explanation",
    )


def score_feed_after_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the history, save and reload the ``model``, then score the feed and write it to ``scored``."""
    output_path = resolve_output_dir(spark, output_dir, "feed-scoring")
    history_df = read_history(spark, data_dir)
    _, feed_features_df = run_concurrently(
        spark,
        lambda: train_and_save(history_df, f"{output_path}/model"),
        lambda: materialize(
            compute_feed_features(history_df, read_feed(spark, data_dir))
        ),
    )
    return write_table(
        load_model(spark, f"{output_path}/model").verdicts(feed_features_df),
        f"{output_path}/scored",
    )


def explain_feed(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    top_n: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Explain the feed's anomalies using the model at ``model_path``, or one fitted on the history if omitted."""
    history_df = read_history(spark, data_dir)
    model, feed_features_df = run_concurrently(
        spark,
        lambda: (
            load_model(spark, model_path)
            if model_path
            else fit_model(build_features(history_df))[0]
        ),
        lambda: materialize(
            compute_feed_features(history_df, read_feed(spark, data_dir))
        ),
    )
    return model.explain(feed_features_df, TXN_ID, top_n).select(
        "txn_id", *TRANSACTION_COLUMNS, "anomaly_score", "explanation"
    )


def train_and_save(
    transactions_df: DataFrame, model_path: str, params: ForestParams = ForestParams()
) -> None:
    """Fit the standard model on the valid transactions and save it."""
    with scratch_scope(transactions_df.sparkSession):
        model, _ = fit_model(build_features(transactions_df), params)
        save_model(model, model_path)


def retrain(
    history_df: DataFrame,
    feed_df: DataFrame,
    output_dir: str,
    old_model_path: str | None = None,
    new_model_path: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Upsert the feed into the history, refit the full model and return the raised, kept and withdrawn alerts.

    The old model is loaded from ``old_model_path``, or fitted on ``history_df`` if no path is given. The new
    model is saved (to ``model`` by default) only after fitting succeeds, so a failure leaves the old model
    intact. Also writes the ``alerts`` and ``quarantine`` tables.
    """
    spark = history_df.sparkSession

    def build_merged_features() -> tuple[FeatureSet, FeatureState]:
        merged_df = materialize(
            upsert_versions(history_df, materialize(get_latest_versions(feed_df))).drop(
                "from_feed"
            )
        )
        features = build_features_with_quarantine(merged_df, output_dir, TXN_ID)
        return features, fit_feature_state(features)

    with scratch_scope(spark):
        old_model, (features, state) = run_concurrently(
            spark,
            lambda: (
                load_model(spark, old_model_path)
                if old_model_path
                else fit_model(build_features(history_df))[0]
            ),
            build_merged_features,
        )
        # Pass the old score through the new fit as a column to avoid joining the two sets of scores.
        old_scores_df = old_model.score(features.rows).selectExpr(
            *map(quote_identifier, features.rows.columns), "anomaly_score AS old_score"
        )
        output_columns = ("txn_id", *TRANSACTION_COLUMNS)
        passthrough_columns = list(
            map(
                quote_identifier,
                dict.fromkeys(
                    (*output_columns, *old_model.state.categorical, "old_score")
                ),
            )
        )
        detector, scores_df = fit_and_score(
            state.matrix(old_scores_df, TXN_ID, features.size),
            passthrough_columns,
            params,
        )
        flagged_df = scores_df.withColumnRenamed("anomaly_score", "new_score").filter(
            "old_score < 0 OR new_score < 0"
        )
        change_expr = "CASE WHEN old_score >= 0 THEN 'raised' WHEN new_score < 0 THEN 'kept' ELSE 'withdrawn' END"
        changes_df = old_model.state.with_unseen_values(flagged_df, TXN_ID).selectExpr(
            *output_columns,
            "unseen_values",
            "old_score",
            "new_score",
            f"{change_expr} AS alert_change",
        )
        alerts_df = write_table(changes_df, f"{output_dir}/alerts")
        save_model(
            TransactionModel(state, detector), new_model_path or f"{output_dir}/model"
        )
    return alerts_df


def retrain_after_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_model_path: str | None = None,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Run ``retrain`` on the history and the feed."""
    output_path = resolve_output_dir(spark, output_dir, "retraining")
    return retrain(
        read_history(spark, data_dir),
        read_feed(spark, data_dir),
        output_path,
        old_model_path,
        params=params,
    )


def retrain_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per calendar month on only that month's data, and record each version in the ``registry``.

    A month's registry entry is written after its model is saved, so a rerun resumes with the unregistered months.
    """
    output_path = resolve_output_dir(spark, output_dir, "monthly-models")
    staging_path = new_scratch_path(spark)
    registered_months = [
        partition_dir.rpartition("=")[2]
        for partition_dir in files.list_completed_dirs(spark, f"{output_path}/registry")
    ]
    valid_df = filter_valid(read_history(spark, data_dir)).withColumn(
        "month_start", F.expr("trunc(date(timestamp), 'month')")
    )
    valid_df.filter(
        ~F.expr("string(month_start)").isin(registered_months)
    ).write.partitionBy("month_start").parquet(staging_path)
    pending_df = spark.read.schema(valid_df.schema).parquet(staging_path)

    @scratch_scope(spark)
    def train_month(month: datetime.date) -> None:
        features = build_features(
            pending_df.filter(F.col("month_start") == month).drop("month_start")
        )
        model, flagged_df = fit_model(features)
        model_path = f"{output_path}/models/{month:%Y-%m}"
        offset_literal = double_literal(model.detector.offset)
        save_model(model, model_path)
        registry_entry_df = flagged_df.selectExpr(
            f"{features.size}L AS train_rows",
            f"{model.state.kept_feature_count()} AS kept_features",
            "count(*) AS num_flagged",
            f"{offset_literal} AS score_offset",
        )
        write_table(
            registry_entry_df.withColumn("model_path", F.lit(model_path)),
            f"{output_path}/registry/month_start={month}",
        )

    pending_months = [
        month
        for month, row_count in pending_df.groupBy("month_start").count().collect()
        if row_count >= 2
    ]
    run_concurrently(
        spark, *(partial(train_month, month) for month in sorted(pending_months))
    )
    if not pending_months and not registered_months:
        return create_local_df(spark, [], _REGISTRY_SCHEMA).drop("model_path")
    return (
        spark.read.schema(_REGISTRY_SCHEMA)
        .parquet(files.escape_glob(f"{output_path}/registry"))
        .selectExpr("month_start", "* EXCEPT (month_start, model_path)")
    )
