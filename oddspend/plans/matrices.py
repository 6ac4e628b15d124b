"""Jobs that encode, select and scale features."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from oddspend.operators import changes, encoding
from oddspend.operators.correlation import compute_correlations
from oddspend.operators.distributions import count_values
from oddspend.operators.features import with_all_features
from oddspend.operators.preparation import fit_feature_state
from oddspend.operators.recipes import (
    EXPLORATORY_CONFIG,
    STANDARD_CONFIG,
    FeatureConfig,
    build_features,
)
from oddspend.operators.scaling import fit_scalers
from oddspend.operators.statistics import create_local_df, summarize_columns
from oddspend.operators.validation import filter_valid
from oddspend.plans.common import (
    build_features_with_quarantine,
    read_feed,
    read_history,
)
from oddspend.runtime import run_concurrently, materialize, resolve_output_dir
from oddspend.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES, TXN_ID
from oddspend.sources.model_store import load_feature_state, save_feature_state
from oddspend.sources.sinks import write_table


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction's active one-hot indicators and save the indexed ``vocabulary``."""
    history_df = read_history(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'one-hot')}/vocabulary"
    vocabulary_df = write_table(
        encoding.fit_vocabulary(history_df, CATEGORY_COLUMNS), path
    )
    return encoding.one_hot(history_df, TXN_ID, CATEGORY_COLUMNS, vocabulary_df)


def count_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the feed's categories by their frequency in the history and save those ``counts``."""
    path = f"{resolve_output_dir(spark, output_dir, 'count-encoding')}/counts"
    counts_df = write_table(
        count_values(read_history(spark, data_dir), CATEGORY_COLUMNS), path
    )
    return encoding.frequency_encode(
        changes.get_latest_versions(read_feed(spark, data_dir)),
        TXN_ID,
        CATEGORY_COLUMNS,
        counts_df,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, including indicators, over rows where both are non-null."""
    features = build_features(read_history(spark, data_dir))
    return compute_correlations(
        features.rows, features.size, features.summaries, CATEGORY_COLUMNS
    )


def feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each feature as kept, low-variance or correlated with an earlier one, and save the ordered ``kept_features``."""
    report_df = fit_feature_state(
        build_features(read_history(spark, data_dir))
    ).selection_report()
    selected_df = report_df.filter("decision = 'kept'").select("feature_pos", "feature")
    write_table(
        selected_df,
        f"{resolve_output_dir(spark, output_dir, 'feature-selection')}/kept_features",
    )
    return report_df


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler for each numeric feature and save the centers and divisors as ``scalers``."""
    features_df = materialize(
        with_all_features(filter_valid(read_history(spark, data_dir))).select(
            *NUMERIC_FEATURES
        )
    )
    scaler_rows = list(
        map(
            astuple,
            fit_scalers(features_df, summarize_columns(features_df, NUMERIC_FEATURES)),
        )
    )
    scalers_df = create_local_df(
        spark,
        scaler_rows,
        "feature string, scaler string, center double, divisor double",
    )
    return write_table(
        scalers_df.coalesce(1),
        f"{resolve_output_dir(spark, output_dir, 'scalers')}/scalers",
    )


def write_matrix(
    transactions_df: DataFrame, output_dir: str, config: FeatureConfig = STANDARD_CONFIG
) -> DataFrame:
    """Fit the features in ``config`` and write ``matrix``, ``feature_names``, ``feature_state`` and ``quarantine``.

    Returns the scaled rows with a fixed schema, in which each category is represented by its indicator name.
    """
    features = build_features_with_quarantine(
        transactions_df, output_dir, TXN_ID, config
    )
    state = fit_feature_state(features)
    transformed_df = state.transform_training_rows(features.rows, TXN_ID)

    def write_encoded() -> None:
        feature_names_df = write_table(
            state.feature_names(), f"{output_dir}/feature_names"
        )
        write_table(
            state.encode(transformed_df, TXN_ID, feature_names_df),
            f"{output_dir}/matrix",
        )

    run_concurrently(
        transactions_df.sparkSession,
        write_encoded,
        lambda: save_feature_state(state, f"{output_dir}/feature_state"),
    )
    return transformed_df


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model input matrix from the history by encoding, selecting and scaling features."""
    return write_matrix(
        read_history(spark, data_dir),
        resolve_output_dir(spark, output_dir, "feature-matrix"),
    )


def exploratory_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a matrix of analyst-selected features from the history, including each user's most common location."""
    return write_matrix(
        read_history(spark, data_dir),
        resolve_output_dir(spark, output_dir, "exploratory-matrix"),
        EXPLORATORY_CONFIG,
    )


def transform_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature state on the history, save and reload it, and use it to transform the feed's transactions."""
    history_df = read_history(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'transform-feed')}/feature_state"
    _, feed_features_df = run_concurrently(
        spark,
        lambda: save_feature_state(fit_feature_state(build_features(history_df)), path),
        lambda: materialize(
            changes.compute_feed_features(history_df, read_feed(spark, data_dir))
        ),
    )
    return load_feature_state(spark, path).transform(feed_features_df, TXN_ID)
