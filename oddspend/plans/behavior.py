"""Jobs that compute user profiles and per-transaction behavioral features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions import clock
from oddspend.operators.encoding import indicator_name_sql
from oddspend.operators.features import (
    with_all_features,
    with_profile_features,
    with_sequence_features,
)
from oddspend.operators.ordering import with_file_order_row_number
from oddspend.operators.profiles import PROFILE_COLUMNS, build_user_profiles
from oddspend.operators.timeline import TIMELINE_COLUMNS
from oddspend.operators.validation import filter_valid
from oddspend.plans.common import read_history, write_quarantine
from oddspend.plans.ingestion import parse_logs
from oddspend.runtime import run_concurrently, materialize, resolve_output_dir
from oddspend.schema import (
    CATEGORY_COLUMNS,
    MISSING_TOKEN,
    NUMERIC_FEATURES,
    TRANSACTION_COLUMNS,
)
from oddspend.sources.sinks import write_table

REVIEWED_TYPES = ("withdrawal", "transfer")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cyclically encoded hour, day of week, and weekend and night flags for each transaction."""
    feature_exprs = clock.time_features()
    return (
        read_history(spark, data_dir)
        .withColumns(feature_exprs)
        .select("txn_id", *feature_exprs)
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's amount statistics, transaction type entropy, and distinct device and location counts."""
    return build_user_profiles(filter_valid(read_history(spark, data_dir))).select(
        *PROFILE_COLUMNS
    )


def user_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most common location and location change frequency."""
    profiles_df = build_user_profiles(
        with_sequence_features(filter_valid(read_history(spark, data_dir))),
        facets=["location"],
    )
    frequency_expr = "location_changes / txn_count AS location_change_freq"
    return profiles_df.selectExpr(
        "user_id",
        "txn_count",
        "location_changes",
        frequency_expr,
        "most_common_location",
    )


def amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the user's mean amount, as a z-score and as a ratio."""
    stat_columns = ("avg_user_transaction_amount", "std_user_transaction_amount")
    features_df = with_profile_features(filter_valid(read_history(spark, data_dir)))
    return features_df.select(
        "txn_id",
        "user_id",
        "txn_amount",
        *stat_columns,
        "amount_zscore",
        "amount_to_avg_ratio",
    )


def previous_txn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the user's previous transaction and whether location, or location and device, changed."""
    features_df = with_sequence_features(
        filter_valid(read_history(spark, data_dir)).select(*TIMELINE_COLUMNS)
    )
    return features_df.select(
        "txn_id",
        "user_id",
        "time_since_last_txn",
        "is_new_location",
        "geo_device_mismatch",
    )


def txn_count_24hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's transactions in the trailing 24-hour window, including the current transaction."""
    features_df = with_sequence_features(
        filter_valid(read_history(spark, data_dir)).select(*TIMELINE_COLUMNS)
    )
    return features_df.select("txn_id", "user_id", "timestamp", "txn_count_24hr")


def write_feature_table(
    transactions_df: DataFrame, output_dir: str, id_column: str = "txn_id"
) -> DataFrame:
    """Write and return the unscaled ``features`` table with its indicator names, and quarantine invalid rows."""

    def write_features() -> DataFrame:
        enriched_df = with_all_features(filter_valid(transactions_df), [id_column])
        features_df = enriched_df.selectExpr(
            id_column, *NUMERIC_FEATURES, *map(indicator_name_sql, CATEGORY_COLUMNS)
        )
        return write_table(features_df, f"{output_dir}/features")

    return run_concurrently(
        transactions_df.sparkSession,
        write_features,
        lambda: write_quarantine(transactions_df, output_dir),
    )[0]


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full unscaled feature table for the transaction history."""
    return write_feature_table(
        read_history(spark, data_dir),
        resolve_output_dir(spark, output_dir, "feature-table"),
    )


def logs_to_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full unscaled feature table for the records parsed from the logs."""
    records_df = materialize(parse_logs(spark, data_dir).drop("parser"))
    return write_feature_table(
        records_df,
        resolve_output_dir(spark, output_dir, "log-feature-table"),
        "line_id",
    )


def user_timeline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all transactions to ``timeline``, sorted by user and timestamp, and return them with their row numbers.

    Reading the output files in filename order preserves the global sort order.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'timeline')}/timeline"
    sort_keys = [
        F.asc_nulls_last(column) for column in ("user_id", "timestamp", "txn_id")
    ]
    exported_df = write_table(read_history(spark, data_dir).orderBy(*sort_keys), path)
    return with_file_order_row_number(exported_df, "timeline_pos").select(
        "txn_id", "timeline_pos", *TRANSACTION_COLUMNS
    )


def change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by type and by what changed since the previous one: location, device, both or neither."""
    pattern_expr = """
        CASE WHEN is_first_txn = 1 THEN 'first'
             WHEN geo_device_mismatch = 1 THEN 'both'
             WHEN is_new_location = 1 THEN 'location_only'
             WHEN is_new_device = 1 THEN 'device_only'
             ELSE 'neither' END AS pattern"""
    features_df = with_sequence_features(
        filter_valid(read_history(spark, data_dir))
    ).fillna({"txn_type": MISSING_TOKEN})
    return features_df.groupBy(F.expr(pattern_expr), "txn_type").agg(
        F.expr("count(*) AS txn_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("avg(txn_amount) AS avg_amount"),
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawals and transfers that need review.

    A transaction qualifies if it was made outside the user's most common location, and either on a
    weekend or with a change of both location and device.
    """
    candidates_df = with_all_features(
        filter_valid(read_history(spark, data_dir))
    ).filter(F.col("txn_type").isin(*REVIEWED_TYPES))
    risky_df = candidates_df.filter(
        "location != most_common_location AND (is_weekend = 1 OR geo_device_mismatch = 1)"
    )
    return risky_df.select(
        "txn_id",
        *TRANSACTION_COLUMNS,
        "most_common_location",
        "is_weekend",
        "geo_device_mismatch",
        "amount_zscore",
    )
