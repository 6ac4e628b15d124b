"""Jobs that profile transactions and their feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.operators import distributions
from oddspend.operators.changes import get_latest_versions
from oddspend.operators.features import with_all_features
from oddspend.operators.profiles import build_user_profiles
from oddspend.operators.selection import MIN_VARIANCE
from oddspend.operators.validation import filter_valid
from oddspend.plans.common import read_feed, read_history
from oddspend.runtime import materialize, resolve_output_dir
from oddspend.schema import CATEGORY_COLUMNS, FLAG_FEATURES, NUMERIC_FEATURES
from oddspend.sources.sinks import write_csv
from oddspend.sources.tables import read_table

PREVIEW_ROWS = 5
# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts for small groups.
_SKETCH_BITS = 14


def _load_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_all_features(filter_valid(read_history(spark, data_dir))).select(
        *NUMERIC_FEATURES
    )


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each column's data type, null count and distinct count, and write the first rows to ``preview``."""
    history_df = read_table(spark, data_dir, "txn_history")
    write_csv(
        history_df.orderBy("txn_id").limit(PREVIEW_ROWS),
        f"{resolve_output_dir(spark, output_dir, 'table-profile')}/preview",
    )
    return distributions.profile_columns(history_df)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per user, type, location and device, and rank the values within each column."""
    ranked_df = distributions.rank_values(
        read_history(spark, data_dir), ("user_id", *CATEGORY_COLUMNS)
    )
    return ranked_df.select("column_name", "value", "txn_count", "count_rank")


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by the value of each behavior flag, to identify flags that are too rare or too common."""
    return distributions.count_values(
        _load_numeric_features(spark, data_dir), FLAG_FEATURES
    )


def user_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their number of distinct devices and distinct locations."""
    profiles_df = build_user_profiles(
        filter_valid(read_history(spark, data_dir)), facets=["location", "device"]
    )
    measures_df = profiles_df.unpivot(
        [], ["device_count", "location_count"], "measure", "value"
    )
    return measures_df.groupBy("measure", "value").agg(F.expr("count(*) AS user_count"))


def entropy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction type entropy, one value per user, to check whether it discriminates users."""
    profiles_df = build_user_profiles(
        filter_valid(read_history(spark, data_dir)), facets=["txn_type"]
    )
    entropy_df = materialize(profiles_df.select("transaction_type_entropy"))
    histogram_df = distributions.compute_histograms(entropy_df, entropy_df.columns)
    return histogram_df.selectExpr(
        "bin", "bin_low", "bin_high", "value_count AS user_count"
    )


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and estimate distinct users, overall and per category. Only HLL sketches are shuffled."""
    history_df = (
        read_history(spark, data_dir)
        .filter("user_id IS NOT NULL")
        .selectExpr("*", "'all' AS `all`", "xxhash64(user_id) AS user_hash")
    )
    unpivoted_df = history_df.unpivot(
        "user_hash", ["all", *CATEGORY_COLUMNS], "column_name", "value"
    ).filter("value IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.expr("count(*) AS txn_count"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(user_hash, {_SKETCH_BITS})) AS user_estimate"
        ),
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of each type, location and device between the history and the feed's latest versions."""
    history_df = read_history(spark, data_dir).selectExpr(
        *CATEGORY_COLUMNS, "true AS is_old"
    )
    feed_df = get_latest_versions(read_feed(spark, data_dir)).selectExpr(
        *CATEGORY_COLUMNS, "false AS is_old"
    )
    unpivoted_df = (
        history_df.union(feed_df)
        .unpivot("is_old", list(CATEGORY_COLUMNS), "column_name", "value")
        .filter("value IS NOT NULL")
    )
    count_exprs = (
        F.expr("count_if(is_old) AS history_count"),
        F.expr("count_if(NOT is_old) AS feed_count"),
    )
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(*count_exprs)
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(history_count) AS old"), F.expr("sum(feed_count) AS new")
    )
    return counts_df.join(F.broadcast(column_totals_df), "column_name").selectExpr(
        *counts_df.columns,
        "try_divide(history_count, old) AS history_share",
        "try_divide(feed_count, new) AS feed_share",
        "history_count = 0 AS is_unseen",
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of each numeric feature."""
    return distributions.describe(
        materialize(_load_numeric_features(spark, data_dir)), NUMERIC_FEATURES
    )


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quartiles and robust scaler divisor without materializing the features."""
    return distributions.describe_approx(
        _load_numeric_features(spark, data_dir), NUMERIC_FEATURES
    )


def variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of each numeric feature and flag those below ``MIN_VARIANCE``."""
    return distributions.compute_variances(
        _load_numeric_features(spark, data_dir), NUMERIC_FEATURES, MIN_VARIANCE
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric feature."""
    return distributions.compute_histograms(
        materialize(_load_numeric_features(spark, data_dir)), NUMERIC_FEATURES
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density curve for each numeric feature."""
    return distributions.estimate_densities(
        materialize(_load_numeric_features(spark, data_dir)), NUMERIC_FEATURES
    )
