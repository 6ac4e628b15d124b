"""Compute behavioural features for every transaction.

Users are split into two paths to handle skew. An ordinary user's rows are processed in one task,
where window functions compute all features with a single shuffle. A hot user (one with more than
``MAX_GROUP_ROWS`` rows) is never gathered into one task: the timeline is range-partitioned into
slices, and the profile is computed with partial aggregation and joined back.

All functions expect rows with a user ID and a timestamp (see ``validation.filter_valid``) and may
scan the input more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.clock import time_features
from oddspend.functions.literals import quote_identifier
from oddspend.operators.joins import lookup_join
from oddspend.operators.profiles import build_user_profiles
from oddspend.operators.timeline import (
    add_sequence_features_by_slice,
    add_sequence_features_by_user,
    user_window_clause,
)
from oddspend.runtime import get_input_bytes, materialize, materialize_with_count
from oddspend.schema import TXN_ID
from oddspend.session import MAX_GROUP_ROWS, MAX_STAGE_TASKS

_PROFILE_FEATURES = (
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "most_common_location",
)
_DEVIATION_EXPRS = (
    "try_divide(txn_amount - avg_user_transaction_amount, std_user_transaction_amount) AS amount_zscore",
    "try_divide(txn_amount, avg_user_transaction_amount) AS amount_to_avg_ratio",
)
# Inputs of at least this size skip the total row count and go straight to the per-user counts.
_SKEW_CHECK_MIN_BYTES = 64 << 20


def with_sequence_features(df: DataFrame, id_cols: Sequence[str] = TXN_ID) -> DataFrame:
    """Add the time gap, the trailing 24-hour count and the change flags."""
    return _apply_with_skew_handling(
        df,
        ordinary=lambda subset_df: add_sequence_features_by_user(subset_df, id_cols),
        busy=lambda subset_df, num_slices: add_sequence_features_by_slice(
            subset_df, id_cols, num_slices
        ),
    )


def with_profile_features(df: DataFrame, id_cols: Sequence[str] = TXN_ID) -> DataFrame:
    """Add per-user amount statistics, type entropy, most common location and the amount's deviation from the mean."""
    profiled_df = _apply_with_skew_handling(
        df,
        ordinary=lambda subset_df: _with_profiles_by_window(subset_df, id_cols),
        busy=lambda subset_df, _: _with_profiles_by_join(subset_df),
    )
    return profiled_df.selectExpr("*", *_DEVIATION_EXPRS)


def with_all_features(
    df: DataFrame, id_cols: Sequence[str] = TXN_ID, max_rows: int | None = None
) -> DataFrame:
    """Add all numeric features and the user's most common location. Unused window columns are pruned.

    Pass a known upper bound on the row count as ``max_rows`` to avoid counting the input.
    """
    features_df = _apply_with_skew_handling(
        df,
        ordinary=lambda subset_df: _with_profiles_by_window(
            add_sequence_features_by_user(subset_df, id_cols), id_cols
        ),
        busy=lambda subset_df, num_slices: _with_profiles_by_join(
            materialize(add_sequence_features_by_slice(subset_df, id_cols, num_slices))
        ),
        max_rows=max_rows,
    )
    return features_df.selectExpr("*", *_DEVIATION_EXPRS).withColumns(time_features())


def _apply_with_skew_handling(
    df: DataFrame,
    ordinary: Callable[[DataFrame], DataFrame],
    busy: Callable[[DataFrame, int], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    spark = df.sparkSession
    max_group_rows = MAX_GROUP_ROWS.of(spark)
    if max_rows is None and get_input_bytes(df) < _SKEW_CHECK_MIN_BYTES:
        max_rows = df.count()
    if max_rows is not None and max_rows <= max_group_rows:
        # Too few rows for a hot user. Repartition explicitly, as AQE would leave cores idle at this size.
        return ordinary(
            df.repartition(spark.sparkContext.defaultParallelism, "user_id")
        )
    user_counts_df = df.groupBy("user_id").agg(F.expr("count(*) AS _user_rows"))
    hot_users_df, num_hot_users = materialize_with_count(
        user_counts_df.filter(f"_user_rows > {max_group_rows}")
    )
    if not num_hot_users:
        return ordinary(df)
    num_hot_rows = hot_users_df.agg(F.sum("_user_rows")).first()[0]
    num_slices = min(
        max(
            math.ceil(num_hot_rows / max_group_rows),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_STAGE_TASKS.of(spark),
    )
    tagged_df = lookup_join(
        df, hot_users_df, ["user_id"], list(map(quote_identifier, df.columns))
    )
    ordinary_df, hot_df = (
        tagged_df.filter(f"_user_rows {predicate}").drop("_user_rows")
        for predicate in ("IS NULL", "> 0")
    )
    return ordinary(ordinary_df).unionByName(busy(hot_df, num_slices))


def _with_profiles_by_window(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Add profile features using windows. Amounts are summed in time order, so input order cannot affect rounding."""
    user_window = f"OVER ({user_window_clause(id_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    is_constant_amount = (
        f"min(txn_amount) {user_window} = max(txn_amount) {user_window}"
    )
    profile_exprs = {
        "avg_user_transaction_amount": f"if({is_constant_amount}, max(txn_amount) {user_window}, avg(txn_amount) {user_window})",
        "std_user_transaction_amount": f"stddev_samp(txn_amount) {user_window}",
        "user_max_transaction_amount": f"max(txn_amount) {user_window}",
        "most_common_location": f"mode(location, true) {user_window}",
        "_typed_rows": f"count(txn_type) {user_window}",
    }
    if "is_new_location" in df.columns:
        profile_exprs["location_change_freq"] = (
            f"(sum(is_new_location) {user_window} - 1) / count(*) {user_window}"
        )
    profiled_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in profile_exprs.items())
    )

    type_window = "OVER (PARTITION BY user_id, txn_type ORDER BY txn_type)"
    share_on_first_row = f"if(row_number() {type_window} = 1, try_divide(count(txn_type) {type_window}, _typed_rows), NULL)"
    entropy_sql = "coalesce(0 - sum(_share * ln(_share)) OVER (PARTITION BY user_id), 0D) AS transaction_type_entropy"
    shares_df = profiled_df.selectExpr("*", f"{share_on_first_row} AS _share")
    return shares_df.selectExpr("*", entropy_sql).drop("_typed_rows", "_share")


def _with_profiles_by_join(df: DataFrame) -> DataFrame:
    profile_exprs = list(_PROFILE_FEATURES)
    if "is_new_location" in df.columns:
        profile_exprs.append("location_changes / txn_count AS location_change_freq")
    return lookup_join(
        df,
        build_user_profiles(df).selectExpr("user_id", *profile_exprs),
        ["user_id"],
        list(map(quote_identifier, df.columns)),
    )
