"""Jobs that incrementally update stored tables from the feed. Each writes only changed rows and is safe to rerun."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.operators import changes
from oddspend.operators.features import with_sequence_features
from oddspend.operators.profiles import PROFILE_COLUMNS, build_user_profiles
from oddspend.operators.timeline import SEQUENCE_FEATURES, TIMELINE_COLUMNS
from oddspend.operators.validation import filter_valid
from oddspend.plans.common import read_feed, read_history
from oddspend.runtime import run_concurrently, materialize, resolve_output_dir
from oddspend.schema import TRANSACTION_COLUMNS
from oddspend.sources.keyed_table import DELETED_COL, KeyedTable


def _load_table_and_latest_versions(
    spark: SparkSession,
    data_dir: str,
    path: str,
    key_col: str,
    build_initial_df: Callable[[], DataFrame],
) -> tuple[KeyedTable, DataFrame]:
    """Return the table at ``path``, initialized from the history if new, and the feed's materialized latest versions."""
    table = KeyedTable(spark, path, [key_col])

    def initialize_if_missing() -> None:
        if not table.exists():
            table.upsert(build_initial_df(), "history")

    versions_df, _ = run_concurrently(
        spark,
        lambda: materialize(changes.get_latest_versions(read_feed(spark, data_dir))),
        initialize_if_missing,
    )
    return table, versions_df


def upsert_versions(table: KeyedTable, versions_df: DataFrame) -> None:
    """Upsert transactions by id, ignoring versions that are not newer than the stored one."""
    newer_df = changes.filter_newer_versions(
        versions_df, table.read(versions_df), "merge_action"
    )
    action_expr = "if(stored IS NULL OR stored.merge_action = 'inserted', 'inserted', 'updated') AS merge_action"
    table.upsert(
        newer_df.selectExpr(
            "txn_id", *TRANSACTION_COLUMNS, action_expr, "delivery_id", "received_at"
        ),
        "feed",
    )


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the ``transactions`` table and return the updated table."""
    path = f"{resolve_output_dir(spark, output_dir, 'merge')}/transactions"
    null_version_exprs = (
        "bigint(NULL) AS delivery_id",
        "CAST(NULL AS timestamp_ntz) AS received_at",
    )
    history_df = read_history(spark, data_dir).selectExpr(
        "txn_id", *TRANSACTION_COLUMNS, "'kept' AS merge_action", *null_version_exprs
    )
    table, versions_df = _load_table_and_latest_versions(
        spark, data_dir, path, "txn_id", lambda: history_df
    )
    upsert_versions(table, versions_df)
    return table.read().drop("received_at")


def refresh_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``profiles`` of users affected by the feed, and delete those with no remaining transactions.

    Profiles are rebuilt from the history and the feed, so the feed must contain every delivery since the history.
    """
    history_df = read_history(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'profiles')}/profiles"
    table, versions_df = _load_table_and_latest_versions(
        spark,
        data_dir,
        path,
        "user_id",
        lambda: build_user_profiles(filter_valid(history_df)).selectExpr(
            *PROFILE_COLUMNS, "false AS is_touched"
        ),
    )
    affected_users_df = materialize(changes.get_affected_users(history_df, versions_df))
    profiles_df = build_user_profiles(
        changes.get_corrected_rows(history_df, versions_df, affected_users_df)
    )
    refreshed_df = affected_users_df.join(profiles_df, "user_id", "left")
    table.upsert(
        refreshed_df.selectExpr(
            *PROFILE_COLUMNS,
            "true AS is_touched",
            f"txn_count IS NULL AS {DELETED_COL}",
        ),
        "feed",
    )
    return table.read()


def backfill_sequence_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ``sequence_features`` table from the feed and return the added, changed and removed rows."""
    path = f"{resolve_output_dir(spark, output_dir, 'backfill')}/sequence_features"
    columns = TIMELINE_COLUMNS
    history_df = filter_valid(read_history(spark, data_dir))
    table, versions_df = _load_table_and_latest_versions(
        spark,
        data_dir,
        path,
        "txn_id",
        lambda: with_sequence_features(history_df).select(*columns, *SEQUENCE_FEATURES),
    )
    stored_df = table.read()
    added_df = filter_valid(versions_df).select(*columns)
    replaced_df = materialize(table.read(versions_df))
    features_struct = f"struct({', '.join(SEQUENCE_FEATURES)})"

    updated_df = changes.update_sequence_features(stored_df, added_df, replaced_df)
    updated_df = updated_df.join(
        replaced_df.selectExpr("txn_id", f"{features_struct} AS replaced"),
        "txn_id",
        "left",
    )
    # A corrected row whose four sequence features are unchanged is upserted but not reported as a change.
    change_kind_expr = f"CASE WHEN is_added AND replaced IS NULL THEN 'added' WHEN NOT replaced <=> {features_struct} THEN 'changed' END"
    removed_df = replaced_df.join(added_df, "txn_id", "left_anti").selectExpr(
        "txn_id", "'removed' AS change_kind"
    )
    changes_df = updated_df.selectExpr(
        *columns, *SEQUENCE_FEATURES, f"{change_kind_expr} AS change_kind"
    )
    changes_df = materialize(
        changes_df.unionByName(removed_df, allowMissingColumns=True)
    )
    table.upsert(
        changes_df.withColumn(DELETED_COL, F.expr("change_kind <=> 'removed'")).drop(
            "change_kind"
        ),
        "feed",
    )
    return changes_df.filter("change_kind IS NOT NULL").select(
        "txn_id", "change_kind", *SEQUENCE_FEATURES
    )
