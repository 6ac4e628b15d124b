"""Apply a change feed of new, late-arriving and corrected transactions, and recompute the affected features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.operators.features import with_all_features, with_sequence_features
from oddspend.operators.joins import lookup_join, semi_join, anti_join
from oddspend.operators.timeline import (
    SEQUENCE_FEATURES,
    TIMELINE_COLUMNS,
    TRAILING_WINDOW_INTERVAL,
)
from oddspend.operators.validation import filter_valid
from oddspend.runtime import materialize, materialize_with_count
from oddspend.schema import TRANSACTION_COLUMNS, TXN_ID

VERSION_COLUMNS = ("received_at", "delivery_id")


def get_latest_versions(feed: DataFrame, *agg_exprs: str) -> DataFrame:
    """Deduplicate a batch or stream by ``txn_id``, keeping the latest ``received_at``, then highest ``delivery_id``.

    This uses an aggregation, so a transaction with many corrections or resends is reduced before the
    shuffle. ``agg_exprs`` are additional aggregates over each transaction's deliveries.
    """
    latest = F.expr(
        f"max(struct({', '.join((*VERSION_COLUMNS, *TRANSACTION_COLUMNS))})) AS _latest"
    )
    return (
        feed.groupBy("txn_id")
        .agg(latest, *map(F.expr, agg_exprs))
        .select("*", "_latest.*")
        .drop("_latest")
    )


def upsert_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert ``versions`` (one row per transaction) into ``history``, flagging them with ``from_feed``."""
    columns = ("txn_id", *TRANSACTION_COLUMNS)
    unchanged = anti_join(history, versions, TXN_ID).selectExpr(
        *columns, "false AS from_feed"
    )
    return unchanged.unionByName(versions.selectExpr(*columns, "true AS from_feed"))


def filter_newer_versions(
    versions: DataFrame, stored: DataFrame, *stored_columns: str
) -> DataFrame:
    """Keep the ``versions`` that are new or newer than the stored row, with ``stored_columns`` in a ``stored`` struct."""
    stored_versions = stored.selectExpr(
        "txn_id", f"struct({', '.join((*VERSION_COLUMNS, *stored_columns))}) AS stored"
    )
    is_newer = "(received_at, delivery_id) > (stored.received_at, stored.delivery_id)"
    return versions.join(stored_versions, "txn_id", "left").filter(
        f"stored.delivery_id IS NULL OR {is_newer}"
    )


def get_affected_users(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the users for whom ``versions`` adds a valid row or replaces an existing valid row."""
    replaced = semi_join(filter_valid(history), versions, TXN_ID)
    return (
        replaced.select("user_id")
        .union(filter_valid(versions).select("user_id"))
        .distinct()
    )


def get_corrected_rows(
    history: DataFrame, versions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the valid rows of ``users`` after upserting ``versions``.

    ``users`` must include every user with a valid row in ``versions``. The history is filtered to these
    users first, so other users' rows are never shuffled.
    """
    return filter_valid(
        upsert_versions(semi_join(history, users, ["user_id"]), versions)
    )


def compute_feed_features(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute all features for the feed's latest versions, if valid, using each user's corrected history."""
    versions = materialize(get_latest_versions(feed))
    corrected, row_count = materialize_with_count(
        get_corrected_rows(history, versions, filter_valid(versions))
    )
    return with_all_features(corrected, max_rows=row_count).filter("from_feed")


def update_sequence_features(
    stored: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the inserted (``is_added``) and updated rows of a table of ``TIMELINE_COLUMNS`` and sequence features.

    ``added`` holds new timeline rows and ``removed`` holds the stored rows being replaced or deleted;
    both should be materialized. Only the affected range of each timeline is
    recomputed: from 24 hours before a user's first change to 24 hours after the last, plus one
    boundary row on each side.
    """
    changes = added.select("user_id", "timestamp")
    if removed is not None:
        changes = changes.union(removed.select("user_id", "timestamp"))
    change_ranges = changes.groupBy("user_id").agg(
        F.expr("min(timestamp) AS _first"), F.expr("max(timestamp) AS _last")
    )
    change_ranges = materialize(change_ranges)
    side_expr = f"int(timestamp >= _last + {TRAILING_WINDOW_INTERVAL}) - int(timestamp <= _first - {TRAILING_WINDOW_INTERVAL})"
    features_struct = f"struct({', '.join(SEQUENCE_FEATURES)})"
    retained = lookup_join(stored, change_ranges, ["user_id"], TXN_ID, "inner")
    if removed is not None:
        retained = retained.join(removed, "txn_id", "left_anti")
    # Materialize because this is read twice: for the in-range rows and for the boundary rows.
    retained = materialize(retained).selectExpr(
        "user_id",
        f"{side_expr} AS _side",
        f"struct(timestamp, txn_id, location, device, {features_struct} AS _before, timestamp >= _first AS _in_reach) AS _row",
    )
    boundary_rows = (
        retained.filter("_side != 0")
        .groupBy("user_id", "_side")
        .agg(F.expr("if(_side < 0, max(_row), min(_row)) AS _row"))
    )
    context = (
        retained.filter("_side = 0")
        .unionByName(boundary_rows)
        .select("user_id", "_row.*")
    )
    timeline_slice = context.unionByName(
        added.selectExpr(*TIMELINE_COLUMNS, "true AS _in_reach"),
        allowMissingColumns=True,
    )
    changed = with_sequence_features(materialize(timeline_slice)).filter(
        f"_in_reach AND NOT _before <=> {features_struct}"
    )
    return changed.selectExpr(
        *TIMELINE_COLUMNS, *SEQUENCE_FEATURES, "_before IS NULL AS is_added"
    )
