"""Sequence features that compare each transaction with the same user's earlier transactions.

Each user's rows are ordered by timestamp, then by the ID columns. Both implementations return the
same values: ``add_sequence_features_by_user`` processes each user in a single task, while
``add_sequence_features_by_slice`` can split a user across any number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.operators.joins import lookup_join
from oddspend.operators.ordering import range_partition_and_sort

TIMELINE_COLUMNS = ("txn_id", "user_id", "timestamp", "location", "device")
SEQUENCE_FEATURES = (
    "time_since_last_txn",
    "txn_count_24hr",
    "is_new_location",
    "geo_device_mismatch",
)
TRAILING_WINDOW_INTERVAL = "INTERVAL '24' HOUR"

_LAG_COLUMNS = ("timestamp", "location", "device")
# A null location or device counts as a change, so a user's first transaction does too.
_LOCATION_CHANGED = "coalesce(location != _last_location, true)"
_DEVICE_CHANGED = "coalesce(device != _last_device, true)"


def _derive_sequence_features(
    df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *map(quote_identifier, passthrough_columns),
        "coalesce(double(CAST(timestamp - _last_timestamp AS decimal(18, 6))), 0D) AS time_since_last_txn",
        "bigint(_in_span) AS txn_count_24hr",
        f"int({_LOCATION_CHANGED}) AS is_new_location",
        f"int({_LOCATION_CHANGED} AND {_DEVICE_CHANGED}) AS geo_device_mismatch",
        f"int({_DEVICE_CHANGED}) AS is_new_device",
        "int(_last_timestamp IS NULL) AS is_first_txn",
    )


def user_window_clause(ids: Sequence[str]) -> str:
    """Return the SQL window clause that partitions by user and orders by timestamp, then by ``ids``."""
    return f"PARTITION BY user_id ORDER BY timestamp, {', '.join(map(quote_identifier, ids))}"


def add_sequence_features_by_user(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Add the sequence features with one shuffle and one sort.

    The trailing count is the difference of two running counts. A sliding window frame would be
    re-aggregated for every row, which is quadratic in the number of transactions in the window.
    """
    user_window = user_window_clause(ids)
    expired_window = f"PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND {TRAILING_WINDOW_INTERVAL} PRECEDING"
    windowed_df = df.selectExpr(
        "*",
        *(
            f"lag({column}) OVER ({user_window}) AS _last_{column}"
            for column in _LAG_COLUMNS
        ),
        f"row_number() OVER ({user_window}) - count(*) OVER ({expired_window}) AS _in_span",
    )
    return _derive_sequence_features(windowed_df, df.columns)


def add_sequence_features_by_slice(
    df: DataFrame, ids: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add the sequence features for skewed data, even if all of a user's rows share one timestamp.

    Each row emits a +1 event at its timestamp and a -1 event 24 hours later, so the trailing count
    is a running sum that returns to zero before the next user starts. The events are range
    partitioned into equal slices, and each slice is seeded with the cumulative sum and the last
    transaction of the preceding slices.
    """
    arrivals_df = df.selectExpr("*", "timestamp AS _at", "1 AS _step")
    expirations_df = df.selectExpr(
        "user_id",
        *map(quote_identifier, ids),
        f"timestamp + {TRAILING_WINDOW_INTERVAL} AS _at",
        "-1 AS _step",
    )
    events_df = arrivals_df.unionByName(expirations_df, allowMissingColumns=True)
    partitioned_df = range_partition_and_sort(
        events_df, ["user_id", "_at", "_step", *ids], num_partitions
    ).withColumn(
        "_txn",
        F.expr(
            f"if(_step = 1, struct(_serial, user_id, {', '.join(_LAG_COLUMNS)}), NULL)"
        ),
    )

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_summary_df = partitioned_df.groupBy("_slice").agg(
        F.sum("_step").alias("_step"), F.max("_txn").alias("_txn")
    )
    carryover_df = slice_summary_df.selectExpr(
        "_slice",
        f"coalesce(sum(_step) OVER (ORDER BY _slice {preceding_frame}), 0) AS _carried_sum",
        f"max(_txn) OVER (ORDER BY _slice {preceding_frame}) AS _carried_txn",
    )

    slice_window = "PARTITION BY _slice ORDER BY _serial"
    joined_df = lookup_join(
        partitioned_df, carryover_df, ["_slice"], ["_serial"]
    ).repartitionById(num_partitions, "_slice")
    windowed_df = joined_df.selectExpr(
        "*",
        f"_carried_sum + sum(_step) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS _in_span",
        f"coalesce(lag(_txn) IGNORE NULLS OVER ({slice_window}), _carried_txn) AS _last",
    )
    lag_exprs = (
        f"if(_last.user_id = user_id, _last.{column}, NULL) AS _last_{column}"
        for column in _LAG_COLUMNS
    )
    return _derive_sequence_features(
        windowed_df.filter("_step = 1").selectExpr("*", *lag_exprs), df.columns
    )
