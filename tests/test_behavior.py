from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddspend.operators.features import with_all_features
from oddspend.operators.validation import validate_schema
from oddspend.plans import behavior, behavior_sql
from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from oddspend.streaming.runner import TRANSACTION_SCHEMA
from tests.support import (
    assert_same_rows,
    get_job_test_id,
    physical_plan,
    write_table,
    run_sql,
    override_conf,
)

# Each row is a transaction followed by its expected features: time_since_last_txn, txn_count_24hr,
# is_new_location, geo_device_mismatch, is_weekend and is_night. 2024-01-05 is a Friday.
TIMELINE = [
    (
        4,
        "2024-01-06 04:00",
        "user1",
        "refund",
        40.0,
        "Glasgow",
        "A",
        (82800, 3, 1, 1, 1, 1),
    ),
    (1, "2024-01-05 04:00", "user1", "debit", 10.0, "Leeds", "A", (0, 1, 1, 1, 0, 1)),
    (6, "2024-01-07 21:00", "user2", "debit", 0.0, "Leeds", "A", (0, 1, 1, 1, 1, 1)),
    (
        3,
        "2024-01-05 05:00",
        "user1",
        "refund",
        30.0,
        "Cardiff",
        "B",
        (0, 3, 1, 0, 0, 0),
    ),
    (5, "2024-01-06 05:00", "user1", None, 50.0, "Cardiff", "A", (3600, 2, 1, 0, 1, 0)),
    (
        2,
        "2024-01-05 05:00",
        "user1",
        "debit",
        20.0,
        "Leeds",
        "B",
        (3600, 2, 0, 0, 0, 0),
    ),
]


@pytest.mark.parametrize("group_rows", [1000, 2], ids=["ordinary", "busy"])
def test_features_match_hand_computed_values(spark, group_rows):
    rows = [
        (txn_id, datetime.fromisoformat(timestamp), *fields)
        for txn_id, timestamp, *fields, _ in TIMELINE
    ]
    with override_conf(spark, {MAX_GROUP_ROWS: group_rows}):
        rows_by_id = {
            row.txn_id: row
            for row in with_all_features(
                spark.createDataFrame(rows, TRANSACTION_SCHEMA)
            ).collect()
        }
    feature_names = (
        "time_since_last_txn",
        "txn_count_24hr",
        "is_new_location",
        "geo_device_mismatch",
        "is_weekend",
        "is_night",
    )
    assert {
        txn_id: tuple(row[name] for name in feature_names)
        for txn_id, row in rows_by_id.items()
    } == {row[0]: row[-1] for row in TIMELINE}
    first_txn = rows_by_id[1]
    single_txn = rows_by_id[6]
    assert (
        first_txn.avg_user_transaction_amount,
        first_txn.user_max_transaction_amount,
    ) == (30, 50)
    assert (
        first_txn.std_user_transaction_amount,
        first_txn.amount_zscore,
    ) == pytest.approx((15.811388, -1.264911))
    assert (
        first_txn.transaction_type_entropy,
        first_txn.location_change_freq,
    ) == pytest.approx((0.693147, 0.6))
    assert first_txn.most_common_location == "Cardiff"
    assert (
        single_txn.std_user_transaction_amount,
        single_txn.amount_zscore,
        single_txn.amount_to_avg_ratio,
    ) == (None, None, None)
    assert (single_txn.transaction_type_entropy, single_txn.location_change_freq) == (
        0,
        0,
    )


@pytest.fixture(scope="module")
def skewed_dir(odd_dir, tmp_path_factory):
    """Write a skewed history in which one user has a third of the rows, half of them with the same timestamp."""
    skewed_table = run_sql(
        """SELECT * REPLACE (if(txn_id % 3 = 0, 'hot', user_id) AS user_id,
                             if(txn_id % 6 = 0, TIMESTAMP '2025-04-01', timestamp) AS timestamp)
           FROM txn_history""",
        odd_dir,
    )
    return write_table(tmp_path_factory.mktemp("skewed"), "txn_history", skewed_table)


@pytest.mark.parametrize(
    ("job", "sql", "limits"),
    [
        (behavior.feature_table, behavior_sql.FEATURE_TABLE, {MAX_GROUP_ROWS: 40}),
        (
            behavior.review_queue,
            behavior_sql.REVIEW_QUEUE,
            {MAX_GROUP_ROWS: 100, MAX_BROADCAST_BYTES: 0},
        ),
        (
            behavior.amount_deviation,
            behavior_sql.AMOUNT_DEVIATIONS,
            {MAX_GROUP_ROWS: 2},
        ),
    ],
    ids=get_job_test_id,
)
def test_sliced_features_for_skewed_users_match_reference_sql(
    spark, skewed_dir, job, sql, limits
):
    with override_conf(spark, limits):
        assert_same_rows(job(spark, skewed_dir), run_sql(sql, skewed_dir))


def test_detects_skewed_user_in_highly_compressed_input(spark, tmp_path):
    fields = "TIMESTAMP '2025-03-01' AS timestamp, 'u' AS user_id, 'a' AS txn_type, 1::DOUBLE AS txn_amount"
    table = run_sql(
        f"SELECT range AS txn_id, {fields}, 'b' AS location, 'c' AS device FROM range(5000)",
        str(tmp_path),
    )
    with override_conf(spark, {MAX_GROUP_ROWS: 4000}):
        assert "_slice" in physical_plan(
            behavior.txn_count_24hr(spark, write_table(tmp_path, "txn_history", table))
        )


def test_unskewed_input_uses_one_shuffle_and_prunes_columns(spark, small_dir):
    assert physical_plan(behavior.review_queue(spark, small_dir)).count("Exchange") == 1
    assert "device" not in physical_plan(behavior.txn_count_24hr(spark, small_dir))


def test_every_row_is_written_or_quarantined(spark, odd_dir, tmp_path):
    written_df = behavior.feature_table(spark, odd_dir, tmp_path).select("txn_id")
    rejected_df = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .filter("reject_reason IS NOT NULL")
        .select("txn_id")
    )
    assert_same_rows(
        written_df.union(rejected_df),
        run_sql("SELECT txn_id FROM txn_history", odd_dir),
    )


def test_timeline_export_is_globally_sorted_across_part_files(
    spark, skewed_dir, tmp_path
):
    behavior.user_timeline_export(spark, skewed_dir, tmp_path)
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        timeline = (
            behavior.user_timeline_export(spark, skewed_dir, tmp_path)
            .toArrow()
            .sort_by("timeline_pos")
        )
    parts = [
        pq.read_table(part)
        for part in sorted((tmp_path / "timeline").glob("*.parquet"))
    ]
    assert len(parts) > 1
    assert (
        pa.concat_tables(parts)["txn_id"].to_pylist() == timeline["txn_id"].to_pylist()
    )
    assert_same_rows(timeline, run_sql(behavior_sql.TIMELINE, skewed_dir))


def test_schema_validation_reports_mistyped_and_missing_columns(spark):
    df = spark.createDataFrame(
        [],
        "timestamp string, user_id string, txn_type string, txn_amount double, location string",
    )
    with pytest.raises(
        ValueError,
        match="timestamp must be timestamp_ntz but is string; device .* missing",
    ):
        validate_schema(df)
