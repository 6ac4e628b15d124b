"""Streaming recovery tests: simulate a crash before the last batch commits, then restart with more out-of-order input."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from oddspend.operators.changes import compute_feed_features
from oddspend.plans import explanations, ingestion_sql
from oddspend.plans.common import (
    read_feed as feed_table,
    read_history,
    load_matrix_and_detector,
)
from oddspend.plans.detection import train_and_save
from oddspend.sources.keyed_table import KeyedTable
from oddspend.sources.model_store import load_model
from oddspend.streaming import behavior, feed, logs, results_sql, scoring
from oddspend.streaming.runner import (
    LOG_LINE_SCHEMA,
    TRANSACTION_SCHEMA,
    FileStreamSource,
    read_committed_batches,
)
from tests.support import assert_same_rows, read_arrow, run_sql

INVALID_ROW_CONDITION = "user_id IS NULL OR timestamp IS NULL"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, output):
    def run(job, table_name: str, *args, resend: bool = False):
        table = read_arrow(odd_dir, table_name)
        input_dir = tmp_path / "inbox"
        first_split, *later_splits = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        source = FileStreamSource(str(input_dir), files_per_batch=1, state_partitions=2)
        input_dir.mkdir()
        pq.write_table(table.take(first_split), input_dir / "0.parquet")
        pq.write_table(table.take(later_splits[0]), input_dir / "1.parquet")
        job(spark, source, output, *args).result()
        for commit_file in (output / "checkpoint/commits").glob("*1*"):
            commit_file.unlink()
        pq.write_table(
            table.take(
                np.concatenate(
                    [later_splits[1], *[first_split, later_splits[1]] * resend]
                )
            ),
            input_dir / "2.parquet",
        )
        restarted_job = job(spark, source, output, *args)
        result_df = restarted_job.result()
        assert [
            progress.batchId for progress in restarted_job.query.recentProgress
        ] == [1, 2]
        assert all(
            state.numShufflePartitions == 2
            for state in restarted_job.query.lastProgress.stateOperators
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        return result_df

    return run


def test_log_parsing(spark, odd_dir, output, run_with_a_crash):
    parsed_df = run_with_a_crash(logs.parse_log_stream, "log_lines")
    assert_same_rows(parsed_df, run_sql(ingestion_sql.LOG_RECORDS, odd_dir))
    rejected_df = read_committed_batches(
        spark, f"{output}/quarantine", LOG_LINE_SCHEMA
    ).select("line_id")
    assert_same_rows(
        rejected_df.union(parsed_df.select("line_id")),
        run_sql("SELECT line_id FROM log_lines", odd_dir),
    )


def test_current_transactions(odd_dir, run_with_a_crash):
    actual_df = run_with_a_crash(
        feed.maintain_current_transactions, "txn_feed", resend=True
    )
    assert_same_rows(actual_df, run_sql(results_sql.CURRENT_TRANSACTIONS, odd_dir))


def test_feed_quality(spark, odd_dir, run_with_a_crash):
    actual_df = run_with_a_crash(
        feed.monitor_feed_quality, "txn_feed", read_history(spark, odd_dir)
    )
    assert_same_rows(actual_df, run_sql(results_sql.HOURLY_QUALITY, odd_dir))


def test_user_profiles(spark, odd_dir, output, run_with_a_crash):
    actual_df = run_with_a_crash(
        behavior.maintain_user_profiles, "txn_history", resend=True
    )
    assert_same_rows(actual_df, run_sql(results_sql.PROFILES_WITH_LOCATION, odd_dir))
    rejected_df = read_committed_batches(
        spark, f"{output}/quarantine", TRANSACTION_SCHEMA
    )
    assert_same_rows(
        rejected_df, run_sql(f"FROM txn_history WHERE {INVALID_ROW_CONDITION}", odd_dir)
    )


def test_sequence_features(odd_dir, run_with_a_crash):
    actual_df = run_with_a_crash(
        behavior.maintain_sequence_features, "txn_history", resend=True
    ).drop("location", "device")
    assert_same_rows(actual_df, run_sql(results_sql.SEQUENCE_FEATURES, odd_dir))


def test_alerts(spark, odd_dir, run_with_a_crash):
    _, detector = load_matrix_and_detector(spark, odd_dir)
    actual_df = run_with_a_crash(
        scoring.start_alert_job, "scaled_rows", detector, resend=True
    )
    assert_same_rows(
        actual_df,
        explanations.explain_with_saved_model(spark, odd_dir).drop("anomaly_label"),
    )


def test_daily_alert_rate(spark, odd_dir, run_with_a_crash):
    actual_df = run_with_a_crash(
        scoring.start_daily_alert_rate_job,
        "scaled_rows",
        load_matrix_and_detector(spark, odd_dir)[1],
    )
    assert_same_rows(actual_df, run_sql(results_sql.DAILY_ALERT_RATE, odd_dir))


def test_streaming_feed_scores_match_batch_scores(
    spark, odd_dir, tmp_path, output, run_with_a_crash
):
    history_df = read_history(spark, odd_dir)
    model_path = f"{tmp_path}/model"
    train_and_save(history_df, model_path)
    actual_df = run_with_a_crash(
        scoring.start_feed_scoring_job, "txn_feed", history_df, model_path
    )
    assert_same_rows(
        actual_df,
        load_model(spark, model_path).verdicts(
            compute_feed_features(history_df, feed_table(spark, odd_dir))
        ),
    )
    rejected_df = (
        KeyedTable(spark, output / "quarantine", ["delivery_id"])
        .read()
        .drop("reject_reason")
    )
    assert_same_rows(
        rejected_df,
        run_sql(
            f"SELECT DISTINCT * FROM txn_feed WHERE {INVALID_ROW_CONDITION}", odd_dir
        ),
    )


def test_empty_input_directory_returns_empty_result(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    for name, job in (
        ("logs", logs.parse_log_stream),
        ("feed", feed.maintain_current_transactions),
    ):
        assert (
            job(spark, FileStreamSource(f"{tmp_path}/inbox"), output / name)
            .result()
            .collect()
            == []
        )
