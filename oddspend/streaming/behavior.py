"""Incrementally update behaviour features from out-of-order transactions, deduplicated by ``txn_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddspend.operators import validation
from oddspend.operators.changes import TIMELINE_COLUMNS, update_sequence_features
from oddspend.operators.features import with_sequence_features
from oddspend.operators.profiles import (
    PROFILE_COLUMNS,
    AGGREGATE_KEY,
    merge_partial_aggregates,
    build_profiles_from_aggregates,
    compute_partial_aggregates,
)
from oddspend.operators.statistics import create_local_df
from oddspend.operators.timeline import SEQUENCE_FEATURES
from oddspend.runtime import run_concurrently
from oddspend.sources.keyed_table import KeyedTable
from oddspend.streaming.runner import (
    TRANSACTION_SCHEMA,
    FileStreamSource,
    StreamJob,
    append_idempotent,
    for_each_deduplicated_batch,
    upsert_idempotent,
)


def _build_update_job(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str,
    table: KeyedTable,
    update_fn,
) -> StreamJob:
    """Call ``update_fn(valid_df, batch_label)`` for each micro-batch and append rejected rows to ``quarantine``."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: update_fn(validation.filter_valid(batch_df), batch_label),
            lambda: append_idempotent(
                validation.filter_rejected(batch_df),
                f"{output_dir}/quarantine",
                batch_label,
            ),
        )

    stream_df = arrivals.read(spark, TRANSACTION_SCHEMA)
    return StreamJob(
        for_each_deduplicated_batch(
            stream_df, "txn_id", arrivals, output_dir, process_batch
        ),
        table.read,
    )


def maintain_user_profiles(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> StreamJob:
    """Maintain each user's profile and most common location in ``profiles``.

    Raw transactions are not stored. Each micro-batch is merged into the partial aggregates in ``tallies``,
    from which the affected users' profiles are recomputed.
    """

    def build_profiles(aggregates_df: DataFrame) -> DataFrame:
        return build_profiles_from_aggregates(aggregates_df).select(
            *PROFILE_COLUMNS, "most_common_location"
        )

    empty_aggregates_df = compute_partial_aggregates(
        create_local_df(spark, [], TRANSACTION_SCHEMA)
    )
    aggregates_table = KeyedTable(
        spark,
        f"{output_dir}/tallies",
        AGGREGATE_KEY,
        empty_aggregates_df.schema,
        group=["user_id"],
    )
    profiles_table = KeyedTable(
        spark,
        f"{output_dir}/profiles",
        ["user_id"],
        build_profiles(empty_aggregates_df).schema,
    )

    def update_profiles(batch_df: DataFrame, batch_label: str) -> None:
        upsert_idempotent(
            aggregates_table,
            batch_label,
            lambda: merge_partial_aggregates(
                aggregates_table.read(batch_df), compute_partial_aggregates(batch_df)
            ),
        )
        upsert_idempotent(
            profiles_table,
            batch_label,
            lambda: build_profiles(aggregates_table.read(batch_df)),
        )

    return _build_update_job(
        spark, arrivals, output_dir, profiles_table, update_profiles
    )


def maintain_sequence_features(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> StreamJob:
    """Maintain the time-gap, 24-hour and change features in ``sequence_features``; late rows also update later ones."""

    def compute_features(df: DataFrame) -> DataFrame:
        return with_sequence_features(df).select(*TIMELINE_COLUMNS, *SEQUENCE_FEATURES)

    schema = compute_features(create_local_df(spark, [], TRANSACTION_SCHEMA)).schema
    table = KeyedTable(
        spark,
        f"{output_dir}/sequence_features",
        ["user_id", "txn_id"],
        schema,
        group=["user_id"],
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        if not table.exists():
            return compute_features(batch_df)
        return update_sequence_features(table.read(batch_df), batch_df).drop("is_added")

    return _build_update_job(
        spark,
        arrivals,
        output_dir,
        table,
        lambda batch_df, batch_label: upsert_idempotent(
            table, batch_label, lambda: compute_updates(batch_df)
        ),
    )
