"""Streaming jobs that consume the delivery feed.

Deliveries can be resent at any time and late data is never dropped, so these jobs set no
watermark. All state is stored in their tables rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.operators.changes import get_latest_versions
from oddspend.operators.encoding import unpivot_categories
from oddspend.operators.joins import lookup_join
from oddspend.operators.statistics import create_local_df
from oddspend.operators.validation import IS_VALID
from oddspend.runtime import materialize
from oddspend.schema import MISSING_TOKEN, NO_DATA, TRANSACTION_COLUMNS
from oddspend.sources.keyed_table import KeyedTable
from oddspend.streaming.runner import (
    DELIVERY_SCHEMA,
    FileStreamSource,
    StreamJob,
    for_each_deduplicated_batch,
    upsert_idempotent,
)

_CONTEXT_COLUMNS = ("location", "device")
_QUALITY_CHECKS = {
    "delivery_count": "true",
    "late_count": "received_at > timestamp + INTERVAL '24' HOUR",
    "unusable_count": f"NOT ({IS_VALID})",
    "missing_context_count": " OR ".join(
        f"coalesce({name}, '') IN ('', '{NO_DATA}', '{MISSING_TOKEN}')"
        for name in _CONTEXT_COLUMNS
    ),
    "unseen_count": " OR ".join(
        f"{name} IS NOT NULL AND _known_{name} IS NULL" for name in _CONTEXT_COLUMNS
    ),
}


def _build_upsert_job(
    table: KeyedTable,
    arrivals: FileStreamSource,
    output_dir: str,
    compute_updates: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Upsert the result of ``compute_updates`` for each micro-batch of deduplicated deliveries."""

    def process_batch(deliveries_df: DataFrame, batch_label: str) -> None:
        upsert_idempotent(table, batch_label, lambda: compute_updates(deliveries_df))

    stream_df = arrivals.read(table.spark, DELIVERY_SCHEMA)
    return StreamJob(
        for_each_deduplicated_batch(
            stream_df, "delivery_id", arrivals, output_dir, process_batch
        ),
        table.read,
    )


def maintain_current_transactions(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> StreamJob:
    """Maintain the latest version and the version count of each transaction in ``transactions``."""

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_versions(
            versions_df, "sum(version_count) AS version_count"
        )
        return latest_df.select(
            "txn_id",
            "delivery_id",
            "received_at",
            *TRANSACTION_COLUMNS,
            "version_count",
        )

    def compute_updates(deliveries_df: DataFrame) -> DataFrame:
        return merge_versions(
            deliveries_df.selectExpr("*", "1L AS version_count").unionByName(
                table.read(deliveries_df)
            )
        )

    schema = merge_versions(
        create_local_df(spark, [], f"{DELIVERY_SCHEMA}, version_count bigint")
    ).schema
    table = KeyedTable(spark, f"{output_dir}/transactions", ["txn_id"], schema)
    return _build_upsert_job(table, arrivals, output_dir, compute_updates)


def monitor_feed_quality(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str, history: DataFrame
) -> StreamJob:
    """Maintain in ``hours`` the hourly counts of late or invalid deliveries and missing or unseen locations or devices."""
    known_categories_df = materialize(
        unpivot_categories(history, _CONTEXT_COLUMNS).distinct()
    )
    schema = ", ".join(
        ["hour_start timestamp_ntz", *(f"{name} bigint" for name in _QUALITY_CHECKS)]
    )
    hourly_table = KeyedTable(
        spark, f"{output_dir}/hours", ["hour_start"], schema, parts=1
    )

    def compute_hourly_updates(deliveries_df: DataFrame) -> DataFrame:
        for name in _CONTEXT_COLUMNS:
            lookup_df = known_categories_df.filter(
                f"source_column = '{name}'"
            ).selectExpr(f"value AS {name}", f"true AS _known_{name}")
            deliveries_df = lookup_join(
                deliveries_df, lookup_df, [name], ["delivery_id"]
            )
        hour_start = F.expr(
            "CAST(date(received_at) AS timestamp_ntz) + make_dt_interval(0, hour(received_at)) AS hour_start"
        )
        batch_counts_df = deliveries_df.groupBy(hour_start).agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _QUALITY_CHECKS.items()
            )
        )
        combined_df = batch_counts_df.withColumn("_changed", F.lit(True)).unionByName(
            hourly_table.read().withColumn("_changed", F.lit(False))
        )
        sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in _QUALITY_CHECKS)
        return (
            combined_df.groupBy("hour_start")
            .agg(*sum_exprs, F.expr("bool_or(_changed) AS _changed"))
            .filter("_changed")
            .drop("_changed")
        )

    return _build_upsert_job(hourly_table, arrivals, output_dir, compute_hourly_updates)
