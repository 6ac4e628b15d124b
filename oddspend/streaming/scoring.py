"""Score incoming rows with a model that is loaded and validated before the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.functions.sentences import DEFAULT_NUM_REASONS
from oddspend.operators import changes, validation
from oddspend.operators.explanation import with_explanations
from oddspend.operators.features import with_all_features
from oddspend.operators.forest import Detector
from oddspend.operators.matrix import FeatureMatrix
from oddspend.runtime import run_concurrently, materialize
from oddspend.schema import TRANSACTION_COLUMNS
from oddspend.sources.keyed_table import DELETED_COL, KeyedTable
from oddspend.sources.model_store import load_model
from oddspend.streaming.runner import (
    DELIVERY_SCHEMA,
    FileStreamSource,
    StreamJob,
    for_each_batch,
    start_upsert_job,
    upsert_idempotent,
)

_SCORE_SCHEMA = (
    "txn_id bigint, user_id string, timestamp timestamp_ntz,"
    " score_offset double, anomaly_score double, anomaly_label int"
)


def _read_scaled_features(
    spark: SparkSession, arrivals: FileStreamSource, detector: Detector
) -> DataFrame:
    """Read a stream of scaled features and validate its layout against the detector's."""
    feature_cols = [quote_identifier(name) for name in detector.forest.layout.numeric]
    schema = ", ".join(
        [
            "row_id bigint, user_id string, timestamp timestamp_ntz",
            *(f"{name} double" for name in feature_cols),
        ]
    )
    matrix = FeatureMatrix.of_scaled_table(arrivals.read(spark, schema))
    detector.forest.check_layout(matrix.layout)
    return matrix.rows


def start_alert_job(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str,
    detector: Detector,
    top_n: int = DEFAULT_NUM_REASONS,
) -> StreamJob:
    """Upsert explained alerts for flagged rows into ``alerts``, deduplicated by ``row_id``. Only alerts are shuffled."""
    explained_df = with_explanations(
        detector.anomalies(_read_scaled_features(spark, arrivals, detector)),
        detector.forest,
        top_n,
    )
    alerts_df = explained_df.select(
        "row_id", "user_id", "timestamp", "anomaly_score", "explanation"
    )
    table = KeyedTable(
        spark, f"{output_dir}/alerts", ["row_id"], alerts_df.schema, parts=1
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        upsert_idempotent(
            table, f"batch{batch_id}", lambda: batch_df.dropDuplicates(["row_id"])
        )

    return StreamJob(
        arrivals.start(alerts_df.writeStream.foreachBatch(upsert_alerts), output_dir),
        table.read,
    )


def start_daily_alert_rate_job(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str, detector: Detector
) -> StreamJob:
    """Maintain the daily alert rate over all incoming rows in ``days``.

    A rate far from the forest's contamination parameter indicates drift.
    """
    features_df = _read_scaled_features(
        arrivals.stateful_session(spark), arrivals, detector
    )
    grouped_by_day = detector.score(features_df).groupBy(
        F.expr("date(timestamp) AS txn_date")
    )
    rate_expr = "count_if(anomaly_score < 0) / count(*)"
    daily_rates_df = grouped_by_day.agg(
        F.expr("count(*) AS txn_count"),
        F.expr("count_if(anomaly_score < 0) AS flagged_count"),
        F.expr(f"{rate_expr} AS flagged_rate"),
        F.expr(
            f"try_divide({rate_expr}, {double_literal(detector.forest.params.contamination)}) AS rate_ratio"
        ),
        F.expr("avg(anomaly_score) AS mean_score"),
    )
    return start_upsert_job(daily_rates_df, arrivals, output_dir, "days", "txn_date")


def start_feed_scoring_job(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output_dir: str,
    history: DataFrame,
    model_path: str,
) -> StreamJob:
    """Maintain in ``scores`` the score of the latest version of every delivered transaction.

    A delivery changes its user's profile and timeline, so that user's other delivered transactions are
    rescored. The same applies to a user whose transaction is reassigned or invalidated by a correction.
    The first run loads the history into ``versions`` (partitioned by ID) and ``timelines`` (partitioned
    by user), and each micro-batch reads only the partitions it affects.
    """
    model = load_model(spark, model_path)
    columns = ("txn_id", *TRANSACTION_COLUMNS)
    versions_table = KeyedTable(spark, f"{output_dir}/versions", ["txn_id"])
    timelines_table = KeyedTable(
        spark, f"{output_dir}/timelines", ["user_id", "txn_id"], group=["user_id"]
    )
    scores_table = KeyedTable(spark, f"{output_dir}/scores", ["txn_id"], _SCORE_SCHEMA)
    quarantine_table = KeyedTable(
        spark, f"{output_dir}/quarantine", ["delivery_id"], parts=1
    )

    valid_history_df = validation.filter_valid(history)
    null_version_exprs = (
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "bigint(NULL) AS delivery_id",
    )
    run_concurrently(
        spark,
        lambda: upsert_idempotent(
            versions_table,
            "history",
            lambda: valid_history_df.selectExpr(
                "txn_id", "user_id", *null_version_exprs
            ),
        ),
        lambda: upsert_idempotent(
            timelines_table,
            "history",
            lambda: valid_history_df.selectExpr(*columns, "false AS from_feed"),
        ),
    )

    def merge_and_score(deliveries_df: DataFrame, batch_label: str) -> None:
        if versions_table.has(batch_label):
            return
        latest_df = changes.get_latest_versions(deliveries_df)
        newer_versions_df = materialize(
            changes.filter_newer_versions(
                latest_df, versions_table.read(deliveries_df), "user_id"
            )
        )
        upserts_df = validation.filter_valid(newer_versions_df).selectExpr(
            *columns, "true AS from_feed", f"false AS {DELETED_COL}"
        )
        is_valid_same_user = f"{validation.IS_VALID} AND user_id = stored.user_id"
        deletes_df = newer_versions_df.filter(
            f"stored.user_id IS NOT NULL AND NOT ({is_valid_same_user})"
        )
        timeline_changes_df = upserts_df.unionByName(
            deletes_df.selectExpr("txn_id", "stored.user_id", f"true AS {DELETED_COL}"),
            allowMissingColumns=True,
        )

        def compute_score_updates() -> DataFrame:
            features_df = with_all_features(
                materialize(timelines_table.read(timeline_changes_df))
            ).filter("from_feed")
            scored_df = model.verdicts(features_df).withColumn(
                DELETED_COL, F.lit(False)
            )
            tombstones_df = validation.filter_rejected(newer_versions_df).selectExpr(
                "txn_id", f"true AS {DELETED_COL}"
            )
            return scored_df.unionByName(tombstones_df, allowMissingColumns=True)

        # Commit the versions last, so that replaying an incomplete batch selects the same newer versions.
        upsert_idempotent(timelines_table, batch_label, lambda: timeline_changes_df)
        upsert_idempotent(scores_table, batch_label, compute_score_updates)
        versions_table.upsert(
            newer_versions_df.select("txn_id", "user_id", *changes.VERSION_COLUMNS),
            batch_label,
        )

    def process_batch(deliveries_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: merge_and_score(deliveries_df, batch_label),
            lambda: upsert_idempotent(
                quarantine_table,
                batch_label,
                validation.filter_rejected(deliveries_df).distinct,
            ),
        )

    return StreamJob(
        for_each_batch(
            arrivals.read(spark, DELIVERY_SCHEMA), arrivals, output_dir, process_batch
        ),
        scores_table.read,
    )
