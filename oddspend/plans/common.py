"""Input loading and quarantine helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddspend.operators.forest import Detector
from oddspend.operators.matrix import MatrixLayout, FeatureMatrix
from oddspend.operators.recipes import (
    STANDARD_CONFIG,
    FeatureSet,
    FeatureConfig,
    build_features,
)
from oddspend.operators.validation import validate_schema, filter_rejected
from oddspend.runtime import run_concurrently
from oddspend.sources.model_store import ModelArchive
from oddspend.sources.sinks import write_table
from oddspend.sources.tables import read_table


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full transaction history and validate its schema."""
    return validate_schema(read_table(spark, data_dir, "txn_history"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new and corrected transactions and validate its schema."""
    return validate_schema(read_table(spark, data_dir, "txn_feed"))


def load_scaled_matrix(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> FeatureMatrix:
    """Load the encoded and scaled feature matrix used as input to the model jobs."""
    return FeatureMatrix.of_scaled_table(
        read_table(spark, data_dir, "scaled_rows", spread=spread)
    )


def load_model_archive(
    spark: SparkSession,
    data_dir: str,
    layout: MatrixLayout,
    allow_damaged: bool = True,
    quarantine_dir: str | None = None,
) -> ModelArchive:
    """Load the archive of saved forests.

    By default, reports continue with the valid part of a damaged forest. Its invalid nodes are
    quarantined if ``quarantine_dir`` is set.
    """
    models_df, nodes_df = (
        read_table(spark, data_dir, name) for name in ("saved_models", "forest_nodes")
    )
    return ModelArchive(models_df, nodes_df, layout, allow_damaged, quarantine_dir)


def load_matrix_and_detector(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[FeatureMatrix, Detector]:
    """Load the scaled feature matrix and the latest saved forest, validated against the matrix layout."""
    matrix = load_scaled_matrix(spark, data_dir, spread)
    return matrix, load_model_archive(spark, data_dir, matrix.layout).newest()


def write_quarantine(transactions_df: DataFrame, output_dir: str) -> None:
    """Write the rows with a null ``user_id`` or ``timestamp`` to ``quarantine``, with their reject reason."""
    write_table(
        filter_rejected(validate_schema(transactions_df)), f"{output_dir}/quarantine"
    )


def build_features_with_quarantine(
    transactions_df: DataFrame,
    output_dir: str,
    ids: Sequence[str],
    config: FeatureConfig = STANDARD_CONFIG,
    max_rows: int | None = None,
) -> FeatureSet:
    """Build features for the valid rows and concurrently quarantine the invalid rows."""
    features, _ = run_concurrently(
        transactions_df.sparkSession,
        lambda: build_features(transactions_df, ids, config, max_rows),
        lambda: write_quarantine(transactions_df, output_dir),
    )
    return features
