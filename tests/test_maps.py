"""Tests for projections, the nearest-neighbor embedding and anomaly families (clusters)."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from oddspend.operators.families import with_families
from oddspend.operators.forest import fit_forest
from oddspend.operators.matrix import FeatureMatrix, assemble
from oddspend.plans import explanations, scoring_sql
from oddspend.runtime import materialize
from tests.support import assert_same_rows, data_dir, read_arrow, run_sql, override_conf


def read_features_by_row_id(input_dir: str):
    return (
        read_arrow(input_dir, "scaled_rows")
        .to_pandas()
        .set_index("row_id")
        .drop(columns=["user_id", "timestamp"])
    )


def get_anomaly_ids(input_dir: str) -> set[int]:
    return set(
        run_sql(scoring_sql.STORED_MODEL_SCORES, input_dir)
        .to_pandas()
        .query("anomaly_label == -1")
        .row_id
    )


def check_scopes(embeddings_pdf, input_dir: str) -> None:
    all_pdf = embeddings_pdf.query("scope == 'all'")
    anomalies_pdf = embeddings_pdf.query("scope == 'anomalies'")
    assert sorted(all_pdf.row_id) == sorted(read_features_by_row_id(input_dir).index)
    assert (
        set(all_pdf.query("label == 'Anomaly'").row_id)
        == set(anomalies_pdf.row_id)
        == get_anomaly_ids(input_dir)
    )


def neighbor_preservation_rate(
    points: np.ndarray, embedding: np.ndarray, k: int = 10
) -> float:
    """Return the mean fraction of k nearest neighbors preserved in the embedding, sampling up to 400 rows."""

    def find_nearest_neighbors(vectors: np.ndarray, index: int) -> set[int]:
        return set(
            np.argsort(np.square(vectors - vectors[index]).sum(axis=1))[1 : k + 1]
        )

    sample_indices = range(0, len(points), 1 + len(points) // 400)
    return (
        np.mean(
            [
                len(
                    find_nearest_neighbors(points, i)
                    & find_nearest_neighbors(embedding, i)
                )
                for i in sample_indices
            ]
        )
        / k
    )


def test_families_cover_all_anomalies_regardless_of_partitioning(spark):
    input_dir = data_dir("sf0.01")
    families = explanations.anomaly_families(spark, input_dir).toArrow()
    with override_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        assert_same_rows(explanations.anomaly_families(spark, input_dir), families)
    families = families.to_pandas()
    sizes = families.groupby("family_id").size()
    assert sorted(families.row_id) == sorted(get_anomaly_ids(input_dir))
    assert len(sizes) > 1 and sizes.is_monotonic_decreasing
    assert (families.family_size == families.family_id.map(sizes)).all()
    for min_share, expected_range in ((1.0, range(1, 2)), (0.0, range(9, 39))):
        assert (
            explanations.anomaly_families(spark, input_dir, min_share)
            .toPandas()
            .family_id.nunique()
            in expected_range
        )


def test_injected_anomalies_are_grouped_by_cause(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 5))
    points[np.arange(60), np.arange(60) % 3] += rng.uniform(15, 30, 60)
    matrix = FeatureMatrix.of_scaled_table(
        spark.createDataFrame(
            pa.table({"row_id": np.arange(3000), **dict(zip("abcde", points.T))})
        )
    )
    forest = fit_forest(matrix)

    def collect_families(condition: str) -> list:
        return with_families(
            replace(matrix, rows=matrix.rows.where(condition)), forest, ["row_id"]
        ).collect()

    assert {
        (row.row_id % 3, row.family_causes) for row in collect_families("row_id < 60")
    } == {(0, "a"), (1, "b"), (2, "c")}
    assert collect_families("row_id = 1") == [(1, 0, 1, "b", None)]
    assert collect_families("row_id < 0") == []
