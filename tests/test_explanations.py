import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddspend.functions import sentences
from oddspend.operators import attribution, shapley
from oddspend.operators.explanation import with_explanations
from oddspend.operators.forest import Detector, ForestParams, fit_forest
from oddspend.operators.matrix import (
    CATEGORICAL_ARRAY_COL,
    NUMERIC_ARRAY_COL,
    MatrixLayout,
    FeatureMatrix,
    assemble,
)
from oddspend.plans import explanations, explanations_sql, matrices_sql, scoring_sql
from oddspend.plans.common import load_matrix_and_detector
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    write_table,
    read_csv_rows,
    run_sql,
)

FEATURE_NAMES = [
    "location_Leeds",
    "device_Lumora X2",
    "time_since_last_txn",
    "txn_type_top-up",
]
VALUES = [0.0, 1.0, 3.456, 1.0]
ATTRIBUTIONS = [-0.9, -0.5, -0.3, 0.2]
DEVICE_REASON = "the device used was Lumora x2, which decreased the anomaly score"


@pytest.mark.parametrize(
    ("phrase", "entries", "top_n", "reasons"),
    [
        (
            sentences.format_explanation,
            4,
            3,
            f"{DEVICE_REASON}; Time since last txn = 3.46 decreased the anomaly score; "
            "the transaction was a Top-up, which increased the score",
        ),
        (sentences.format_explanation, 4, 0, DEVICE_REASON),
        (
            sentences.format_explanation,
            1,
            3,
            "Location leeds = 0.00 decreased the anomaly score",
        ),
        (
            sentences.format_exploratory_explanation,
            4,
            2,
            "the transaction occurred in Leeds, which decreased the anomaly score; "
            "Device lumora x2 = 1.00 decreased the anomaly score",
        ),
        (sentences.format_exploratory_explanation, 4, 0, ""),
    ],
)
def test_formats_explanation_text(spark, phrase, entries, top_n, reasons):
    array_cols = (
        F.lit(items[:entries]) for items in (FEATURE_NAMES, VALUES, ATTRIBUTIONS)
    )
    sorted_entries = sentences.sort_by_abs_attribution(
        sentences.entries_from_lists(*array_cols)
    )
    actual = spark.range(1).select(phrase(sorted_entries, F.lit(top_n))).first()[0]
    assert actual == f"This transaction was flagged as anomalous because: {reasons}."


def test_invalid_requests_are_quarantined_once(spark, odd_dir, tmp_path):
    explained_df = explanations.explain_text(spark, odd_dir, tmp_path).select(
        "request_id"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "request_id", "reject_reason"
    )
    assert sorted(rejected_df.where("request_id < 10").collect()) == [
        (4, "null_name"),
        (5, "unequal_lengths"),
    ]
    all_request_ids = run_sql(
        "SELECT DISTINCT request_id FROM explain_requests", odd_dir
    )
    assert_same_rows(
        explained_df.union(rejected_df.drop("reject_reason")), all_request_ids
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return a matrix of numeric and categorical features and a small forest fitted on it.

    One numeric feature is constant, and another is named like a one-hot indicator.
    """
    numeric_exprs = ["id * 37 % 101", "id % 4", "0"]
    df = assemble(
        spark.range(60),
        numeric_exprs,
        ["if(id % 5 > 0, string(id % 3), NULL)", "'Leeds'"],
    )
    matrix = FeatureMatrix(
        df,
        ("id",),
        MatrixLayout(("a", "device_age", "constant"), ("device", "location")),
    )
    return matrix, fit_forest(matrix, ForestParams(n_estimators=5, max_samples=40))


def test_attributions_match_brute_force_shapley_values(mixed):
    matrix, forest = mixed
    actual = {
        (row.id, row.feature): row
        for row in attribution.attribution_table(matrix, forest).collect()
    }
    feature_names = [*forest.layout.numeric, *forest.layout.categorical]
    for row in matrix.rows.take(15):
        expected = brute_force.shapley_values(
            forest.nodes.to_pylist(),
            row[NUMERIC_ARRAY_COL] + row[CATEGORICAL_ARRAY_COL],
        )
        for (position, category), value in expected.items():
            entry = actual[
                row.id, "_".join(filter(None, (feature_names[position], category)))
            ]
            assert entry.attribution == pytest.approx(value, abs=1e-10)
            assert entry.value == (
                row[NUMERIC_ARRAY_COL][position]
                if category is None
                else row[CATEGORICAL_ARRAY_COL][0] == category
            )
        assert actual[row.id, "constant"].attribution == 0


def test_deep_leaf_fallback_matches_lookup_table_values(mixed, monkeypatch):
    trees = mixed[1].trees
    feature_values = np.random.default_rng(0).uniform(0, [100, 4, 1, 1, 1, 1], (20, 6))
    expected = shapley.TreeShapley(trees).values(feature_values)
    monkeypatch.setattr(shapley, "_TABLE_CELLS", 500)
    np.testing.assert_allclose(
        shapley.TreeShapley(trees).values(feature_values), expected, atol=1e-12
    )


def test_explanation_mentions_only_active_categories(mixed):
    matrix, forest = mixed
    for row in with_explanations(matrix.rows, forest, top_n=99).collect():
        device = row[CATEGORICAL_ARRAY_COL][0]
        assert row.explanation.count("the device used was") == (device is not None)
        assert device is None or f"the device used was {device}," in row.explanation
        assert (
            "occurred in Leeds" in row.explanation
            and "Device age = " in row.explanation
        )


@pytest.fixture(scope="module")
def cells(spark, odd_dir):
    return (
        explanations.shap_values(spark, odd_dir)
        .toPandas()
        .sort_values(["row_id", "feature_pos"])
    )


def test_attributions_and_base_value_sum_to_path_length(odd_dir, cells):
    path_lengths = (
        run_sql(scoring_sql.STORED_MODEL_SCORES, odd_dir)
        .to_pandas()
        .sort_values("row_id")
        .mean_path_length
    )
    assert len(cells) == 38 * len(path_lengths) and cells.base_value.nunique() == 1
    np.testing.assert_allclose(
        cells.groupby("row_id").attribution.sum() + cells.base_value.iloc[0],
        path_lengths,
        rtol=1e-10,
    )


def test_importance_aggregates_attributions_per_feature(spark, odd_dir, cells):
    actual = (
        explanations.shap_importance(spark, odd_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.importance for row in actual] == sorted(
        (row.importance for row in actual), reverse=True
    )
    assert len(actual) == 38
    for row in actual:
        feature_rows = cells[cells.feature == row.feature]
        expected = (
            feature_rows.attribution.abs().mean(),
            feature_rows.attribution.mean(),
            feature_rows.value.corr(feature_rows.attribution),
        )
        assert (
            row.importance,
            row.mean_attribution,
            row.value_correlation,
        ) == pytest.approx(expected)


def test_exploratory_importance_ranks_numeric_and_indicator_features(spark, odd_dir):
    actual = (
        explanations.exploratory_importance(spark, odd_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    matrix = run_sql(matrices_sql.EXPLORATORY_MATRIX, odd_dir).to_pandas()
    indicator_counts = matrix.filter(like="_indicator").stack().value_counts()
    numeric_features = set(matrix.select_dtypes(float))
    assert (
        set(actual.feature) == numeric_features | set(indicator_counts.index)
        and actual.importance.iloc[-1] == 0
    )
    assert actual.importance_rank.tolist() == list(range(1, len(actual) + 1))
    assert actual.importance.is_monotonic_decreasing
    # Rows with a rare category are isolated in fewer splits, so the indicator correlates negatively
    # with its attribution.
    assert (
        actual[actual.feature.map(indicator_counts).between(20, 200)].value_correlation
        < 0
    ).all()


def test_approx_importance_increases_sample_size_until_within_tolerance(
    spark, monkeypatch
):
    input_dir = data_dir("sf0.01")
    exact = dict(
        explanations.shap_importance(spark, input_dir)
        .select("feature", "importance")
        .collect()
    )
    monkeypatch.setattr(attribution, "_FIRST_SAMPLE", 100)
    estimated = dict(
        explanations.shap_importance_approx(spark, input_dir)
        .select("feature", "importance")
        .collect()
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=0.01 * max(exact.values()))


@pytest.fixture(scope="module")
def flagged_as_requests(odd_dir, cells, tmp_path_factory) -> str:
    """Write the flagged rows' feature values and attributions in the request format used by external models."""
    flagged_ids = (
        run_sql(scoring_sql.STORED_MODEL_SCORES, odd_dir)
        .to_pandas()
        .query("anomaly_label == -1")
        .row_id
    )
    requests = (
        cells[cells.row_id.isin(flagged_ids)]
        .groupby("row_id")[["feature", "value", "attribution"]]
        .agg(list)
        .reset_index()
    )
    requests.columns = ["request_id", "feature_names", "feature_values", "attributions"]
    return write_table(
        tmp_path_factory.mktemp("requests"),
        "explain_requests",
        pa.table(requests.assign(top_n=3)),
    )


def test_saved_model_report_matches_reference_sql(
    spark, odd_dir, flagged_as_requests, tmp_path
):
    report_df = explanations.explain_with_saved_model(spark, odd_dir, tmp_path)
    expected = run_sql(explanations_sql.SENTENCES, flagged_as_requests)
    assert_same_rows(
        report_df.selectExpr("row_id AS request_id", "explanation"), expected
    )
    assert sorted(
        row["explanation"] for row in read_csv_rows(tmp_path / "report")
    ) == sorted(expected["explanation"].to_pylist())

    matrix, detector = load_matrix_and_detector(spark, odd_dir)
    assert (
        explanations.explain_matrix(
            matrix, Detector(detector.forest, -1.0), tmp_path
        ).collect()
        == []
    )
    assert [
        part.read_text().split() for part in (tmp_path / "report").glob("*.csv")
    ] == [[",".join(report_df.columns)]]


def test_leading_reasons_aggregates_report_reasons_per_feature(
    spark, odd_dir, flagged_as_requests
):
    expected_sql = f"""
        SELECT feature, count(*) AS times_cited, count(*) FILTER (reason_rank = 1) AS times_first,
               count(*) FILTER (attribution <= 0) AS times_decreased, avg(attribution) AS mean_attribution
        FROM ({explanations_sql.TOP_CONTRIBUTIONS}) GROUP BY feature"""
    assert_same_rows(
        explanations.leading_reasons(spark, odd_dir),
        run_sql(expected_sql, flagged_as_requests),
    )
