import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from oddspend.operators.preparation import fit_feature_state
from oddspend.operators.recipes import FeatureSet, FeatureConfig
from oddspend.operators.scaling import fit_scalers
from oddspend.operators.statistics import summarize_columns
from oddspend.plans import matrices, matrices_sql
from oddspend.session import MAX_BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    write_table,
    read_arrow,
    run_sql,
    override_conf,
)


def test_standard_minmax_and_robust_scaling_and_column_order(spark):
    feature_names = ("fee", "txn_count_24hr", "txn_amount", "amount_zscore")
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    df = df.selectExpr(
        *(f"x AS {name}" for name in feature_names),
        "0.3D AS hour_of_day_sin",
        "double(NULL) AS is_night",
    )
    scalers = fit_scalers(df, summarize_columns(df, df.columns))
    scaled = (
        df.orderBy("fee")
        .selectExpr(
            *(f"{scaler.expression()} AS {scaler.feature}" for scaler in scalers)
        )
        .toArrow()
        .to_pydict()
    )
    assert list(scaled.items()) == [
        (
            "amount_zscore",
            pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6),
        ),
        ("hour_of_day_sin", [0, 0, 0, 0]),
        ("txn_amount", pytest.approx([0, 1 / 9, 2 / 9, 1])),
        ("is_night", [None] * 4),
        ("txn_count_24hr", pytest.approx([-0.5, -1 / 6, 1 / 6, 2.5])),
        ("fee", [1, 2, 3, 10]),
    ]


def test_selection_uses_signed_correlation_with_any_earlier_feature(spark):
    numeric_exprs = {
        "flat": "id / 1e4",
        "x": "id",
        "twice": "2 * id",
        "negated": "-id",
        "odd": "id % 2",
        "lone": "if(id = 0, 1, NULL)",
    }
    categorical_exprs = {
        "parity": "string(id % 2)",
        "city": "string(id % 5)",
        "shop": "if(id % 5 = 0, 'a', NULL)",
    }
    df = spark.range(100).selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in (numeric_exprs | categorical_exprs).items()
        )
    )
    features = FeatureSet(
        df,
        100,
        ("x",),
        FeatureConfig(tuple(numeric_exprs), tuple(categorical_exprs)),
        summarize_columns(df, list(numeric_exprs)),
    )
    report_df = fit_feature_state(features).selection_report()
    assert {
        row.feature: row[2:] for row in report_df.collect() if row.decision != "kept"
    } == {
        "flat": ("low_variance", None),
        "twice": ("correlated", "x"),
        "parity_1": ("correlated", "odd"),
        "shop_a": ("correlated", "city_0"),
    }


def check_written_matrix(spark, expected, output_dir) -> list[str]:
    """Assert that the written matrix, decoded with only its saved feature names, matches ``expected``. Return the names."""
    features = [
        row.feature
        for row in sorted(spark.read.parquet(f"{output_dir}/feature_names").collect())
    ]
    written_df, expected = spark.read.parquet(f"{output_dir}/matrix"), {
        row.txn_id: row.asDict() for row in expected.collect()
    }
    numeric_columns = written_df.columns[1:-1]
    assert numeric_columns == features[
        : len(numeric_columns)
    ] and written_df.count() == len(expected)
    for txn_id, *values, indicators in written_df.collect():
        active_indicators = {
            name
            for column, name in expected[txn_id].items()
            if column.endswith("_indicator")
        }
        assert values == [expected[txn_id][feature] for feature in numeric_columns]
        np.testing.assert_array_equal(
            SparseVector(*indicators).toArray(),
            [feature in active_indicators for feature in features],
        )
        assert active_indicators - {None} <= set(features)
    return features


def test_written_matrix_has_selected_features_in_order(spark, odd_dir, tmp_path):
    features = check_written_matrix(
        spark, matrices.feature_matrix(spark, odd_dir, tmp_path), tmp_path
    )
    assert features[:3] == ["amount_zscore", "hour_of_day_sin", "hour_of_day_cos"]
    matrices.feature_selection(spark, odd_dir, tmp_path)
    selected_sql = f"SELECT feature_pos, feature FROM ({matrices_sql.SELECTION}) WHERE decision = 'kept'"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept_features"), run_sql(selected_sql, odd_dir)
    )
    assert sorted(features) == sorted(
        run_sql(selected_sql, odd_dir)["feature"].to_pylist()
    )


def test_written_matrix_schema_is_independent_of_vocabulary(spark, odd_dir, tmp_path):
    schemas = set()
    for num_devices in (20, 1100):
        device_expr = f"if(row_number() OVER () % 2 = 0, 'x', 'X') || row_number() OVER () // 2 % {num_devices // 2}"
        history_sql = f"SELECT * REPLACE ({device_expr} AS device) FROM txn_history WHERE user_id NOT NULL AND timestamp NOT NULL"
        input_dir = write_table(
            tmp_path / str(num_devices), "txn_history", run_sql(history_sql, odd_dir)
        )
        output_dir = tmp_path / "out"
        features = check_written_matrix(
            spark, matrices.exploratory_matrix(spark, input_dir, output_dir), output_dir
        )
        assert sum(feature.startswith("device_") for feature in features) == num_devices
        assert {"device_x1", "device_X1"} <= set(features)
        schemas.add(spark.read.parquet(f"{output_dir}/matrix").schema.json())
    assert len(schemas) == 1


def test_feature_matrix_handles_vocabulary_too_large_to_broadcast(
    spark, odd_dir, tmp_path
):
    high_cardinality_sql = "SELECT * REPLACE (if(txn_id % 20 = 0, 'serial ' || txn_id, device) AS device) FROM txn_history"
    input_dir = write_table(
        tmp_path, "txn_history", run_sql(high_cardinality_sql, odd_dir)
    )
    write_table(tmp_path, "txn_feed", read_arrow(odd_dir, "txn_feed"))
    with override_conf(spark, {MAX_BROADCAST_BYTES: 0}):
        matrix_df = matrices.feature_matrix(spark, input_dir, tmp_path / "out")
        assert_same_rows(matrix_df, run_sql(matrices_sql.MODEL_MATRIX, input_dir))
    check_written_matrix(spark, matrix_df, tmp_path / "out")
