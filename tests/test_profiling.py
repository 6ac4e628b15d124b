import math

import numpy as np
import pytest

from oddspend.operators import distributions
from oddspend.plans import behavior_sql, profiling
from tests.support import data_dir, read_arrow, run_sql


def test_approx_quartiles_are_within_rank_error_bounds(spark):
    input_dir = data_dir("sf0.01")
    features = run_sql(behavior_sql.FEATURE_TABLE, input_dir)
    estimates = profiling.describe_features_approx(spark, input_dir).collect()
    assert len(estimates) == 17
    for row in estimates:
        values = np.sort(features[row.feature].drop_null())
        assert (row.value_count, row.min_value, row.max_value) == pytest.approx(
            (len(values), values[0], values[-1])
        )
        assert row.robust_divisor == (row.p75 - row.p25 or 1)
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = math.floor((quantile - 0.001) * (len(values) - 1))
            max_rank = math.ceil((quantile + 0.001) * (len(values) - 1))
            assert values[min_rank] - 1e-9 <= estimate <= values[max_rank] + 1e-9


def test_approx_distinct_users_are_within_five_percent(spark):
    input_dir = data_dir("sf0.1")
    history_pdf = (
        read_arrow(input_dir, "txn_history")
        .to_pandas()
        .dropna(subset="user_id")
        .assign(all="all")
    )
    expected = {
        (column, value): (len(user_ids), user_ids.nunique())
        for column in ("all", "txn_type", "location", "device")
        for value, user_ids in history_pdf.groupby(column).user_id
    }
    actual = {
        (row.column_name, row.value): row
        for row in profiling.distinct_users_approx(spark, input_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for group, (txn_count, user_count) in expected.items():
        assert actual[group].txn_count == txn_count
        assert abs(actual[group].user_estimate - user_count) <= max(
            0.05 * user_count, 2
        )


def test_constant_and_all_null_columns(spark):
    df = spark.range(5).selectExpr("0.1D AS constant", "double(NULL) AS empty")
    assert sorted(distributions.describe(df, df.columns).collect()) == [
        ("constant", 5, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("empty", 0, *[None] * 7),
    ]
    assert sorted(distributions.compute_variances(df, df.columns, 0.01).collect()) == [
        ("constant", 5, pytest.approx(0), pytest.approx(0), True),
        ("empty", 0, None, None, False),
    ]
    bins = sorted(distributions.compute_histograms(df, df.columns).collect())
    assert [row.value_count for row in bins] == [0, 0, 0, 0, 0, 5, 0, 0, 0, 0]
    assert (bins[0].bin_low, bins[-1].bin_high) == pytest.approx((-0.4, 0.6))
    assert distributions.estimate_densities(df, df.columns).collect() == []
    assert distributions.describe_approx(df, ["empty"]).collect() == [
        ("empty", 0, *[None] * 6)
    ]
