"""Feature selection: drop features that have low variance or are highly correlated with an earlier feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal
from oddspend.operators.correlation import IndicatorStatistics, select_pair_side
from oddspend.operators.joins import lookup_join
from oddspend.operators.statistics import (
    ColumnSummary,
    position_to_name_expr,
    compute_pairwise_moments,
)

MIN_VARIANCE = 0.01
MAX_CORRELATION = 0.9


def filter_by_variance(
    summaries: Mapping[str, ColumnSummary], min_variance: float = MIN_VARIANCE
) -> dict[str, ColumnSummary]:
    """Return the numeric features whose unscaled sample variance is undefined or at least ``min_variance``."""
    return {
        column: stats
        for column, stats in summaries.items()
        if stats.count < 2 or stats.sample_variance >= min_variance
    }


def find_correlated_numeric(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    max_correlation: float = MAX_CORRELATION,
) -> dict[str, str]:
    """Map each redundant numeric feature to the first earlier feature it correlates with above ``max_correlation``.

    The comparison uses the signed correlation. The earlier feature counts even if it is itself dropped.
    """
    if len(summaries) < 2:
        return {}
    names = list(summaries)
    moments_df = compute_pairwise_moments(
        df, {column: stats.mean for column, stats in summaries.items()}
    )
    correlated_pairs = (
        moments_df.filter(f"a < b AND r > {double_literal(max_correlation)}")
        .select("a", "b")
        .collect()
    )
    return {names[b]: names[a] for a, b in sorted(correlated_pairs, reverse=True)}


def find_correlated_indicators(
    df: DataFrame,
    row_count: int,
    summaries: Mapping[str, ColumnSummary],
    categorical: Sequence[str],
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Return ``(column_pos, source_column, value, correlated_with)`` for every indicator.

    ``correlated_with`` is null for indicators that are kept. Only co-occurring indicators are compared,
    because those that never co-occur are negatively correlated.
    """
    statistics = IndicatorStatistics(df, row_count, summaries, categorical)
    indicators_df = statistics.indicators()
    pairs_df = statistics.overlaps()
    threshold = double_literal(max_correlation)
    for side, other_side in ("ab", "ba"):
        counts_df = select_pair_side(
            indicators_df, side, "source_column", "feature", "ones"
        )
        pairs_df = lookup_join(
            pairs_df,
            counts_df,
            [f"column_pos_{side}", f"value_{side}"],
            [f"value_{other_side}"],
        )

    # List each indicator's correlated features as (column position, name). Numeric features use -1 to sort first.
    first_numeric_pos = f"nullif(array_position(transform(numeric_r, r -> r > {threshold}), true), 0) - 1"
    numeric_match_expr = f"nvl2(partner, struct(-1 AS at, {position_to_name_expr(summaries, 'partner')} AS name), NULL) AS partner"
    matches_df = indicators_df.withColumn("partner", F.expr(first_numeric_pos))
    matches_df = matches_df.selectExpr(
        "column_pos", "source_column", "value", numeric_match_expr
    ).union(
        pairs_df.filter(f"{statistics.pair_r()} > {threshold}").selectExpr(
            "column_pos_b",
            "source_column_b",
            "value_b",
            "struct(column_pos_a AS at, feature_a AS name)",
        )
    )
    return matches_df.groupBy("column_pos", "source_column", "value").agg(
        F.expr("min(partner).name AS correlated_with")
    )
