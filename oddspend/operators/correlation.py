"""Pearson correlations that involve indicators, computed from counts instead of a dense matrix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.operators.encoding import FEATURE_NAME_SQL, index_indicators
from oddspend.operators.joins import lookup_join
from oddspend.operators.statistics import (
    ColumnSummary,
    clamp_correlation,
    position_to_name_expr,
    compute_pairwise_moments,
)
from oddspend.runtime import materialize

_PARTNERS_PER_ROW = 4096
_PAIR_KEY_COLUMNS = ["column_pos_a", "value_a", "column_pos_b", "value_b"]


class IndicatorStatistics:
    """Materialized statistics with one row per indicator and per co-occurring pair, from a single scan of ``rows``.

    ``summaries`` describes the numeric features, and ``row_count`` is the number of ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        summaries: Mapping[str, ColumnSummary],
        categorical: Sequence[str],
    ):
        self._row_count = row_count
        self._categorical = categorical
        # Per numeric feature, where the indicator is 1: the non-null count and the sum of deviations from the mean.
        agg_exprs, corr_exprs = {"ones": "count(*)"}, []
        for i, (column, stats) in enumerate(summaries.items()):
            agg_exprs[f"_filled{i}"] = f"count({quote_identifier(column)})"
            agg_exprs[f"_excess{i}"] = (
                f"sum(double({quote_identifier(column)}) - {double_literal(stats.mean)})"
            )
            denominator = f"sqrt({double_literal(stats.population_variance)} * _filled{i} * ({stats.count} - _filled{i}))"
            corr_exprs.append(f"try_divide(_excess{i}, {denominator})")

        positions = range(len(categorical))
        pair_keys = [
            f"{a}, c{a}, {b}, c{b}"
            for a, b in (*zip(positions, positions), *combinations(positions, 2))
        ]
        self._stored = materialize(
            rows.groupBy(
                *(
                    F.expr(f"{quote_identifier(column)} AS c{i}")
                    for i, column in enumerate(categorical)
                )
            )
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
            .selectExpr(
                *agg_exprs,
                f"stack({len(pair_keys)}, {', '.join(pair_keys)}) AS ({', '.join(_PAIR_KEY_COLUMNS)})",
            )
            .dropna(subset=_PAIR_KEY_COLUMNS)
            .groupBy(*_PAIR_KEY_COLUMNS)
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in agg_exprs))
            .selectExpr(
                *_PAIR_KEY_COLUMNS,
                "ones",
                f"CAST(array({', '.join(corr_exprs)}) AS array<double>) AS numeric_r",
            )
        )

    def indicators(self) -> DataFrame:
        """Return ``(column_pos, source_column, value, feature, ones, numeric_r)``, with one ``r`` per numeric feature."""
        return self._stored.filter("column_pos_a = column_pos_b").selectExpr(
            "column_pos_a AS column_pos",
            f"{position_to_name_expr(self._categorical, 'column_pos_a')} AS source_column",
            "value_a AS value",
            FEATURE_NAME_SQL,
            "ones",
            "numeric_r",
        )

    def overlaps(self) -> DataFrame:
        """Return co-occurrence counts as ``(column_pos_a, value_a, column_pos_b, value_b, shared)``."""
        return self._stored.filter("column_pos_a < column_pos_b").selectExpr(
            *_PAIR_KEY_COLUMNS, "ones AS shared"
        )

    def pair_r(self) -> str:
        """Build the SQL for the correlation of two indicators from the counts ``ones_a``, ``ones_b`` and ``shared``."""
        n = double_literal(self._row_count)
        denominator = f"sqrt(({n} - ones_a) * ones_a * ({n} - ones_b) * ones_b)"
        return f"try_divide({n} * coalesce(shared, 0) - double(ones_a) * ones_b, {denominator})"


def select_pair_side(indicators: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the indicator keys and ``columns``, suffixed with their ``side`` of a pair (``a`` or ``b``)."""
    return indicators.selectExpr(
        *(
            f"{column} AS {column}_{side}"
            for column in ("column_pos", "value", *columns)
        )
    )


def compute_correlations(
    rows: DataFrame,
    row_count: int,
    summaries: Mapping[str, ColumnSummary],
    categorical: Sequence[str],
) -> DataFrame:
    """Return ``(feature_a, feature_b, pair_count, r)`` per feature pair, numeric features first. Scans ``rows`` twice."""
    numeric = list(summaries)
    name_a, name_b = (
        f"{position_to_name_expr(numeric, side)} AS feature_{side}" for side in "ab"
    )
    moments = compute_pairwise_moments(
        rows, {column: stats.mean for column, stats in summaries.items()}
    )
    numeric_pairs = moments.filter("a < b").selectExpr(
        name_a, name_b, "pair_count", "r"
    )

    statistics = IndicatorStatistics(rows, row_count, summaries, categorical)
    indicators = materialize(index_indicators(statistics.indicators(), "place"))
    non_null_count = (
        f"array({', '.join(f'{stats.count}L' for stats in summaries.values())})[a]"
    )
    mixed_pairs = indicators.selectExpr(
        "*", "posexplode(numeric_r) AS (a, r)"
    ).selectExpr(name_a, "feature", non_null_count, "r")

    # The output has a row per indicator pair. Pair each indicator with all preceding ones, in bounded chunks.
    side_b = select_pair_side(
        indicators.filter("place > 0"), "b", "feature", "ones", "place"
    )
    chunks = side_b.selectExpr(
        "*", f"explode(sequence(0, place_b - 1, {_PARTNERS_PER_ROW})) AS run"
    )
    chunks = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "place_b", "run"
    )
    pairs = chunks.selectExpr(
        "*",
        f"explode(sequence(run, least(run + {_PARTNERS_PER_ROW}, place_b) - 1)) AS place_a",
    )
    pairs = lookup_join(
        pairs,
        select_pair_side(indicators, "a", "feature", "ones", "place"),
        ["place_a"],
        ["place_b"],
    )
    pairs = pairs.join(statistics.overlaps(), _PAIR_KEY_COLUMNS, "left")
    indicator_pairs = pairs.selectExpr(
        "feature_a", "feature_b", f"{row_count}L", statistics.pair_r()
    )
    return (
        numeric_pairs.union(mixed_pairs)
        .union(indicator_pairs)
        .withColumn("r", F.expr(clamp_correlation("r")))
    )
