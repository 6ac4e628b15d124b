"""Compute exact quantiles for arbitrarily large columns.

The built-in ``percentile`` collects every distinct value in one task. This module instead uses a
bounded sample to choose two pivots around each target rank (Floyd and Rivest, 1975). Each scan counts
the values on either side of the pivots and samples those in between, until the sample covers the whole
interval. Randomness affects only the number of scans, never the result. Each scan narrows the search
by a factor of about 60.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.operators.statistics import unpivot_numeric
from oddspend.session import QUANTILE_VALUES

_MARGIN_STANDARD_ERRORS = 3.5
_MIN_SAMPLE_SIZE = 100
_BELOW, _AT_LOW, _BETWEEN, _AT_HIGH, _ABOVE = range(5)


@dataclass(frozen=True)
class _Bracket:
    """Lower and upper pivots for a column, and the sampling rate for values strictly between them."""

    column: str
    low: float
    high: float
    rate: float


@dataclass(frozen=True)
class _BracketStats:
    """Value counts for each zone of a bracket, and the sampled values in ascending order."""

    bracket: _Bracket
    zones: np.ndarray
    sample: np.ndarray

    def find(
        self, rank: int, position: Fraction, max_sample_size: int
    ) -> float | _Bracket:
        """Return the value at ``rank`` if these statistics determine it, otherwise the next bracket to scan.

        The next bracket is centred on ``position``, so both ranks adjacent to a position share it.
        """
        bracket = self.bracket
        start_rank = int(self.zones[:_BETWEEN].sum())
        zone = np.searchsorted(self.zones.cumsum(), rank, side="right")
        if zone in (_AT_LOW, _AT_HIGH):
            return bracket.low if zone == _AT_LOW else bracket.high
        if zone == _BETWEEN:
            return (
                float(self.sample[rank - start_rank])
                if bracket.rate == 1
                else self._narrow(position - start_rank, max_sample_size)
            )
        if zone == _BELOW:
            return _Bracket(
                bracket.column,
                -math.inf,
                bracket.low,
                _sampling_rate(self.zones[zone], max_sample_size),
            )
        if zone == _ABOVE and bracket.high < math.inf:
            return _Bracket(
                bracket.column,
                bracket.high,
                math.inf,
                _sampling_rate(self.zones[zone], max_sample_size),
            )
        raise ValueError(
            f"Cannot take quantiles of {bracket.column}: it holds NaN or has fewer values than stated"
        )

    def _narrow(self, offset: Fraction, max_sample_size: int) -> _Bracket:
        """Return a narrower bracket that very likely contains the value at ``offset`` between the current pivots."""
        sample = self.sample
        fraction = max(offset / self.zones[_BETWEEN], 0.0)
        margin = (
            _MARGIN_STANDARD_ERRORS * math.sqrt(len(sample) * fraction * (1 - fraction))
            + 2
        )
        low_index = math.floor(fraction * len(sample) - margin)
        high_index = math.ceil(fraction * len(sample) + margin)
        low = float(sample[low_index]) if low_index >= 0 else self.bracket.low
        high = (
            float(sample[high_index]) if high_index < len(sample) else self.bracket.high
        )
        expected_count = (
            np.count_nonzero((low < sample) & (sample < high)) + 3
        ) / self.bracket.rate
        return _Bracket(
            self.bracket.column,
            low,
            high,
            _sampling_rate(expected_count, max_sample_size),
        )


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | Fraction],
    counts: Mapping[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at position ``p * (n - 1)`` of its sorted values.

    Nulls are ignored, and a column with no values yields ``None``. The columns must not contain NaN,
    and ``df`` should be materialized so that every scan and task retry reads the same data.
    Pass ``counts`` if the non-null counts are already known.
    """
    if columns and counts is None:
        counts = dict(
            zip(
                columns,
                df.selectExpr(
                    *(f"count({quote_identifier(column)})" for column in columns)
                ).first(),
            )
        )
    max_sample_size = max(QUANTILE_VALUES.of(df.sparkSession), _MIN_SAMPLE_SIZE)
    positions = {
        column: [Fraction(str(p)) * (counts[column] - 1) for p in probabilities]
        for column in columns
    }
    # Each target rank maps to its current search bracket, then to its value once resolved.
    search_state: dict[tuple[str, Fraction, int], float | _Bracket] = {
        (column, position, rank): _initial_bracket(
            column, counts[column], max_sample_size
        )
        for column in columns
        if counts[column]
        for position in positions[column]
        for rank in (math.floor(position), math.ceil(position))
    }
    while pending := {
        key: bracket
        for key, bracket in search_state.items()
        if isinstance(bracket, _Bracket)
    }:
        bracket_stats = _collect_bracket_stats(
            df, list(dict.fromkeys(pending.values()))
        )
        for (column, position, rank), bracket in pending.items():
            search_state[column, position, rank] = bracket_stats[bracket].find(
                rank, position, max_sample_size
            )

    def interpolate(column: str, position: Fraction) -> float | None:
        lower, upper = (
            search_state.get((column, position, rank))
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        column: [interpolate(column, position) for position in positions[column]]
        for column in columns
    }


def _sampling_rate(population_size: float, sample_size: float) -> float:
    return min(sample_size / population_size, 1.0)


def _initial_bracket(column: str, value_count: int, max_sample_size: int) -> _Bracket:
    """Return an unbounded bracket whose sample is as large as the next bracket, to minimize their combined size."""
    sample_size = min(
        max((_MARGIN_STANDARD_ERRORS * value_count) ** (2 / 3), max_sample_size / 10),
        max_sample_size,
    )
    return _Bracket(
        column, -math.inf, math.inf, _sampling_rate(value_count, sample_size)
    )


def _collect_bracket_stats(
    df: DataFrame, brackets: list[_Bracket]
) -> dict[_Bracket, _BracketStats]:
    """Collect statistics for all brackets in one scan.

    The brackets are passed as array literals so that the generated code remains a single small loop.
    """
    low, high, rate = (
        f"array({', '.join(double_literal(getattr(bracket, field)) for bracket in brackets)})[position]"
        for field in ("low", "high", "rate")
    )
    zone_expr = f"""
        CASE WHEN value < {low} THEN {_BELOW} WHEN value = {low} THEN {_AT_LOW} WHEN value < {high} THEN {_BETWEEN}
             WHEN value = {high} THEN {_AT_HIGH} ELSE {_ABOVE} END AS zone"""
    counts_df = (
        unpivot_numeric(df, (quote_identifier(bracket.column) for bracket in brackets))
        .selectExpr("*", zone_expr)
        .selectExpr(
            "position",
            "zone",
            f"if(zone = {_BETWEEN} AND rand(0) < {rate}, value, NULL) AS fetched",
        )
        .groupBy("position", "zone", "fetched")
        .count()
    )
    bracket_indices, zones, values, counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("fetched").columns
    )

    def build_stats(bracket: _Bracket, bracket_mask: np.ndarray) -> _BracketStats:
        sample_mask = bracket_mask & ~np.isnan(values)
        zone_counts = np.bincount(zones[bracket_mask], counts[bracket_mask], _ABOVE + 1)
        return _BracketStats(
            bracket, zone_counts, values[sample_mask].repeat(counts[sample_mask])
        )

    return {
        bracket: build_stats(bracket, bracket_indices == i)
        for i, bracket in enumerate(brackets)
    }
