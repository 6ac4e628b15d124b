"""Compute moments of numeric columns. Result size depends on the number of columns, not the number of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier, string_literal
from oddspend.operators.batches import arrow_schema, to_matrix
from oddspend.runtime import ship_package


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics of a column's non-null values. If ``count`` is 0, all other fields are ``None``."""

    count: int
    mean: float | None
    population_variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def sample_variance(self) -> float | None:
        return (
            self.population_variance * self.count / (self.count - 1)
            if self.count > 1
            else None
        )

    @property
    def sample_std(self) -> float | None:
        return math.sqrt(self.sample_variance) if self.count > 1 else None


def unpivot_numeric(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Unpivot ``expressions`` into one ``(position, value)`` row per non-null value.

    Grouping the result by position keeps the generated code to a single small loop. A separate
    aggregate per column generates a method so large that the JVM runs it several times slower.
    """
    values_sql = ", ".join(f"double({expression})" for expression in expressions)
    return df.selectExpr(
        f"posexplode(array({values_sql})) AS (position, value)"
    ).filter("value IS NOT NULL")


def position_to_name_expr(names: Iterable[str], position: str = "position") -> str:
    """Return a SQL expression that maps a position to its name."""
    return (
        f"string(get(array({', '.join(map(string_literal, names))}), int({position})))"
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """Compute the count, mean, variance, minimum and maximum of each column in one pass."""
    agg_exprs = (
        F.expr(f"{agg_func}(value)")
        for agg_func in ("count", "avg", "var_pop", "min", "max")
    )
    results = (
        unpivot_numeric(df, map(quote_identifier, columns))
        .groupBy("position")
        .agg(*agg_exprs)
        .collect()
    )
    summaries = dict.fromkeys(columns, ColumnSummary(0, None, None, None, None))
    for pos, count, mean, variance, minimum, maximum in results:
        summaries[columns[pos]] = ColumnSummary(
            count,
            *((minimum, 0.0) if minimum == maximum else (mean, variance)),
            minimum,
            maximum,
        )
    return summaries


def create_local_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records`` as a local relation, which can be read without a Python worker."""
    pa_schema = arrow_schema(schema)
    rows = [dict(zip(pa_schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa_schema), schema)


_PAIR_SUMS_SCHEMA = "a int, b int, n bigint, sum_a double, sum_b double, aa double, bb double, ab double"
_PAIR_MIN_MAX_SCHEMA = "min_a double, max_a double, min_b double, max_b double"


def _compute_pair_minima(matrix: np.ndarray, not_null: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[a, b]`` is the minimum of column ``a`` over rows where column ``b`` is non-null."""
    column_minima = np.fmin.reduce(matrix, initial=np.inf)
    return np.stack(
        [
            (
                column_minima
                if mask.all()
                else np.fmin.reduce(matrix[mask], initial=np.inf)
            )
            for mask in not_null.T
        ],
        axis=1,
    )


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sums, minima and maxima per batch and column pair, over the rows where both columns are non-null."""
    for batch in batches:
        matrix = to_matrix(batch.column(0))
        not_null = ~np.isnan(matrix)
        values = np.where(not_null, matrix, 0.0)
        weights = not_null.astype(float)
        sums = values.T @ weights
        sums_of_squares = np.square(values).T @ weights
        minima = _compute_pair_minima(matrix, not_null)
        maxima = -_compute_pair_minima(-matrix, not_null)
        a, b = (
            indices.astype(np.int32) for indices in np.triu_indices(matrix.shape[1])
        )
        pair_stats = {
            "n": (weights.T @ weights).astype(np.int64),
            "sum_a": sums,
            "sum_b": sums.T,
            "aa": sums_of_squares,
            "bb": sums_of_squares.T,
            "ab": values.T @ values,
            "min_a": minima,
            "max_a": maxima,
            "min_b": minima.T,
            "max_b": maxima.T,
        }
        yield pa.record_batch(
            {"a": a, "b": b} | {name: stat[a, b] for name, stat in pair_stats.items()}
        )


def compute_pairwise_moments(
    df: DataFrame, centers: Mapping[str, float | None]
) -> DataFrame:
    """Return ``(a, b, pair_count, covariance, r)`` for the positions ``a <= b`` of the columns in ``centers``.

    Each pair uses the rows where both columns are non-null; ``r`` is null if either is constant on
    those rows. Columns are shifted by their ``centers``, ideally the means, for numerical stability.
    One matrix product per batch replaces the hundreds of aggregates the pairs would otherwise need.
    """
    ship_package(df.sparkSession)
    centered_sql = ", ".join(
        f"double({quote_identifier(column)}) - {double_literal(center or 0.0)}"
        for column, center in centers.items()
    )
    partial_sums_df = df.selectExpr(f"array({centered_sql}) AS cells").mapInArrow(
        _compute_pair_sums, f"{_PAIR_SUMS_SCHEMA}, {_PAIR_MIN_MAX_SCHEMA}"
    )

    def comoment_expr(x: str, y: str) -> str:
        return f"(sum({x}{y}) - try_divide(sum(sum_{x}) * sum(sum_{y}), sum(n)))"

    both_non_constant = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    r = f"try_divide({comoment_expr('a', 'b')}, sqrt(greatest({comoment_expr('a', 'a')} * {comoment_expr('b', 'b')}, 0)))"
    return partial_sums_df.groupBy("a", "b").agg(
        F.expr("sum(n) AS pair_count"),
        F.expr(f"try_divide({comoment_expr('a', 'b')}, sum(n)) AS covariance"),
        F.expr(f"if({both_non_constant}, {clamp_correlation(r)}, NULL) AS r"),
    )


def clamp_correlation(correlation: str) -> str:
    """Clamp a correlation expression to [-1, 1] to guard against rounding error. Nulls are preserved."""
    return f"if(abs({correlation}) > 1, sign({correlation}), {correlation})"
