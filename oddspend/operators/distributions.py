"""Column profiles and distribution statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier, string_literal
from oddspend.operators.ordering import with_row_number
from oddspend.operators.quantiles import compute_exact_quantiles
from oddspend.operators.statistics import (
    position_to_name_expr,
    create_local_df,
    unpivot_numeric,
    summarize_columns,
)
from oddspend.schema import MISSING_TOKEN, NO_DATA

QUARTILES = (0.25, 0.5, 0.75)

# Kernel density estimation: cells per bandwidth, Taylor series terms, and the kernel cutoff in bandwidths.
_KDE_CELLS_PER_BANDWIDTH = 16
_KDE_TAYLOR_TERMS = 10
_KDE_CUTOFF = 11


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and exact row, null, placeholder and distinct counts."""
    string_df = df.selectExpr(
        *(
            f"string({quote_identifier(column)}) AS `{i}`"
            for i, column in enumerate(df.columns)
        )
    )
    value_counts = (
        string_df.unpivot([], None, "at", "value")
        .groupBy(F.expr("int(at) AS column_pos"), "value")
        .count()
    )
    agg_exprs = {
        "row_count": "sum(count)",
        "null_count": "sum(if(value IS NULL, count, 0))",
        "placeholder_count": f"sum(if(value IN ({string_literal(NO_DATA)}, {string_literal(MISSING_TOKEN)}), count, 0))",
        "distinct_count": "count(value)",
    }
    totals = value_counts.groupBy("column_pos").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    schema_records = [
        (name, i, data_type) for i, (name, data_type) in enumerate(df.dtypes)
    ]
    schema_df = create_local_df(
        df.sparkSession,
        schema_records,
        "column_name string, column_pos int, data_type string",
    )
    return (
        schema_df.join(totals, "column_pos", "left")
        .select(*schema_df.columns, *agg_exprs)
        .fillna(0)
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, txn_count)`` for every non-null value, cast to string, in one scan."""
    string_df = df.selectExpr(
        *(
            f"string({quote_identifier(column)}) AS {quote_identifier(column)}"
            for column in columns
        )
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "value").agg(
        F.expr("count(*) AS txn_count")
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``count_values`` with a per-column ``count_rank``: most frequent first, ties broken by value."""
    return with_row_number(
        count_values(df, columns),
        [F.desc("txn_count"), "value"],
        "count_rank",
        ["column_name"],
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column. Scans ``df`` several times."""
    summaries = summarize_columns(df, columns)
    quartiles = compute_exact_quantiles(
        df,
        columns,
        QUARTILES,
        {column: stats.count for column, stats in summaries.items()},
    )
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                stats.count,
                stats.mean,
                stats.sample_std,
                stats.minimum,
                *quartiles[name],
                stats.maximum,
            )
            for name, stats in summaries.items()
        ],
        "feature string, value_count bigint, mean double, std double,"
        " min_value double, p25 double, p50 double, p75 double, max_value double",
    )


def _aggregate_per_feature(
    df: DataFrame, columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return ``feature``, ``value_count`` and ``agg_exprs`` over ``value`` per column, including all-null columns."""
    grouped = unpivot_numeric(df, map(quote_identifier, columns)).groupBy("position")
    aggregated = grouped.agg(F.expr("count(*) AS value_count"), *map(F.expr, agg_exprs))
    features = create_local_df(
        df.sparkSession, list(enumerate(columns)), "position int, feature string"
    )
    return (
        features.join(aggregated, "position", "left")
        .drop("position")
        .fillna(0, ["value_count"])
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2500
) -> DataFrame:
    """Compute exact count, min and max, and quartiles with a rank error of at most ``1 / accuracy``, in one scan."""
    quartiles_expr = f"percentile_approx(value, array({', '.join(map(double_literal, QUARTILES))}), {accuracy}) AS quartiles"
    return _aggregate_per_feature(
        df,
        columns,
        "min(value) AS min_value",
        "max(value) AS max_value",
        quartiles_expr,
    ).selectExpr(
        "feature",
        "value_count",
        "min_value",
        *(
            f"get(quartiles, {i}) AS {name}"
            for i, name in enumerate(("p25", "p50", "p75"))
        ),
        "max_value",
        "if(p75 = p25, 1D, p75 - p25) AS robust_divisor",
    )


def compute_variances(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Compute population and sample variance per column. ``is_low`` flags a population variance below ``threshold``."""
    variances = _aggregate_per_feature(
        df,
        columns,
        "var_pop(value) AS population_variance",
        "var_samp(value) AS sample_variance",
    )
    return variances.selectExpr(
        "*",
        f"coalesce(population_variance < {double_literal(threshold)}, false) AS is_low",
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Count each column's values in ``num_bins`` equal-width bins, including empty bins. Scans ``df`` twice.

    Bins are left-closed and right-open, except that the last bin includes the maximum. A constant column
    gets a range of width one centered on its value.
    """
    ranges = {
        column: (
            (stats.minimum, stats.maximum - stats.minimum)
            if stats.minimum < stats.maximum
            else (stats.minimum - 0.5, 1.0)
        )
        for column, stats in summarize_columns(df, columns).items()
        if stats.count
    }
    bin_edges = [
        (column, i, low + i * span / num_bins, low + (i + 1) * span / num_bins)
        for column, (low, span) in ranges.items()
        for i in range(num_bins)
    ]
    all_bins = create_local_df(
        df.sparkSession,
        bin_edges,
        "feature string, bin int, bin_low double, bin_high double",
    )
    if not ranges:
        return all_bins.withColumn("value_count", F.expr("0L"))
    scaled_exprs = (
        f"{num_bins} * ({quote_identifier(column)} - {double_literal(low)}) / {double_literal(span)}"
        for column, (low, span) in ranges.items()
    )
    bin_index = F.expr(f"int(least(floor(value + 1e-9), {num_bins - 1})) AS bin")
    counts = unpivot_numeric(df, scaled_exprs).groupBy("position", bin_index).count()
    counts = counts.selectExpr(
        f"{position_to_name_expr(ranges)} AS feature", "bin", "count AS value_count"
    )
    return all_bins.join(counts, ["feature", "bin"], "left").fillna(0)


def estimate_densities(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities on a uniform grid over each column's range, using Scott's bandwidth.

    To avoid joining individual values to grid points, values are aggregated into narrow cells as the leading
    terms of the kernel's Taylor series (the fast Gauss transform of Greengard and Strain, 1991). Each cell is
    then evaluated only at the grid points within the cutoff. The result is accurate to about eleven digits.
    A column with fewer than two distinct values produces no rows. Scans ``df`` twice.
    """
    grid_params = [
        (
            column,
            stats.minimum,
            (stats.maximum - stats.minimum) / (num_points - 1),
            stats.sample_std * stats.count**-0.2,
            stats.count,
        )
        for column, stats in summarize_columns(df, columns).items()
        if stats.count and stats.minimum < stats.maximum
    ]
    grid = create_local_df(
        df.sparkSession,
        [(i, *fields) for i, fields in enumerate(grid_params)],
        "position int, feature string, low double, step double, bandwidth double, n bigint",
    )
    grid_points = grid.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS grid_pos"
    )
    if grid_params:
        scaled_exprs = (
            f"({quote_identifier(name)} - {double_literal(low)}) / {double_literal(bandwidth)}"
            for name, low, _, bandwidth, _ in grid_params
        )
        kernel_sums = _compute_kernel_sums(
            unpivot_numeric(df, scaled_exprs), grid, num_points
        )
        grid_points = grid_points.join(kernel_sums, ["position", "grid_pos"], "left")
    density_expr = (
        f"coalesce(kernel_sum, 0) / (n * bandwidth * {double_literal(math.sqrt(2 * math.pi))})"
        if grid_params
        else "0D"
    )
    return grid_points.selectExpr(
        "feature",
        "grid_pos",
        "low + grid_pos * step AS x",
        "bandwidth",
        f"{density_expr} AS density",
    )


def _compute_kernel_sums(
    values: DataFrame, grid: DataFrame, num_points: int
) -> DataFrame:
    """Sum the Gaussian kernel at each grid point with a truncated Taylor series.

    Uses exp(-(d - u)^2 / 2) = exp(-d^2 / 2) * sum over k of d^k / k! * u^k * exp(-u^2 / 2).
    """
    binned = values.selectExpr(
        "*",
        f"rint(value * {_KDE_CELLS_PER_BANDWIDTH}) / {_KDE_CELLS_PER_BANDWIDTH} AS center",
    )
    offsets = binned.selectExpr("*", "value - center AS u").selectExpr(
        "*", "exp(-u * u / 2) AS weight"
    )
    cell_moments = offsets.groupBy("position", "center").agg(
        *(F.expr(f"sum(weight{' * u' * k}) AS m{k}") for k in range(_KDE_TAYLOR_TERMS))
    )
    first_pos = f"greatest(0, floor((center - {_KDE_CUTOFF}) * bandwidth / step))"
    last_pos = (
        f"least({num_points - 1}, ceil((center + {_KDE_CUTOFF}) * bandwidth / step))"
    )
    cell_point_pairs = cell_moments.join(F.broadcast(grid), "position").selectExpr(
        "*", f"explode(sequence(int({first_pos}), int({last_pos}))) AS grid_pos"
    )
    series = " + ".join(
        f"m{k} * pow(d, {k}) / {math.factorial(k)}" for k in range(_KDE_TAYLOR_TERMS)
    )
    return (
        cell_point_pairs.selectExpr("*", "grid_pos * step / bandwidth - center AS d")
        .groupBy("position", "grid_pos")
        .agg(F.expr(f"sum(exp(-d * d / 2) * ({series})) AS kernel_sum"))
    )
