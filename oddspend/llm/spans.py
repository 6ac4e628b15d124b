"""Compute regex match positions and interval joins between them using only Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as an array of ``(found, length, gap)``, or null if there are none.

    ``gap`` is the length of the unmatched text before a match. No built-in function returns the positions of all
    matches, but splitting on the pattern gives the text between them. The pattern must not match the empty string.
    """
    matches = F.regexp_extract_all(text, pattern, 0)
    match_structs = F.zip_with(
        matches,
        F.split(text, pattern),
        lambda match, gap: F.struct(
            match.alias("found"),
            length_fn(match).alias("length"),
            length_fn(gap).alias("gap"),
        ),
    )
    return F.when(
        F.regexp_like(text, pattern),
        F.filter(match_structs, lambda match: match["found"].isNotNull()),
    )


def explode_match_spans(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Explode ``matches`` into ``found``, ``start`` and an exclusive ``end``. ``key_columns`` identify an input row."""
    exploded_df = df.select("*", F.posexplode("matches").alias("place", "match")).drop(
        "matches"
    )
    running_window = (
        Window.partitionBy(*key_columns)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_end_df = exploded_df.withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    )
    return with_end_df.selectExpr(
        "*", "match.found", "end - match.length AS start"
    ).drop("place", "match")


def with_proximity_flag(
    spans: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    output_column: str,
    *,
    reach: int,
    bin_width: int,
) -> DataFrame:
    """Flag spans with an ``other`` span less than ``reach`` away that meets ``condition``. A reach of 0 means overlap.

    This is an interval self-join, and ``spans`` must be distinct. It runs as an equi-join on the bins of
    ``bin_width`` that each span touches, so it stays linear even for a text with very many spans.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = f"greatest(start - {margin}, 0) div {bin_width}"
        last_bin = f"(end + {margin}) div {bin_width}"
        return F.expr(f"explode(sequence({first_bin}, {last_bin}))")

    left_df = spans.withColumn("bin", explode_bins(reach))
    right_df = spans.select(
        F.struct("*").alias("other"), explode_bins(0).alias("other_bin")
    )
    is_near = F.expr(
        f"bin = other_bin AND other.start < end + {reach} AND start < other.end + {reach}"
    )
    key_conditions = [F.col(key) == F.col("other")[key] for key in join_keys]
    joined_df = left_df.join(right_df, [*key_conditions, is_near, condition], "left")
    return joined_df.groupBy(*spans.columns).agg(
        F.bool_or(F.col("other_bin").isNotNull()).alias(output_column)
    )
