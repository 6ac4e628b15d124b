"""Encodings of categorical columns.

Locations and devices are free text, so a vocabulary can grow with the data. It is therefore kept as a
DataFrame, and one-hot encodings are sparse: each row stores only the indicator that is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier, string_literal
from oddspend.operators.joins import lookup_join
from oddspend.operators.ordering import with_row_number

FEATURE_NAME_SQL = "concat(source_column, '_', value) AS feature"


def indicator_name_sql(column: str, value: str | None = None) -> str:
    """Build the SQL for ``<column>_indicator``: the column name, an underscore, and ``value`` or the column's value."""
    return f"concat({string_literal(column + '_')}, {value or quote_identifier(column)}) AS {quote_identifier(column + '_indicator')}"


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Unpivot ``columns`` into one ``(*keep_columns, column_pos, source_column, value)`` row per non-null value."""
    stack_args = ", ".join(
        f"{i}, {string_literal(column)}, {quote_identifier(column)}"
        for i, column in enumerate(columns)
    )
    unpivoted = df.selectExpr(
        *keep_columns,
        f"stack({len(columns)}, {stack_args}) AS (column_pos, source_column, value)",
    )
    return unpivoted.filter("value IS NOT NULL")


def index_indicators(
    indicators: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Assign indicators a sequential index, ordered by column position and then by value in code point order."""
    indexed = with_row_number(
        indicators, ["column_pos", "value"], output_col, start=start
    )
    return indexed.withColumn(output_col, F.expr(f"int({output_col})"))


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(source_column, value, feature, indicator_pos)`` for every indicator. No category is dropped."""
    indexed = index_indicators(
        unpivot_categories(df, columns).distinct(), "indicator_pos"
    )
    return indexed.selectExpr(
        "source_column", "value", FEATURE_NAME_SQL, "indicator_pos"
    )


def one_hot(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """One-hot encode ``columns``, returning ``(*ids, source_column, feature, indicator_pos)`` per active indicator."""
    encoded = lookup_join(
        unpivot_categories(df, columns, *ids),
        vocabulary,
        ["source_column", "value"],
        ids,
        "inner",
    )
    return encoded.select(*ids, "source_column", "feature", "indicator_pos")


def frequency_encode(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Replace each category with its count in ``counts`` (see ``count_values``): 0 if unseen, null if missing."""
    for column in columns:
        column_counts = counts.filter(f"column_name = {string_literal(column)}")
        column_counts = column_counts.selectExpr(
            f"value AS {quote_identifier(column)}",
            f"txn_count AS {quote_identifier('_' + column)}",
        )
        df = lookup_join(df, column_counts, [column], ids)
    template = "nvl2({0}, coalesce({1}, 0), NULL) AS {2}"
    encoded_exprs = (
        template.format(
            quote_identifier(column),
            quote_identifier(f"_{column}"),
            quote_identifier(f"{column}_count"),
        )
        for column in columns
    )
    return df.selectExpr(*ids, *encoded_exprs)
