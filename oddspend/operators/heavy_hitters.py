"""Find the most frequent values (heavy hitters) in a column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return ``(value, count, total)`` for each string that makes up at least ``min_share`` of the non-empty values.

    A rollup computes the total in the same pass, as a row with a null value. Only that row and the
    top ``1 / min_share`` counts reach the unpartitioned window.
    """
    rollup = df.selectExpr(f"{quote_identifier(column)} AS value").rollup("value")
    counts_df = rollup.agg(F.expr("count_if(value != '') AS count"))
    top_counts_df = counts_df.orderBy(F.desc("count")).limit(
        math.ceil(1 / min_share) + 1
    )
    with_total_df = top_counts_df.selectExpr("*", "max(count) OVER () AS total")
    return with_total_df.filter(
        f"value != '' AND count >= {double_literal(min_share)} * total"
    )
