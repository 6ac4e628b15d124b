"""Normalize a DataFrame from any source to the transaction schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.operators.parsing import parse_lines, records
from oddspend.operators.validation import validate_schema
from oddspend.runtime import materialize
from oddspend.schema import TRANSACTION_COLUMN_TYPES


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``txn_id`` that increases in read order if the column is missing, materializing to keep the IDs stable."""
    if "txn_id" in df.columns:
        return df
    return materialize(df.select(F.monotonically_increasing_id().alias("txn_id"), "*"))


def parse_transactions(df: DataFrame) -> DataFrame:
    """Parse ``raw_log`` if present, otherwise cast the six transaction columns. Invalid values become null.

    Timestamps with a time zone are converted to wall-clock time in the session time zone.
    """
    if "raw_log" in df.columns:
        return materialize(
            records(parse_lines(with_row_ids(df).select("txn_id", "raw_log")), "txn_id")
        )
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in TRANSACTION_COLUMN_TYPES.items()
        if name in df.columns
    }
    finite_amount = F.expr("if(abs(txn_amount) < double('inf'), txn_amount, NULL)")
    return with_row_ids(
        validate_schema(df.withColumns(casts)).withColumn("txn_amount", finite_amount)
    )
