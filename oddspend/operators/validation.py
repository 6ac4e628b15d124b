"""Schema and row-level validation of the transactions used by the feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.schema import CATEGORY_COLUMNS, MISSING_TOKEN, TRANSACTION_COLUMN_TYPES

IS_VALID = "user_id IS NOT NULL AND timestamp IS NOT NULL"

_REJECT_REASON = """
    CASE WHEN user_id IS NULL AND timestamp IS NULL THEN 'no_user_no_timestamp'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN timestamp IS NULL THEN 'no_timestamp' END"""


def validate_schema(transactions_df: DataFrame) -> DataFrame:
    """Return the input unchanged, or raise ``ValueError`` if a transaction column is missing or has the wrong type."""
    actual_types = dict(transactions_df.dtypes)
    errors = [
        f"{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in TRANSACTION_COLUMN_TYPES.items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise ValueError("Not a transaction table: " + "; ".join(errors))
    return transactions_df


def with_reject_reason(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.withColumn("reject_reason", F.expr(_REJECT_REASON))


def filter_valid(transactions_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id`` and ``timestamp``."""
    return transactions_df.filter(IS_VALID)


def filter_rejected(transactions_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``user_id`` or ``timestamp``, adding a ``reject_reason`` column."""
    return with_reject_reason(transactions_df.filter(f"NOT ({IS_VALID})"))


def fill_categories(
    transactions_df: DataFrame, fill_value: str = MISSING_TOKEN
) -> DataFrame:
    """Replace a null type, location or device with ``fill_value``, which is a regular category downstream."""
    return transactions_df.fillna(fill_value, subset=list(CATEGORY_COLUMNS))
