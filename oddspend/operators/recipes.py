"""Configure a model's candidate features and materialize their unscaled values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from oddspend.functions.literals import quote_identifier
from oddspend.operators.features import with_all_features
from oddspend.operators.selection import MAX_CORRELATION, MIN_VARIANCE
from oddspend.operators.statistics import ColumnSummary, summarize_columns
from oddspend.operators.validation import validate_schema, fill_categories, filter_valid
from oddspend.runtime import materialize_with_count
from oddspend.schema import (
    CATEGORY_COLUMNS,
    NUMERIC_FEATURES,
    TRANSACTION_COLUMNS,
    TXN_ID,
)

_COMPUTED_COLUMNS = {
    *NUMERIC_FEATURES,
    *("most_common_location", "is_new_device", "is_first_txn", "transaction"),
    *("mean_path_length", "raw_score", "anomaly_score", "anomaly_label", "explanation"),
}


@dataclass(frozen=True)
class FeatureConfig:
    """Candidate features and feature selection settings."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORY_COLUMNS
    fill_missing_categories: bool = False
    prune: bool = True
    min_variance: float = MIN_VARIANCE
    max_correlation: float = MAX_CORRELATION

    def with_extras_of(
        self, transactions_df: DataFrame, ids: Sequence[str]
    ) -> FeatureConfig:
        """Return a config that includes the input's extra columns as features.

        Numeric and boolean columns are inserted after the amount; string columns are appended to the categoricals.
        """
        extra_fields = [
            field
            for field in transactions_df.schema
            if field.name not in {*ids, *TXN_ID, *TRANSACTION_COLUMNS}
        ]
        if conflicts := sorted(
            {field.name.lower() for field in extra_fields} & _COMPUTED_COLUMNS
        ):
            raise ValueError(
                f"The input has columns named like computed ones: {conflicts}"
            )
        numeric_columns = [
            field.name
            for field in extra_fields
            if isinstance(field.dataType, NumericType | BooleanType)
        ]
        string_columns = [
            field.name
            for field in extra_fields
            if isinstance(field.dataType, StringType)
        ]
        amount, *derived = self.numeric
        return replace(
            self,
            numeric=(amount, *numeric_columns, *derived),
            categorical=(*self.categorical, *string_columns),
        )


STANDARD_CONFIG = FeatureConfig()
# The analysts' manually selected variant: excludes three features, adds most_common_location and disables pruning.
_EXPLORATORY_EXCLUDED_FEATURES = (
    "amount_to_avg_ratio",
    "location_change_freq",
    "transaction_type_entropy",
)
EXPLORATORY_CONFIG = FeatureConfig(
    numeric=tuple(
        feature
        for feature in NUMERIC_FEATURES
        if feature not in _EXPLORATORY_EXCLUDED_FEATURES
    ),
    categorical=(*CATEGORY_COLUMNS, "most_common_location"),
    fill_missing_categories=True,
    prune=False,
)


@dataclass(frozen=True)
class FeatureSet:
    """Materialized unscaled features with ``size`` rows. The ``transaction`` struct preserves the original input."""

    rows: DataFrame
    size: int
    ids: tuple[str, ...]
    recipe: FeatureConfig
    summaries: dict[str, ColumnSummary]


def build_features(
    transactions_df: DataFrame,
    ids: Sequence[str] = TXN_ID,
    recipe: FeatureConfig = STANDARD_CONFIG,
    max_rows: int | None = None,
) -> FeatureSet:
    """Compute features for the valid rows and materialize them, since fitting makes several passes."""
    valid_df = filter_valid(validate_schema(transactions_df))
    original_exprs = {column: quote_identifier(column) for column in valid_df.columns}
    if recipe.fill_missing_categories:
        null_flag_exprs = (
            f"{column} IS NULL AS _no_{column}" for column in CATEGORY_COLUMNS
        )
        valid_df = fill_categories(valid_df.selectExpr("*", *null_flag_exprs))
        original_exprs |= {
            column: f"if(_no_{column}, NULL, {column}) AS {column}"
            for column in CATEGORY_COLUMNS
        }
    columns = dict.fromkeys((*valid_df.columns, *recipe.numeric, *recipe.categorical))
    features_df, row_count = materialize_with_count(
        with_all_features(valid_df, ids, max_rows).select(
            *map(quote_identifier, columns)
        )
    )
    transaction_expr = f"struct({', '.join(original_exprs.values())}) AS transaction"
    return FeatureSet(
        features_df.selectExpr("*", transaction_expr),
        row_count,
        tuple(ids),
        recipe,
        summarize_columns(features_df, recipe.numeric),
    )
