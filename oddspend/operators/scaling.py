"""Standard, min-max and robust scaling of numeric features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.operators.distributions import QUARTILES
from oddspend.operators.quantiles import compute_exact_quantiles
from oddspend.operators.statistics import ColumnSummary

# Features grouped by scaling method, in feature matrix order. Other features pass through unscaled.
FEATURES_BY_SCALER = {
    "standard": ("amount_zscore", "hour_of_day_sin", "hour_of_day_cos"),
    "minmax": (
        "txn_amount",
        "day_of_week",
        "is_weekend",
        "is_night",
        "is_new_location",
        "geo_device_mismatch",
    ),
    "robust": (
        "avg_user_transaction_amount",
        "std_user_transaction_amount",
        "user_max_transaction_amount",
        "transaction_type_entropy",
        "time_since_last_txn",
        "txn_count_24hr",
        "location_change_freq",
        "amount_to_avg_ratio",
    ),
}
_SCALER_BY_FEATURE = {
    feature: method
    for method, features in FEATURES_BY_SCALER.items()
    for feature in features
}
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Scaler:
    """Scales a value as ``(value - center) / divisor``. Both are ``None`` if the feature had no non-null values."""

    feature: str
    method: str
    center: float | None
    divisor: float | None

    def expression(self) -> str:
        return f"(double({quote_identifier(self.feature)}) - {double_literal(self.center)}) / {double_literal(self.divisor)}"


def fit_scalers(df: DataFrame, summaries: Mapping[str, ColumnSummary]) -> list[Scaler]:
    """Fit a scaler for each feature in ``summaries``, in matrix order: standard, min-max, robust, then unscaled."""
    robust_features = [
        feature for feature in summaries if _SCALER_BY_FEATURE.get(feature) == "robust"
    ]
    quartiles = compute_exact_quantiles(
        df,
        robust_features,
        QUARTILES,
        {feature: summaries[feature].count for feature in robust_features},
    )

    def fit_scaler(feature: str) -> Scaler:
        method = _SCALER_BY_FEATURE.get(feature, "none")
        summary = summaries[feature]
        if method == "none":
            return Scaler(feature, method, 0.0, 1.0)
        if not summary.count:
            return Scaler(feature, method, None, None)
        if method == "standard":
            center = summary.mean
            scale = math.sqrt(summary.population_variance)
        elif method == "minmax":
            center = summary.minimum
            scale = summary.maximum - summary.minimum
        else:
            q1, center, q3 = quartiles[feature]
            scale = q3 - q1
        return Scaler(
            feature,
            method,
            center,
            scale if scale > _ROUNDING_TOLERANCE * abs(center) else 1.0,
        )

    return [
        fit_scaler(feature)
        for feature in {**_SCALER_BY_FEATURE, **summaries}
        if feature in summaries
    ]
