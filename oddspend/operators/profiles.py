"""Per-user profiles, built from partial aggregates to avoid shuffling all of a user's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.schema import CATEGORY_COLUMNS

AGGREGATE_KEY = ("user_id", "facet", "value")
PROFILE_COLUMNS = (
    "user_id",
    "txn_count",
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "device_count",
    "location_count",
)

# Special-case constant amounts so the mean is exact and the standard deviation is exactly 0 for any merge order.
_USER_AGG_EXPRS = {
    "txn_count": "count(*)",
    "amount_count": "count(txn_amount)",
    "avg_user_transaction_amount": "if(min(txn_amount) = max(txn_amount), max(txn_amount), avg(txn_amount))",
    "std_user_transaction_amount": "if(min(txn_amount) = max(txn_amount), 0, 1) * stddev_samp(txn_amount)",
    "user_max_transaction_amount": "max(txn_amount)",
}
_TXN_TYPE_COUNT = "if(facet = 'txn_type', txn_count, NULL)"
_ENTROPY = f"ln(sum({_TXN_TYPE_COUNT})) - sum({_TXN_TYPE_COUNT} * ln(txn_count)) / sum({_TXN_TYPE_COUNT})"
_FACET_AGG_EXPRS = {
    "txn_type": {
        "transaction_type_entropy": f"if(count({_TXN_TYPE_COUNT}) > 1, {_ENTROPY}, 0D)"
    },
    "location": {
        "location_count": "count_if(facet = 'location')",
        "most_common_location": "min(if(facet = 'location', struct(-txn_count, value), NULL)).value",
    },
    "device": {"device_count": "count_if(facet = 'device')"},
}


def compute_partial_aggregates(
    transactions_df: DataFrame, facets: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute all aggregates per user (facet ``all``), and only ``txn_count`` per user and category value.

    Location changes are also counted if the input has an ``is_new_location`` column.
    """
    agg_exprs = dict(_USER_AGG_EXPRS)
    measures = ["txn_amount"]
    if "is_new_location" in transactions_df.columns:
        agg_exprs["location_changes"] = "sum(is_new_location) - 1"
        measures.append("is_new_location")
    wide_df = transactions_df.select(
        "user_id", *measures, *facets, F.lit("").alias("all")
    )
    long_df = wide_df.unpivot(
        ["user_id", *measures], ["all", *facets], "facet", "value"
    ).filter("value IS NOT NULL")
    long_df = long_df.withColumns(
        {name: F.expr(f"if(facet = 'all', {name}, NULL)") for name in measures}
    )
    return long_df.groupBy(*AGGREGATE_KEY).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def merge_partial_aggregates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge existing aggregates into the keys of ``new_df``, using the pairwise update of Chan et al. (1979)."""

    def select_moments(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *AGGREGATE_KEY,
            f"txn_count AS rows_{suffix}",
            f"amount_count AS n_{suffix}",
            f"avg_user_transaction_amount AS mean_{suffix}",
            f"pow(std_user_transaction_amount, 2) * (amount_count - 1) AS scatter_{suffix}",
            f"user_max_transaction_amount AS max_{suffix}",
        )

    joined_df = select_moments(new_df, "new").join(
        select_moments(existing_df, "old"), list(AGGREGATE_KEY), "left"
    )
    joined_df = joined_df.fillna(0, ["rows_old", "n_old", "scatter_old", "scatter_new"])
    return joined_df.selectExpr(
        "*", "n_old + n_new AS n", "coalesce(mean_new - mean_old, 0) AS shift"
    ).selectExpr(
        *AGGREGATE_KEY,
        "rows_old + rows_new AS txn_count",
        "n AS amount_count",
        "coalesce(mean_old + try_divide(shift * n_new, n), mean_new) AS avg_user_transaction_amount",
        "if(n > 1, sqrt((scatter_old + scatter_new + shift * shift * n_old * n_new / n) / (n - 1)), NULL)"
        " AS std_user_transaction_amount",
        "greatest(max_old, max_new) AS user_max_transaction_amount",
    )


def build_profiles_from_aggregates(
    aggregates_df: DataFrame, facets: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return one row per user with totals, transaction type entropy, distinct counts and most common location."""
    agg_exprs = {
        name: f"max(if(facet = 'all', {name}, NULL))"
        for name in aggregates_df.columns
        if name not in AGGREGATE_KEY
    }
    for facet in facets:
        agg_exprs |= _FACET_AGG_EXPRS[facet]
    return aggregates_df.groupBy("user_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def build_user_profiles(
    transactions_df: DataFrame, facets: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Aggregate each user's transactions. Category-derived columns are computed only for ``facets``."""
    return build_profiles_from_aggregates(
        compute_partial_aggregates(transactions_df, facets), facets
    )
