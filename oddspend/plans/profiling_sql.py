"""DuckDB SQL queries for the results of the profiling jobs."""

from oddspend.plans.behavior_sql import FEATURE_TABLE, USER_PROFILES
from oddspend.plans.maintenance_sql import LATEST_VERSIONS
from oddspend.schema import FLAG_FEATURES, NUMERIC_FEATURES, TRANSACTION_COLUMN_TYPES


def feature_values_query(feature_table: str) -> str:
    """Build a query that unpivots a feature table to one ``(feature, value)`` row per non-null numeric value."""
    numeric_columns = ", ".join(
        f"{feature}::DOUBLE AS {feature}" for feature in NUMERIC_FEATURES
    )
    return f"UNPIVOT (SELECT {numeric_columns} FROM {feature_table}) ON COLUMNS(*) INTO NAME feature VALUE value"


def _unpivot_query(table: str, columns: str) -> str:
    return f"(UNPIVOT (SELECT {columns} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE value)"


_FEATURE_VALUES = f"({feature_values_query(f'({FEATURE_TABLE})')})"

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_pos, '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS null_count,
               count(*) FILTER ({name}::VARCHAR IN ('No data', 'None')) AS placeholder_count,
               count(DISTINCT {name}) AS distinct_count
        FROM txn_history"""
    for position, (name, data_type) in enumerate(
        {"txn_id": "bigint", **TRANSACTION_COLUMN_TYPES}.items()
    )
)

VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS txn_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS count_rank
    FROM {_unpivot_query("txn_history", "user_id, txn_type, location, device")} GROUP BY column_name, value"""

FLAG_COUNTS = f"""
    SELECT column_name, value::VARCHAR AS value, count(*) AS txn_count
    FROM {_unpivot_query(f"({FEATURE_TABLE})", ", ".join(FLAG_FEATURES))} GROUP BY ALL"""

USER_VARIETY = f"""
    SELECT column_name AS measure, value, count(*) AS user_count
    FROM {_unpivot_query(f"({USER_PROFILES})", "device_count, location_count")} GROUP BY ALL"""

CATEGORY_DRIFT = f"""
    WITH counts AS (
        SELECT column_name, value, count(*) FILTER (is_old) AS history_count, count(*) FILTER (NOT is_old) AS feed_count
        FROM (SELECT *, true AS is_old FROM {_unpivot_query("txn_history", "txn_type, location, device")}
              UNION ALL
              SELECT *, false FROM {_unpivot_query(f"({LATEST_VERSIONS})", "txn_type, location, device")})
        GROUP BY ALL)
    SELECT *, history_count / nullif(sum(history_count) OVER side, 0) AS history_share,
           feed_count / nullif(sum(feed_count) OVER side, 0) AS feed_share, history_count = 0 AS is_unseen
    FROM counts WINDOW side AS (PARTITION BY column_name)"""

FEATURE_SUMMARY = f"""
    SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max_value
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN {_FEATURE_VALUES} USING (feature) GROUP BY feature"""

FEATURE_VARIANCES = f"""
    SELECT feature, count(value) AS value_count, var_pop(value) AS population_variance,
           var_samp(value) AS sample_variance, coalesce(var_pop(value) < 0.01, false) AS is_low
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN {_FEATURE_VALUES} USING (feature) GROUP BY feature"""


def _histograms_query(values_query: str) -> str:
    return f"""
        WITH cells AS {values_query},
        ranges AS (
            SELECT feature, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
                   max(value) + if(min(value) = max(value), 0.5, 0) AS high
            FROM cells GROUP BY feature),
        binned AS (
            SELECT feature, least(floor(10 * (value - low) / (high - low) + 1e-9), 9)::INT AS bin, value
            FROM cells JOIN ranges USING (feature))
        SELECT feature, bin, low + bin * (high - low) / 10 AS bin_low, low + (bin + 1) * (high - low) / 10 AS bin_high,
               count(value) AS value_count
        FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
        GROUP BY feature, bin, low, high"""


FEATURE_HISTOGRAMS = _histograms_query(_FEATURE_VALUES)

ENTROPY_HISTOGRAM = f"""
    SELECT bin, bin_low, bin_high, value_count AS user_count
    FROM ({_histograms_query(f"(SELECT 1 AS feature, transaction_type_entropy AS value FROM ({USER_PROFILES}))")})"""

FEATURE_DENSITIES = f"""
    WITH cells AS {_FEATURE_VALUES},
    ranges AS (
        SELECT feature, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM cells GROUP BY feature HAVING low < high),
    grid AS (
        SELECT feature, grid_pos, low + grid_pos * (high - low) / 199 AS x, bandwidth
        FROM (SELECT *, unnest(range(200))::INT AS grid_pos FROM ranges))
    SELECT feature, grid_pos, x, bandwidth,
           sum(n * exp(-pow((x - value) / bandwidth, 2) / 2)) / sum(n) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid JOIN (SELECT feature, value, count(*) AS n FROM cells GROUP BY ALL) USING (feature)
    GROUP BY feature, grid_pos, x, bandwidth"""
