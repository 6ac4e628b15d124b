"""DuckDB reference queries for the behavior jobs."""

from oddspend.plans.ingestion_sql import LOG_RECORDS
from oddspend.schema import NUMERIC_FEATURES

_TIME_FEATURE_EXPRS = """
    sin(2 * pi() * hour(timestamp) / 24) AS hour_of_day_sin,
    cos(2 * pi() * hour(timestamp) / 24) AS hour_of_day_cos,
    (isodow(timestamp) - 1)::INT AS day_of_week,
    if(isodow(timestamp) >= 6, 1, 0) AS is_weekend,
    if(hour(timestamp) NOT BETWEEN 5 AND 20, 1, 0) AS is_night"""


def profiles_query(source: str) -> str:
    """Build the user profile query for a transaction table or subquery, excluding the location change columns."""
    return f"""
        WITH usable AS (FROM {source} WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
        usual AS (
            SELECT user_id, location AS most_common_location FROM usable WHERE location IS NOT NULL
            GROUP BY user_id, location
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) = 1)
        SELECT user_id, count(*) AS txn_count,
               avg(txn_amount) AS avg_user_transaction_amount,
               stddev_samp(txn_amount) * (count(DISTINCT txn_amount) > 1)::INT AS std_user_transaction_amount,
               max(txn_amount) AS user_max_transaction_amount,
               coalesce(entropy(txn_type) * ln(2), 0) AS transaction_type_entropy,
               count(DISTINCT device) AS device_count, count(DISTINCT location) AS location_count,
               any_value(most_common_location) AS most_common_location
        FROM usable LEFT JOIN usual USING (user_id) GROUP BY user_id"""


def features_query(source: str, id_column: str = "txn_id") -> str:
    """Build the query that computes all features for the valid rows of a transaction table or subquery."""
    return f"""
        WITH compared AS (
            SELECT *, {_TIME_FEATURE_EXPRS},
                   row_number() OVER timeline = 1 AS is_first,
                   coalesce((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER timeline)) / 1e6, 0)
                       AS time_since_last_txn,
                   count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp)
                                  RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING)
                       + row_number() OVER (PARTITION BY user_id, timestamp ORDER BY {id_column}) AS txn_count_24hr,
                   if(location = lag(location) OVER timeline, 0, 1) AS is_new_location,
                   if(device = lag(device) OVER timeline, 0, 1) AS is_new_device
            FROM {source} WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
            WINDOW timeline AS (PARTITION BY user_id ORDER BY timestamp, {id_column}))
        SELECT *, is_new_location * is_new_device AS geo_device_mismatch,
               (sum(is_new_location) OVER (PARTITION BY user_id) - 1)::BIGINT AS location_changes,
               location_changes / txn_count AS location_change_freq,
               (txn_amount - avg_user_transaction_amount) / nullif(std_user_transaction_amount, 0) AS amount_zscore,
               txn_amount / nullif(avg_user_transaction_amount, 0) AS amount_to_avg_ratio,
               'txn_type_' || txn_type AS txn_type_indicator,
               'location_' || location AS location_indicator,
               'device_' || device AS device_indicator
        FROM compared JOIN ({profiles_query(source)}) USING (user_id)"""


def feature_table_query(source: str, id_column: str = "txn_id") -> str:
    columns = ", ".join(
        (
            id_column,
            *NUMERIC_FEATURES,
            "txn_type_indicator",
            "location_indicator",
            "device_indicator",
        )
    )
    return f"SELECT {columns} FROM ({features_query(source, id_column)})"


_FEATURES = f"({features_query('txn_history')})"

TIME_FEATURES = f"SELECT txn_id, {_TIME_FEATURE_EXPRS} FROM txn_history"

USER_PROFILES = (
    f"SELECT * EXCLUDE (most_common_location) FROM ({profiles_query('txn_history')})"
)

LOCATION_PROFILES = f"""
    SELECT DISTINCT user_id, txn_count, location_changes, location_change_freq, most_common_location FROM {_FEATURES}"""

AMOUNT_DEVIATIONS = f"""
    SELECT txn_id, user_id, txn_amount, avg_user_transaction_amount, std_user_transaction_amount,
           amount_zscore, amount_to_avg_ratio
    FROM {_FEATURES}"""

PREVIOUS_ROW_FEATURES = f"""
    SELECT txn_id, user_id, time_since_last_txn, is_new_location, geo_device_mismatch FROM {_FEATURES}"""

TRAILING_COUNTS = f"SELECT txn_id, user_id, timestamp, txn_count_24hr FROM {_FEATURES}"

FEATURE_TABLE = feature_table_query("txn_history")

LOG_FEATURE_TABLE = feature_table_query(f"({LOG_RECORDS})", "line_id")

TIMELINE = """
    SELECT txn_id, row_number() OVER (ORDER BY user_id NULLS LAST, timestamp NULLS LAST, txn_id) AS timeline_pos,
           timestamp, user_id, txn_type, txn_amount, location, device
    FROM txn_history"""

CHANGE_PATTERNS = f"""
    SELECT if(is_first, 'first',
              ['neither', 'location_only', 'device_only', 'both'][1 + is_new_location + 2 * is_new_device]) AS pattern,
           coalesce(txn_type, 'None') AS txn_type,
           count(*) AS txn_count, count(DISTINCT user_id) AS user_count, avg(txn_amount) AS avg_amount
    FROM {_FEATURES} GROUP BY 1, 2"""

REVIEW_QUEUE = f"""
    SELECT txn_id, timestamp, user_id, txn_type, txn_amount, location, device,
           most_common_location, is_weekend, geo_device_mismatch, amount_zscore
    FROM {_FEATURES}
    WHERE txn_type IN ('withdrawal', 'transfer') AND location <> most_common_location
      AND is_weekend + geo_device_mismatch > 0"""
