"""DuckDB batch queries that define the expected final contents of the streaming jobs' tables."""

from oddspend.plans.behavior_sql import features_query, profiles_query
from oddspend.plans.maintenance_sql import LATEST_VERSIONS
from oddspend.plans.scoring_sql import LATEST_MODEL, STORED_MODEL_SCORES

CURRENT_TRANSACTIONS = f"""
    SELECT txn_id, delivery_id, received_at, timestamp, user_id, txn_type, txn_amount, location, device, version_count
    FROM ({LATEST_VERSIONS})
    JOIN (SELECT txn_id, count(DISTINCT delivery_id) AS version_count FROM txn_feed GROUP BY txn_id) USING (txn_id)"""

HOURLY_QUALITY = """
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS delivery_count,
           count(*) FILTER (received_at > timestamp + INTERVAL 24 HOUR) AS late_count,
           count(*) FILTER (user_id IS NULL OR timestamp IS NULL) AS unusable_count,
           count(*) FILTER (coalesce(location, '') IN ('', 'No data', 'None')
                            OR coalesce(device, '') IN ('', 'No data', 'None')) AS missing_context_count,
           count(*) FILTER (location NOT IN (SELECT location FROM txn_history WHERE location IS NOT NULL)
                            OR device NOT IN (SELECT device FROM txn_history WHERE device IS NOT NULL)) AS unseen_count
    FROM (SELECT DISTINCT * FROM txn_feed) GROUP BY hour_start"""

PROFILES_WITH_LOCATION = profiles_query("txn_history")

SEQUENCE_FEATURES = f"""
    SELECT txn_id, user_id, timestamp, time_since_last_txn, txn_count_24hr, is_new_location, geo_device_mismatch
    FROM ({features_query("txn_history")})"""

DAILY_ALERT_RATE = f"""
    SELECT timestamp::DATE AS txn_date, count(*) AS txn_count, count(*) FILTER (anomaly_score < 0) AS flagged_count,
           flagged_count / txn_count AS flagged_rate,
           flagged_rate / nullif((SELECT contamination {LATEST_MODEL}), 0) AS rate_ratio,
           avg(anomaly_score) AS mean_score
    FROM scaled_rows JOIN ({STORED_MODEL_SCORES}) USING (row_id) GROUP BY txn_date"""
