"""DuckDB reference queries for the maintenance jobs, written as full recomputations."""

from oddspend.plans.behavior_sql import features_query, profiles_query

_TXN_COLUMNS = "txn_id, timestamp, user_id, txn_type, txn_amount, location, device"
_SEQUENCE_COLUMNS = (
    "time_since_last_txn, txn_count_24hr, is_new_location, geo_device_mismatch"
)

LATEST_VERSIONS = """
    FROM txn_feed QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, delivery_id DESC) = 1"""

MERGED_HISTORY = f"""
    SELECT {_TXN_COLUMNS}, if(txn_id IN (SELECT txn_id FROM txn_history), 'updated', 'inserted') AS merge_action, delivery_id
    FROM ({LATEST_VERSIONS})
    UNION ALL
    SELECT {_TXN_COLUMNS}, 'kept', NULL FROM txn_history ANTI JOIN txn_feed USING (txn_id)"""

REFRESHED_PROFILES = f"""
    WITH merged AS ({MERGED_HISTORY}),
    touched AS (
        SELECT user_id FROM (SELECT {_TXN_COLUMNS} FROM merged UNION ALL SELECT {_TXN_COLUMNS} FROM txn_history)
        WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND txn_id IN (SELECT txn_id FROM txn_feed))
    SELECT * EXCLUDE (most_common_location), user_id IN (FROM touched) AS is_touched FROM ({profiles_query("merged")})"""

SEQUENCE_REPAIRS = f"""
    WITH merged AS ({MERGED_HISTORY}),
    earlier AS (SELECT txn_id, struct_pack({_SEQUENCE_COLUMNS}) AS was FROM ({features_query("txn_history")})),
    later AS (SELECT txn_id, struct_pack({_SEQUENCE_COLUMNS}) AS became FROM ({features_query("merged")}))
    SELECT txn_id,
           CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           became.*
    FROM earlier FULL JOIN later USING (txn_id) WHERE was IS DISTINCT FROM became"""
