"""DuckDB reference queries for the monitoring jobs."""

from oddspend.plans.clustering_sql import CONSENSUS
from oddspend.plans.scoring_sql import (
    UNPIVOTED_FEATURES,
    STORED_MODEL_SCORES,
    scores_query,
)
from oddspend.schema import FLAG_FEATURES

MODEL_AGREEMENT = f"""
    WITH scores AS MATERIALIZED ({scores_query("saved_models")})
    SELECT older.model_id AS old_model_id, older.anomaly_label AS old_label, newest.anomaly_label AS new_label,
           count(*) AS row_count, count(DISTINCT user_id) AS user_count,
           avg(older.anomaly_score) AS old_mean_score, avg(newest.anomaly_score) AS new_mean_score
    FROM scores older JOIN scores newest USING (row_id) JOIN scaled_rows USING (row_id)
    WHERE newest.model_id = (SELECT max(model_id) FROM saved_models) AND older.model_id < newest.model_id
    GROUP BY ALL"""

ALERTS_BY_USER = f"""
    WITH users AS (
        SELECT user_id, count(*) AS txn_count, count(*) FILTER (anomaly_label = -1) AS flagged_count,
               count(*) FILTER (row_id IN (SELECT row_id FROM ({CONSENSUS}))) AS consensus_count,
               min(anomaly_score) AS lowest_score
        FROM scaled_rows JOIN ({STORED_MODEL_SCORES}) USING (row_id) GROUP BY user_id HAVING flagged_count > 0)
    SELECT user_id, txn_count, flagged_count, consensus_count, flagged_count / txn_count AS flagged_rate,
           flagged_count / sum(flagged_count) OVER () AS share_of_flagged, lowest_score,
           row_number() OVER (ORDER BY flagged_count DESC, user_id) AS user_rank
    FROM users"""

ALERTS_BY_SEGMENT = f"""
    SELECT feature AS segment, count(*) FILTER (value = 1) AS txn_count,
           count(*) FILTER (value = 1 AND flagged = 1) AS flagged_count,
           avg(flagged) FILTER (value = 1) AS flagged_rate, avg(flagged) FILTER (value <> 1) AS rate_outside,
           flagged_rate / nullif(avg(flagged), 0) AS lift
    FROM ({UNPIVOTED_FEATURES})
    JOIN (SELECT row_id, (anomaly_label = -1)::INT AS flagged FROM ({STORED_MODEL_SCORES})) USING (row_id)
    WHERE feature IN {FLAG_FEATURES} OR regexp_matches(feature, '^(txn_type|location|device|most_common_location)_')
    GROUP BY feature"""
