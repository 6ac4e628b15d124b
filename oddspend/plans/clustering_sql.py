"""Brute-force DuckDB reference queries for the clustering jobs. Suitable only for small tables."""

from oddspend.plans.scoring_sql import UNPIVOTED_FEATURES, POINTS, STORED_MODEL_SCORES

_DISTANCES = f"""
    WITH points AS MATERIALIZED ({POINTS})
    SELECT a.row_id, b.row_id AS other, list_distance(a.cells, b.cells) AS distance FROM points a, points b"""

NEIGHBOR_DISTANCES = f"""
    SELECT row_id, min(distance, 4)[4] AS kth_distance, row_number() OVER (ORDER BY kth_distance, row_id) AS curve_pos
    FROM ({_DISTANCES}) GROUP BY row_id"""


def _point_roles_ctes(radius: float) -> str:
    return f"""
        near AS MATERIALIZED (SELECT row_id, other FROM ({_DISTANCES}) WHERE distance <= {radius}),
        core AS MATERIALIZED (SELECT row_id FROM near GROUP BY row_id HAVING count(*) >= 4),
        roles AS (
            SELECT row_id, count(*) AS neighbor_count,
                   CASE WHEN count(*) >= 4 THEN 'core' WHEN bool_or(other IN (FROM core)) THEN 'border'
                        ELSE 'noise' END AS point_role
            FROM near GROUP BY row_id)"""


# A cluster's lowest-ID core point has no core neighbor with a lower ID, so only such points seed the recursion.
DENSITY_CLUSTERS = f"""
    WITH RECURSIVE {_point_roles_ctes(3.0)},
    links AS MATERIALIZED (FROM near WHERE row_id IN (FROM core) AND other IN (FROM core)),
    reached(row_id, origin) AS (
        SELECT row_id, row_id FROM links GROUP BY row_id HAVING min(other) = row_id
        UNION
        SELECT other, origin FROM reached JOIN links USING (row_id) WHERE other > origin),
    clusters AS (
        SELECT row_id AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster FROM reached GROUP BY row_id)
    SELECT row_id, point_role, coalesce(min(cluster), -1) AS anomaly_label_dbscan
    FROM roles JOIN near USING (row_id) LEFT JOIN clusters USING (other) GROUP BY row_id, point_role"""

CLUSTER_SIZES = f"""
    SELECT anomaly_label_dbscan, count(*) AS row_count, count(*) FILTER (point_role = 'core') AS core_count,
           count(DISTINCT user_id) AS user_count, count(*) / (SELECT count(*) FROM scaled_rows) AS row_share
    FROM ({DENSITY_CLUSTERS}) JOIN scaled_rows USING (row_id) GROUP BY anomaly_label_dbscan"""

ROLES_BY_RADIUS = " UNION ALL ".join(f"""(WITH {_point_roles_ctes(radius)}
         SELECT {radius}::DOUBLE AS radius, count(*) FILTER (point_role = 'core') AS core_count,
                count(*) FILTER (point_role = 'border') AS border_count,
                count(*) FILTER (point_role = 'noise') AS noise_count
         FROM roles)""" for radius in (2.0, 2.5, 3.0, 3.5, 4.0))

CONSENSUS = f"""
    WITH {_point_roles_ctes(3.0)}
    SELECT row_id, user_id, timestamp, anomaly_score, neighbor_count
    FROM roles JOIN ({STORED_MODEL_SCORES}) USING (row_id) JOIN scaled_rows USING (row_id)
    WHERE point_role = 'noise' AND anomaly_label = -1"""

CONSENSUS_PROFILE = f"""
    WITH cells AS (
        SELECT feature, value, if(row_id IN (SELECT row_id FROM ({CONSENSUS})), value, NULL) AS x FROM ({UNPIVOTED_FEATURES}))
    SELECT feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value,
           if(regexp_matches(feature, '^(txn_type|location|device|most_common_location)_'),
              count(*) FILTER (x = 1), NULL) AS category_count,
           avg(value) AS overall_mean
    FROM cells GROUP BY feature"""
