"""DuckDB SQL queries that score rows with saved isolation forests by recursively traversing each tree."""

POINTS = "SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id, user_id, timestamp))) AS cells FROM scaled_rows"

UNPIVOTED_FEATURES = "UNPIVOT scaled_rows ON COLUMNS(* EXCLUDE (row_id, user_id, timestamp)) INTO NAME feature VALUE value"


def _average_path_length_expr(n_samples: str) -> str:
    harmonic_number = f"(ln(greatest({n_samples} - 1, 1)) + 0.5772156649015329)"
    return f"if({n_samples} <= 2, {n_samples} - 1, 2 * {harmonic_number} - 2 * ({n_samples} - 1) / {n_samples})"


def scores_query(models: str) -> str:
    """Build a query that scores every row with each model in a table or subquery.

    A node with any null split field is treated as a leaf.
    """
    return f"""
        WITH RECURSIVE points AS MATERIALIZED ({POINTS}),
        nodes AS MATERIALIZED (
            SELECT *, feature_pos + threshold + left_id + right_id IS NULL AS is_leaf
            FROM forest_nodes SEMI JOIN {models} USING (model_id)),
        walk(row_id, node_id) AS (
            SELECT row_id, node_id FROM points, nodes WHERE depth = 0
            UNION ALL
            SELECT row_id, if(cells[feature_pos + 1] <= threshold, left_id, right_id)
            FROM walk JOIN nodes USING (node_id) JOIN points USING (row_id) WHERE NOT is_leaf),
        lengths AS (
            SELECT model_id, row_id, avg(depth + {_average_path_length_expr("n_samples")}) AS mean_path_length
            FROM walk JOIN nodes USING (node_id) WHERE is_leaf GROUP BY ALL)
        SELECT model_id, row_id, mean_path_length,
               -pow(2, -mean_path_length / {_average_path_length_expr("max_samples")}) AS raw_score,
               raw_score - score_offset AS anomaly_score, if(anomaly_score < 0, -1, 1) AS anomaly_label
        FROM lengths JOIN {models} USING (model_id)"""


LATEST_MODEL = "FROM saved_models ORDER BY model_id DESC LIMIT 1"

STORED_MODEL_SCORES = (
    f"SELECT * EXCLUDE (model_id) FROM ({scores_query(f'({LATEST_MODEL})')})"
)
