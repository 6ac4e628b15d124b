"""DuckDB reference queries for the encoding, selection and scaling jobs, computed over a dense matrix."""

from oddspend.operators.recipes import EXPLORATORY_CONFIG
from oddspend.operators.scaling import FEATURES_BY_SCALER
from oddspend.plans.behavior_sql import (
    FEATURE_TABLE,
    feature_table_query,
    features_query,
)
from oddspend.plans.maintenance_sql import LATEST_VERSIONS, MERGED_HISTORY
from oddspend.plans.profiling_sql import feature_values_query
from oddspend.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES

_INDICATOR_COLUMNS = [f"{column}_indicator" for column in CATEGORY_COLUMNS]


def _scalers_query(features_table: str) -> str:
    return f"""
        SELECT feature,
               CASE WHEN feature IN {FEATURES_BY_SCALER["standard"]} THEN 'standard'
                    WHEN feature IN {FEATURES_BY_SCALER["minmax"]} THEN 'minmax' ELSE 'robust' END AS scaler,
               CASE scaler WHEN 'standard' THEN avg(value) WHEN 'minmax' THEN min(value)
                           ELSE quantile_cont(value, 0.5) END AS center,
               CASE WHEN count(value) > 0 THEN coalesce(nullif(
                   CASE scaler WHEN 'standard' THEN stddev_pop(value) WHEN 'minmax' THEN max(value) - min(value)
                               ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END, 0), 1) END AS divisor
        FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN ({feature_values_query(features_table)}) USING (feature)
        GROUP BY feature"""


def _scaled_columns_expr(feature_names) -> str:
    scaler_subquery = "(SELECT {} FROM scalers WHERE feature = '{}')".format
    return ", ".join(
        f"({name} - {scaler_subquery('center', name)}) / {scaler_subquery('divisor', name)} AS {name}"
        for name in feature_names
    )


ONE_HOT = f"""
    SELECT txn_id, source_column, source_column || '_' || value AS feature,
           (dense_rank() OVER (ORDER BY list_position({list(CATEGORY_COLUMNS)}, source_column), value) - 1)::INT
               AS indicator_pos
    FROM (UNPIVOT txn_history ON txn_type, location, device INTO NAME source_column VALUE value)"""

_FREQUENCY_TEMPLATE = "if({0} IS NULL, NULL, (SELECT count(*) FROM txn_history past WHERE past.{0} = latest.{0})) AS {0}_count"
FREQUENCIES = f"SELECT txn_id, {', '.join(map(_FREQUENCY_TEMPLATE.format, CATEGORY_COLUMNS))} FROM ({LATEST_VERSIONS}) latest"

_CORRELATION_CTES = f"""
    features AS MATERIALIZED ({FEATURE_TABLE}),
    indicators AS (
        SELECT {" || ".join(f"list_sort(list_distinct(list({name})))" for name in _INDICATOR_COLUMNS)} AS names FROM features),
    positions AS (
        SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INT AS feature_pos
        FROM (SELECT {list(NUMERIC_FEATURES)} || names AS names FROM indicators)),
    dense AS MATERIALIZED (
        SELECT txn_id, unnest(cells) AS value, generate_subscripts(cells, 1) - 1 AS feature_pos
        FROM (SELECT txn_id, [{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]
                             || [if(name IN ({", ".join(_INDICATOR_COLUMNS)}), 1, 0)::DOUBLE FOR name IN names] AS cells
              FROM features, indicators)),
    pairs AS (
        SELECT a.feature_pos AS pos_a, b.feature_pos AS pos_b, count(a.value + b.value) AS pair_count,
               nullif(corr(a.value, b.value), 'nan') AS r
        FROM dense a JOIN dense b ON a.txn_id = b.txn_id AND a.feature_pos < b.feature_pos GROUP BY ALL)"""

CORRELATIONS = f"""
    WITH {_CORRELATION_CTES}
    SELECT a.feature AS feature_a, b.feature AS feature_b, pair_count, r
    FROM pairs JOIN positions a ON pos_a = a.feature_pos JOIN positions b ON pos_b = b.feature_pos"""

SELECTION = f"""
    WITH {_CORRELATION_CTES},
    flat AS (
        SELECT feature_pos FROM dense WHERE feature_pos < {len(NUMERIC_FEATURES)}
        GROUP BY ALL HAVING var_samp(value) < 0.01),
    repeats AS (
        SELECT pos_b, min_by(feature, pos_a) AS correlated_with FROM pairs JOIN positions ON pos_a = feature_pos
        WHERE r > 0.9 AND pos_a NOT IN (FROM flat) AND pos_b NOT IN (FROM flat) GROUP BY pos_b)
    SELECT feature_pos, feature,
           CASE WHEN feature_pos IN (FROM flat) THEN 'low_variance'
                WHEN correlated_with IS NOT NULL THEN 'correlated' ELSE 'kept' END AS decision,
           correlated_with
    FROM positions LEFT JOIN repeats ON feature_pos = pos_b"""

SCALERS = _scalers_query(f"({FEATURE_TABLE})")

_FEATURE_STATE_CTES = f"""
    selection AS MATERIALIZED ({SELECTION}),
    kept AS (SELECT feature FROM selection WHERE decision = 'kept'),
    scalers AS MATERIALIZED (FROM ({SCALERS}) SEMI JOIN kept USING (feature))"""
_MATRIX_SELECT_LIST = ", ".join(
    [
        "txn_id",
        _scaled_columns_expr(NUMERIC_FEATURES),
        *(
            f"if({name} IN (FROM kept), {name}, NULL) AS {name}"
            for name in _INDICATOR_COLUMNS
        ),
    ]
)
_UNSEEN_COUNT_EXPR = " + ".join(
    f"if(delivered.{name} NOT IN (SELECT feature FROM selection), 1, 0)"
    for name in _INDICATOR_COLUMNS
)

MODEL_MATRIX = (
    f"WITH {_FEATURE_STATE_CTES} SELECT {_MATRIX_SELECT_LIST} FROM ({FEATURE_TABLE})"
)

FEED_MATRIX = f"""
    WITH {_FEATURE_STATE_CTES}, merged AS ({MERGED_HISTORY})
    SELECT {_MATRIX_SELECT_LIST}, {_UNSEEN_COUNT_EXPR} AS unseen_values
    FROM ({feature_table_query("merged")}) delivered WHERE txn_id IN (SELECT txn_id FROM txn_feed)"""

EXPLORATORY_MATRIX = f"""
    WITH filled AS (
        SELECT * REPLACE ({", ".join(f"coalesce({name}, 'None') AS {name}" for name in CATEGORY_COLUMNS)})
        FROM txn_history),
    features AS MATERIALIZED ({features_query("filled")}),
    scalers AS MATERIALIZED ({_scalers_query("features")})
    SELECT txn_id, {_scaled_columns_expr(EXPLORATORY_CONFIG.numeric)}, {", ".join(_INDICATOR_COLUMNS)},
           'most_common_location_' || most_common_location AS most_common_location_indicator
    FROM features"""
