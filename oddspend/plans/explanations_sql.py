"""DuckDB reference queries for the explanation request jobs."""

_ENTRIES_CTES = """
    requests AS (
        SELECT DISTINCT request_id, coalesce(top_n, 3) AS top_n, feature_names, feature_values, attributions
        FROM explain_requests
        WHERE len(feature_names) > 0 AND len(feature_names) = len(feature_values)
          AND len(feature_names) = len(attributions)
          AND list_count(feature_names) = len(feature_names) AND list_count(attributions) = len(attributions)),
    listed AS (
        SELECT request_id, top_n, unnest(feature_names) AS feature, unnest(feature_values) AS value,
               unnest(attributions) AS attribution, generate_subscripts(feature_names, 1) AS list_pos
        FROM requests),
    entries AS (
        SELECT *, if(attribution > 0, 'increased', 'decreased') AS direction,
               if(feature = 'location_change_freq', '',
                  regexp_extract(feature, '^(location|txn_type|device|most_common_location)_')) AS prefix,
               row_number() OVER (PARTITION BY request_id ORDER BY abs(attribution) DESC, list_pos) AS strength
        FROM listed),
    chosen AS (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY strength)::INT AS reason_rank
        FROM entries WHERE prefix = '' OR value <> 0 QUALIFY reason_rank <= greatest(top_n, 1))"""


def _humanize_name(name_expr: str) -> str:
    return f"upper(replace({name_expr}, '_', ' ')[1]) || lower(replace({name_expr}, '_', ' ')[2:])"


_CATEGORY_PHRASE = (
    f"{_humanize_name('feature[len(prefix) + 1:]')} || ', which ' || direction"
)
_GENERIC_REASON = f"""
    {_humanize_name("feature")} || ' = ' || coalesce(printf('%.2f', value), 'nan') || ' ' || direction || ' the anomaly score'
"""
_REASON = f"""
    CASE prefix WHEN 'location_' THEN 'the transaction occurred in ' || {_CATEGORY_PHRASE} || ' the anomaly score'
                WHEN 'most_common_location_' THEN 'the user typically transacts in ' || {_CATEGORY_PHRASE} || ' the score'
                WHEN 'txn_type_' THEN 'the transaction was a ' || {_CATEGORY_PHRASE} || ' the score'
                WHEN 'device_' THEN 'the device used was ' || {_CATEGORY_PHRASE} || ' the anomaly score'
                ELSE {_GENERIC_REASON} END"""
_SENTENCE_PREFIX = "'This transaction was flagged as anomalous because: '"

TOP_CONTRIBUTIONS = f"WITH {_ENTRIES_CTES} SELECT request_id, reason_rank, feature, value, attribution FROM chosen"

SENTENCES = f"""
    WITH {_ENTRIES_CTES},
    worded AS (SELECT request_id, string_agg({_REASON}, '; ' ORDER BY strength) AS reasons FROM chosen GROUP BY ALL)
    SELECT request_id, {_SENTENCE_PREFIX} || coalesce(reasons, {_GENERIC_REASON}) || '.' AS explanation
    FROM entries LEFT JOIN worded USING (request_id) WHERE strength = 1"""

EXPLORATORY_SENTENCES = f"""
    WITH {_ENTRIES_CTES}
    SELECT request_id,
           {_SENTENCE_PREFIX} || coalesce(string_agg(if(prefix = 'device_', {_GENERIC_REASON}, {_REASON}), '; ' ORDER BY strength)
                                  FILTER (strength <= top_n), '') || '.' AS explanation
    FROM entries GROUP BY request_id"""
