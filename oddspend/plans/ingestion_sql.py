"""DuckDB reference queries for the ingestion jobs."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_NON_WORD_PATTERN = r"[^\pL\pN_]"
_DATE_PATTERN = r"(?:\d\d[/-]\d\d[/-]\d{4}|\d{4}-\d\d-\d\d)(?: \d\d:\d\d:\d\d)?"
_SEPARATOR_PATTERN = rf"[{_WHITESPACE_CHARS}|@:#./-]"
_STOPWORD_PATTERN = "(?i:of|to|in|at|atm|user|from)"
_LOCATION_PATTERN = rf"\d+\.\d+(?:(?:[$€£]|{_SEPARATOR_PATTERN}){_SEPARATOR_PATTERN}*(?:{_STOPWORD_PATTERN}{_SEPARATOR_PATTERN}+)*)?([A-Za-z]{{3,}})"
_TXN_TYPE_PATTERN = "withdrawal|deposit|purchase|refund|debit|cashout|transfer|top-up"
_TRIM_CHARS = "' -|@:/#.>'"


def strip_expr(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def is_junk_expr(expr: str) -> str:
    return f"""coalesce({strip_expr(expr)}, '') IN ('', 'MALFORMED_LOG', '""', '"', '''')"""


def _parse_timestamp_expr(expr: str) -> str:
    pattern = rf"(\d\d?/\d\d?/\d{{4}}|\d{{4}}-\d\d?-\d\d?)([{_WHITESPACE_CHARS}]+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"
    formats = "['%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')
                    THEN try_strptime(regexp_replace({expr}, '[{_WHITESPACE_CHARS}]+', ' '), {formats}) END"""


STRICT_RECORDS = rf"""
    SELECT line_id, {_parse_timestamp_expr("part[1]")} AS timestamp,
           replace(replace(part[2], 'usr:', ''), 'user:', '') AS user_id,
           lower(part[3]) AS txn_type,
           CASE WHEN regexp_full_match(part[4], '\d+\.\d+') THEN part[4]::DOUBLE END AS txn_amount,
           part[5] AS location, part[6] AS device
    FROM (SELECT line_id, [{strip_expr("field")} FOR field IN string_split(raw_log, '::')] AS part FROM log_lines)
    WHERE len(part) = 6 AND part[5] <> 'None' AND part[6] <> 'None'"""

FREE_FORM_RECORDS = rf"""
    WITH found AS (
        SELECT line_id, raw_log,
               regexp_extract(raw_log, '(?:^|{_NON_WORD_PATTERN})({_DATE_PATTERN})', 1) AS day,
               regexp_extract(raw_log, '{_LOCATION_PATTERN}', 1) AS place,
               ltrim(regexp_extract({strip_expr("raw_log")}, '(?s){_LOCATION_PATTERN}(.*)', 2), {_TRIM_CHARS}) AS after_place
        FROM log_lines),
    unlabelled AS (
        SELECT *, regexp_replace(ltrim(regexp_replace(after_place, '^{_DATE_PATTERN}', ''), {_TRIM_CHARS}),
                                 '^(?i:device=|device:|dev:)[{_WHITESPACE_CHARS}]*', '') AS rest
        FROM found)
    SELECT line_id, {_parse_timestamp_expr("day")} AS timestamp,
           nullif(regexp_extract(raw_log, '(?i)user\d+'), '') AS user_id,
           lower(nullif(regexp_extract(raw_log, '(?i)(?:^|{_NON_WORD_PATTERN})({_TXN_TYPE_PATTERN})(?:$|{_NON_WORD_PATTERN})', 1), ''))
               AS txn_type,
           nullif(regexp_extract(raw_log, '\d+\.\d+'), '')::DOUBLE AS txn_amount,
           CASE WHEN place NOT IN ('', 'None') THEN place ELSE 'No data' END AS location,
           coalesce(nullif(coalesce(nullif(regexp_extract(rest, '^<([^>]+)>', 1), ''),
                                    nullif(rtrim(rest, {_TRIM_CHARS}), '')), 'None'), 'No data') AS device
    FROM unlabelled"""

EVENT_FIELDS = f"SELECT line_id, timestamp, user_id, txn_type, txn_amount FROM ({FREE_FORM_RECORDS})"
LOCATIONS = f"SELECT line_id, location FROM ({FREE_FORM_RECORDS})"
DEVICES = f"SELECT line_id, device FROM ({FREE_FORM_RECORDS})"

LOG_RECORDS = f"""
    WITH strict AS ({STRICT_RECORDS})
    SELECT * FROM (
        SELECT line_id, 'strict' AS parser, * EXCLUDE (line_id) FROM strict
        UNION ALL
        SELECT line_id, 'fallback', * EXCLUDE (line_id) FROM ({FREE_FORM_RECORDS}) ANTI JOIN strict USING (line_id))
    WHERE timestamp IS NOT NULL OR user_id <> '' OR txn_type <> ''"""

QUALITY_BY_FILE = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER ({is_junk_expr("raw_log")}) AS junk_lines,
           count(*) FILTER (parser IS NULL AND NOT {is_junk_expr("raw_log")}) AS empty_records,
           count(*) FILTER (parser = 'strict') AS strict_records,
           count(*) FILTER (parser = 'fallback') AS fallback_records,
           count(parser) - count(timestamp) AS no_timestamp,
           count(parser) - count(nullif(user_id, '')) AS no_user,
           count(parser) - count(nullif(txn_type, '')) AS no_type,
           count(parser) - count(txn_amount) AS no_amount,
           count(*) FILTER (location IN ('', 'No data')) AS no_location,
           count(*) FILTER (device IN ('', 'No data')) AS no_device
    FROM log_lines LEFT JOIN ({LOG_RECORDS}) USING (line_id)
    GROUP BY file_name"""

VALIDATED_TRANSACTIONS = """
    SELECT txn_id, timestamp, user_id, coalesce(txn_type, 'None') AS txn_type, txn_amount,
           coalesce(location, 'None') AS location, coalesce(device, 'None') AS device,
           nullif(concat_ws('_', if(user_id IS NULL, 'no_user', NULL), if(timestamp IS NULL, 'no_timestamp', NULL)), '')
               AS reject_reason
    FROM txn_history"""
