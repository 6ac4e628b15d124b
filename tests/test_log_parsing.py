"""Tests for log parsing. All log lines, including corrupted ones, are synthetic."""

from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddspend.operators import parsing
from oddspend.operators.intake import parse_transactions
from oddspend.plans.common import read_history
from oddspend.schema import TRANSACTION_COLUMNS
from tests.support import assert_same_rows

VALID_RECORDS = {
    "2025-07-05 19:18:10::usr:user1001::DEBIT::12.50::Leeds::Orbell S4": (
        "strict",
        "2025-07-05 19:18:10",
        "user1001",
        "debit",
        12.5,
        "Leeds",
        "Orbell S4",
    ),
    "\u00a05/7/2025 :: user1002::gift::3.00::New York::Lumora X2\r": (
        "strict",
        "2025-07-05",
        "user1002",
        "gift",
        3.0,
        "New York",
        "Lumora X2",
    ),
    "31/02/2025::user1003::refund::£9.99::Leeds::Orbell S4": (
        "strict",
        None,
        "user1003",
        "refund",
        None,
        "Leeds",
        "Orbell S4",
    ),
    "2025-03-09 02:30:00::::::::::": (
        "strict",
        "2025-03-09 02:30:00",
        "",
        "",
        None,
        "",
        "",
    ),
    "2025-07-05 01:00:00::user1004::top-up::7.25::None::None": (
        "fallback",
        "2025-07-05 01:00:00",
        "user1004",
        "top-up",
        7.25,
        "No data",
        "No data",
    ),
    "usr:user1005|cashout|£20.00|Glasgow|2025-07-06 08:30:00|Zirro A7|": (
        "fallback",
        "2025-07-06 08:30:00",
        "user1005",
        "cashout",
        20.0,
        "Glasgow",
        "Zirro A7",
    ),
    "06/07/2025 21:00:00 USER1006 Withdrawal 40.10$ - ATM: Cardiff <Lumora X2> ok": (
        "fallback",
        "2025-07-06 21:00:00",
        "USER1006",
        "withdrawal",
        40.1,
        "Cardiff",
        "Lumora X2",
    ),
    "06-07-2025 user1007 deposit -1,234.56 in Leeds 2025-07-06": (
        "fallback",
        None,
        "user1007",
        "deposit",
        234.56,
        "Leeds",
        "No data",
    ),
    "2025-07-06T10:11:12 user1008 transfer 5.00 to New York dev:Orbell S4": (
        "fallback",
        "2025-07-06",
        "user1008",
        "transfer",
        5.0,
        "New",
        "York dev:Orbell S4",
    ),
    "2025-07-07 user1009 purchase 15 Leeds": (
        "fallback",
        "2025-07-07",
        "user1009",
        "purchase",
        None,
        "No data",
        "No data",
    ),
    "2025-07-07 24:00:00 user1 debited 5.00 Sundvörde": (
        "fallback",
        None,
        "user1",
        None,
        5.0,
        "Sundv",
        "örde",
    ),
    "user1 5.00 from atm of": ("fallback", None, "user1", None, 5.0, "atm", "of"),
    "user1 1.5 ? 2.5 at Atmorley -> Device: None.": (
        "fallback",
        None,
        "user1",
        None,
        1.5,
        "Atmorley",
        "No data",
    ),
}
REJECTED_RECORDS = {
    "paid 1.50 at Leeds": "empty_record",
    "raw_log": "empty_record",
    "malformed_log": "empty_record",
    " MALFORMED_LOG\u3000": "junk",
    '""': "junk",
    "'": "junk",
    "\t": "junk",
    None: "junk",
}


def parse(spark, lines) -> dict:
    df = spark.createDataFrame([(line,) for line in lines], "raw_log string")
    return {row.raw_log: row for row in parsing.parse_lines(df).collect()}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse(spark, [*VALID_RECORDS, *REJECTED_RECORDS])


@pytest.mark.parametrize("line", VALID_RECORDS)
def test_valid_line_parses_to_expected_record(parsed, line):
    parser, timestamp, *fields = VALID_RECORDS[line]
    assert tuple(parsed[line]) == (
        line,
        parser,
        timestamp and datetime.fromisoformat(timestamp),
        *fields,
        None,
    )


@pytest.mark.parametrize("line", REJECTED_RECORDS)
def test_invalid_line_has_reject_reason(parsed, line):
    assert parsed[line].reject_reason == REJECTED_RECORDS[line]


def test_long_repetitive_lines_parse_without_truncation_or_hanging(spark):
    expected = {
        "user1 5.00 " + "-" * 200_000: ("No data", "No data"),
        "user1 5.00 " + "of - from " * 50_000 + "Leeds A": ("Leeds", "A"),
        "user1 " + "1" * 200_000 + " 5.00 Leeds": ("Leeds", "No data"),
        "user1 5.00 Leeds a"
        + "-" * 200_000
        + "b--": ("Leeds", "a" + "-" * 200_000 + "b"),
    }
    assert {
        line: (row.location, row.device) for line, row in parse(spark, expected).items()
    } == expected


def test_parse_transactions_accepts_raw_logs_and_string_columns(spark):
    expected = (datetime(2025, 3, 9, 2, 30), "user1", "debit", 1.5, "Leeds", "A")
    raw_logs_df = spark.createDataFrame(
        [("raw_log",), ("::".join(map(str, expected)),)], "raw_log string"
    )
    assert [row[1:] for row in parse_transactions(raw_logs_df).collect()] == [expected]
    strings_df = spark.createDataFrame(
        [tuple(map(str, expected)), ("No data",) * 6, ("NaN",) * 6],
        list(TRANSACTION_COLUMNS),
    )
    valid_row, *invalid_rows = (
        parse_transactions(strings_df).orderBy("txn_id").collect()
    )
    assert (
        valid_row[1:] == expected
        and [(row.timestamp, row.txn_amount) for row in invalid_rows]
        == [(None, None)] * 2
    )


def test_transactions_round_trip_through_log_formats(spark, small_dir):
    clean_df = (
        read_history(spark, small_dir)
        .dropna()
        .filter(
            "txn_amount > 0 AND location RLIKE '^[A-Za-z]{5,}$' AND device RLIKE '^[A-Za-z0-9 ]+$'"
            " AND txn_type IN ('debit', 'top-up', 'refund') AND user_id RLIKE '^user[0-9]+$'"
        )
    )
    log_formats = [
        "%1$s::%2$s::%3$s::%4$.2f::%5$s::%6$s",
        "usr:%2$s|%3$s|£%4$.2f|%5$s|%1$s|%6$s",
        "%1$s >> [%2$s] %3$s amt=%4$.2f$ - %5$s // dev:%6$s",
        "%1$s %2$s made a %3$s of €%4$.2f from %5$s device=%6$s",
        "%1$s %2$s %3$s %4$.2f - ATM: %5$s <%6$s>",
    ]
    format_col = F.get(F.lit(log_formats), F.expr(f"int(txn_id % {len(log_formats)})"))
    line_col = F.printf(
        format_col, F.expr("string(timestamp)"), *TRANSACTION_COLUMNS[1:]
    )
    assert clean_df.count() > 300
    assert_same_rows(
        parsing.records(
            parsing.parse_lines(clean_df.select("txn_id", line_col.alias("raw_log"))),
            "txn_id",
        ),
        clean_df,
    )
