"""Synthetic edge-case rows appended to the small test tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa

from tests.support import write_table, read_arrow

parse_ts = datetime.fromisoformat

HISTORY = [
    # Timestamps around a DST gap, including ties, exact 24-hour intervals and fractional seconds.
    (1, parse_ts("2025-03-08 02:30:00"), "edge", "debit", 10.0, "Leeds", "A"),
    (2, parse_ts("2025-03-09 02:30:00"), "edge", "debit", -10.0, "Leeds", "B"),
    (3, parse_ts("2025-03-09 02:30:00"), "edge", "transfer", None, "leeds", "B"),
    (4, parse_ts("2025-03-10 02:29:59.999999"), "edge", None, 0.0, None, None),
    (5, parse_ts("2025-03-10 02:30:00"), "edge", "withdrawal", 0.0, None, None),
    (
        6,
        parse_ts("2025-04-01 12:00:00"),
        "one price",
        "debit",
        0.1,
        "it's",
        "${x} `y` \\",
    ),
    (
        7,
        parse_ts("2025-04-02 12:00:00"),
        "one price",
        "debit",
        0.1,
        "\U0001f600",
        "a.b",
    ),
    (8, parse_ts("2025-04-03 12:00:00"), "one price", "debit", 0.1, "\uffee", "a.b"),
    (9, parse_ts("2025-05-01 21:00:00"), "", None, None, None, None),
    (10, None, None, None, None, None, None),
]
FEED = [
    # An update that reassigns a transaction, a duplicate delivery of it, and a stale version with a higher ID.
    (
        1,
        parse_ts("2025-06-02 10:00:00"),
        2,
        parse_ts("2025-04-02 12:00:00"),
        "one price",
        "debit",
        7.0,
        "Newtown",
        "a.b",
    ),
    (
        1,
        parse_ts("2025-06-02 10:00:00"),
        2,
        parse_ts("2025-04-02 12:00:00"),
        "one price",
        "debit",
        7.0,
        "Newtown",
        "a.b",
    ),
    (
        2,
        parse_ts("2025-06-01 10:00:00"),
        2,
        parse_ts("2025-03-09 02:30:00"),
        "edge",
        "debit",
        1.0,
        "Leeds",
        "B",
    ),
    # Updates that null out a user's only row and make an invalid row valid.
    (3, parse_ts("2025-06-03 10:00:00"), 9, None, "", None, None, None, None),
    (
        4,
        parse_ts("2025-03-09 02:10:00"),
        10,
        parse_ts("2025-03-01 00:00:00"),
        "edge",
        "gift",
        5.0,
        "None",
        "",
    ),
]
LOG_LINES = [
    "raw_log",
    "2025-03-09 02:30:00::user1::debit::1.0::Leeds::A",
    None,
    "\u2003MALFORMED_LOG\u00a0",
    "::::::::::",
    "2025-1-2\t3:4:5 :: usr:user:x :: ÉCU :: 1. :: :: ",
    "2025-01-02 03:04:60::::gift::+1.0::a::b",
    "é2025-01-02 user2 1.2.3 of of at@atm",
    "debit_ xUSER77y 5.00from Leeds2025-01-01|DEV:\u3000<> .",
]
REQUESTS = [
    (1, None, ["location_x", "device_y"], [0.0, None], [0.5, -0.5]),
    (
        2,
        2_147_483_647,
        ["location_change_freq", "é_B", "a%s"],
        [0.0, -0.001, None],
        [0.0, -0.0, 0.0],
    ),
    (
        3,
        -1,
        ["txn_amount", "txn_type_", "most_common_location_NEW_york"],
        [2.675, 1.0, 1.0],
        [0.2, 0.1, -0.1],
    ),
    (4, 3, ["a", None], [1.0, 1.0], [1.0, 1.0]),
    (5, 3, ["a"], [1.0, 2.0], [1.0]),
    (5, 3, ["a"], [1.0, 2.0], [1.0]),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rows_by_table = {
        "txn_history": HISTORY,
        "txn_feed": FEED,
        "log_lines": [
            (line_number, "odd.log", line_number, line)
            for line_number, line in enumerate(LOG_LINES, 1)
        ],
        "explain_requests": REQUESTS,
        "csv_lines": [],
        "saved_models": [],
        "forest_nodes": [],
    }
    # Four identical outliers, one point exactly one radius from them, and one outside that radius.
    template_row = list(
        read_arrow(source_dir, "scaled_rows").slice(0, 1).to_pylist()[0].values()
    )
    rows_by_table["scaled_rows"] = [
        (row_id, *template_row[1:3], x, *template_row[4:])
        for row_id, x in enumerate([90.0] * 4 + [93.0, 96.5])
    ]
    for name, rows in rows_by_table.items():
        table = read_arrow(source_dir, name)
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        write_table(output_dir, name, pa.concat_tables([table, edge_case_table]))
    return str(output_dir)
