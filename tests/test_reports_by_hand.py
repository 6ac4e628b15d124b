"""Tests for reports on small tables with hand-computed expected values."""

import math

import pytest

from oddspend.plans import profiling
from tests.support import write_table, read_csv_rows, run_sql

FIELDS = "txn_id, timestamp, user_id, txn_type, txn_amount, location, device"
# 2025-03-08 is a Saturday.
TABLES = {
    "txn_history": f"""FROM (VALUES
        (1::BIGINT, TIMESTAMP '2025-03-07 10:00', 'u1', 'debit', 10::DOUBLE, 'A', 'x'),
        (2, '2025-03-07 11:00', 'u1', 'debit', 20, 'A', 'x'),
        (3, '2025-03-08 10:00', 'u1', 'withdrawal', 30, 'B', 'x'),
        (4, '2025-03-10 23:00', 'u1', 'transfer', 40, 'B', 'y'),
        (5, '2025-03-10 10:00', 'u2', NULL, NULL, 'A', 'y'),
        (6, '2025-03-10 11:00', 'u2', 'transfer', 5, 'C', 'x'),
        (7, '2025-03-10 12:00', NULL, 'debit', 1, 'A', NULL)) AS t ({FIELDS})""",
    "txn_feed": f"""FROM (VALUES
        (1::BIGINT, TIMESTAMP '2025-06-02', 8::BIGINT, TIMESTAMP '2025-06-01', 'u1', 'refund', 1::DOUBLE, 'A', NULL),
        (2, '2025-06-01', 8, '2025-06-01', 'u1', 'debit', 1, 'A', 'z'),
        (3, '2025-06-01', 1, '2025-06-01', 'u1', 'debit', 1, 'D', 'x')) AS t (delivery_id, received_at, {FIELDS})""",
    "scaled_rows": """SELECT *, TIMESTAMP '2025-03-01' AS timestamp FROM (VALUES
        (1::BIGINT, 'u1', 0::DOUBLE, 0::DOUBLE, 1::DOUBLE), (2, 'u1', 0, 0, 1), (3, 'u1', 0, 0, 1), (4, 'u1', 0, 0, 1),
        (5, 'u1', 2, 1, 1), (6, 'u2', 10, 0, 0), (7, 'u2', 20, 0, 1), (8, 'u3', 0, 1, 0))
        AS t (row_id, user_id, txn_amount, is_weekend, location_a)""",
    # The old model flags weekend transactions; the new model flags amounts above 1.
    "saved_models": """FROM (VALUES (1, 1, 4, 0.25::DOUBLE, -0.5::DOUBLE), (2, 1, 4, 0.25, -0.5))
        AS t (model_id, n_estimators, max_samples, contamination, score_offset)""",
    "forest_nodes": """FROM (VALUES
        (1, 1, 1, 0, 4, 1, 0.5::DOUBLE, 2, 3), (2, 1, 1, 1, 3, NULL, NULL, NULL, NULL),
        (3, 1, 1, 1, 1, NULL, NULL, NULL, NULL), (4, 2, 2, 0, 4, 0, 1, 5, 6),
        (5, 2, 2, 1, 3, NULL, NULL, NULL, NULL), (6, 2, 2, 1, 1, NULL, NULL, NULL, NULL))
        AS t (node_id, model_id, tree_id, depth, n_samples, feature_pos, threshold, left_id, right_id)""",
}
USUAL = 0.5 - 2 ** (-2.207392 / 1.851656)
ODD = 0.5 - 2 ** (-1 / 1.851656)
BIN_WIDTH = 0.15 * math.log(2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for name, sql in TABLES.items():
        write_table(path, name, run_sql(sql, str(path)))
    return str(path)


def test_preview_contains_first_five_transactions(spark, folder, tmp_path):
    profiling.table_profile(spark, folder, tmp_path)
    preview = read_csv_rows(tmp_path / "preview")
    assert [row["txn_id"] for row in preview] == list("12345")
    assert list(preview[-1].values()) == [
        "5",
        "2025-03-10 10:00:00",
        "u2",
        "",
        "",
        "A",
        "y",
    ]
