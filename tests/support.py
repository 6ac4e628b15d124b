"""Shared test helpers for data directories, table comparison and temporary Spark config overrides."""

from __future__ import annotations

import csv
import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def write_table(folder: Path, name: str, table: pa.Table) -> str:
    """Write ``table`` to ``<folder>/<name>.parquet`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_arrow(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_with_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_with_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in pairs
        if not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


@contextmanager
def override_conf(spark: SparkSession, values: dict):
    """Temporarily override session config values, keyed by config name or ``ConfigLimit``."""
    values = {getattr(key, "key", key): str(value) for key, value in values.items()}
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in ``folder``, in file name order."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_job_test_id(value: object) -> str:
    """Return the pytest ID for either element of a ``(job, sql)`` pair."""
    return getattr(value, "__name__", "sql")


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows written by its largest shuffle."""
    with override_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    stack = [replanned_df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
    return max_rows
