"""Expressions that split a CSV line and parse its cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that CSV exporters use for missing values.
NULL_TOKENS = (
    "",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#N/A",
)

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_QUOTED_CELL_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'


def count_cells(line: Column | str) -> Column:
    """Count the cells in a line, ignoring commas inside quoted cells."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_CELL_PATTERN, ""), ","))


def split_cells(line: Column | str, num_columns: int) -> Column:
    """Split a line into a struct of string fields ``c0``, ``c1``, ..., padding short lines with nulls."""
    return F.from_csv(
        line, ", ".join(f"c{i} string" for i in range(num_columns)), {"escape": '"'}
    )


def parse_text_cell(cell: Column) -> Column:
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def parse_number_cell(cell: Column) -> Column:
    """Parse a finite number, or return null if invalid. Thousands separators and currency symbols are rejected."""
    number = F.when(cell.rlike(_NUMBER_PATTERN), cell.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_timestamp_cell(cell: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, or return null if invalid."""
    return F.when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))


def parse_cell(cell: Column, data_type: str) -> Column:
    return {
        "string": parse_text_cell,
        "double": parse_number_cell,
        "timestamp_ntz": parse_timestamp_cell,
    }[data_type](cell)
