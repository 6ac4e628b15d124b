"""Identifier quoting and literal escaping for generated per-feature SQL expressions."""

from __future__ import annotations

import math


def quote_identifier(column: str) -> str:
    """Quote a column name so it is safe in SQL and ``select``, even with special characters."""
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float | None) -> str:
    """Return a SQL literal that round-trips to exactly the same double."""
    if number is None:
        return "double(NULL)"
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"
