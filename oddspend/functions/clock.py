"""Time-of-day and day-of-week features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.literals import double_literal, quote_identifier

# Night is 21:00:00 to 04:59:59. Weekdays are numbered from Monday = 0.
FIRST_NIGHT_HOUR = 21
LAST_NIGHT_HOUR = 4
SATURDAY = 5


def _hourly_lookup_sql(trig_func, hour_expr: str) -> str:
    """Build a SQL lookup of ``trig_func`` by hour, rounded so symmetric hours match and trees don't split on float noise."""
    literals = (
        double_literal(round(trig_func(2 * math.pi * hour / 24), 14) + 0.0)
        for hour in range(24)
    )
    return f"get(array({', '.join(literals)}), {hour_expr})"


def time_features(timestamp_col: str = "timestamp") -> dict[str, Column]:
    """Return the cyclical hour encoding, weekday, and weekend and night flags. The flags are 0 for a null timestamp."""
    hour_expr = f"hour({quote_identifier(timestamp_col)})"
    weekday_expr = f"weekday({quote_identifier(timestamp_col)})"
    expressions = {
        "hour_of_day_sin": _hourly_lookup_sql(math.sin, hour_expr),
        "hour_of_day_cos": _hourly_lookup_sql(math.cos, hour_expr),
        "day_of_week": weekday_expr,
        "is_weekend": f"if({weekday_expr} >= {SATURDAY}, 1, 0)",
        "is_night": f"if({hour_expr} >= {FIRST_NIGHT_HOUR} OR {hour_expr} <= {LAST_NIGHT_HOUR}, 1, 0)",
    }
    return {name: F.expr(expression) for name, expression in expressions.items()}
