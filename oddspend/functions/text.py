"""General-purpose string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def humanize(name: Column) -> Column:
    """Convert a snake_case name to sentence case, e.g. ``device_ORBELL`` to ``Device orbell``."""
    words = F.translate(name, "_", " ")
    return F.concat(
        F.upper(F.substring(words, 1, 1)), F.lower(F.substr(words, F.lit(2)))
    )


def format_two_decimals(number: Column) -> Column:
    """Format a number to two decimal places with half-even rounding. Null and NaN become ``nan``."""
    return F.coalesce(
        F.call_function("format_number", F.nanvl(number, F.lit(None)), F.lit("0.00")),
        F.lit("nan"),
    )
