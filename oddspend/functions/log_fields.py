"""Expressions that extract transaction fields from a log line.

All regex quantifiers are possessive, so matching neither backtracks nor recurses.
Parsing takes linear time even for lines with thousands of separators or filler words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.text import strip_whitespace
from oddspend.schema import MISSING_TOKEN, NO_DATA, TRANSACTION_COLUMNS

# Delimiters, markers and keywords used by the supported log formats.
FIELD_SEPARATOR = "::"
MALFORMED_MARKERS = ("MALFORMED_LOG", '""', '"', "'")
USER_PREFIXES = ("usr:", "user:")
TRANSACTION_KEYWORDS = (
    "withdrawal",
    "deposit",
    "purchase",
    "refund",
    "debit",
    "cashout",
    "transfer",
    "top-up",
)
CURRENCY_SYMBOLS = "$€£"
FILLER_WORDS = ("of", "to", "in", "at", "atm", "user", "from")
FILLER_CHARS = "-|@:#./"
DEVICE_PREFIXES = ("device=", "device:", "dev:")
DEVICE_STRIP_CHARS = " -|@:/#>."
MIN_LOCATION_LENGTH = 3

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_DECIMAL_PATTERN = r"\d(?<!\d\d)\d*+\.\d++"
_DATE_PATTERN = r"(?:\d\d[/-]\d\d[/-]\d{4}|\d{4}-\d\d-\d\d)(?: \d\d:\d\d:\d\d)?+"


def _whole_word_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive whole-word regex. A first-letter lookahead cheaply rejects most positions."""
    return f"(?i:(?=[{''.join(sorted({word[0] for word in words}))}]){_WORD_START}(?:{'|'.join(words)})){_WORD_END}"


def _build_location_pattern() -> str:
    """Build a regex that matches an amount, optional fillers and the location, captured as group 1.

    A filler word long enough to be a location is skipped only if another candidate location follows.
    """
    short_filler = _whole_word_pattern(
        [word for word in FILLER_WORDS if len(word) < MIN_LOCATION_LENGTH]
    )
    long_filler = _whole_word_pattern(
        [word for word in FILLER_WORDS if len(word) >= MIN_LOCATION_LENGTH]
    )
    separator = (
        f"(?:[{_WHITESPACE_PATTERN}{re.escape(FILLER_CHARS)}]++|{short_filler})*+"
    )
    location = f"[A-Za-z]{{{MIN_LOCATION_LENGTH},}}+"
    return f"{_DECIMAL_PATTERN}[{CURRENCY_SYMBOLS}]?+{separator}(?:{long_filler}{separator}(?={location}))*+({location})"


_LOCATION_PATTERN = _build_location_pattern()


def _extract_first(line: Column | str, pattern: str) -> Column:
    return F.regexp_substr(line, F.lit(pattern))


def _fill_missing(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A(?:{MISSING_TOKEN})?\z", NO_DATA)


def is_malformed(line: Column | str) -> Column:
    """Return true for null or blank lines and for the placeholders that loggers write instead of a record."""
    return F.coalesce(strip_whitespace(line), F.lit("")).isin("", *MALFORMED_MARKERS)


def normalize_timestamp(text: Column | str) -> Column:
    """Parse day/month/year or year-month-day with an optional time. Any other format returns null.

    The string is reordered and cast, so the result is independent of the session time zone and time parser policy.
    """
    part, year = r"\d\d?", r"(?!0000)\d{4}"
    day_first = f"({part})/({part})/({year})"
    year_first = f"({year})-({part})-({part})"
    pattern = rf"(?s)\A(?:(?:{day_first}|{year_first})(?:{_WHITESPACE_PATTERN}++({part}:{part}:{part}))?\z|.++)"
    return F.regexp_replace(text, pattern, "$3$4-$2$5-$1$6 $7").try_cast(
        "timestamp_ntz"
    )


def extract_timestamp(line: Column | str) -> Column:
    """Extract the first date and any time directly after it. There is no fallback to later dates."""
    return normalize_timestamp(
        _extract_first(line, rf"(?=\d){_WORD_START}{_DATE_PATTERN}")
    )


def extract_user(line: Column | str) -> Column:
    """Extract the first ``user<digits>`` match, preserving its case."""
    return _extract_first(line, r"(?i)user\d++")


def extract_txn_type(line: Column | str) -> Column:
    """Extract the first whole-word transaction keyword, lowercased."""
    return F.lower(_extract_first(line, _whole_word_pattern(TRANSACTION_KEYWORDS)))


def extract_amount(line: Column | str) -> Column:
    """Extract the first decimal number. The match excludes signs, currency symbols and separated thousands groups."""
    return _extract_first(line, _DECIMAL_PATTERN).cast("double")


def extract_location(line: Column | str) -> Column:
    """Extract the first word after the amount, skipping separators and filler words."""
    return _fill_missing(
        F.regexp_extract(F.coalesce(line, F.lit("")), _LOCATION_PATTERN, 1)
    )


def extract_device(line: Column | str) -> Column:
    """Extract the text after the location, stripping any leading date or device prefix and surrounding delimiters."""
    delimiter = f"[{re.escape(DEVICE_STRIP_CHARS)}]"
    prefix = f"{delimiter}*+(?:{_DATE_PATTERN}{delimiter}*+)?+(?:(?i:{'|'.join(DEVICE_PREFIXES)}){_WHITESPACE_PATTERN}*+)?+"
    raw_device = F.regexp_extract(
        strip_whitespace(F.coalesce(line, F.lit(""))),
        f"(?s){_LOCATION_PATTERN}{prefix}(.*+)",
        2,
    )
    cleanup_pattern = rf"(?s)\A<([^>]++)>.*+|(?<!{delimiter}){delimiter}++\z"
    return _fill_missing(F.regexp_replace(raw_device, cleanup_pattern, "$1"))


def parse_free_form_fields(line: Column | str) -> list[Column]:
    """Extract the six transaction fields from a free-form log line."""
    extractors = (
        extract_timestamp,
        extract_user,
        extract_txn_type,
        extract_amount,
        extract_location,
        extract_device,
    )
    return [
        extract(line).alias(name)
        for extract, name in zip(extractors, TRANSACTION_COLUMNS)
    ]


def split_line(line: Column | str) -> Column:
    return F.split(line, FIELD_SEPARATOR)


def is_strict_format(parts: Column) -> Column:
    """Return true if a split line has exactly six fields and neither location nor device is ``MISSING_TOKEN``."""
    location = strip_whitespace(F.get(parts, 4))
    device = strip_whitespace(F.get(parts, 5))
    return (
        (F.size(parts) == len(TRANSACTION_COLUMNS))
        & (location != MISSING_TOKEN)
        & (device != MISSING_TOKEN)
    )


def parse_strict_fields(parts: Column) -> list[Column]:
    """Parse the six transaction fields from a split line that passes ``is_strict_format``."""
    timestamp, user, txn_type, amount, location, device = (
        strip_whitespace(F.get(parts, i)) for i in range(len(TRANSACTION_COLUMNS))
    )
    for prefix in USER_PREFIXES:
        user = F.replace(user, F.lit(prefix))
    amount = _extract_first(amount, rf"\A{_DECIMAL_PATTERN}\z").cast("double")
    fields = (
        normalize_timestamp(timestamp),
        user,
        F.lower(txn_type),
        amount,
        location,
        device,
    )
    return [field.alias(name) for field, name in zip(fields, TRANSACTION_COLUMNS)]
