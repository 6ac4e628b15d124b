"""Parse raw log lines into transaction records and report the rejected lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions import log_fields
from oddspend.schema import NO_DATA, TRANSACTION_COLUMNS

_HAS_IDENTIFYING_FIELD = "timestamp IS NOT NULL OR user_id != '' OR txn_type != ''"


def parse_strict_records(
    lines_df: DataFrame, id_cols: Sequence[str], text_col: str = "raw_log"
) -> DataFrame:
    """Parse lines in the format ``timestamp::user::type::amount::location::device`` and drop the rest."""
    parts = F.col("_parts")
    split_df = lines_df.select(
        *id_cols, log_fields.split_line(text_col).alias("_parts")
    )
    return split_df.filter(log_fields.is_strict_format(parts)).select(
        *id_cols, *log_fields.parse_strict_fields(parts)
    )


def parse_lines(lines_df: DataFrame, text_col: str = "raw_log") -> DataFrame:
    """Add ``parser``, the six transaction fields and ``reject_reason`` to a batch or streaming DataFrame of lines.

    Lines in the strict format use the strict parser; all others fall back to per-field extraction.
    The two are never mixed within a line. ``reject_reason`` is null for a record, ``junk`` for a blank
    line or marker, and ``empty_record`` for any other line without a timestamp, user or type.
    """
    parts = F.col("_parts")
    strict = F.struct(
        F.lit("strict").alias("parser"), *log_fields.parse_strict_fields(parts)
    )
    fallback = F.struct(
        F.lit("fallback").alias("parser"), *log_fields.parse_free_form_fields(text_col)
    )
    record = F.when(log_fields.is_strict_format(parts), strict).otherwise(fallback)
    # The generator blocks predicate pushdown, so the regexes are evaluated only once per line.
    parsed_df = lines_df.withColumn("_parts", log_fields.split_line(text_col)).select(
        "*", F.inline_outer(F.array(record))
    )
    reject_reason = F.when(F.expr(_HAS_IDENTIFYING_FIELD), None).when(
        log_fields.is_malformed(text_col), "junk"
    )
    return parsed_df.drop("_parts").withColumn(
        "reject_reason", reject_reason.otherwise("empty_record")
    )


def parse_single_field(
    lines_df: DataFrame, field_name: str, text_col: str = "raw_log"
) -> DataFrame:
    """Parse one field from every line as ``parse_lines`` would, without computing the other five."""
    field_idx = TRANSACTION_COLUMNS.index(field_name)
    parts = F.col("_parts")
    strict = log_fields.parse_strict_fields(parts)[field_idx]
    fallback = log_fields.parse_free_form_fields(text_col)[field_idx]
    split_df = lines_df.withColumn("_parts", log_fields.split_line(text_col))
    return split_df.select(
        F.when(log_fields.is_strict_format(parts), strict)
        .otherwise(fallback)
        .alias(field_name)
    )


def clear_parsed_text(parsed_df: DataFrame, text_col: str) -> DataFrame:
    """Set the raw text to null for all but the rejected lines, which halves the storage size."""
    return parsed_df.withColumn(
        text_col, F.expr(f"nvl2(reject_reason, {text_col}, NULL)")
    )


def records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the six transaction fields for successfully parsed lines."""
    return parsed_df.filter("reject_reason IS NULL").select(
        *keep_cols, *TRANSACTION_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``reject_reason`` for rejected lines."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        *keep_cols, "reject_reason"
    )


def build_quality_report(parsed_df: DataFrame, group_col: str) -> DataFrame:
    """Count lines by parse outcome and records by missing field, grouped by ``group_col``."""
    conditions = {
        "junk_lines": "reject_reason = 'junk'",
        "empty_records": "reject_reason = 'empty_record'",
    }
    record_conditions = {
        "strict_records": "parser = 'strict'",
        "fallback_records": "parser = 'fallback'",
        "no_timestamp": "timestamp IS NULL",
        "no_user": "coalesce(user_id, '') = ''",
        "no_type": "coalesce(txn_type, '') = ''",
        "no_amount": "txn_amount IS NULL",
        "no_location": f"location IN ('', '{NO_DATA}')",
        "no_device": f"device IN ('', '{NO_DATA}')",
    }
    conditions |= {
        name: f"reject_reason IS NULL AND {condition}"
        for name, condition in record_conditions.items()
    }
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return parsed_df.groupBy(group_col).agg(F.expr("count(*) AS line_count"), *counts)
