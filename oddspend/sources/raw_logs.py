"""Read raw log files: metadata lines followed by one event per physical line, with no CSV quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.log_fields import is_malformed
from oddspend.functions.text import strip_whitespace
from oddspend.operators.parsing import parse_lines
from oddspend.runtime import repartition_if_small
from oddspend.sources.text_lines import SERIAL_COL, read_lines

HEADER_COLUMN = "raw_log"
METADATA_LINES = 2


def scan_logs(
    spark: SparkSession, path: str, skip_lines: int = METADATA_LINES
) -> DataFrame:
    """Return trimmed log lines as ``(file_name, line_no, line)``, excluding metadata and malformed lines."""
    lines_df = read_lines(spark, path).filter(
        (F.col("line_no") > skip_lines) & ~is_malformed("line")
    )
    return lines_df.select(
        "file_name", "line_no", strip_whitespace("line").alias("line")
    )


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line from ``scan_splits``; metadata lines can only be identified once line numbers are assigned."""
    return parse_lines(repartition_if_small(lines_df, SERIAL_COL), "line").drop(
        "parser"
    )
