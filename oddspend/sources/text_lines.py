"""Read text files as numbered physical lines.

Large files are read in parallel splits. Lines are ordered within each split and offset by the line counts of the
preceding splits, so line numbers do not depend on how files are split.

Multi-part files are also supported, in the layout Spark writes for text partitioned by ``file_name``: a directory
``file_name=<name>`` is treated as one file of that name, with its ``part-<number>`` files read in numeric order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.operators.joins import lookup_join
from oddspend.runtime import materialize
from oddspend.sources import files

STORAGE_PATH_COL = "_stored_as"
SPLIT_KEY = [STORAGE_PATH_COL, "_block"]
SERIAL_COL = "_serial"
_PART_FILE_PATTERN = r"r'(/file_name=[^/]*)/part-(\d+)[^/]*$'"


def open_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` with Spark's text source, validating names so no file is silently skipped."""
    files.require_exists(spark, path)
    files.validate_file_names(spark, path)
    return spark.read.options(lineSep="\n", recursiveFileLookup="true").text(str(path))


def scan_splits(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` without its LF or CRLF, along with its ``SPLIT_KEY`` and an increasing ``SERIAL_COL``."""
    return text_df.selectExpr(
        f"_metadata.file_path AS {STORAGE_PATH_COL}",
        "_metadata.file_block_start AS _block",
        f"monotonically_increasing_id() AS {SERIAL_COL}",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def with_file_metadata(splits_df: DataFrame) -> DataFrame:
    """Add each split's ``file_path`` and ``file_name``, and its ``_order`` within that file."""

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    part_number = f"try_cast(regexp_extract({STORAGE_PATH_COL}, {_PART_FILE_PATTERN}, 2) AS bigint)"
    basename = url_decode("substring_index(file_path, '/', -1)")
    return splits_df.selectExpr(
        "*",
        f"regexp_replace({STORAGE_PATH_COL}, {_PART_FILE_PATTERN}, '$1') AS file_path",
        f"if({part_number} IS NULL, {basename}, {url_decode(f'substr({basename}, {len("file_name=") + 1})')}) AS file_name",
        f"struct({part_number}, {', '.join(SPLIT_KEY)}) AS _order",
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace the split key and serial of a full, materialized scan with ``file_path``, ``file_name`` and ``line_no``."""
    split_sizes_df = with_file_metadata(
        lines_df.groupBy(*SPLIT_KEY).agg(
            F.expr("count(*) AS _size"), F.max(SERIAL_COL).alias("_last")
        )
    )
    offset_expr = (
        "sum(_size) OVER (PARTITION BY file_path ORDER BY _order) - _last AS _shift"
    )
    offsets_df = materialize(
        split_sizes_df.selectExpr(*SPLIT_KEY, "file_path", "file_name", offset_expr)
    )
    other_cols = (
        quote_identifier(name)
        for name in lines_df.columns
        if name not in (*SPLIT_KEY, SERIAL_COL)
    )
    joined_df = lookup_join(lines_df, offsets_df, SPLIT_KEY, [SERIAL_COL], "inner")
    return joined_df.selectExpr(
        "file_path", "file_name", f"{SERIAL_COL} + _shift AS line_no", *other_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``(file_path, file_name, line_no, line)``."""
    return add_line_numbers(materialize(scan_splits(open_text(spark, path))))
