"""Read a landing folder that may contain both raw logs and structured exports.

Headers are read first. Lines are then parsed during the scan, materialized once, and finally assigned line numbers.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.operators.joins import lookup_join
from oddspend.operators.parsing import rejected_lines
from oddspend.runtime import materialize, materialize_with_count
from oddspend.schema import TRANSACTION_COLUMNS
from oddspend.session import MAX_FILE_HEADERS
from oddspend.sources import csv_exports, raw_logs
from oddspend.sources.text_lines import (
    SERIAL_COL,
    SPLIT_KEY,
    STORAGE_PATH_COL,
    add_line_numbers,
    open_text,
    scan_splits,
    with_file_metadata,
)

_RESERVED_COLUMNS = (
    "source_format",
    "file_path",
    "file_name",
    "line_no",
    "line",
    "reject_reason",
)


class LandingResult(NamedTuple):
    """A folder's parsed records, identified by ``file_path``, ``file_name`` and ``line_no``, and its rejected lines."""

    records: DataFrame
    rejected_lines: DataFrame
    names_repeat: bool
    line_count: int

    def records_by_line(self) -> DataFrame:
        """Return the records keyed by ``file_name`` and ``line_no``, using paths as names if any file names collide."""
        keyed_df = (
            self.records.withColumn("file_name", F.col("file_path"))
            if self.names_repeat
            else self.records
        )
        return keyed_df.drop("source_format", "file_path")


class _HeaderGroup(NamedTuple):
    """The lines of all files that share the same header line."""

    first_line: str
    lines: DataFrame

    @property
    def header(self) -> list[str]:
        return next(csv.reader([self.first_line]), [])

    @property
    def is_log(self) -> bool:
        return raw_logs.HEADER_COLUMN in self.header


def read_landing_folder(
    spark: SparkSession,
    path: str,
    extra_types: Mapping[str, str] | None = None,
    skip_lines: int = raw_logs.METADATA_LINES,
    exports_only: bool = False,
) -> LandingResult:
    """Read every file under ``path`` into one typed table, detecting each file's format from its header.

    ``extra_types`` declares additional export columns as ``string`` or ``double``. An undeclared column is inferred
    as ``double`` if most of its non-null values are numeric. With ``exports_only``, a raw log raises ``ValueError``.
    """
    header_groups, has_duplicate_names = _group_by_header(
        open_text(spark, path), exports_only
    )
    if not header_groups:
        raise ValueError(f"No file under {path} has a header")
    resolved_types = _infer_extra_types(
        [group for group in header_groups if not group.is_log], extra_types or {}
    )

    def parse_group(group: _HeaderGroup) -> DataFrame:
        lines_df = group.lines.withColumn(
            "source_format", F.lit("raw" if group.is_log else "structured")
        )
        if not group.is_log:
            parsed_df = csv_exports.parse_export_lines(
                lines_df, group.header, resolved_types
            )
            keep_raw_line = F.col("reject_reason").isNotNull() | (
                F.col("line") == group.first_line
            )
            return parsed_df.withColumn("line", F.when(keep_raw_line, F.col("line")))
        parsed_df = raw_logs.parse_log_lines(lines_df)
        return parsed_df.select(
            "*",
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in resolved_types.items()
            ),
        )

    materialized_df, line_count = materialize_with_count(
        reduce(DataFrame.unionByName, map(parse_group, header_groups))
    )
    reject_reason_sql = f"""CASE WHEN source_format = 'raw' AND line_no <= {skip_lines} THEN 'skipped'
                      WHEN source_format != 'raw' AND line_no = 1 THEN 'header' ELSE reject_reason END"""
    numbered_df = add_line_numbers(materialized_df).withColumn(
        "reject_reason", F.expr(reject_reason_sql)
    )
    record_columns = (
        "file_path",
        "file_name",
        "line_no",
        "source_format",
        *TRANSACTION_COLUMNS,
        *map(quote_identifier, resolved_types),
    )
    return LandingResult(
        records=numbered_df.filter("reject_reason IS NULL").select(*record_columns),
        rejected_lines=rejected_lines(
            numbered_df, "file_path", "file_name", "line_no", "line"
        ),
        names_repeat=has_duplicate_names,
        line_count=line_count,
    )


def _group_by_header(
    text_df: DataFrame, exports_only: bool
) -> tuple[list[_HeaderGroup], bool]:
    """Return the lines grouped by validated header, and whether any file names collide.

    Only the first split of each file is scanned.
    """
    lines_df = scan_splits(text_df)
    first_splits_df = scan_splits(text_df.filter("_metadata.file_block_start = 0"))
    first_lines_df = with_file_metadata(
        first_splits_df.groupBy(*SPLIT_KEY).agg(
            F.min_by("line", SERIAL_COL).alias("line")
        )
    )
    files_df = first_lines_df.repartition("file_name").selectExpr(
        STORAGE_PATH_COL,
        "file_name",
        "first(line) OVER (PARTITION BY file_name, file_path ORDER BY _order) AS _header",
        "file_path != min(file_path) OVER (PARTITION BY file_name) AS name_repeats",
    )
    max_headers = MAX_FILE_HEADERS.of(lines_df.sparkSession)
    headers_df = files_df.groupBy("_header").agg(
        F.min("file_name"), F.bool_or("name_repeats")
    )
    headers = headers_df.orderBy("_header").take(max_headers + 1)
    if len(headers) > max_headers:
        raise ValueError(
            f"The files start with over {max_headers} different lines; for headers, raise {MAX_FILE_HEADERS.key}"
        )
    if len(headers) > 1:
        lines_df = lookup_join(
            lines_df,
            materialize(files_df.select(STORAGE_PATH_COL, "_header")),
            [STORAGE_PATH_COL],
            ["_block", "line"],
        )

    header_groups = []
    for header_line, example_file, _ in headers:
        group = _HeaderGroup(
            header_line,
            (
                lines_df.filter(F.col("_header") == header_line).drop("_header")
                if len(headers) > 1
                else lines_df
            ),
        )
        if exports_only and group.is_log:
            raise ValueError(
                f"{example_file} is a raw log, but only transaction exports are expected"
            )
        if not group.is_log:
            csv_exports.validate_header(group.header, example_file, _RESERVED_COLUMNS)
        header_groups.append(group)
    return header_groups, any(has_duplicate_name for *_, has_duplicate_name in headers)


def _infer_extra_types(
    export_groups: list[_HeaderGroup], declared_types: Mapping[str, str]
) -> dict[str, str]:
    numeric_votes = Counter()
    for group in export_groups:
        undeclared_columns = [
            column
            for column in group.header
            if column and column not in (*TRANSACTION_COLUMNS, *declared_types)
        ]
        if undeclared_columns:
            data_lines_df = group.lines.filter(F.col("line") != group.first_line)
            numeric_votes.update(
                csv_exports.count_numeric_votes(
                    data_lines_df, group.header, undeclared_columns
                )
            )
    return {
        **declared_types,
        **{
            column: "double" if net_votes > 0 else "string"
            for column, net_votes in numeric_votes.items()
        },
    }
