"""Parse structured CSV exports, whose header has the six transaction columns plus optional extra columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions import csv_fields
from oddspend.schema import TRANSACTION_COLUMN_TYPES


def validate_header(
    header: Sequence[str], file_name: str, reserved_columns: Sequence[str] = ()
) -> None:
    """Raise ``ValueError`` if the header lacks a transaction column or has duplicate or reserved column names."""
    missing_columns = [
        column for column in TRANSACTION_COLUMN_TYPES if column not in header
    ]
    if missing_columns:
        raise ValueError(
            f"{file_name} is neither a raw log nor a transaction export: its header lacks {missing_columns}"
        )
    names = [name.lower() for name in (*header, *reserved_columns)]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"The header of {file_name} has repeated or reserved columns: {duplicates}"
        )


def _with_split_cells(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    return lines_df.withColumn("_cells", csv_fields.split_cells("line", len(header)))


def count_numeric_votes(
    lines_df: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> dict[str, int]:
    """Return, for each of ``columns``, the count of numeric values minus the count of other non-null values."""
    cells = [F.col(f"_cells.c{header.index(column)}") for column in columns]
    vote_exprs = [
        2 * F.count(csv_fields.parse_number_cell(cell))
        - F.count(csv_fields.parse_text_cell(cell))
        for cell in cells
    ]
    return dict(
        zip(columns, _with_split_cells(lines_df, header).agg(*vote_exprs).first())
    )


def parse_export_lines(
    lines_df: DataFrame, header: Sequence[str], extra_types: Mapping[str, str]
) -> DataFrame:
    """Add typed columns and ``reject_reason`` to the lines of files that share ``header``.

    Invalid timestamps and numbers become null and short lines are padded. Only blank lines
    and lines with too many fields are rejected. Extra columns missing from this header are null.
    """
    typed_columns = [
        (
            csv_fields.parse_cell(
                F.col(f"_cells.c{header.index(name)}"), data_type
            ).alias(name)
            if name in header
            else F.lit(None).cast(data_type).alias(name)
        )
        for name, data_type in {**TRANSACTION_COLUMN_TYPES, **extra_types}.items()
    ]
    has_too_many_fields = csv_fields.count_cells("line") > len(header)
    reject_reason = F.when(F.expr("line = ''"), "blank").when(
        has_too_many_fields, "too_many_fields"
    )
    return _with_split_cells(lines_df, header).select(
        *lines_df.columns, *typed_columns, reject_reason.alias("reject_reason")
    )
