"""Column expressions shared by the corpus operators.

A corpus has a ``text`` column and, where results reference documents, an integer ``doc_id``. Both may contain
nulls or duplicates. Operators isolate the caller's other columns from their own, so names cannot collide.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier

TEXT_KEY_COLUMNS = ["key_id", "key_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_key_exprs() -> list[Column]:
    """Return the ``TEXT_KEY_COLUMNS`` expressions, a non-null join key that identifies a row's text even with duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("key_hash"),
    ]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_doc_struct(column_names: Iterable[str]) -> Column:
    """Pack the given columns into a single struct column named ``doc``."""
    return F.struct(*map(quote_identifier, column_names)).alias("doc")


def unpack_doc_struct(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of ``doc`` followed by ``extra_columns``, which replace fields with the same names."""
    field_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("doc")[name].alias(name) for name in field_names), *extra_columns
    )
