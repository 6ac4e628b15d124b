"""Synthetic test documents, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "key",
        "key_id",
        "key_hash",
        "bucket",
        "page",
        "node",
        "size",
        "slice",
        "times",
        "counts",
    ),
    *(
        "start",
        "end",
        "words",
        "rules",
        "searches",
        "kept",
        "n_words",
        "n_tokens",
        "removed",
        "both",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (-1, None, "src0"),
    (-2, "", None),
    (-3, " \t\r\n", ""),
    (-4, "one", "Ünï"),
    (None, generate_text(90, 1), None),
    (None, generate_text(90, 1), "src1"),
    (None, None, None),
    (-5, generate_text(120, 2), "src0"),
    (-5, generate_text(120, 2), "src0"),
    (-5, generate_text(80, 3), "src2"),
    (-6, generate_text(120_000, 4), "src3"),
    (
        -7,
        "ΟΔΟΣ İstanbul e\u0301 星期 😀\u00a0x\u2028y\x00z it's <|endoftext|> ½ 42\n\n  "
        * 12,
        "😀",
    ),
    (2**63 - 1, "a" * 3000, "\uffff"),
]


def create_docs_table(rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_docs_table(rows))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(row, *replaced: str) -> bool:
    return all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
