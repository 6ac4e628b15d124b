"""Build a tokenized training mix from raw documents: quality filtering, exact and near dedup, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns, whatever they are. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.llm import bpe
from oddspend.llm.columns import pack_doc_struct, unpack_doc_struct
from oddspend.llm.curriculum import sort_in_training_order
from oddspend.llm.exact_dedup import TextIndex
from oddspend.llm.near_duplicates import drop_near_duplicates
from oddspend.llm.pre_tokens import tokenizer_path
from oddspend.llm.quality import filter_by_quality, learn_quality_rules
from oddspend.llm.queries import WORD_TOKENIZER, build_timed_mix
from oddspend.llm.text_statistics import word_count
from oddspend.operators.ordering import with_file_order_row_number
from oddspend.runtime import scratch_scope
from oddspend.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules learned from ``labels``, including null and empty texts."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return (
        TextIndex.build(docs)
        .kept_documents()
        .select(*map(quote_identifier, docs.columns))
    )


def drop_near_duplicates_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to the mix and sort in training order. Texts with no words are dropped."""
    return unpack_doc_struct(
        sort_in_training_order(build_timed_mix(docs, word_count()))
    )


def _with_position(docs: DataFrame) -> DataFrame:
    """Add the stored row order as a ``position`` column, since Spark does not guarantee file read order."""
    try:
        docs.metadataColumn("_metadata")
    except AnalysisException:
        return docs.withColumn("position", F.lit(None).cast("long"))
    return unpack_doc_struct(
        with_file_order_row_number(
            docs.select(pack_doc_struct(docs.columns)), "position"
        ),
        "position",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the SHA-256 digest of the decoded text.

    ``position`` is the row's 1-based training order, or null if ``docs`` is not file-backed. Null text produces
    no tokens. The added columns overwrite existing columns with the same names.
    """
    encoded_df = bpe.encode_and_decode(
        _with_position(docs), tokenizer_path(WORD_TOKENIZER)
    )
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates_stage),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and then deleting the stage's scratch data."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
