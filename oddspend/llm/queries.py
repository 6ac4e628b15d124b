"""Reports that run each corpus operator, with its production settings, on the tables in a data directory.

They read ``documents (doc_id, text, source)``, ``labels (doc_id, quality)`` and ``pages (page_id, url, html)`` and
return one row per input row. Long values are reported as SHA-256 digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspend.llm import bpe, curriculum
from oddspend.llm.columns import text_or_empty
from oddspend.llm.exact_dedup import TextIndex
from oddspend.llm.license_scan import find_licenses
from oddspend.llm.license_signatures import PHRASE_SIGNATURES
from oddspend.llm.near_duplicates import cluster_near_duplicates
from oddspend.llm.pre_tokens import tokenizer_path
from oddspend.llm.quality import with_quality_verdicts, learn_quality_rules
from oddspend.llm.secret_scan import HIGH_CONFIDENCE_KINDS, find_secrets
from oddspend.llm.suffix_dedup import remove_repeated_substrings
from oddspend.llm.text_statistics import word_count
from oddspend.llm.token_counts import count_tokens
from oddspend.llm.url_filters import classify_urls
from oddspend.runtime import materialize
from oddspend.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
URL_RULES = """VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/') AS rules (verdict, host, path)"""
# Decreasing, increasing and mid-run peak schedules, with average weights of 3, 1 and 2 over the whole run.
SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1.5, 2.5, 1.5))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _sha256(column: Column | str, alias: str) -> Column:
    return F.sha2(column, 256).alias(alias)


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, the id kept from its exact-duplicate group and the size of that group."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _sha256(text_or_empty(), "text_sha256")
    )
    return (
        TextIndex.build(docs)
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, either by a direct rule match or through an alias."""
    return classify_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's high-confidence secrets, and all findings as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        _sha256(format_spans(filter_secrets(*HIGH_CONFIDENCE_KINDS)), "base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(
            F.concat_ws(" ", F.col("token_ids").cast("array<string>")), "ids_sha256"
        ),
        _sha256("decoded", "decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count, at a Jaccard similarity of at least 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _n_bytes(),
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions and labels of each document's license phrase matches, and the labels from all signatures."""
    phrases = F.filter(
        "detections", lambda detection: detection["rank"] < len(PHRASE_SIGNATURES)
    )
    return (
        find_licenses(_read_documents(spark, data_dir))
        .withColumn("phrases", phrases)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(phrases)) AS n_base",
            "array_min(phrases.start) AS first_word",
            "array_max(phrases.start) AS last_word",
            "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
            "array_join(array_sort(array_union(phrases.label, labels)), ',') AS labels",
            "score",
        )
    )


def build_timed_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Build the production data mix, with a budget of 1.5 times the corpus size and at most two epochs per source."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.assign_times(
        docs, size, schedules, budget_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, and its first and last position in training order."""
    row_id = F.monotonically_increasing_id()
    word_counts = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("words"), row_id.alias("row")
    )
    timed_mix = materialize(build_timed_mix(materialize(word_counts), F.col("words")))
    usage = (
        curriculum.with_training_positions(timed_mix)
        .groupBy("doc.row")
        .agg(
            F.sum("size").alias("taken"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    return timed_mix.join(usage, F.col("doc.row") == F.col("row"), "left").selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "doc.source",
        "first AS first_position",
        "last AS last_position",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, whether it is kept, and any fixed or learned rule that rejects it."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    verdicts = with_quality_verdicts(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )
