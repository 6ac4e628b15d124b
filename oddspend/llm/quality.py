"""An interpretable quality filter: two fixed rules, followed by threshold rules learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.columns import pack_doc_struct, unpack_doc_struct
from oddspend.llm.decision_lists import Rule, first_matching_rule, learn_rules
from oddspend.llm.text_statistics import COUNT_COLUMNS, text_counts

# Ratio features available to the rules, as (numerator, denominator) count columns.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words").cast("double")}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000, seed: int = 0
) -> tuple[Rule, ...]:
    """Learn rules that reject documents with ``quality = 0`` in ``labels (doc_id, quality)``.

    Rules are fitted on at most ``max_labelled`` documents, sampled by id hash. Labels containing nulls and documents
    with conflicting labels are ignored. No rules are returned unless there are both good and bad examples.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("max(quality) = 0 AS bad"), F.expr("min(quality) != 0 AS good")
    )
    valid_labels = doc_labels.filter("bad OR good").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        valid_labels.orderBy(sample_key, "doc_id")
        .limit(max_labelled)
        .select("doc_id", "bad")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_counts = labelled_docs.select(
        "doc_id", "bad", text_counts().alias("counts")
    ).select("doc_id", "bad", "counts.*")
    features = _build_feature_columns()
    sample = (
        with_counts.withColumns(features)
        .orderBy(sample_key, "doc_id", *COUNT_COLUMNS)
        .limit(max_labelled)
        .toArrow()
    )
    return learn_rules(
        {name: sample[name].to_numpy() for name in features},
        sample["bad"].to_numpy(),
        seed=seed,
    )


def with_quality_verdicts(
    docs: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``rejected_by`` and ``kept``, replacing any columns with those names.

    ``base_failed`` flags texts that are too short or too repetitive, which includes null and empty texts.
    ``rejected_by`` describes the first matching rule. Rows are evaluated independently, without a shuffle.
    """
    with_counts = docs.select(
        pack_doc_struct(docs.columns), text_counts().alias("counts")
    ).select("doc", "counts.*")
    base_rules = (
        f"n_words < {min_words}",
        f"100 * n_repeat_words > {max_repeat_percent} * n_words",
    )
    base_reason = F.coalesce(*(F.when(F.expr(rule), rule) for rule in base_rules))
    reason = F.coalesce(
        base_reason, first_matching_rule(rules, _build_feature_columns())
    )
    verdicts = with_counts.withColumns(
        {
            "base_failed": base_reason.isNotNull(),
            "rejected_by": reason,
            "kept": reason.isNull(),
        }
    )
    return unpack_doc_struct(
        verdicts, *COUNT_COLUMNS, "base_failed", "rejected_by", "kept"
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that ``with_quality_verdicts`` marks as kept, with their original columns unchanged."""
    return unpack_doc_struct(
        with_quality_verdicts(
            docs.select(pack_doc_struct(docs.columns), "text"), rules
        ).filter("kept")
    )
