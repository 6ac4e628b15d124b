"""Detect licence statements with ordered signature rules. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import string_literal
from oddspend.llm.columns import ascii_lower, text_or_empty
from oddspend.llm.license_signatures import SIGNATURES, Signature
from oddspend.llm.spans import explode_match_spans, find_matches, with_proximity_flag
from oddspend.runtime import materialize

# Words are runs of anything but these: the ASCII characters that are neither letters nor digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BIN_WIDTH_WORDS = 64


def _string_array_literal(values: Sequence[str]) -> str:
    return f"array({', '.join(map(string_literal, values))})"


def _rules_by_keyword(signatures: Sequence[Signature]) -> Column:
    """A constant map from a word to the rules that have it as their first keyword."""
    rules: dict[str, list[str]] = {
        keyword: [] for signature in signatures for keyword in signature.keywords
    }
    for rank, signature in enumerate(signatures):
        pattern = string_literal(f" (?:{signature.pattern})(?= )")
        rule = f"named_struct('rank', {rank}, 'keywords', {_string_array_literal(signature.keywords)}, 'pattern', {pattern})"
        rules[signature.keywords[0]].append(rule)
    return F.expr(
        f"map({', '.join(f'{string_literal(word)}, array({", ".join(own)})' for word, own in rules.items())})"
    )


def _word_count(spaced: Column) -> Column:
    return F.octet_length(spaced) - F.octet_length(
        F.replace(spaced, F.lit(" "), F.lit(""))
    )


def _match_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Run on each text the rules whose keywords are all among its words. Most texts run none."""
    rules = _rules_by_keyword(signatures)
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[^{_SEPARATORS}]+"), 0)
    split = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "words", words
    )
    screened = split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.array_intersect("words", F.map_keys(rules)).alias("present"),
    )
    opened = F.filter(
        F.flatten(F.transform("present", lambda word: rules[word])),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains("present", word)
        ),
    )
    padded = F.concat(F.lit(" "), ascii_lower(F.col("text")), F.lit(" "))
    spaced = F.when(
        F.size("rules") > 0, F.regexp_replace(padded, f"[{_SEPARATORS}]+", " ")
    )
    searches = F.transform(
        "rules",
        lambda rule: F.struct(
            rule["rank"].alias("rank"),
            find_matches(F.col("spaced"), rule["pattern"], _word_count).alias(
                "matches"
            ),
        ),
    )
    gated = screened.withColumn("rules", opened).withColumn("spaced", spaced)
    return gated.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_words",
        searches.alias("searches"),
    )


def find_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """``doc_id, n_words, detections, labels, score`` for every row of ``docs``.

    ``detections`` lists ``(start, end, rank, label, confidence, suppressed)`` by position, in words from 0 with
    exclusive ends; ``rank`` is the rule's place in ``signatures``. A detection is suppressed by one of higher
    priority that overlaps it, and by one of the same priority that contains it; on the very same words, the
    earlier rule wins. ``labels`` are the sorted labels of the rest and ``score`` is their best confidence.

    A null or empty text has no words and no labels and scores 0. Rows are scanned one by one, so ids may be
    null or repeat. Other columns are left out.
    """
    searched = materialize(_match_signatures(docs, signatures))
    facts = ", ".join(
        f"named_struct('label', {string_literal(s.label)}, 'priority', {s.priority}, 'confidence', {s.confidence}D)"
        for s in signatures
    )
    found = explode_match_spans(
        searched.selectExpr("row", "inline(searches)"), ["row", "rank"]
    )
    found = found.withColumn("rule", F.expr(f"array({facts})[rank]")).select(
        "row", "start", "end", "rank", "rule.*"
    )
    outranked = F.expr(
        """other.priority > priority OR other.priority = priority AND other.start <= start AND other.end >= end
           AND (other.end - other.start > end - start OR other.rank < rank)"""
    )
    resolved = with_proximity_flag(
        found, ["row"], outranked, "suppressed", reach=0, bin_width=_BIN_WIDTH_WORDS
    )
    by_row = resolved.groupBy("row").agg(
        F.expr(
            "sort_array(collect_list(struct(start, end, rank, label, confidence, suppressed))) AS detections"
        ),
        F.expr(
            "sort_array(collect_set(label) FILTER (WHERE NOT suppressed)) AS labels"
        ),
        F.expr("max(confidence) FILTER (WHERE NOT suppressed) AS score"),
    )
    return searched.join(by_row, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(detections, array()) AS detections",
        "coalesce(labels, array()) AS labels",
        "coalesce(score, 0D) AS score",
    )
