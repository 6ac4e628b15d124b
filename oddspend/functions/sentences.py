"""Expressions that rank a row's feature attributions and format them as a readable explanation.

They operate on *entries*: an array of ``struct<feature, value, attribution, family>``, where
``family`` is the source categorical column of a one-hot indicator and null for other features.

Attributions explain the isolation path length, so a feature that "decreased the anomaly
score" actually made the transaction more anomalous.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.text import humanize, format_two_decimals
from oddspend.schema import NUMERIC_FEATURES

DEFAULT_NUM_REASONS = 3

# Report templates. Format arguments are 1: feature name or category, 2: direction, 3: value.
EXPLANATION_PREFIX = "This transaction was flagged as anomalous because: "
INDICATOR_TEMPLATES = {
    "location": "the transaction occurred in %1$s, which %2$s the anomaly score",
    "most_common_location": "the user typically transacts in %1$s, which %2$s the score",
    "txn_type": "the transaction was a %1$s, which %2$s the score",
    "device": "the device used was %1$s, which %2$s the anomaly score",
}
DEFAULT_TEMPLATE = "%1$s = %3$s %2$s the anomaly score"
EXPLORATORY_TEMPLATES = {
    family: template
    for family, template in INDICATOR_TEMPLATES.items()
    if family != "device"
}

# Group 1 captures the family from an indicator name. The pattern behaves identically in Python and Spark.
INDICATOR_NAME_PATTERN = rf"^(?!(?:{'|'.join(NUMERIC_FEATURES)})(?![\s\S]))({'|'.join(INDICATOR_TEMPLATES)})_"


def entries_from_lists(
    names: Column | str, values: Column | str, attributions: Column | str
) -> Column:
    """Zip three parallel arrays into entries, identifying indicators by feature name."""

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(
            name.alias("feature"),
            F.get(values, index).alias("value"),
            F.get(attributions, index).alias("attribution"),
            F.get(
                F.regexp_extract_all(name, F.lit(INDICATOR_NAME_PATTERN), 1), 0
            ).alias("family"),
        )

    return F.transform(names, build_entry)


def sort_by_abs_attribution(entries: Column) -> Column:
    """Sort entries by descending absolute attribution. The sort is stable."""
    keyed_entries = F.transform(
        entries,
        lambda entry, index: F.struct(
            -F.abs(entry.attribution), index, entry.alias("entry")
        ),
    )
    return F.sort_array(keyed_entries).entry


def select_top_entries(ranked: Column, top_n: Column) -> Column:
    """Return the first ``top_n`` (minimum 1) ranked entries, skipping inactive one-hot indicators."""
    active_entries = F.filter(
        ranked,
        lambda entry: F.isnull(entry.family) | (F.nanvl(entry.value, F.lit(0.0)) != 0),
    )
    return F.slice(
        active_entries, 1, F.least(F.greatest(top_n, F.lit(1)), F.size(ranked))
    )


def _format_reason(entry: Column, templates: Mapping[str, str]) -> Column:
    feature, family = entry.feature, entry.family
    direction = F.when(entry.attribution > 0, "increased").otherwise("decreased")
    default_reason = F.format_string(
        DEFAULT_TEMPLATE, humanize(feature), direction, format_two_decimals(entry.value)
    )
    if not templates:
        return default_reason
    template = F.try_element_at(
        F.create_map(*(F.lit(text) for pair in templates.items() for text in pair)),
        family,
    )
    category = humanize(F.substr(feature, F.length(family) + 2))
    return F.coalesce(F.printf(template, category, direction), default_reason)


def _join_reasons(reasons: Column) -> Column:
    return F.concat(F.lit(EXPLANATION_PREFIX), F.array_join(reasons, "; "), F.lit("."))


def format_explanation(ranked: Column, top_n: Column) -> Column:
    """Format the report explanation. If all entries are inactive indicators, use the top one with the default template."""
    top_entries = select_top_entries(ranked, top_n)
    reasons = F.transform(
        top_entries, lambda entry: _format_reason(entry, INDICATOR_TEMPLATES)
    )
    return _join_reasons(
        F.when(F.size(top_entries) > 0, reasons).otherwise(
            F.array(_format_reason(F.get(ranked, 0), {}))
        )
    )


def format_exploratory_explanation(ranked: Column, top_n: Column) -> Column:
    """Format an explanation for exploratory analysis from the top entries, including inactive indicators."""
    top_entries = F.slice(
        ranked, 1, F.least(F.greatest(top_n, F.lit(0)), F.size(ranked))
    )
    return _join_reasons(
        F.transform(
            top_entries, lambda entry: _format_reason(entry, EXPLORATORY_TEMPLATES)
        )
    )
