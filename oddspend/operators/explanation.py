"""Add the top reasons and a plain English explanation to flagged rows."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.functions import sentences
from oddspend.operators.attribution import ATTRIBUTIONS_COLUMN, with_attributions
from oddspend.operators.forest import Forest
from oddspend.operators.matrix import CATEGORICAL_ARRAY_COL, NUMERIC_ARRAY_COL
from oddspend.runtime import repartition_if_small

RANKED_COLUMN = "_ranked"

_REJECT_REASON_SQL = """
    CASE WHEN feature_names IS NULL OR feature_values IS NULL OR attributions IS NULL THEN 'missing_list'
         WHEN size(feature_names) != size(feature_values) OR size(feature_names) != size(attributions)
              THEN 'unequal_lengths'
         WHEN size(feature_names) = 0 THEN 'empty_lists'
         WHEN size(array_compact(feature_names)) < size(feature_names) THEN 'null_name'
         WHEN size(array_compact(attributions)) < size(attributions) THEN 'null_attribution' END"""


def get_indicator_source_column(feature_name: str) -> str | None:
    """Infer the source categorical column from a one-hot feature's name, or return None if it does not match."""
    match = re.match(sentences.INDICATOR_NAME_PATTERN, feature_name)
    return match and match[1]


def _struct_array_literal(records: list[dict], fields_ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields_ddl}>>")


def with_ranked_entries(rows: DataFrame, forest: Forest) -> DataFrame:
    """Compute feature attributions and add them as an array of entries, largest absolute attribution first.

    A row's own category gets an entry even if no tree splits on it. Indicator features are identified
    from the layout; they are inferred from feature names only if the input was already one-hot encoded.
    """
    layout = forest.layout
    categorical_specs = [
        {
            "name": name,
            "family": name if name in sentences.INDICATOR_TEMPLATES else None,
            "split_on": values,
        }
        for name, values in zip(layout.categorical, forest.trees.indicators)
    ]
    feature_specs = [
        {
            "name": name,
            "family": None if categorical_specs else get_indicator_source_column(name),
        }
        for name in layout.numeric
    ]
    feature_specs += [
        {
            "name": f"{spec['name']}_{value}",
            "family": spec["family"],
            "slot": slot,
            "category": value,
        }
        for slot, spec in enumerate(categorical_specs)
        for value in spec["split_on"]
    ]
    literal_cols = {
        "_features": _struct_array_literal(
            feature_specs, "name: string, family: string, slot: int, category: string"
        ),
        "_columns": _struct_array_literal(
            categorical_specs, "name: string, family: string, split_on: array<string>"
        ),
    }
    entries = F.expr(f"""
        concat(
            transform(_features, (known, at) -> struct(
                known.name AS feature,
                nvl2(known.slot, double(get({CATEGORICAL_ARRAY_COL}, known.slot) <=> known.category), get({NUMERIC_ARRAY_COL}, at)) AS value,
                {ATTRIBUTIONS_COLUMN}[at] AS attribution,
                known.family AS family)),
            array_compact(transform({CATEGORICAL_ARRAY_COL}, (category, slot) -> if(
                NOT array_contains(_columns[slot].split_on, category),
                struct(
                    concat(_columns[slot].name, '_', category) AS feature,
                    1D AS value,
                    0D AS attribution,
                    _columns[slot].family AS family),
                NULL))))""")
    attributed_df = with_attributions(rows, forest).withColumns(literal_cols)
    return attributed_df.withColumn(
        RANKED_COLUMN, sentences.sort_by_abs_attribution(entries)
    ).drop(*literal_cols)


def with_explanations(
    rows: DataFrame,
    forest: Forest,
    top_n: int = sentences.DEFAULT_NUM_REASONS,
    exploratory: bool = False,
) -> DataFrame:
    """Add ``explanation`` to a batch or streaming DataFrame, based on each row's scaled values and attributions."""
    formatter = (
        sentences.format_exploratory_explanation
        if exploratory
        else sentences.format_explanation
    )
    explained_df = with_ranked_entries(rows, forest).withColumn(
        "explanation", formatter(F.col(RANKED_COLUMN), F.lit(top_n))
    )
    return explained_df.drop(RANKED_COLUMN, ATTRIBUTIONS_COLUMN)


def explode_top_entries(
    ranked_df: DataFrame, top_n: Column, *keep_cols: str
) -> DataFrame:
    """Return one ``(*keep_cols, reason_rank, feature, value, attribution)`` row per reason in an explanation."""
    reasons_df = ranked_df.select(
        *keep_cols,
        F.posexplode(sentences.select_top_entries(F.col(RANKED_COLUMN), top_n)),
    )
    return reasons_df.selectExpr(
        *keep_cols,
        "pos + 1 AS reason_rank",
        "col.feature",
        "col.value",
        "col.attribution",
    )


def validate_requests(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests from external models into valid ones with ranked entries and invalid ones with ``reject_reason``.

    Each output is deduplicated on ``request_id``.
    """
    checked_df = requests_df.withColumn("reject_reason", F.expr(_REJECT_REASON_SQL))
    entries = sentences.entries_from_lists(
        "feature_names", "feature_values", "attributions"
    )
    valid_df, invalid_df = (
        checked_df.filter(f"reject_reason {predicate}").dropDuplicates(["request_id"])
        for predicate in ("IS NULL", "IS NOT NULL")
    )
    ranked_df = repartition_if_small(valid_df, "request_id").select(
        "request_id",
        F.expr(f"coalesce(top_n, {sentences.DEFAULT_NUM_REASONS}) AS top_n"),
        sentences.sort_by_abs_attribution(entries).alias(RANKED_COLUMN),
    )
    return ranked_df, invalid_df
