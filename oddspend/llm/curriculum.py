"""Mix data sources using weights that vary over the course of training.

A source's schedule lists its weights at evenly spaced times from the start of training (0) to the end (1), with
linear interpolation in between. Its integral determines the source's share of the budget. Each source's documents
are shuffled deterministically, and each is scheduled at the time when the source's cumulative demand reaches the
document's midpoint. Sorting all documents by that time interleaves the sources according to their schedules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspend.llm.columns import pack_doc_struct
from oddspend.operators.joins import lookup_join
from oddspend.operators.ordering import with_row_number
from oddspend.runtime import materialize, get_shuffle_partitions

# Cumulative area under a schedule at each of its points (trapezoidal rule with unit spacing).
_CUMULATIVE_AREAS_SQL = """aggregate(
    sequence(1, size(schedule) - 1), array(0D),
    (areas, i) -> array_append(areas, element_at(areas, -1) + (schedule[i - 1] + schedule[i]) / 2))"""
_SORT_COLUMNS = ("time", "doc.source", "doc.doc_id")


def _source_sort_key() -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``(source, schedule)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = with_row_number(
        docs.select("source", _source_sort_key()).distinct(),
        ["source_key"],
        "rank",
        start=0,
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    return ranked.select(
        "source", schedules[F.col("rank") % len(cycle)].alias("schedule")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    budget_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * budget_per_weight > cap
        total_size, num_capped, capped_budget, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * budget_per_weight)
            )
        budget_per_weight = max(
            budget_per_weight,
            (budget_share * total_size - (capped_budget or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _plan_sources(
    slices: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    is_valid = F.expr("size(schedule) > 1 AND forall(schedule, weight -> weight >= 0)")
    validated_schedule = F.when(
        is_valid, F.col("schedule").cast("array<double>")
    ).otherwise(
        F.raise_error("A schedule needs two or more weights, none of them negative")
    )
    source_schedules = schedules.groupBy(_source_sort_key()).agg(
        F.max(validated_schedule).alias("schedule")
    )
    source_sizes = slices.groupBy("source_key").agg(
        F.sum("slice_size").alias("source_size")
    )
    sources = source_sizes.join(source_schedules, "source_key", "left").withColumn(
        "areas", F.expr(_CUMULATIVE_AREAS_SQL)
    )
    weighted = sources.withColumn(
        "weight", F.expr("coalesce(element_at(areas, -1) / (size(schedule) - 1), 0)")
    )
    return _with_targets(materialize(weighted), budget_share, max_epochs)


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the time at which cumulative demand, a piecewise quadratic ending at ``target``, reaches ``demand``."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    area = demand / F.col("target") * F.element_at(areas, -1)
    segment = (
        F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1
    )
    remaining_area = area - areas[segment]
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    weight_at_time = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (segment + 2 * remaining_area / (start_weight + weight_at_time)) / (
        F.size(schedule) - 1
    )


def assign_times(
    docs: DataFrame,
    size: Column,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc, size, source_size, target, times`` for each row of ``docs``; ``doc`` is the input row as a struct.

    ``size`` is the document length in words or tokens. A budget of ``budget_share`` times the corpus size is
    allocated across sources according to ``schedules (source, schedule)``. Each source is capped at ``max_epochs``
    times its own size, and a capped source's schedule is scaled down. ``times`` has one entry per use of the
    document. Documents are never split, so a source misses its ``target`` by at most half a document.

    A null source is treated like any other. Sources without a schedule and documents whose size is null or 0 are
    never sampled. IDs may be null or duplicated, and duplicate rows count separately. The result depends only on
    the rows and ``seed``, except that rows with the same source, ID and size may swap times.
    """
    # A slice is a hash range, so that even the largest source's running total is computed across many tasks.
    slice_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    doc_size = F.coalesce(size.cast("long"), F.lit(0)).alias("size")
    keyed_docs = docs.select(
        pack_doc_struct(docs.columns), _source_sort_key(), "doc_id", doc_size
    )
    keyed_docs = keyed_docs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "size")
    )
    keyed_docs = keyed_docs.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    slices = materialize(
        keyed_docs.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources = _plan_sources(slices, schedules, budget_share, max_epochs)

    slice_start = F.sum("slice_size").over(
        Window.partitionBy("source_key").orderBy("slice")
    ) - F.col("slice_size")
    slice_offsets = slices.select(
        "source_key", "slice", slice_start.alias("slice_start")
    ).join(sources, "source_key")
    slice_window = Window.partitionBy("source_key", "slice").orderBy(
        "draw", "doc_id", "size"
    )
    cumulative_size = F.col("slice_start") + F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = lookup_join(
        keyed_docs, slice_offsets, ["source_key", "slice"], ["draw"]
    ).withColumn("middle", cumulative_size - F.col("size") / 2)

    demands = F.expr(
        f"""filter(transform(sequence(0, {math.ceil(max_epochs)}), epoch -> epoch * source_size + middle),
                   demand -> size > 0 AND demand <= target)"""
    )
    return with_midpoints.select(
        "doc",
        "size",
        "source_size",
        "target",
        F.transform(demands, _invert_cumulative_demand).alias("times"),
    )


def _explode_epochs(scheduled_docs: DataFrame) -> DataFrame:
    return scheduled_docs.select(
        "*", F.posexplode("times").alias("epoch", "time")
    ).drop("times")


def sort_in_training_order(scheduled_docs: DataFrame) -> DataFrame:
    """Explode ``assign_times`` output into one row per document use, with ``epoch`` and ``time``, sorted by time.

    The result is range-partitioned, so reading the written files in name order yields the training order.
    """
    return _explode_epochs(scheduled_docs).orderBy(*_SORT_COLUMNS)


def with_training_positions(scheduled_docs: DataFrame) -> DataFrame:
    """Return the rows of ``sort_in_training_order`` with a 1-based ``position``, for readers that do not preserve order."""
    return with_row_number(_explode_epochs(scheduled_docs), _SORT_COLUMNS, "position")
