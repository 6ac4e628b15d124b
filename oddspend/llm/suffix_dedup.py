"""Remove every repeated substring of a minimum length from a corpus, using a distributed merge sort of its suffixes.

Each task sorts the anchored suffixes of its texts into runs and range-partitions them at sampled splitters. The
segments are shuffled in front-coded form, and the task that owns a range merges them with a loser tree, which also
yields the longest common prefixes that identify repeats. If the number of ranges exceeds the maximum fan-out, the
sort uses several shuffle levels (Kurpicz et al., "Scalable Distributed String Sorting", 2024).
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from oddspend.llm.blocks import (
    to_binary_array,
    iter_blocks,
    lengths_to_offsets,
    apply_block_udf,
    to_byte_buffer,
)
from oddspend.llm.columns import (
    TEXT_KEY_COLUMNS,
    pack_doc_struct,
    text_key_exprs,
    unpack_doc_struct,
    text_or_empty,
)
from oddspend.llm.suffix_anchors import GRAM_SLOTS, AnchorSelector
from oddspend.llm.suffix_runs import SortedRun, merge
from oddspend.operators.joins import lookup_join
from oddspend.operators.ordering import with_row_number
from oddspend.operators.sampling import sampling_hash, is_sampled
from oddspend.runtime import (
    materialize,
    materialize_with_count,
    scratch_scope,
    ship_package,
    get_shuffle_partitions,
)
from oddspend.session import MAX_STAGE_TASKS

# The sample is only used for load balancing and does not affect the result.
_SAMPLE_FRACTION = 1 / 256
_MIN_SAMPLE_BYTES = 1 << 20
_MIN_FREQUENT_GRAM_COUNT = 16
_RUN_SEGMENT_SCHEMA = "task int, piece binary"
_SPAN_COLUMNS = [*TEXT_KEY_COLUMNS, "start", "end"]


def _find_frequent_slots(sample_df: DataFrame, length: int) -> np.ndarray:
    """Return the hash slots of the sample's most frequent n-grams, capped at one eighth of all slots."""
    selector = AnchorSelector(length, np.empty(0, np.int32))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            grams, counts = np.unique(
                selector.gram_hashes(to_byte_buffer(block["text"])[0]),
                return_counts=True,
            )
            yield pa.record_batch({"gram": grams.astype(np.int64), "seen": counts})

    counts_df = (
        sample_df.mapInArrow(count_grams, "gram long, seen long")
        .groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
    )
    frequent_df = counts_df.filter(F.col("seen") >= _MIN_FREQUENT_GRAM_COUNT)
    frequent_df = materialize(
        frequent_df.selectExpr(
            f"int(gram % {GRAM_SLOTS}) AS slot", "int(log2(seen)) AS magnitude"
        )
    )
    histogram = sorted(frequent_df.groupBy("magnitude").count().collect(), reverse=True)
    num_buckets = int(
        np.searchsorted(np.cumsum([size for _, size in histogram]), GRAM_SLOTS // 8)
    )
    selected_df = frequent_df.filter(
        F.col("magnitude").isin([magnitude for magnitude, _ in histogram[:num_buckets]])
    )
    return selected_df.toArrow()["slot"].to_numpy()


def _compute_range_bounds(
    sample_df: DataFrame, selector: AnchorSelector, num_ranges: int
) -> DataFrame:
    """Return ``(range, splitter)``, the lower bound of each range but the first. No n-gram is split across ranges."""

    def extract_anchor_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries, _ in selector.entries(batches):
            grams = [suffix[: selector.gram] for suffix, _ in dict.fromkeys(entries)]
            yield pa.record_batch({"splitter": pa.array(grams, pa.binary())})

    grams_df, num_grams = materialize_with_count(
        sample_df.mapInArrow(extract_anchor_grams, "splitter binary")
    )
    ranked_df = with_row_number(grams_df, ["splitter"], "position", start=0)
    current_range, next_range = (
        f"(position + {step}) * {num_ranges} div {max(num_grams, 1)}" for step in (0, 1)
    )
    boundaries_df = ranked_df.filter(f"{current_range} < {next_range}")
    return materialize(
        boundaries_df.selectExpr(
            f"explode(sequence({current_range} + 1, {next_range})) AS range", "splitter"
        )
    )


def _cut(
    run: SortedRun, splitters: list[bytes], first_task: int, tasks_per_partition: int
) -> pa.RecordBatch:
    """Range-partition a run at the splitters, and assign each segment to one of its partition's tasks."""
    bounds = [
        0,
        *(bisect_left(run.suffixes, splitter) for splitter in splitters),
        len(run.suffixes),
    ]
    segments = {
        partition: run.front_coded(start, end)
        for partition, (start, end) in enumerate(pairwise(bounds))
        if start < end
    }
    task_ids = [
        first_task
        + partition * tasks_per_partition
        + zlib.crc32(segment) % tasks_per_partition
        for partition, segment in segments.items()
    ]
    return pa.record_batch(
        {"task": pa.array(task_ids, pa.int32()), "piece": list(segments.values())}
    )


def _merged(segments: pa.Table) -> SortedRun:
    # Segments arrive in arbitrary order. Sort them so that a retried task partitions its run exactly as before.
    return merge(
        [
            SortedRun.decoded(segment)
            for segment in sorted(segments["piece"].to_pylist())
        ]
    )


def _group_by_task(df: DataFrame, num_tasks: int) -> GroupedData:
    """Group by task, assigning tasks to partitions round-robin to avoid the collisions of hash partitioning."""
    return df.repartitionById(
        min(num_tasks, MAX_STAGE_TASKS.of(df.sparkSession)), "task"
    ).groupBy("task")


def _merge_and_repartition(
    segments_df: DataFrame,
    splitters_df: DataFrame,
    num_ranges: int,
    ranges_per_partition: int,
    fan_out: int,
) -> DataFrame:
    """Merge each task's segments and split the result into ``fan_out`` subpartitions for the next shuffle level."""
    ranges_per_subpartition = ranges_per_partition // fan_out
    inner_splitters_df = splitters_df.filter(
        f"range % {ranges_per_subpartition} = 0 AND range % {ranges_per_partition} != 0"
    )
    first_range = F.expr(f"int(range - range % {ranges_per_partition}) AS first")
    partition_splitters_df = inner_splitters_df.groupBy(first_range).agg(
        F.collect_list("splitter").alias("inner")
    )
    task_splitters_df = partition_splitters_df.selectExpr(
        f"explode(sequence(first, first + {ranges_per_partition - 1})) AS task", "inner"
    )

    def merge_and_split(segments: pa.Table, task_splitters: pa.Table) -> pa.Table:
        if not len(segments):
            return segments
        task_id = segments["task"][0].as_py()
        splitters = sorted(
            task_splitters["inner"].combine_chunks().flatten().to_pylist()
        )
        return pa.table(
            _cut(
                _merged(segments).without_twins(),
                splitters,
                task_id - task_id % ranges_per_partition,
                ranges_per_subpartition,
            )
        )

    return (
        _group_by_task(segments_df, num_ranges)
        .cogroup(_group_by_task(task_splitters_df, num_ranges))
        .applyInArrow(merge_and_split, _RUN_SEGMENT_SCHEMA)
    )


@dataclass(frozen=True)
class SuffixSort:
    """Distributed suffix sort. A task sorts or merges the suffixes of about ``task_bytes`` of text at a time, and
    splits a run into at most ``max_fan_out`` segments. Neither setting affects the result.

    Even segments of five suffixes compress only about 25% worse than long ones, which is far cheaper than another
    shuffle. The defaults therefore sort 64 GB of text in one shuffle and 512 TB in two.
    """

    task_bytes: int = 8 << 20
    max_fan_out: int = 8192

    def exchanges(self, text_bytes: int, min_ranges: int = 1) -> tuple[int, int]:
        """Return the number of shuffle levels needed to sort ``text_bytes`` of text, and the fan-out per level."""
        num_ranges = max(
            math.ceil(text_bytes / self.task_bytes), min(min_ranges, self.max_fan_out)
        )
        num_levels = max(1, math.ceil(math.log(num_ranges, self.max_fan_out)))
        return num_levels, math.ceil(num_ranges ** (1 / num_levels))

    def repeated_spans(self, texts: DataFrame, length: int) -> DataFrame:
        """Return possibly overlapping spans that cover exactly the repeated windows of ``length`` bytes."""
        texts = texts.filter(F.octet_length("text") >= length)
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_levels, fan_out = self.exchanges(
            total_bytes, get_shuffle_partitions(texts.sparkSession)
        )
        num_ranges = fan_out**num_levels
        ranges_per_partition = fan_out ** (num_levels - 1)

        sample_bytes = max(_MIN_SAMPLE_BYTES, total_bytes * _SAMPLE_FRACTION)
        sample_df = materialize(
            texts.filter(
                is_sampled(
                    sampling_hash(TEXT_KEY_COLUMNS, "splitters"),
                    sample_bytes,
                    total_bytes,
                )
            )
        )
        selector = AnchorSelector(length, _find_frequent_slots(sample_df, length))
        splitters_df = _compute_range_bounds(sample_df, selector, num_ranges).filter(
            f"range < {num_ranges}"
        )
        top_level_splitters = sorted(
            bytes(row.splitter)
            for row in splitters_df.filter(
                f"range % {ranges_per_partition} = 0"
            ).collect()
        )
        entries_per_run = 2 * self.task_bytes // max(length, 256)

        def sort_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in selector.sorted_runs(batches, entries_per_run):
                yield _cut(run, top_level_splitters, 0, ranges_per_partition)

        def merge_and_find_repeats(segments: pa.Table) -> pa.Table:
            return pa.table(
                list(selector.repeated_spans(_merged(segments)).T), _SPAN_COLUMNS
            )

        # A deterministic row order ensures that a retried task produces the same runs.
        segments_df = texts.sortWithinPartitions(*TEXT_KEY_COLUMNS).mapInArrow(
            sort_and_split, _RUN_SEGMENT_SCHEMA
        )
        for level in range(num_levels - 1, 0, -1):
            segments_df = _merge_and_repartition(
                segments_df, splitters_df, num_ranges, fan_out**level, fan_out
            )
        return _group_by_task(segments_df, num_ranges).applyInArrow(
            merge_and_find_repeats, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*TEXT_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn("opens", F.col("start") > previous_max_end)
    numbered_df = flagged_df.withColumn("span", F.count_if("opens").over(window))
    merged_df = numbered_df.groupBy(*TEXT_KEY_COLUMNS, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS removed")
    )


def _remove_spans(block: pa.RecordBatch) -> pa.Array:
    data, offsets = to_byte_buffer(block["text"])
    spans = block["removed"].flatten()
    text_starts = offsets[block["removed"].value_parent_indices().to_numpy()]
    starts, ends = (
        spans.field(name).to_numpy() + text_starts for name in ("start", "end")
    )
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets
        - lengths_to_offsets(ends - starts)[block["removed"].offsets.to_numpy()],
    )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, sort: SuffixSort = SuffixSort()
) -> DataFrame:
    """Add or replace ``removed``, the maximal removed ``(start, end)`` spans, and ``kept_bytes``, the remaining bytes.

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``length`` bytes that also occurs
    elsewhere, in the same or another text. All occurrences are removed, including overlapping ones, and substrings
    never cross text boundaries. A span can end inside a multi-byte character, so ``kept_bytes`` is binary.

    A null text is treated as empty, a text shorter than ``length`` is unchanged, and duplicate rows count as repeats
    of each other. Ids may be null or duplicated, and all other columns are preserved.
    """
    if length < 2:
        raise ValueError("A repeat must be at least two bytes long")
    ship_package(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as keep:
        repeats_df = sort.repeated_spans(
            docs.select(*text_key_exprs(), text_or_empty().alias("text")), length
        )
        spans_df = keep(_merge_overlapping_spans(repeats_df))
    joined_df = lookup_join(
        docs.select(pack_doc_struct(docs.columns), *text_key_exprs()),
        spans_df,
        TEXT_KEY_COLUMNS,
        TEXT_KEY_COLUMNS,
    )
    joined_df = joined_df.selectExpr(
        "doc", "doc.text", "coalesce(removed, array()) AS removed"
    )
    kept_bytes = apply_block_udf(
        _remove_spans, "binary", {"text": text_or_empty(), "removed": F.col("removed")}
    )
    return unpack_doc_struct(
        joined_df.withColumn("kept_bytes", kept_bytes), "removed", "kept_bytes"
    )
