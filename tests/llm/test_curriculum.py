from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oddspend.llm import queries
from oddspend.llm.columns import unpack_doc_struct
from oddspend.llm.curriculum import assign_times, sort_in_training_order
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    create_docs_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_arrow, override_conf

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(source_sizes: dict) -> dict:
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(source_sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(source_sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix_approximates_targets(spark, corpus_dir):
    rows = read_arrow(corpus_dir, "documents").to_pylist()
    expected_doc_sizes = Counter(
        (row["doc_id"], row["source"], len(WORD_PATTERN.findall(row["text"] or "")))
        for row in rows
    )
    mix = queries.source_mix(spark, corpus_dir).collect()
    assert (
        Counter((row.doc_id, row.source, row.size) for row in mix) == expected_doc_sizes
    )
    rows_by_source = {
        source: [row for row in mix if row.source == source]
        for _, source, _ in expected_doc_sizes
    }
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    positions = {
        position
        for row in mix
        if row.taken
        for position in (row.first_position, row.last_position)
    }
    assert positions == set(
        range(1, 1 + sum(row.taken // row.size for row in mix if row.size))
    )


def test_source_mix_is_independent_of_partitioning(spark, small_dir):
    expected = sorted(queries.source_mix(spark, small_dir).collect())
    partition_conf = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, partition_conf):
        assert sorted(queries.source_mix(spark, small_dir).collect()) == expected


def test_training_order_follows_schedules(spark):
    source = "array('early', 'late', 'middle', 'unlisted')[id % 4] AS source"
    docs_df = spark.range(9000).selectExpr("id AS doc_id", source)
    schedules = {
        "early": [2.0, 0.0],
        "late": [0.0, 0.0, 1.0, 3.0],
        "middle": [0.0, 2.0, 0.0],
    }
    schedules_df = spark.createDataFrame(list(schedules.items()), SCHEDULE_SCHEMA)
    ordered_df = sort_in_training_order(
        assign_times(docs_df, F.expr("1 + doc_id % 7"), schedules_df, budget_share=0.5)
    )
    assert "rangepartitioning(time" in physical_plan(ordered_df)
    samples_pdf = ordered_df.select("doc.source", "size", "time").toPandas()
    assert samples_pdf.time.is_monotonic_increasing and set(samples_pdf.source) == set(
        schedules
    )

    times = np.linspace(0, 1, 10_001)
    cumulative_weights = {
        name: np.interp(times, np.linspace(0, 1, len(weights)), weights).cumsum()
        for name, weights in schedules.items()
    }
    words_per_unit_weight = samples_pdf["size"].sum() / sum(
        curve[-1] for curve in cumulative_weights.values()
    )
    for source, source_pdf in samples_pdf.groupby("source"):
        for step in range(0, len(times), 1000):
            cumulative_words = source_pdf["size"][source_pdf.time <= times[step]].sum()
            assert cumulative_words == pytest.approx(
                cumulative_weights[source][step] * words_per_unit_weight, abs=10
            )


def test_preserves_columns_and_uses_max_epochs_when_budget_exceeds_caps(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    schedules_df = docs_df.select("source", F.lit([1, 1]).alias("schedule"))
    timed_df = assign_times(
        docs_df, F.length("text"), schedules_df, budget_share=9, max_epochs=3
    )
    mix = unpack_doc_struct(sort_in_training_order(timed_df)).collect()
    assert Counter(row[:3] for row in mix) == Counter(
        row for row in 3 * EDGE_CASE_ROWS if row[1]
    )
    assert all(map(preserves_conflicting_columns, mix))
    assert queries.build_timed_mix(docs_df.limit(0), F.length("text")).collect() == []


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="none of them negative"):
        assign_times(
            create_docs_df(spark, [(1, "x", "a")]),
            F.lit(1),
            spark.createDataFrame([("a", [1.0, -1.0])], SCHEDULE_SCHEMA),
        )
