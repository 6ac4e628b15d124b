import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from oddspend.llm import queries
from oddspend.llm.decision_lists import first_matching_rule, learn_rules
from oddspend.llm.quality import (
    with_quality_verdicts,
    filter_by_quality,
    learn_quality_rules,
)
from oddspend.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    create_docs_df,
    create_docs_table,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import data_dir, physical_plan, write_table, read_arrow


def reference_quality_stats(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def test_quality_stats_match_reference(spark, corpus_dir, corpus, tmp_path):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "é\t",
        "#| ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x1c",
        "x y z w v u t s ",
    ]
    rows = (
        corpus
        + [(1000 + i, "".join(rng.choices(fragments, k=i % 50))) for i in range(300)]
        + [(5000, None)]
    )
    write_table(tmp_path, "labels", read_arrow(corpus_dir, "labels"))
    actual = queries.quality_verdicts(
        spark, write_table(tmp_path, "documents", create_docs_table(rows))
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_quality_stats(text or "")) for doc_id, text in rows
    )
    assert all(
        row.kept == (row.rejected_by is None) and not (row.kept and row.base_failed)
        for row in actual
    )


def test_recovers_known_decision_list_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    rules = learn_rules(
        {name: column[:4000] for name, column in features.items()}, noisy_labels[:4000]
    )
    holdout_df = spark.createDataFrame(pa.table(features).slice(4000))
    reasons = (
        holdout_df.select(
            first_matching_rule(rules, {name: F.col(name) for name in features})
        )
        .toArrow()[0]
        .to_pylist()
    )
    assert (
        np.mean([reason is not None for reason in reasons] == true_labels[4000:]) > 0.98
        and len(rules) < 8
    )
    rule_masks = [(str(rule), rule.holds(features)[4000:]) for rule in rules]
    assert reasons == [
        next((name for name, mask in rule_masks if mask[i]), None) for i in range(2000)
    ]


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("ab", rng.random((2, 2000))))
    for labels in (rng.random(2000) < 0.2, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_rules(features, labels) == ()


def test_learned_rules_are_accurate_on_unseen_documents(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id < 5000"), max_labelled=1500
    )
    assert rules == learn_quality_rules(
        docs_df.repartition(5), labels_df.where("doc_id < 5000"), max_labelled=1500
    )
    verdicts_df = with_quality_verdicts(docs_df, rules)
    assert "Exchange" not in physical_plan(verdicts_df)
    holdout_df = (
        verdicts_df.join(labels_df.where("doc_id >= 5000"), "doc_id")
        .where("NOT base_failed")
        .select("kept", "quality")
    )
    pass_rate = holdout_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.99


def test_preserves_passing_rows_and_ignores_invalid_labels(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    edge_case_labels = [(-5, 0), (-5, 1), (None, 0), (-4, None), (-6, 1), (9, 0)]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, quality int")
    assert (
        learn_quality_rules(docs_df, labels_df)
        == learn_quality_rules(docs_df.limit(0), labels_df)
        == ()
    )
    passing_rows = filter_by_quality(docs_df).collect()
    assert Counter(row[:3] for row in passing_rows) == Counter(
        row for row in EDGE_CASE_ROWS if not reference_quality_stats(row[1] or "")[-1]
    )
    assert (
        all(map(preserves_conflicting_columns, passing_rows))
        and with_quality_verdicts(docs_df.limit(0)).collect() == []
    )
