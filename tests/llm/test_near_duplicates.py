import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from oddspend.llm import queries
from oddspend.llm.chosen_path import ChosenPathSearch
from oddspend.llm.link_counts import LinkCounter
from oddspend.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from oddspend.llm.shingles import compute_shingle_hashes, compute_minhash_sketches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str) -> set[tuple]:
    words = WORD_PATTERN.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def reference_duplicate_classes(rows: list[tuple]) -> Counter:
    """Compute ``(doc_id, class_id, n_links, class_size)`` for each row by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            link_counts.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    class_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (rows[i][0], class_ids[i], link_counts[i], len(cluster))
        for i, cluster in enumerate(clusters)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_changes):
        words[i] = f"changed{seed}"
    return " ".join(words)


def test_report_matches_all_pairs_comparison(spark, corpus_dir, corpus):
    actual = queries.near_duplicate_classes(spark, corpus_dir).collect()
    assert Counter(row[:4] for row in actual) == reference_duplicate_classes(corpus)
    assert sum(row.class_size for row in actual if row.kept) == len(corpus)
    assert all(row.doc_id == row.class_id for row in actual if row.kept)


def test_handles_large_clusters_chains_and_shared_boilerplate(spark):
    base_text = generate_text(150, 0)
    chain_words = generate_text(900, 1).split()
    texts = [mutate_text(base_text, 1 + i % 3 * (i % 2), i) for i in range(240)] + [
        base_text
    ] * 20
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)]
    texts += [
        f"{generate_text(40, 2)} {generate_text(60, 1000 + i)}" for i in range(200)
    ]
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, rows),
        ChosenPathSearch(small_bucket=48),
        block_shingles=20_000,
    )
    assert Counter(
        row[:4] for row in clusters_df.collect()
    ) == reference_duplicate_classes(rows)


def generate_version_chain(count: int, seed: int) -> list[str]:
    """Generate sliding-window versions of a text, where only adjacent versions are near-duplicates."""
    words = generate_text(8 * count + 92, seed).split()
    return [" ".join(words[start : start + 100]) for start in range(0, 8 * count, 8)]


def test_finds_all_links_in_component_spanning_many_blocks(spark):
    chain = generate_version_chain(150, 1)
    texts = (
        chain
        + [mutate_text(chain[0], 1 + i % 3, i) for i in range(150)]
        + [chain[0]] * 5
    )
    texts += [f"{chain[-1]} {generate_text(8 + i % 20, 1000 + i)}" for i in range(80)]
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, rows), block_shingles=3000
    )
    assert Counter(
        row[:4] for row in clusters_df.collect()
    ) == reference_duplicate_classes(rows)


def test_versioned_and_templated_docs_route_only_to_neighbour_blocks(spark):
    texts = generate_version_chain(300, 501) + [
        f"{generate_text(100, 502)} {generate_text(30, 1000 + i)}" for i in range(300)
    ]
    texts += generate_threshold_pairs(50)
    block_exprs = (
        "0 AS component",
        "doc_id AS node",
        "doc_id % 100 AS block",
        "100L AS reach",
    )
    assigned_df = create_docs_df(spark, enumerate(texts)).selectExpr(
        *block_exprs, "text"
    )
    routes = set(LinkCounter(Fraction(4, 5), 5, 3000).routes(assigned_df).collect())
    for node in (*range(299), *range(600, 700, 2)):
        assert {(node, (node + 1) % 100), (node + 1, node % 100)} <= routes
    routes_per_node = Counter(node for node, _ in routes)
    assert max(routes_per_node.values()) < 25 and not routes_per_node.keys() & range(
        300, 600
    )


def generate_threshold_pairs(count: int) -> list[str]:
    """Generate pairs of texts that share 40 of their 50 distinct shingles (Jaccard similarity 0.8)."""
    sources = (generate_text(54, seed).split() for seed in range(count))
    return [" ".join(part) for words in sources for part in (words[:49], words[5:])]


def test_minhash_sketches_estimate_jaccard_similarity():
    sketches = compute_minhash_sketches(
        *compute_shingle_hashes(pa.array(generate_threshold_pairs(2000)), 5)
    )
    similarities = (sketches[::2] == sketches[1::2]).mean(axis=1)
    np.testing.assert_allclose(
        [similarities.mean(), similarities.std()],
        [0.8, (0.8 * 0.2 / 128) ** 0.5],
        atol=0.003,
    )


def test_search_repeats_until_target_recall_is_reached(spark):
    docs_df = create_docs_df(spark, enumerate(generate_threshold_pairs(1000)))
    low_recall_search = ChosenPathSearch(recall=0.9)
    assert (
        low_recall_search.runs_needed(4)
        < low_recall_search.runs_needed(12)
        < ChosenPathSearch().runs_needed(12)
    )
    assert (
        1800
        <= cluster_near_duplicates(docs_df, low_recall_search)
        .filter("n_links = 1")
        .count()
        < 2000
    )
    assert cluster_near_duplicates(docs_df).filter("n_links = 1").count() == 2000


def test_keeps_one_unmodified_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, mutate_text(generate_text(120, 2), 1, 0), "a"),
        (8, mutate_text(generate_text(120_000, 4), 500, 0), "a"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [-3, -4, None, -5, -5, -6, -7, 2**63 - 1]
    )
    assert all(
        row[:3] in rows and preserves_conflicting_columns(row) for row in deduplicated
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
