import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspend.llm import queries, suffix_runs
from oddspend.llm.blocks import lengths_to_offsets
from oddspend.llm.suffix_anchors import GRAM_SLOTS, AnchorSelector
from oddspend.llm.suffix_dedup import SuffixSort, remove_repeated_substrings
from oddspend.llm.suffix_runs import (
    SortedRun,
    compute_lcp_array,
    merge,
    tournament_merge,
)
from tests.llm.corpus import (
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    sha256,
    with_conflicting_columns,
)

EMPTY_SLOTS = np.empty(0, np.int32)


def reference_duplicate_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return a mask of the bytes to remove from each text, computed by counting every sliding window."""
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = True
    return masks


def get_spans_and_remaining_text(
    text: bytes, mask: np.ndarray
) -> tuple[list[tuple], bytes]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return (
        list(zip(boundaries[::2], boundaries[1::2])),
        np.frombuffer(text, np.uint8)[~mask].tobytes(),
    )


def create_record_batch(texts: list[bytes], first_id: int = 0) -> pa.RecordBatch:
    ids = np.arange(len(texts)) + first_id
    return pa.record_batch({"key_id": ids, "key_hash": ids, "text": texts})


def merged_by_tournament(runs: list[list[bytes]]) -> list[tuple[bytes, int]]:
    strings = [string for run in runs for string in run]
    lcps = np.concatenate([compute_lcp_array(run) for run in runs]).tolist()
    return [
        (strings[i], lcp)
        for i, lcp in tournament_merge(
            strings, lcps, lengths_to_offsets(list(map(len, runs))).tolist()
        )
    ]


BYTE_STRING_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 9]), max_size=6
).map(b"".join)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(BYTE_STRING_STRATEGY, min_size=1, max_size=8).map(sorted),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sorted_strings_and_lcps(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merged_by_tournament(runs) == list(zip(sorted_strings, lcps))


def test_shared_prefix_is_compared_only_during_tree_construction(monkeypatch):
    runs = [
        sorted(b"x" * 100 + generate_text(3, 50 * run + i).encode() for i in range(50))
        for run in range(8)
    ]
    strings = sum(runs, [])
    lcps = np.concatenate(list(map(compute_lcp_array, runs))).tolist()
    start_offsets = []
    original_common_prefix = suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, known: start_offsets.append(known)
        or original_common_prefix(a, b, known),
    )
    assert len(list(tournament_merge(strings, lcps, list(range(0, 401, 50))))) == 400
    assert sum(start < 100 for start in start_offsets) == len(runs) - 1


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"abaab", b"a" * 11]), max_size=25).map(
            b"".join
        ),
        min_size=1,
    ),
    st.integers(2, 30),
    st.booleans(),
)
def test_anchored_suffixes_detect_all_repeated_substrings(
    texts, length, deprioritize_frequent
):
    frequent_slots = (
        AnchorSelector(length, EMPTY_SLOTS).gram_hashes(
            np.frombuffer(texts[0], np.uint8)
        )
        % GRAM_SLOTS
    )
    selector = AnchorSelector(
        length, frequent_slots if deprioritize_frequent else EMPTY_SLOTS
    )
    partitions = (
        [create_record_batch(texts[i : i + 2], i)] for i in range(0, len(texts), 2)
    )
    runs = [
        run for partition in partitions for run in selector.sorted_runs(partition, 9)
    ]
    halves = [
        (run, *half)
        for run in runs
        for n in [len(run.suffixes)]
        for half in ((0, n // 2), (n // 2, n))
    ]
    chunks = [
        SortedRun.decoded(run.front_coded(start, end))
        for run, start, end in halves
        if start < end
    ]
    masks = [np.zeros(len(text), bool) for text in texts]
    for doc_id, _, start, end in (
        selector.repeated_spans(merge(chunks).without_twins()) if chunks else ()
    ):
        masks[doc_id][start:end] = True
    assert all(map(np.array_equal, masks, reference_duplicate_masks(texts, length)))


def test_anchor_selection_avoids_frequent_lines():
    line = generate_text(50, 0).encode()
    batch = create_record_batch(
        [
            generate_text(80, i).encode() + line + generate_text(80, -i).encode()
            for i in range(1, 200)
        ]
    )
    baseline_selector = AnchorSelector(400, EMPTY_SLOTS)
    skew_aware_selector = AnchorSelector(
        400, baseline_selector.gram_hashes(np.frombuffer(line, np.uint8)) % GRAM_SLOTS
    )

    def max_prefix_count(selector: AnchorSelector) -> int:
        return max(
            Counter(
                suffix[:32]
                for entries, _ in selector.entries([batch])
                for suffix, _ in entries
            ).values()
        )

    assert (
        max_prefix_count(skew_aware_selector)
        < 40
        < 190
        < max_prefix_count(baseline_selector)
    )


def test_one_exchange_of_small_chunks_shuffles_fewer_bytes_than_two_of_large_chunks():
    texts = [generate_text(500, seed).encode() for seed in range(400)]
    (run,) = AnchorSelector(400, EMPTY_SLOTS).sorted_runs(
        [create_record_batch(texts)], 10**6
    )
    size = len(run.suffixes)
    small_chunks, large_chunks = (
        [run.front_coded(i, min(i + step, size)) for i in range(0, size, step)]
        for step in (5, 500)
    )
    assert sum(map(len, small_chunks)) < 1.5 * sum(map(len, large_chunks))
    assert (
        merge([SortedRun.decoded(chunk) for chunk in sorted(small_chunks)]).suffixes
        == run.suffixes
    )
    assert [
        SuffixSort().exchanges(text_bytes)[0]
        for text_bytes in (0, 64 << 30, 65 << 30, 500 << 40)
    ] == [1, 1, 2, 2]


def test_report_matches_sliding_window_reference(spark, corpus_dir, corpus):
    texts = [text.encode() for _, text in corpus]
    expected = Counter()
    for (doc_id, _), text, mask in zip(
        corpus, texts, reference_duplicate_masks(texts, 400)
    ):
        spans, remaining_text = get_spans_and_remaining_text(text, mask)
        expected[doc_id, len(text), mask.sum(), len(spans), sha256(remaining_text)] += 1
    assert Counter(queries.repeated_passages(spark, corpus_dir).collect()) == expected


def test_handles_multiple_exchanges_and_repeats_near_min_length(spark):
    rng = random.Random(0)
    passage = generate_text(300, 0).replace("é", "e")
    slices = [
        (rng.randrange(0, 600, 50), rng.choice([399, 400, 401, 460])) for _ in range(60)
    ]
    excerpts = (passage[start : start + size] for start, size in slices)
    texts = [
        f"{generate_text(70, i)}{i}{excerpt}{i}{generate_text(9, -i)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        "ab" * 200,
        "cd" * 201,
        passage[1000:1200],
        passage[1200:1500],
        passage[1000:1500],
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, enumerate(texts)))
    encoded = [text.encode() for text in texts]
    actual = sorted(
        remove_repeated_substrings(
            docs_df, sort=SuffixSort(task_bytes=3000, max_fan_out=3)
        ).collect()
    )
    expected = list(
        map(
            get_spans_and_remaining_text,
            encoded,
            reference_duplicate_masks(encoded, 400),
        )
    )
    assert [(row.removed, row.kept_bytes) for row in actual] == expected
    assert all(preserves_conflicting_columns(row, "removed") for row in actual)
    assert remove_repeated_substrings(docs_df.limit(0)).collect() == []
