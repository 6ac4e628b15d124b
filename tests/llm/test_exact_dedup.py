from collections import Counter

import numpy as np
import pytest

from oddspend.llm import queries, queries_sql
from oddspend.llm.exact_dedup import TextIndex, split_buckets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, run_sql


def reference_dedup_decisions(rows: list[tuple]) -> Counter:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text, []).append(doc_id)
    ranked_ids = {
        text: sorted(ids, key=lambda i: (i is not None, i or 0), reverse=True)
        for text, ids in ids_by_text.items()
    }
    return Counter(
        (i, ids[0], len(ids), rank == 0, text)
        for text, ids in ranked_ids.items()
        for rank, i in enumerate(ids)
    )


def test_report_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        queries.exact_duplicates(spark, input_dir),
        run_sql(queries_sql.EXACT_DUPLICATES_SQL, input_dir),
    )


def test_handles_edge_case_rows(spark, corpus_dir, corpus):
    expected = reference_dedup_decisions(
        [(doc_id, sha256(text)) for doc_id, text in corpus]
    )
    assert Counter(queries.exact_duplicates(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(
    ("loads", "depths"),
    [
        ([2, 2, 2, 2], [0]),
        ([5, 5, 5, 5], [1, 1]),
        ([9, 9, 1, 1, 1, 1, 1, 1], [3, 3, 2, 2, 1, 1, 1, 1]),
        ([99], [0]),
    ],
)
def test_splits_only_overflowing_buckets_and_doubles_directory_as_needed(loads, depths):
    assert split_buckets(np.array(loads), capacity=10).tolist() == depths


@pytest.mark.parametrize("hash_bits", [3, 8, 63])
def test_handles_hash_collisions_and_data_skew(spark, tmp_path, hash_bits):
    rows = [(i, generate_text(20, i % 700 if i % 3 else 0)) for i in range(1800)]
    docs_df = create_docs_df(spark, rows).selectExpr("doc_id", "text", "text AS copy")
    index = TextIndex.build(
        docs_df, f"{tmp_path}/index", bucket_bytes=20_000, hash_bits=hash_bits
    )
    decisions_df = index.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", "copy"
    )
    assert Counter(decisions_df.collect()) == reference_dedup_decisions(rows)
    entries_pdf = spark.read.parquet(f"{tmp_path}/index/buckets").toPandas()
    assert entries_pdf.groupby(["bucket", "page"]).size().max() < 200
    assert (entries_pdf.link.max() > 0) == (hash_bits < 63)


def test_persisted_index_finds_duplicates_in_new_documents(spark, tmp_path):
    TextIndex.build(
        create_docs_df(spark, [(1, "a"), (2, "a"), (3, None), (4, "b")]),
        f"{tmp_path}/index",
        hash_bits=1,
    )
    new_docs_df = create_docs_df(spark, [(10, "a"), (11, "A"), (12, ""), (13, "c")])
    assert dict(TextIndex(spark, f"{tmp_path}/index").find(new_docs_df).collect()) == {
        10: 2,
        12: 3,
    }


def test_deduplicated_documents_preserve_all_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    deduplicated_rows = TextIndex.build(docs_df).kept_documents().collect()
    assert sorted(row.text or "" for row in deduplicated_rows) == sorted(
        {text or "" for _, text, _ in EDGE_CASE_ROWS}
    )
    assert all(
        (row.doc_id, row.text, row.source) in EDGE_CASE_ROWS
        and preserves_conflicting_columns(row)
        for row in deduplicated_rows
    )
    assert TextIndex.build(docs_df.limit(0)).decisions().collect() == []
