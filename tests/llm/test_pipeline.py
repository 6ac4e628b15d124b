from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oddspend.llm.pre_tokens import tokenizer_path
from oddspend.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    create_docs_table,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import write_table, read_arrow


def test_pipeline_applies_all_stages_end_to_end(spark, small_dir, tmp_path):
    texts = {i: generate_text(200, i) for i in range(30)}
    low_quality_texts = {100: None, 101: "too short", 102: "again and again " * 50}
    texts_by_id = texts | low_quality_texts | {103: texts[0], 104: texts[1] + " more"}
    write_table(tmp_path, "labels", read_arrow(small_dir, "labels").slice(0, 0))
    sources = {doc_id: "abc"[doc_id % 3] for doc_id in texts_by_id} | {103: "a"}
    input_dir = write_table(
        tmp_path,
        "documents",
        create_docs_table((i, text, sources[i]) for i, text in texts_by_id.items()),
    )

    result = corpus_pipeline.run(spark, input_dir).collect()
    assert {row.doc_id for row in result if row.source == "a"} == {
        103,
        *range(3, 30, 3),
    }
    assert {row.doc_id for row in result} <= {103, *range(1, 30)}
    assert Counter(row.source for row in result) == {"a": 20, "b": 8, "c": 17}
    sorted_rows = sorted(result, key=lambda row: row.position)
    assert [row.position for row in sorted_rows] == list(range(1, 46))
    assert (
        Counter(row.source for row in sorted_rows[:15])["a"]
        > Counter(row.source for row in sorted_rows[30:])["a"]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert all(
        row.token_ids
        == tokenizer.encode(texts_by_id[row.doc_id], add_special_tokens=False).ids
        for row in result
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 6),
        ("exact_dedup", 9),
        ("near_duplicates", 8),
        ("source_mix", 17),
        ("bpe_encoding", 13),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert [
        preserves_conflicting_columns(row, "n_tokens") for row in result_df.collect()
    ] == [True] * rows
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
