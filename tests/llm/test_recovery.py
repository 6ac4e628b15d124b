from functools import partial

import pytest

import corpus_pipeline
from oddspend.llm.queries import repeated_passages
from tests.failures import collect_row_counts, collect_with_shuffle_loss


@pytest.mark.parametrize("query", [corpus_pipeline.run, repeated_passages])
def test_result_is_unchanged_after_shuffle_loss(spark, small_dir, query):
    job = partial(query, spark, small_dir)
    assert collect_with_shuffle_loss(spark, job) == collect_row_counts(job())
