import pytest

from oddspend.llm import queries
from tests.support import get_job_test_id, write_table, read_arrow

REPORTS = [
    queries.exact_duplicates,
    queries.url_verdicts,
    queries.secret_spans,
    queries.bpe_round_trip,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.license_labels,
    queries.source_mix,
    queries.token_lengths,
    queries.quality_verdicts,
]


@pytest.mark.parametrize("report", REPORTS, ids=get_job_test_id)
def test_empty_input_returns_empty_report(spark, small_dir, tmp_path, report):
    for name in ("documents", "labels", "pages"):
        write_table(tmp_path, name, read_arrow(small_dir, name).slice(0, 0))
    assert report(spark, str(tmp_path)).collect() == []
