from functools import partial

from oddspend.plans.detection import detect_and_explain_table
from tests.failures import collect_row_counts, collect_with_shuffle_loss


def test_report_is_unchanged_after_shuffle_data_loss(spark, small_dir):
    job = partial(detect_and_explain_table, spark, small_dir)
    assert collect_with_shuffle_loss(spark, job) == collect_row_counts(job())
