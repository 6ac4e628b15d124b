"""Parse log lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddspend.operators import parsing
from oddspend.runtime import run_concurrently
from oddspend.streaming.runner import (
    LOG_LINE_SCHEMA,
    FileStreamSource,
    StreamJob,
    append_idempotent,
    for_each_batch,
    read_committed_batches,
)


def parse_log_stream(
    spark: SparkSession, arrivals: FileStreamSource, output_dir: str
) -> StreamJob:
    """Append parsed records to ``records`` and rejected lines, with the rejection reason, to ``quarantine``."""
    lines_df = arrivals.read(spark, LOG_LINE_SCHEMA)
    parsed_df = parsing.clear_parsed_text(parsing.parse_lines(lines_df), "raw_log")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: append_idempotent(
                parsing.records(batch_df, "line_id", "parser"),
                f"{output_dir}/records",
                batch_label,
            ),
            lambda: append_idempotent(
                parsing.rejected_lines(batch_df, *lines_df.columns),
                f"{output_dir}/quarantine",
                batch_label,
            ),
        )

    schema = parsing.records(parsed_df, "line_id", "parser").schema
    query = for_each_batch(parsed_df, arrivals, output_dir, process_batch)
    return StreamJob(
        query, lambda: read_committed_batches(spark, f"{output_dir}/records", schema)
    )
