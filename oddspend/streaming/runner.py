"""Shared streaming utilities: the file source, the trigger and idempotent micro-batch handling.

Each job stores its checkpoint next to its tables and resumes from it when restarted on the same output
directory. Spark may then replay one micro-batch; writes that were already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from oddspend.runtime import materialize, scratch_scope, get_shuffle_partitions
from oddspend.schema import TRANSACTION_COLUMN_TYPES
from oddspend.sources import files
from oddspend.sources.keyed_table import KeyedTable
from oddspend.sources.sinks import write_table

_TRANSACTION_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in TRANSACTION_COLUMN_TYPES.items()
)
LOG_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_log string"
TRANSACTION_SCHEMA = f"txn_id bigint, {_TRANSACTION_FIELDS_DDL}"
DELIVERY_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {TRANSACTION_SCHEMA}"


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files. Without an ``interval``, a job processes the available files and stops.

    ``state_partitions`` overrides the session's shuffle partitions for stateful operators. Each partition
    writes files in every micro-batch, and the partition count cannot change once it is checkpointed.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        files.require_exists(spark, self.path)
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default the source ignores files that are a week older than its newest one.
        return (
            spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **options)
            .parquet(str(self.path))
        )

    def stateful_session(self, spark: SparkSession) -> SparkSession:
        """Return a copy of the session with ``state_partitions`` applied, isolating the setting from other jobs."""
        session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
        session.conf.set(
            "spark.sql.shuffle.partitions",
            self.state_partitions or get_shuffle_partitions(spark),
        )
        return session

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a callable that reads its output table."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.table()


def for_each_batch(
    stream_df: DataFrame,
    arrivals: FileStreamSource,
    output_dir: str,
    handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_label)`` with the new or updated rows of each micro-batch.

    The batch is materialized first, so its stateful operators run exactly once and the handler receives a
    regular DataFrame of known size that supports adaptive query execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, spark), f"batch{batch_id}")

    return arrivals.start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
    )


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    id_col: str,
    arrivals: FileStreamSource,
    output_dir: str,
    handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Like ``for_each_batch``, but deduplicate on ``id_col`` across batches, however late a duplicate arrives.

    Processed IDs are stored in the ``seen`` table rather than in streaming state, which would grow unbounded.
    """
    spark = stream_df.sparkSession
    seen_ids_table = KeyedTable(
        spark, f"{output_dir}/seen", [id_col], stream_df.select(id_col).schema
    )

    def process_new_rows(batch_df: DataFrame, batch_label: str) -> None:
        # Commit the IDs last, so that replaying an incomplete batch treats the same rows as new.
        if not seen_ids_table.has(batch_label):
            new_df = materialize(
                batch_df.dropDuplicates([id_col]).join(
                    seen_ids_table.read(batch_df), id_col, "left_anti"
                )
            )
            handler(new_df, batch_label)
            seen_ids_table.upsert(new_df.select(id_col), batch_label)

    return for_each_batch(stream_df, arrivals, output_dir, process_new_rows)


def upsert_idempotent(
    table: KeyedTable, batch_label: str, compute_updates: Callable[[], DataFrame]
) -> None:
    """Upsert the result of ``compute_updates()`` unless this batch is already committed."""
    if not table.has(batch_label):
        table.upsert(compute_updates(), batch_label)


def start_upsert_job(
    stream_df: DataFrame,
    arrivals: FileStreamSource,
    output_dir: str,
    table_name: str,
    key_col: str,
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into ``table_name`` after each micro-batch."""
    table = KeyedTable(
        stream_df.sparkSession,
        f"{output_dir}/{table_name}",
        [key_col],
        stream_df.schema,
    )
    query = for_each_batch(
        stream_df,
        arrivals,
        output_dir,
        lambda batch_df, batch_label: upsert_idempotent(
            table, batch_label, lambda: batch_df
        ),
    )
    return StreamJob(query, table.read)


def append_idempotent(batch_df: DataFrame, path: str, batch_label: str) -> None:
    """Write a batch to the append-only table at ``path`` unless it is already committed."""
    if not files.exists(batch_df.sparkSession, f"{path}/{batch_label}/_SUCCESS"):
        write_table(batch_df, f"{path}/{batch_label}")


def read_committed_batches(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the batches that ``append_idempotent`` has fully written."""
    return spark.read.schema(schema).parquet(
        *map(files.escape_glob, files.list_completed_dirs(spark, path))
    )
