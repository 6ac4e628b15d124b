"""Helpers for shared scratch storage, lineage truncation, package distribution and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddspend.sources import files

_MIN_BYTES_PER_SCAN_TASK = 16 << 20
_SECONDS_TO_AWAIT_MEASURES = 20

_lock = threading.RLock()
_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_shipped_to: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddspend-"))
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, given: str | None, job: str) -> str:
    """Return the job's output directory: ``given`` if set, otherwise a unique path under the shared directory."""
    return (
        str(given)
        if given
        else f"{get_shared_dir(spark)}/oddspend-output/{job}-{uuid.uuid4().hex}"
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is created on first use and deleted on exit."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _scratch_dirs:
            fs, hadoop_path = files.resolve_path(
                spark, f"{get_shared_dir(spark)}/oddspend-scratch-{uuid.uuid4().hex}"
            )
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_dirs[app_id] = fs.makeQualified(hadoop_path).toString()
        return _scratch_dirs[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage for an intermediate result."""
    return (
        f"{_scoped_scratch_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the data materialized inside the block. This limits scratch usage in long-running jobs.

    Yields a function that materializes a DataFrame outside the scope so that it outlives the block.
    """
    scope_dir = new_scratch_path(spark)
    fs, hadoop_path = files.resolve_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield lambda rows: _stored(
            rows, f"{scope_dir}-{uuid.uuid4().hex}", rows.sparkSession
        )
    finally:
        _scoped_scratch_dir.reset(token)
        fs.delete(hadoop_path, True)


def _stored(rows: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back in ``read_session``, which defaults to their own session.

    This truncates the lineage in a way that survives executor loss, gives the optimizer accurate size
    statistics, and enables column pruning in later scans.
    """
    return _stored(
        rows, new_scratch_path(rows.sparkSession), read_session or rows.sparkSession
    )


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute the aggregates ``metric_exprs`` during the write, avoiding an extra scan.

    Metrics are collected in the write tasks, where Spark counts one attempt per task, so retries do not affect them.
    """
    observation = Observation()
    aliases = [f"measure{i}" for i in range(len(metric_exprs))]
    materialized_df = materialize(
        rows.observe(
            observation,
            *(F.expr(expr).alias(alias) for expr, alias in zip(metric_exprs, aliases)),
        )
    )
    # Metrics arrive as a listener event, which can be dropped under load, so recompute them on timeout.
    deadline = time.monotonic() + _SECONDS_TO_AWAIT_MEASURES
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return materialized_df, list(
                materialized_df.selectExpr(*metric_exprs).first()
            )
        time.sleep(0.002)
    return materialized_df, list(map(observation.get.get, aliases))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, (row_count,) = materialize_with_metrics(rows, "count(*)")
    return materialized_df, row_count


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's conservative size estimate: filters keep every row and joins multiply input sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the leaf relations in the query plan of ``rows``."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_if_small(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition to one partition per core if the input is too small to produce enough splits.

    Use this before work that costs far more than the scan, such as parsing. Larger inputs are never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *by)
        if get_input_bytes(rows) < parallelism * _MIN_BYTES_PER_SCAN_TASK
        else rows
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers when it runs from a source directory."""
    package_dir = Path(__file__).parent
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        # Executors added later also fetch the archive, so it must outlive any scratch scope.
        path = f"{_get_app_scratch_dir(spark)}/oddspend-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(app_id)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], threads: int = 4
) -> list:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
