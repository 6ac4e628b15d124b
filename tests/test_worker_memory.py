"""Tests for Python worker memory usage while searching an index cell, relative to the size of the cell's vectors."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from oddspend.operators.batches import pack_matrix
from oddspend.plans import detection
from tests.support import physical_plan, write_table

NUM_FEATURES = 38
# Keep a reference to each memory pool, since it must outlive every buffer allocated from it.
_PROXY_MEMORY_POOLS = []


def create_points_table(vectors: np.ndarray, **columns) -> pa.Table:
    empty_codes = pack_matrix(np.empty((len(vectors), 0)))
    return pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": pack_matrix(vectors),
            "codes": empty_codes,
            **columns,
        }
    )


def measure_peak_python_bytes(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_peak_arrow_bytes(func: Callable[[], object]) -> int:
    """Call ``func`` and return the peak bytes allocated by Arrow."""
    default_pool = pa.default_memory_pool()
    _PROXY_MEMORY_POOLS.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(_PROXY_MEMORY_POOLS[-1])
    try:
        func()
        return _PROXY_MEMORY_POOLS[-1].max_memory()
    finally:
        pa.set_memory_pool(default_pool)


def test_investigation_explanations_use_one_python_worker_per_task(
    spark, tmp_path, monkeypatch
):
    # Generate synthetic transactions.
    rng, num_rows = np.random.default_rng(2), 300
    history = {
        "txn_id": np.arange(num_rows),
        "timestamp": np.datetime64("2025-03-01", "us")
        + rng.integers(0, 10**6, num_rows) * 10**6,
        "user_id": rng.choice([f"user{i}" for i in range(12)], num_rows),
        "txn_type": rng.choice(["purchase", "deposit", "refund"], num_rows),
        "txn_amount": rng.lognormal(3, 1.5, num_rows),
        "location": rng.choice(["North", "South"], num_rows),
        "device": rng.choice(["Phone", "Tablet"], num_rows),
    }
    input_dir = write_table(tmp_path / "data", "txn_history", pa.table(history))
    original_with_explanations = detection.with_explanations
    plans = []

    def explain_and_record_plan(*args, **kwargs):
        explained_df = original_with_explanations(*args, **kwargs)
        plans.append(physical_plan(explained_df))
        return explained_df

    monkeypatch.setattr(detection, "with_explanations", explain_and_record_plan)
    rows = detection.consensus_investigation(spark, input_dir).collect()
    assert rows and all(row.explanation for row in rows)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]
