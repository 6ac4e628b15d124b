"""Conversions between Arrow columns and NumPy matrices for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list. Null elements become NaN."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).reshape(-1))


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column with one value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def pack_list_columns(table: pa.Table) -> pa.Table:
    """Replace each list column of the table with a packed binary column."""
    for i, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            table = table.set_column(i, field.name, pack_matrix(to_matrix(table[i])))
    return table


def unpack_matrix(packed: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a binary column produced by ``pack_matrix`` back into a matrix."""
    if not len(packed):
        return np.empty((0, 0), dtype)
    column = (
        packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    ).cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(column), -1)


def rebatch_tables(tables: Iterable[pa.Table], batch_size: int) -> Iterator[pa.Table]:
    """Yield the rows of ``tables`` in batches of ``batch_size``, then any remainder. The input is read lazily."""
    buffer, remaining = [], batch_size

    def flush() -> pa.Table:
        batch = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        return batch

    for table in tables:
        while len(table) >= remaining:
            buffer.append(table.slice(0, remaining))
            table = table.slice(remaining)
            remaining = batch_size
            yield flush()
        buffer.append(table)
        remaining -= len(table)
    if remaining < batch_size:
        yield flush()
