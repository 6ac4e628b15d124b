"""Global sorting and row numbering that avoid a single-partition sort on large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspend.operators.joins import lookup_join
from oddspend.runtime import estimate_size_bytes, materialize
from oddspend.session import MAX_BROADCAST_BYTES


def _fits_single_partition(df: DataFrame) -> bool:
    """Check if ``df`` is at most a tenth of the broadcast limit, where a one-task sort beats sampling range boundaries."""
    return 10 * estimate_size_bytes(df) <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def sort_table(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort a materialized DataFrame."""
    return (
        df.coalesce(1).sortWithinPartitions(*order_by)
        if _fits_single_partition(df)
        else df.orderBy(*order_by)
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_slice`` (the partition ID) and an increasing ``_serial``.

    Range boundaries come from a sample, so the result is materialized to ensure that every consumer
    and retried task sees the same slices. ``order_by`` should be unique so that boundaries can fall
    anywhere, including inside a hot key.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)
    )


def add_row_number_from_slices(
    sliced_df: DataFrame, output_col: str, within: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Convert ``_slice`` and ``_serial`` into a consecutive row number that restarts for each ``within`` group.

    The window processes only one aggregated row per slice and group.
    """
    keys = [*within, "_slice"]
    slice_sizes_df = sliced_df.groupBy(*keys).agg(
        F.expr("count(*) AS _size"), F.expr("min(_serial) AS _first")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets_df = slice_sizes_df.withColumn("_end", running_total).selectExpr(
        *keys, f"_end - _size - _first + {start} AS _shift"
    )
    numbered_df = lookup_join(
        sliced_df, offsets_df, keys, ["_serial"], "inner"
    ).withColumn(output_col, F.expr("_serial + _shift"))
    return numbered_df.drop("_slice", "_serial", "_shift")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Number rows by ``order_by``, like ``row_number`` but also supporting groups too large for one task."""
    if _fits_single_partition(df):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("long") + (start - 1))
    return add_row_number_from_slices(
        range_partition_and_sort(df, [*within, *order_by]), output_col, within, start
    )


def with_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a Parquet table by file name, then by position within the file."""
    return add_row_number_from_slices(
        df.selectExpr(
            "*", "_metadata.file_name AS _slice", "_metadata.row_index AS _serial"
        ),
        output_col,
    )
