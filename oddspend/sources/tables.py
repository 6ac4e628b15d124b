"""Read named Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddspend.runtime import repartition_if_small
from oddspend.sources import files


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``data_dir/name.parquet``. ``spread`` repartitions a small table by its first column for parallelism."""
    path = files.escape_glob(f"{data_dir}/{name}.parquet")
    files.require_exists(spark, path)
    df = spark.read.parquet(path)
    return repartition_if_small(df, df.columns[0]) if spread else df
