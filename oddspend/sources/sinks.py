"""Writers for job outputs. A rerun archives the job's previous output before replacing it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from oddspend.sources import files

ARCHIVE_DIR = ".earlier-runs.oddspend"
# Escape quotes by doubling them, preserve whitespace, and write timestamps without a time zone.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to the sibling ``ARCHIVE_DIR``, so that a failed rerun loses no data.

    A hidden marker file identifies output written by this library. If ``path`` exists without
    that marker, ``FileExistsError`` is raised.
    """
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.oddspend"
    if not files.exists(spark, path):
        files.write_bytes(spark, marker_path, b"")
    elif files.exists(spark, marker_path):
        files.move(
            spark,
            path,
            f"{parent}{separator}{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{name}",
        )
    else:
        raise FileExistsError(
            f"{path} exists and was not written by this library, so it is left alone"
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written table."""
    archive_existing_output(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write ``df`` as UTF-8 CSV files with a header, even if it is empty.

    Sort order is preserved when the part files are read in name order.
    """
    archive_existing_output(df.sparkSession, path)
    df.write.options(**CSV_OPTIONS, nullValue=null_value).csv(path)


def read_csv_verbatim(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read files written by ``write_csv`` with every column as a string. Empty fields become empty strings."""
    schema = ", ".join(f"`{column}` string" for column in columns)
    return (
        spark.read.options(**CSV_OPTIONS, lineSep="\n")
        .schema(schema)
        .csv(files.escape_glob(path))
        .fillna("")
    )
