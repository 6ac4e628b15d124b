"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import itertools
import json
import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# Marker and metadata files that writers and file systems create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\..*\.(crc|oddspend)|\.DS_Store"
)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path``, which may be a glob, matches at least one file or directory."""
    fs, pattern = resolve_path(spark, path)
    if not fs.globStatus(pattern):
        raise FileNotFoundError(f"Input path not found: {path}")


def validate_file_names(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` naming files under ``path`` that Spark's readers would silently skip or fail to read.

    Directories are listed in the JVM, one level at a time; only hidden paths are transferred to Python.
    """
    fs, pattern = resolve_path(spark, path)
    hint = "rename them, or deliver them as parts in folders called file_name=<name>"
    matched_files = (
        status.getPath() for status in fs.globStatus(pattern) if status.isFile()
    )
    hidden_paths = [
        file.toString()
        for file in matched_files
        if file.getName().startswith(("_", "."))
    ]
    try:
        for depth in itertools.count():
            dir_pattern = pattern.suffix("/*" * depth)
            if not fs.globStatus(dir_pattern.suffix("/*")):
                break
            hidden_paths += [
                status.getPath().toString()
                for status in fs.globStatus(dir_pattern.suffix("/[_.]*"))
            ]
    except IllegalArgumentException as error:
        raise ValueError(
            f"A name under {path} has a colon, which Spark cannot read; {hint}: {error}"
        ) from error
    marker_prefixes = tuple(
        f"{name}/"
        for name in hidden_paths
        if _MARKER_FILE_PATTERN.fullmatch(name.rpartition("/")[2])
    )
    if skipped_paths := [
        name for name in hidden_paths if not f"{name}/".startswith(marker_prefixes)
    ]:
        raise ValueError(
            f"Spark passes over {len(skipped_paths)} names that start with _ or a dot; {hint}: {skipped_paths[:20]}"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_completed_dirs(
    spark: SparkSession, base_dir: str, pattern: str = "*"
) -> list[str]:
    """Return the matching subdirectories that contain a ``_SUCCESS`` marker, sorted by name."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, base_dir, f"{pattern}/_SUCCESS")
    ]


def move(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, target) = resolve_path(spark, path), resolve_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
