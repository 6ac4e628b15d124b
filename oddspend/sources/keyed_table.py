"""Merge-on-read upserts and deletes on plain Parquet directories."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddspend.functions.literals import quote_identifier
from oddspend.operators.joins import fits_broadcast, semi_join, anti_join
from oddspend.runtime import materialize
from oddspend.session import TABLE_PARTS
from oddspend.sources import files

DELETED_COL = "_deleted"
_BUCKET_COL = "_part"
_COMMIT_PATH_PATTERN = re.compile(r"/(\d+)-(snapshot|changes)-[^/]+$")


class KeyedTable:
    """A table with one row per key, hash-partitioned into ``parts`` buckets by the key or by its ``group`` columns.

    Each commit writes only its own rows to a new directory with one subdirectory per bucket, and becomes visible
    once Spark writes the ``_SUCCESS`` marker. A job that fails midway therefore leaves the previous version readable.
    A bucket consists of its latest snapshot plus later deltas, and is compacted into a new snapshot once it has
    ``compact_after`` deltas; its older subdirectories can then be left to the storage retention policy. Concurrent
    writers are not supported.

    The first commit fixes ``parts``, which defaults to ``TABLE_PARTS``. If ``schema`` is given, reads
    before the first commit return an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | StructType | None = None,
        *,
        group: Sequence[str] | None = None,
        parts: int | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.group = list(group or key)
        self.schema = schema
        self._wanted_parts = parts
        self.compact_after = compact_after

    def exists(self) -> bool:
        return bool(files.list_completed_dirs(self.spark, self.path, "*-snapshot-*"))

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label. Used to detect replayed batches."""
        return bool(
            files.list_completed_dirs(
                self.spark, self.path, f"*-{{snapshot,changes}}-{label}"
            )
        )

    def read(self, groups_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows.

        Given a materialized ``groups_df``, return only the rows in its groups and scan only their buckets.
        """
        if not self.exists():
            if not self.schema:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        if (
            groups_df is not None
            and self.group != self.key
            and not fits_broadcast(groups_df.select(*self.group))
        ):
            # Many rows share a group, so deduplicate to allow a broadcast join and avoid shuffling the table.
            groups_df = materialize(groups_df.select(*self.group).distinct())
        buckets = (
            None
            if groups_df is None
            else [
                bucket
                for (bucket,) in groups_df.select(self._part()).distinct().collect()
            ]
        )
        return (
            self._merged(self._live_folders(buckets), groups_df)
            .filter(f"NOT {DELETED_COL}")
            .drop(DELETED_COL)
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key. Rows with ``_deleted`` set to true delete their key."""
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, F.lit(False))
        if not self.exists():
            num_buckets = (
                self._wanted_parts
                or TABLE_PARTS.of(self.spark)
                or self.spark.sparkContext.defaultParallelism
            )
            self._layout = {"parts": num_buckets, "columns": df.dtypes}
            files.write_json(self.spark, f"{self.path}/layout.json", self._layout)
            self._commit(df, "snapshot", label)
            return
        if dict(df.dtypes) != (table_dtypes := dict(self._layout["columns"])):
            raise ValueError(
                f"The table at {self.path} has the columns {table_dtypes}, not {dict(df.dtypes)}"
            )
        if self._commit(df, "changes", label) > self.compact_after:
            buckets_to_compact = [
                dirs for dirs in self._live_folders() if len(dirs) > self.compact_after
            ]
            if buckets_to_compact:
                self._commit(self._merged(buckets_to_compact), "snapshot", label)

    @cached_property
    def _layout(self) -> dict:
        return files.read_json(self.spark, f"{self.path}/layout.json")

    def _part(self) -> Column:
        dtypes = dict(self._layout["columns"])
        group_hash = F.xxhash64(
            *(F.col(quote_identifier(name)).cast(dtypes[name]) for name in self.group)
        )
        return F.pmod(group_hash, F.lit(self._layout["parts"])).alias(_BUCKET_COL)

    def _live_folders(self, parts: Sequence[int] | None = None) -> list[list[str]]:
        """Return the active directories of each non-empty bucket: its base, then its deltas in commit order."""
        completed_commits = set(files.list_completed_dirs(self.spark, self.path))
        dirs_by_bucket = defaultdict(list)
        bucket_glob = "*" if parts is None else f"{{{','.join(map(str, parts))}}}"
        for bucket_dir in files.glob_paths(
            self.spark, self.path, f"*/{_BUCKET_COL}={bucket_glob}"
        ):
            commit_dir, _, bucket = bucket_dir.rpartition("/")
            if commit_dir in completed_commits:
                if _COMMIT_PATH_PATTERN.search(commit_dir)[2] == "snapshot":
                    dirs_by_bucket[bucket].clear()
                dirs_by_bucket[bucket].append(bucket_dir)
        return list(dirs_by_bucket.values())

    def _merged(
        self, parts: list[list[str]], groups_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. Only the deltas are ranked; the base is anti-joined against their keys."""
        columns = self._layout["columns"]
        schema = ", ".join(
            [
                "_version int",
                *(
                    f"{quote_identifier(name)} {data_type}"
                    for name, data_type in columns
                ),
            ]
        )

        def read_dirs(dirs: list[str]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(
                *map(files.escape_glob, dirs), recursiveFileLookup=True
            )
            return df if groups_df is None else semi_join(df, groups_df, self.group)

        merged_df = read_dirs([dirs[0] for dirs in parts]).filter(f"NOT {DELETED_COL}")
        if delta_dirs := [delta_dir for dirs in parts for delta_dir in dirs[1:]]:
            delta_df = read_dirs(delta_dirs)
            version_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            version_rank = (
                F.row_number().over(version_window)
                if max(map(len, parts)) > 2
                else F.lit(1)
            )
            latest_df = (
                delta_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
            merged_df = anti_join(
                merged_df, delta_df, self.key, null_matches=True
            ).unionByName(latest_df)
        return merged_df.select(*(quote_identifier(name) for name, _ in columns))

    def _commit(self, df: DataFrame, commit_type: str, label: str) -> int:
        commit_matches = map(
            _COMMIT_PATH_PATTERN.search, files.glob_paths(self.spark, self.path, "*")
        )
        version = 1 + max(
            (int(match[1]) for match in commit_matches if match), default=0
        )
        bucketed_df = df.select("*", F.lit(version).alias("_version"), self._part())
        if self._layout["parts"] > 1:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COL)
        bucketed_df.write.partitionBy(_BUCKET_COL).parquet(
            f"{self.path}/{version:09d}-{commit_type}-{label}"
        )
        return version
