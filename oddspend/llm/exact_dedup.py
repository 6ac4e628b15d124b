"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The directory maps a key's leading bits to a bucket (a key range) and doubles
whenever an overfull bucket needs one more bit to split. Each partition owns a contiguous range of buckets.
Distinct texts with the same key are chained and compared byte for byte, so a hash collision never merges two
texts. Hot keys that splitting cannot relieve, such as that of a text with millions of copies, are salted across
overflow pages, which are assigned to partitions independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddspend.llm.columns import pack_doc_struct, unpack_doc_struct, text_or_empty
from oddspend.operators.joins import lookup_join
from oddspend.runtime import (
    materialize,
    new_scratch_path,
    scratch_scope,
    ship_package,
    get_shuffle_partitions,
)
from oddspend.session import MAX_STAGE_TASKS
from oddspend.sources import files

_KEY_BITS = 63
# The directory has at most 2 ** 24 slots, which is enough for 200 TB at the default bucket size.
_MAX_DEPTH = 24
_ENTRY_BYTES = 64
_MIN_BUCKET_CAPACITY = 1 << 16
_BUCKETS_PER_PARTITION = 4
_BYTES_PER_PARTITION = 256 << 20
_CHAIN_SCHEMA = "text string, link int, keep_id long, group_size long, kept boolean"


def _hash_key(hash_bits: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - hash_bits),
        _KEY_BITS - hash_bits,
    )


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth).alias("slot")


def split_buckets(bytes_by_prefix: np.ndarray, capacity: int) -> np.ndarray:
    """Return the local depth of each directory slot, given the byte count of every fixed-length key prefix."""
    prefix_bits = len(bytes_by_prefix).bit_length() - 1
    cumulative_bytes = np.concatenate([[0], np.cumsum(bytes_by_prefix)])
    depths, global_depth = np.zeros(1, np.int32), 0
    while True:
        prefixes = np.arange(len(depths), dtype=np.int32) >> (global_depth - depths)
        unused_bits = prefix_bits - depths
        overfull = (
            cumulative_bytes[(prefixes + 1) << unused_bits]
            - cumulative_bytes[prefixes << unused_bits]
            > capacity
        ) & (unused_bits > 0)
        if not overfull.any():
            return depths
        depths += overfull
        if depths.max() > global_depth:
            depths = depths.repeat(2)
            global_depth = global_depth + 1


def _build_directory(key_sizes: DataFrame, total_bytes: int, capacity: int) -> pa.Table:
    """Return ``(slot, bucket, local_depth)`` for ``key_sizes``. A bucket's ID is the lowest key in its range."""
    prefix_bits = min(_MAX_DEPTH, math.ceil(total_bytes / capacity).bit_length() + 3)
    slot_sizes = (
        key_sizes.groupBy(_directory_slot(prefix_bits))
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
    )
    bytes_by_prefix = np.zeros(1 << prefix_bits, np.int64)
    bytes_by_prefix[slot_sizes["slot"].to_numpy()] = slot_sizes["bytes"].to_numpy()
    depths = split_buckets(bytes_by_prefix, capacity)
    slots = np.arange(len(depths))
    buckets = slots >> (depths.max() - depths) << (_KEY_BITS - depths)
    return pa.table({"slot": slots, "bucket": buckets, "local_depth": depths})


def _resolve_page_chains(page: pa.Table) -> pa.Table:
    """Resolve all collision chains in a page at once: each pass groups duplicates of each key's first unresolved row."""
    page = page.sort_by([("key", "ascending"), ("doc_id", "descending")])
    keys = page["key"].to_numpy()
    texts = page["text"].fill_null("")
    row_indices = np.arange(len(page))
    heads = row_indices.copy()
    chain_positions = np.zeros(len(page), np.int32)
    unresolved = row_indices
    while len(unresolved):
        heads[unresolved] = unresolved[
            np.searchsorted(keys[unresolved], keys[unresolved])
        ]
        unresolved = unresolved[heads[unresolved] != unresolved]
        unresolved = unresolved[
            pc.not_equal(
                texts.take(unresolved), texts.take(heads[unresolved])
            ).to_numpy()
        ]
        chain_positions[unresolved] += 1
    is_kept = heads == row_indices
    chain_columns = {
        "text": pc.if_else(is_kept, page["text"], None),
        "link": chain_positions,
        "keep_id": page["doc_id"].take(heads),
        "group_size": np.bincount(heads)[heads],
        "kept": is_kept,
    }
    return pa.table(dict(zip(page.column_names, page.columns)) | chain_columns)


@dataclass(frozen=True)
class TextIndex:
    """A persisted index with one entry per document. Among duplicates, the row with the largest ``doc_id`` is kept.

    Null text is treated as the empty string, and null IDs rank lowest. Duplicate rows count separately, and
    exactly one row per group is kept. Empty input produces an empty index.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        bucket_bytes: int = 16 << 20,
        hash_bits: int = _KEY_BITS,
    ) -> TextIndex:
        """Index ``docs`` in a new directory at ``path``, which defaults to a scratch location.

        ``bucket_bytes`` limits how much data a task holds at once. Neither it nor ``hash_bits`` affects results.
        """
        spark = docs.sparkSession
        ship_package(spark)
        index = cls(spark, path or new_scratch_path(spark))
        metadata = pack_doc_struct(
            name for name in docs.columns if name.lower() != "text"
        )
        entries = docs.select(
            _hash_key(hash_bits).alias("key"),
            F.col("doc_id").cast("long"),
            "text",
            metadata,
        )
        entry_size = F.octet_length(text_or_empty()).cast("long") + _ENTRY_BYTES
        with scratch_scope(spark):
            key_sizes = materialize(
                entries.groupBy("key").agg(F.sum(entry_size).alias("bytes"))
            )
            total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
            num_partitions = max(
                get_shuffle_partitions(spark),
                min(total_bytes // _BYTES_PER_PARTITION, MAX_STAGE_TASKS.of(spark)),
            )
            capacity = min(
                bucket_bytes,
                max(
                    _MIN_BUCKET_CAPACITY,
                    total_bytes // (_BUCKETS_PER_PARTITION * num_partitions),
                ),
            )
            num_pages = F.ceil(2 * F.col("bytes") / capacity)
            directory = _build_directory(
                key_sizes.filter(num_pages == 1), total_bytes, capacity
            )
            spark.createDataFrame(directory).write.parquet(f"{index.path}/directory")
            header = {
                "global_depth": len(directory).bit_length() - 1,
                "hash_bits": hash_bits,
            }
            files.write_json(spark, f"{index.path}/index.json", header)

            hot_keys = key_sizes.select("key", num_pages.alias("pages")).filter(
                "pages > 1"
            )
            routed = lookup_join(
                index._with_bucket(entries), hot_keys, ["key"], ["doc_id"]
            )
            page = F.expr(
                "nvl2(pages, shiftrightunsigned(xxhash64(key, pmod(xxhash64(doc_id), pages)), 2) + 1, 0)"
            )
            partition_id = F.expr(
                f"int(if(page = 0, bucket / pow(2, {_KEY_BITS}) * {num_partitions}, page % {num_partitions}))"
            )
            routed = (
                routed.withColumn("page", page)
                .withColumn("owner", partition_id)
                .drop("pages")
            )
            schema = StructType(
                [*routed.drop("text").schema, *StructType.fromDDL(_CHAIN_SCHEMA)]
            )
            grouped = routed.repartitionById(num_partitions, "owner").groupBy(
                "owner", "page", "bucket"
            )
            resolved = grouped.applyInArrow(_resolve_page_chains, schema).drop("owner")
            resolved.write.parquet(f"{index.path}/buckets", compression="zstd")
        return index

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(f"{self.path}/{name}"))

    def _header(self) -> dict:
        return files.read_json(self.spark, f"{self.path}/index.json")

    def _with_bucket(self, keyed_df: DataFrame) -> DataFrame:
        with_slot = keyed_df.select(
            "*", _directory_slot(self._header()["global_depth"])
        )
        return with_slot.join(
            F.broadcast(self._read("directory").select("slot", "bucket")), "slot"
        ).drop("slot")

    def _entries(self) -> DataFrame:
        """Return all entries, merging duplicate groups that span a key's overflow pages."""
        entries = self._read("buckets")
        overflow = entries.filter("page > 0")
        join_keys = ["key", "page", "link"]
        heads = overflow.filter("kept").withColumn("text", text_or_empty())
        groups = heads.groupBy("key", "text").agg(
            F.expr("max(struct(keep_id, page)) AS winner"),
            F.expr("sum(group_size) AS total"),
        )
        resolved_heads = lookup_join(
            heads.select(*join_keys, "text"), groups, ["key", "text"], ["page"]
        ).drop("text")
        resolved_overflow = lookup_join(
            overflow, resolved_heads, join_keys, ["doc_id"]
        ).withColumns(
            {
                "keep_id": F.col("winner.keep_id"),
                "group_size": F.col("total"),
                "kept": F.expr("kept AND page = winner.page"),
            }
        )
        return entries.filter("page = 0").unionByName(
            resolved_overflow.drop("winner", "total")
        )

    def decisions(self) -> DataFrame:
        """Return every indexed row without its text, adding or replacing ``keep_id``, ``group_size`` and ``kept``."""
        return unpack_doc_struct(self._entries(), "keep_id", "group_size", "kept")

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their columns, with ``text`` last."""
        return unpack_doc_struct(self._entries().filter("kept"), "text")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for the rows of ``docs`` whose text is already in the index."""
        text = text_or_empty().alias("text")
        queries = self._with_bucket(
            docs.select(
                "doc_id", _hash_key(self._header()["hash_bits"]).alias("key"), text
            )
        )
        heads = self._entries().filter("kept").select("bucket", "key", text, "keep_id")
        candidates = lookup_join(
            heads,
            queries.select("bucket", "key").distinct(),
            ["bucket", "key"],
            ["keep_id"],
            "inner",
        )
        return lookup_join(
            queries, candidates, ["bucket", "key", "text"], ["doc_id"], "inner"
        ).select("doc_id", "keep_id")
