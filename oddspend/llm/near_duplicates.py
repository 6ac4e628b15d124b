"""Detect near-duplicate documents with a self-join on the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.llm.blocks import iter_blocks, release_memory, splitmix64
from oddspend.llm.chosen_path import ChosenPathSearch
from oddspend.llm.columns import (
    TEXT_KEY_COLUMNS,
    pack_doc_struct,
    text_key_exprs,
    unpack_doc_struct,
    text_or_empty,
)
from oddspend.llm.link_counts import LinkCounter
from oddspend.llm.shingles import compute_shingle_hashes, compute_minhash_sketches
from oddspend.operators.batches import pack_matrix
from oddspend.operators.components import connected_components
from oddspend.operators.joins import lookup_join
from oddspend.runtime import materialize, scratch_scope, ship_package

# Texts with the same 128-bit sum of shingle hashes are treated as duplicates and enter the search as a single set.
_FINGERPRINT_COLUMNS = ["sum_low", "sum_high"]
_SKETCH_SCHEMA = "doc_id long, key_id long, key_hash long, sum_low long, sum_high long, shingles long, sketch binary"


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            hashes, offsets = compute_shingle_hashes(block["text"], width)
            sketch_columns = {
                "sum_low": np.add.reduceat(hashes, offsets[:-1]).view(np.int64),
                "sum_high": np.add.reduceat(splitmix64(hashes), offsets[:-1]).view(
                    np.int64
                ),
                "shingles": np.diff(offsets),
                "sketch": pack_matrix(compute_minhash_sketches(hashes, offsets)),
            }
            yield pa.record_batch(
                {name: block[name] for name in ("doc_id", *TEXT_KEY_COLUMNS)}
                | sketch_columns
            )
        release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), *text_key_exprs(), text_or_empty().alias("text")
    )
    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _classify(
    docs: DataFrame, search: ChosenPathSearch, width: int, block_shingles: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as keep_result:
        rows = materialize(_compute_sketches(docs, width))
        distinct_sets = rows.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("row").alias("node"), F.count("*").alias("copies")
        )
        duplicate_sets = materialize(distinct_sets.filter("copies > 1"))
        rows = lookup_join(
            rows, duplicate_sets, _FINGERPRINT_COLUMNS, ["row"]
        ).withColumn("node", F.coalesce("node", "row"))
        rows = rows.fillna({"copies": 1})
        distinct_sets = rows.filter("row = node")

        neighborhoods = search.neighborhoods(distinct_sets.select("node", "sketch"))
        candidates = distinct_sets.select(
            "node", *TEXT_KEY_COLUMNS, "copies", "shingles"
        ).join(neighborhoods, "node")
        texts = docs.select(*text_key_exprs(), text_or_empty().alias("text"))
        members = materialize(
            lookup_join(
                texts, candidates, TEXT_KEY_COLUMNS, TEXT_KEY_COLUMNS, "inner"
            ).dropDuplicates(["node"])
        )
        threshold = Fraction(search.threshold).limit_denominator(10**6)
        links = materialize(
            LinkCounter(threshold, width, block_shingles).count(members)
        )

        clusters = connected_components(links.selectExpr("node AS a", "root AS b"))
        linked_nodes = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(clusters, "node")
        )
        rows = lookup_join(
            rows.drop("sketch"), linked_nodes, ["node"], ["row"]
        ).withColumns(
            {
                "component": F.coalesce("component", "node"),
                "n_links": F.expr("coalesce(links, 0) + copies - 1"),
            }
        )
        cluster_stats = (
            rows.filter("n_links > 0")
            .groupBy("component")
            .agg(
                F.expr("min(struct(doc_id IS NULL, doc_id, key_hash, row)) AS first"),
                F.count("*").alias("class_size"),
            )
        )
        return keep_result(
            lookup_join(rows, cluster_stats, ["component"], ["row"]).selectExpr(
                "doc_id",
                "coalesce(first.doc_id, doc_id) AS class_id",
                "n_links",
                "coalesce(class_size, 1) AS class_size",
                "row = coalesce(first.row, row) AS kept",
                *TEXT_KEY_COLUMNS,
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    *,
    width: int = 5,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links, class_size, kept`` for every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets reaches ``search.threshold``.
    ``search`` generates the candidates, and every link is then verified on the full texts. ``n_links`` is the number
    of other rows a row is linked to, including exact duplicates. A cluster is a connected component; its ``class_id``
    is its smallest ``doc_id``, whose row is marked ``kept``. ``block_shingles`` limits how much a task compares at a
    time and does not affect the result.

    Words are compared without normalization. A text with fewer than ``width`` words is a single shingle, so null,
    empty and blank texts are duplicates of one another. Null ids sort last, duplicate rows are counted separately,
    and exactly one row per cluster is kept. All other columns are dropped.
    """
    return _classify(docs, search, width, block_shingles).drop(*TEXT_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    *,
    width: int = 5,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all its columns."""
    linked_by_key = (
        _classify(docs, search, width, block_shingles)
        .filter("n_links > 0")
        .groupBy(*TEXT_KEY_COLUMNS)
    )
    duplicate_keys = linked_by_key.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize(duplicate_keys.filter("NOT all_stay"))
    flagged = lookup_join(
        docs.select(pack_doc_struct(docs.columns), *text_key_exprs()),
        duplicate_keys,
        TEXT_KEY_COLUMNS,
        TEXT_KEY_COLUMNS,
    )
    deduplicated = flagged.filter("one_stays IS NULL")
    if not duplicate_keys.filter("one_stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("one_stays").dropDuplicates(TEXT_KEY_COLUMNS)
        )
    return unpack_doc_struct(deduplicated)
