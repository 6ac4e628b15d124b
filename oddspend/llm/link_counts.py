"""Compute exact similarity links within candidate components, as link counts and a spanning forest instead of pairs.

A component that is too large for one task is hash-partitioned into blocks, and each pair of blocks is compared as a
tile. Jaccard distance obeys the triangle inequality, so all texts within half the maximum distance of the component's
center are linked to one another. Links within this core are counted without pairwise comparisons.

Version chains and templated pages form components with many blocks but few links. In those, a text is only compared
with the blocks that pass the prefix filter (Chaudhuri, Ganti and Kaushik, 2006), which has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspend.llm.blocks import to_list_array, lengths_to_offsets, apply_block_udf
from oddspend.llm.shingles import overlaps, iter_shingle_sets
from oddspend.operators.components import union_sets
from oddspend.operators.joins import lookup_join
from oddspend.runtime import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_shuffle_partitions,
)

# Give short texts a minimum cost in shingles to bound the number of texts per block.
_COST_SQL = "greatest(shingles, 512)"
_MIN_BLOCK_SHINGLES = 1 << 15
# Up to this many blocks, replicating a text to all of them is cheaper than running the prefix filter.
_SMALL_COMPONENT_BLOCKS = 32
# Maximum number of texts grouped under one shingle. Texts with a more frequent prefix shingle go to every block.
_MAX_SHINGLE_FREQUENCY = 1024


@dataclass(frozen=True)
class LinkCounter:
    threshold: Fraction
    width: int
    block_shingles: int

    def _consensus(self, block: pa.Table) -> pa.Table:
        """Return the component's center: the shingles that occur in more than half of the block's texts."""
        shingles, counts = np.unique(
            np.concatenate(list(iter_shingle_sets(block["text"], self.width))),
            return_counts=True,
        )
        return pa.table(
            {
                "component": block["component"][:1],
                "center": [shingles[2 * counts > len(block)].tobytes()],
            }
        )

    def _near_center(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        min_similarity = (1 + self.threshold) / 2
        for batch in batches:
            is_core = []
            for shingles, packed_center in zip(
                iter_shingle_sets(batch["text"], self.width), batch["center"]
            ):
                center = np.frombuffer(packed_center.as_py(), np.uint64)
                overlap = len(np.intersect1d(shingles, center, assume_unique=True))
                is_core.append(
                    overlap >= min_similarity * (len(shingles) + len(center) - overlap)
                )
            yield batch.select(["node"]).filter(pa.array(is_core, pa.bool_()))

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        split_index = int(np.searchsorted(tile["block"].to_numpy(), low, "right"))
        left = slice(0, split_index)
        right = slice(0 if low == high else split_index, len(tile))
        shingle_sets = list(iter_shingle_sets(tile["text"], self.width))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = overlaps(shingle_sets, left, right)
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        is_similar = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        dst = dst + right.start

        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_sets(np.arange(len(tile)), src, dst)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _with_core(self, members: DataFrame, block_counts: DataFrame) -> DataFrame:
        large_components = lookup_join(
            members, block_counts, ["component"], ["node"], "inner"
        )
        sample_block = large_components.filter(
            "pmod(xxhash64(node), blocks) = pmod(xxhash64(component), blocks)"
        )
        centers = sample_block.groupBy("component").applyInArrow(
            lambda block: self._consensus(block), "component long, center binary"
        )
        core = lookup_join(
            large_components, centers, ["component"], ["node"]
        ).mapInArrow(self._near_center, "node long")
        return lookup_join(
            members, core.withColumn("core", F.lit(True)), ["node"], ["node"]
        ).fillna({"core": False})

    def _shingles(self, block: pa.RecordBatch) -> pa.Array:
        shingle_sets = list(iter_shingle_sets(block["text"], self.width))
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(s) for s in shingle_sets]),
        )

    def routes(self, assignments: DataFrame) -> DataFrame:
        """Return ``(node, partner)`` for each block that a text must be compared with, using the prefix filter.

        ``assignments`` has the columns ``(component, node, block, reach, text)``. Linked texts share at least the
        threshold fraction of each one's shingles, so their rarest common shingle is in both prefixes (each text's
        rarest shingles). Only blocks numbered below a text's ``reach`` are returned.
        """
        shingles = apply_block_udf(
            self._shingles, "array<long>", {"text": F.col("text")}
        )
        shingle_sets = assignments.select(
            "component", "node", "block", "reach", shingles.alias("own")
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
            .cast("long")
        )
        in_prefix = (
            rank * self.threshold.denominator
            >= F.col("size") * self.threshold.numerator
        )
        is_selective = F.expr(f"holders <= least(reach, {_MAX_SHINGLE_FREQUENCY})")
        with scratch_scope(assignments.sparkSession) as keep_result:
            postings = (
                materialize(shingle_sets)
                .selectExpr("*", "bigint(size(own)) AS size")
                .withColumn("own", F.explode("own"))
            )
            postings = postings.selectExpr(
                "node", "block", "reach", "size", "xxhash64(component, own) AS shingle"
            )
            frequencies = (
                postings.groupBy("shingle")
                .agg(F.count("*").alias("holders"))
                .filter("holders > 1")
            )
            ranked = lookup_join(
                postings, frequencies, ["shingle"], ["node"], "inner"
            ).withColumn("rare", in_prefix)
            prefixes = materialize(ranked.filter("rare"))

            blocks = F.collect_set("block").over(Window.partitionBy("shingle"))
            selective = (
                prefixes.filter(f"holders <= {_MAX_SHINGLE_FREQUENCY}")
                .withColumn("blocks", blocks)
                .filter(is_selective)
            )
            fallback = prefixes.filter(~is_selective).select("node", "reach").distinct()
            targets = selective.select("node", "reach", "blocks").union(
                fallback.selectExpr("*", "sequence(0, reach - 1)")
            )
            partners = targets.withColumn("partner", F.explode("blocks")).filter(
                "partner < reach"
            )
            return keep_result(partners.select("node", "partner").distinct())

    def count(self, members: DataFrame) -> DataFrame:
        """Return ``(node, root, links)`` for the materialized ``members (node, component, copies, shingles, text)``.

        A node may have several rows. Its ``links`` sum to the total ``copies`` of all nodes similar to it, and each
        ``root`` is a node connected to it.
        """
        costs = members.groupBy("component").agg(
            F.expr(f"sum({_COST_SQL}) AS cost"), F.expr("count(*) AS texts")
        )
        costs, (total_work, max_cost) = materialize_with_metrics(
            costs, "sum(double(cost) * cost)", "max(cost)"
        )
        # Reduce the block size until large components produce enough tiles to keep all tasks busy.
        balanced_capacity = math.sqrt(
            (total_work or 0) / (4 * get_shuffle_partitions(members.sparkSession))
        )
        capacity = min(
            self.block_shingles, max(round(balanced_capacity), _MIN_BLOCK_SHINGLES)
        )
        block_counts = costs.selectExpr(
            "component", f"least(texts, ceil(cost / {capacity})) AS blocks"
        ).filter("blocks > 1")
        has_large = (max_cost or 0) > capacity
        members = (
            self._with_core(members, block_counts)
            if has_large
            else members.withColumn("core", F.lit(False))
        )
        layouts = members.groupBy("component").agg(
            F.expr(
                f"least(ceil(sum(if(core, 0, {_COST_SQL})) / {capacity}), count_if(NOT core)) AS rim_blocks"
            ),
            F.expr(
                f"least(ceil(sum(if(core, {_COST_SQL}, 0)) / {capacity}), count_if(core)) AS core_blocks"
            ),
            F.expr("sum(if(core, copies, 0)) AS core_copies"),
            F.expr("min(if(core, node, NULL)) AS core_root"),
        )
        with_layout = lookup_join(members, layouts, ["component"], ["node"])
        core_links = with_layout.filter("core").selectExpr(
            "node", "core_root AS root", "core_copies - copies AS links"
        )

        block_expr = "if(core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks)) AS block"
        assignments = with_layout.filter("rim_blocks > 0").selectExpr(
            "*", block_expr, "rim_blocks + if(core, 0, core_blocks) AS reach"
        )
        replicated = assignments.selectExpr(
            "*", "explode(sequence(0, reach - 1)) AS partner"
        )
        if (max_cost or 0) > _SMALL_COMPONENT_BLOCKS * capacity:
            large = assignments.filter(f"rim_blocks > {_SMALL_COMPONENT_BLOCKS}")
            replicated = replicated.filter(
                f"rim_blocks <= {_SMALL_COMPONENT_BLOCKS}"
            ).unionByName(large.join(self.routes(large), "node"))
        tile_key_exprs = (
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        tiles = replicated.selectExpr(
            "component", "node", "copies", "text", "block", *tile_key_exprs
        )
        tile_links = tiles.groupBy("component", "low", "high").applyInArrow(
            lambda tile: self._compare_tile(tile), "node long, root long, links long"
        )
        return tile_links.union(core_links)
