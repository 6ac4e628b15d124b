"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

As in the paper, a set is represented by the tokens of its MinHash sketch. Each bucket samples on average
``1 / threshold`` token positions and splits into one child per token at those positions, so a pair at the threshold
collides in one child on average and less similar pairs collide less often. Small buckets are compared by brute
force, and independent runs are added until the target recall is reached.

The search returns neighbourhoods (connected components of the candidate graph) instead of pairs. A bucket can stop
splitting as soon as all its sets are known to be connected, so a large near-duplicate cluster takes linear work.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.llm.blocks import (
    iter_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffer,
    release_memory,
    splitmix64,
)
from oddspend.llm.shingles import SKETCH_TOKENS
from oddspend.operators.components import connected_components, union_sets
from oddspend.operators.joins import lookup_join
from oddspend.runtime import materialize, scratch_scope

# Paths are computed locally per set, so expand this many levels before shuffling to count bucket sizes.
_LEVELS_PER_SHUFFLE = 4
# Large buckets are first salted into random groups of about this size, which is enough to connect dense clusters.
_TINY_BUCKET_SIZE = 32
_PATHS_PER_BLOCK = 1 << 16
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _tokens(sketches: pa.Array) -> np.ndarray:
    return to_byte_buffer(sketches)[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)


@dataclass(frozen=True)
class ChosenPathSearch:
    """Similarity search that finds a pair at ``threshold`` with probability ``recall``, or higher for more similar pairs.

    For buckets of up to ``small_bucket`` sets, comparing sketches in one task is cheaper than another shuffle.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.least_shared > 0
        ):
            raise ValueError(
                "The recall must lie between 0 and 1, and the threshold be at most 1 and well above 0"
            )

    @cached_property
    def _chance_of_sharing(self) -> np.ndarray:
        """Binomial PMF of the number of matching sketch tokens for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of matching tokens for a candidate pair. Uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._chance_of_sharing), (1 - self.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to stay within half the false-negative budget at ``depth`` levels."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(match_counts))
        for _ in range(depth):
            child_miss_prob = 1 - match_counts / SKETCH_TOKENS * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[match_counts < self.least_shared] = 1
        max_miss_prob = (1 - self.recall) / 2
        return next(
            runs
            for runs in itertools.count(1)
            if self._chance_of_sharing @ miss_prob**runs <= max_miss_prob
        )

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend each set's paths. A bucket's sampled token positions are derived from its path hash."""
        for block in iter_blocks(batches, "paths", _PATHS_PER_BLOCK):
            tokens = _tokens(block["sketch"])
            row_indices = block["paths"].value_parent_indices().to_numpy()
            paths = block["paths"].flatten().to_numpy().view(np.uint64)
            for _ in range(_LEVELS_PER_SHUFFLE):
                offsets = lengths_to_offsets(
                    (1 / self.threshold + (paths >> 32) / 2**32).astype(np.int64)
                )
                parents = offsets_to_segment_ids(offsets)
                child_ordinals = np.arange(1, len(parents) + 1) - offsets[parents]
                row_indices = row_indices[parents]
                hashes = splitmix64(
                    paths[parents] + child_ordinals.view(np.uint64) * _GOLDEN_GAMMA
                )
                paths = splitmix64(hashes + tokens[row_indices, hashes % SKETCH_TOKENS])
            yield pa.record_batch(
                {"path": paths.view(np.int64), "node": block["node"].take(row_indices)}
            )
        release_memory()

    def _flood(
        self, members: np.ndarray, tokens: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a bucket's spanning forest edges by flood fill, comparing each set only with unvisited sets."""
        unvisited = members
        unvisited_tokens = tokens[members]
        stack = []
        while len(unvisited):
            if not stack:
                stack = [unvisited[0]]
                unvisited = unvisited[1:]
                unvisited_tokens = unvisited_tokens[1:]
            current = stack.pop()
            is_similar = (unvisited_tokens == tokens[current]).sum(
                axis=1, dtype=np.uint8
            ) >= self.least_shared
            if neighbors := unvisited[is_similar].tolist():
                yield from ((current, neighbor) for neighbor in neighbors)
                stack = stack + neighbors
                unvisited = unvisited[~is_similar]
                unvisited_tokens = unvisited_tokens[~is_similar]

    def _brute_force(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the sets within each bucket and emit one spanning forest per block of buckets."""
        for block in iter_blocks(batches, "members", _PATHS_PER_BLOCK):
            members, offsets = (
                block["members"].flatten(),
                block["members"].offsets.to_numpy(),
            )
            nodes, first_indices, node_indices = np.unique(
                members.field("node").to_numpy(), return_index=True, return_inverse=True
            )
            tokens = _tokens(members.field("sketch"))[first_indices]
            edges = [
                edge
                for bucket in np.split(node_indices, offsets[1:-1])
                for edge in self._flood(bucket, tokens)
            ]
            roots = nodes[
                union_sets(
                    np.arange(len(nodes)), *np.array(edges, np.int64).reshape(-1, 2).T
                )
            ]
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)
        release_memory()

    def _split(
        self, frontier: DataFrame, sketches: DataFrame, components: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the buckets in ``frontier`` and compare the sets within each child bucket.

        Returns ``components`` updated with the new edges, and ``(path, node)`` rows for the buckets that need
        another split: large buckets that span more than one component.
        """
        with scratch_scope(sketches.sparkSession) as checkpoint:
            assignments = materialize(
                frontier.mapInArrow(self._descend, "path long, node long")
            )
            buckets = materialize(
                assignments.groupBy("path").count().filter("count > 1")
            )
            members = lookup_join(assignments, buckets, ["path"], ["node"], "inner")
            is_large = f"count > {self.small_bucket}"
            salt = F.expr(
                f"if({is_large}, pmod(xxhash64(path, node), ceil(count / {_TINY_BUCKET_SIZE})), 0)"
            )
            groups = members.groupBy("path", salt).agg(
                F.sort_array(F.collect_list("node")).alias("nodes")
            )
            # Near-duplicates produce many buckets with identical members, so deduplicate the groups before comparing.
            groups = (
                groups.select("nodes")
                .distinct()
                .selectExpr("xxhash64(nodes) AS group", "explode(nodes) AS node")
            )
            members_agg = F.collect_list(F.struct("node", "sketch")).alias("members")
            groups = groups.join(sketches, "node").groupBy("group").agg(members_agg)
            components = checkpoint(
                connected_components(
                    groups.mapInArrow(self._brute_force, "a long, b long").union(
                        components
                    )
                )
            )

            large_members = members.filter(is_large).select("path", "node")
            if buckets.filter(is_large).isEmpty():
                return components, large_members.limit(0)
            labelled = lookup_join(
                large_members, components, ["node"], ["path"]
            ).withColumn("label", F.coalesce("component", "node"))
            mixed_buckets = (
                labelled.groupBy("path")
                .agg(F.expr("min(label) != max(label) AS mixed"))
                .filter("mixed")
            )
            return components, checkpoint(
                lookup_join(
                    large_members,
                    mixed_buckets.select("path"),
                    ["path"],
                    ["node"],
                    "inner",
                )
            )

    def neighborhoods(self, sketches: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for each set in the materialized ``sketches (node, sketch)`` that has a candidate.

        The initial runs reach the target recall for pairs that collide in a small bucket. Deeper splits miss more
        pairs, but only among sets in large buckets, so extra runs on those sets compensate for the depth reached.
        """
        components = sketches.selectExpr("node", "node AS component").limit(0)
        active_sketches, completed_runs, max_depth = sketches, 0, _LEVELS_PER_SHUFFLE
        while completed_runs < (required_runs := self.runs_needed(max_depth)):
            root_paths = F.array(
                *(
                    F.xxhash64(F.lit(self.seed), F.lit(run))
                    for run in range(completed_runs, required_runs)
                )
            )
            components, unresolved = self._split(
                active_sketches.withColumn("paths", root_paths),
                active_sketches,
                components,
            )
            depth, is_first_pass, completed_runs = (
                _LEVELS_PER_SHUFFLE,
                not completed_runs,
                required_runs,
            )
            if is_first_pass and not unresolved.isEmpty():
                active_sketches = materialize(
                    sketches.join(unresolved, "node", "left_semi")
                )
            while not unresolved.isEmpty():
                frontier = (
                    unresolved.groupBy("node")
                    .agg(F.collect_list("path").alias("paths"))
                    .join(active_sketches, "node")
                )
                components, unresolved = self._split(
                    frontier, active_sketches, components
                )
                depth += _LEVELS_PER_SHUFFLE
            max_depth = max(max_depth, depth)
        return components
