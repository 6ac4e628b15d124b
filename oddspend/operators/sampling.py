"""Deterministic sampling by row ID hash, independent of partitioning, row order and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier, string_literal


def sampling_hash(ids: Sequence[str], seed: object) -> Column:
    """Hash the seed and ID columns into a uniformly distributed long for each row."""
    return F.expr(
        f"xxhash64({string_literal(str(seed))}, {', '.join(map(quote_identifier, ids))})"
    )


def is_sampled(row_hash: Column, sample_size: float, population_size: float) -> Column:
    """Return a predicate matching about the ``sample_size`` lowest hashes, or all rows if the population is no larger."""
    if sample_size >= population_size:
        return F.lit(True)
    return row_hash < int(sample_size / population_size * 2**64) - 2**63
