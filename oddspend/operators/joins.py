"""Skew-resistant joins between a large table and a smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.runtime import (
    estimate_size_bytes,
    get_input_bytes,
    materialize,
    materialize_with_count,
)
from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

# A Bloom filter of 2 ** 20 words (8 MB) has a false positive rate of about 1% for five million keys.
_BLOOM_WORD_BITS = 20
_BLOOM_MIN_SIZE_RATIO = 3


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows of ``df`` that pass a Bloom filter built from ``keys_df``, or those that fail it for ``left_anti``.

    The filter has a fixed size, so it can always be broadcast.
    """
    dtypes = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'try_cast({quote_identifier(name)} AS {dtypes[name]})' for name in on)})"
    word_index_sql = f"shiftrightunsigned({hash_sql}, {64 - _BLOOM_WORD_BITS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index_sql} AS _word")).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"_word = {word_index_sql} AND _bits = (_bits | {bitmask_sql})"),
        how,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how="left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key; ``how`` is left or inner.

    The lookup table is broadcast if it is small enough. Otherwise the rows of ``df`` are first
    counted per join key. Hot keys (too many rows for one task) are salted by the hash of
    ``salt_cols``, which should distinguish rows within a key, and only their lookup rows are
    replicated. Rows with a null key never match, so they are salted by the full hash. An inner join
    also applies a Bloom filter to drop most unmatched rows before the shuffle.
    """
    join_keys = list(on)
    if not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    if how == "inner":
        df = _apply_bloom_filter(df, lookup_df, join_keys)
    num_salts = F.ceil(F.count("*") / MAX_GROUP_ROWS.of(df.sparkSession)).alias(
        "_salts"
    )
    hot_keys_df, num_hot_keys = materialize_with_count(
        df.groupBy(*join_keys).agg(num_salts).filter("_salts > 1")
    )
    if not num_hot_keys:
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    row_hash = F.xxhash64(*salt_cols)
    has_null_key = F.array_contains(F.array(*map(F.isnull, join_keys)), True)
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
    )
    salted_df = (
        df.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return salted_df.join(
        replicated_df.drop("_salts"), [*join_keys, "_salt"], how
    ).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is in the materialized ``keys_df``. Unmatched rows cost only the scan.

    If the keys are too large to broadcast, a fixed-size Bloom filter is built from them first, and only the rows
    that pass it are shuffled.
    """
    keys_df = keys_df.select(*on)
    columns = list(map(quote_identifier, df.columns))
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(on), "left_semi").select(*columns)
    return (
        _apply_bloom_filter(df, keys_df, on)
        .join(keys_df.distinct(), list(on), "left_semi")
        .select(*columns)
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], null_matches: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``keys_df``. Both inputs should be materialized.

    If ``df`` is much larger than ``keys_df``, only the rows that pass a Bloom filter of the keys may be shuffled.
    """
    equality_op = "<=>" if null_matches else "="
    join_condition = F.expr(
        " AND ".join(
            f"own.{name} {equality_op} other.{name}"
            for name in map(quote_identifier, on)
        )
    )
    keys_much_smaller, keys_df = _BLOOM_MIN_SIZE_RATIO * get_input_bytes(
        keys_df
    ) <= get_input_bytes(df), keys_df.select(*on)

    def exact_anti_join(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.alias("own").join(
            keys_df.alias("other"), join_condition, "left_anti"
        )

    if fits_broadcast(df) or not keys_much_smaller:
        return exact_anti_join(df)
    return _apply_bloom_filter(df, keys_df, on, "left_anti").union(
        exact_anti_join(_apply_bloom_filter(df, keys_df, on))
    )
