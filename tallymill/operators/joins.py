"""Equi-joins that broadcast a side only if its measured size is small, and otherwise salt hot keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tallymill.plans.lineage import Stored, store
from tallymill.plans.quoting import quote_name
from tallymill.session import shuffle_partitions

# Sampling only affects how rows are distributed across tasks, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MIN_SAMPLED_PAIRS = 25

# Salted keys are hash-partitioned, so each must cover few rows for the load to balance.
_SALTS_PER_HOT_THRESHOLD = 8

# Temporary columns for a salted join, with random suffixes to avoid collisions with input columns.
_HOT_KEY, _LEFT_SLICE, _RIGHT_SLICE = (
    f"{name}_{uuid.uuid4().hex[:8]}" for name in ("hot", "left", "right")
)


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the atomic, non-variant columns, which any hash function accepts."""
    atomic_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return [
        quote_name(field.name)
        for field in atomic_fields
        if field.dataType != VariantType()
    ]


def row_salt(df: DataFrame) -> Column:
    """Return a hash for salting rows that share a key, including exact duplicates.

    It depends on a row's values and partition id but not on the order within the partition,
    so a task retried after executor loss assigns every row the same salt.
    """
    return xxhash64(spark_partition_id(), *hashable_columns(df))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table that has few rows per key.

    The lookup is materialized once and its size is measured. If it fits the broadcast limit, ``df``
    is not shuffled; otherwise this falls back to ``salted_join``.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if stored.fits_broadcast:
        return df.join(broadcast(stored.frame), list(on), how)
    return salted_join(df, stored.frame, on, how, keys_like)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread them across tasks.

    A key with more than half of an average task's input rows or output pairs is salted, and its
    matching rows are replicated for each salt value. ``how`` is inner, left, left_semi or
    left_anti; only an inner join can also salt the right side.

    Hot keys are detected by sampling. If ``left`` is expensive to compute, such as the result of another
    join, pass a cheaper DataFrame with the same keys as ``keys_like`` to sample instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of the kind {how!r}.")
    hot_keys = _find_hot_keys(left if keys_like is None else keys_like, right, on, how)
    salt_cols = []
    if hot_keys is not None:
        salt_cols = [_LEFT_SLICE, _RIGHT_SLICE]
        left = _salt_join_side(
            left, hot_keys, on, scatter=_LEFT_SLICE, copy=_RIGHT_SLICE
        )
        right = _salt_join_side(
            right, hot_keys, on, scatter=_RIGHT_SLICE, copy=_LEFT_SLICE
        )
    # Without the hint, Spark would estimate a side's size from its compressed files and might broadcast it.
    return left.join(right.hint("merge"), [*on, *salt_cols], how).drop(*salt_cols)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame | None:
    """Return the hot keys (at most four per shuffle partition) with their salt count per side, or None."""
    join_key = struct(*on).alias("hot_key")
    keys = left.select(join_key, lit(True).alias("is_left")).union(
        right.select(join_key, lit(False))
    )
    sampled = keys.sample(_SAMPLE_FRACTION, seed=0).groupBy("hot_key")
    n, n_left = col("n"), col("n_left")
    n_pairs = (
        n_left.cast("double") * (n - n_left) if how in ("inner", "left") else lit(0.0)
    )
    counts = store(
        sampled.agg(count("*").alias("n"), count_if("is_left").alias("n_left")),
        rows=F.sum(n),
        most_rows=F.max(n),
        pairs=F.sum(n_pairs),
        most_pairs=F.max(n_pairs),
    )
    total_rows, max_rows, total_pairs, max_pairs = (
        value or 0 for value in counts.measures.values()
    )
    n_shares = 2 * shuffle_partitions(left.sparkSession)
    row_threshold = max(total_rows / n_shares, _MIN_SAMPLED_ROWS)
    # A pair is sampled only if both its rows are, so scale the row count by the sample fraction to match.
    pair_threshold = max(
        (total_pairs + total_rows * _SAMPLE_FRACTION) / n_shares, _MIN_SAMPLED_PAIRS
    )
    if max_rows <= row_threshold and max_pairs <= pair_threshold:
        return None

    def get_salt_count(load: Column, threshold: float) -> Column:
        return when(
            load > threshold, ceil(_SALTS_PER_HOT_THRESHOLD * load / threshold)
        ).otherwise(1)

    right_salts = (
        get_salt_count(n - n_left, row_threshold) if how == "inner" else lit(1)
    )
    left_salts = greatest(
        get_salt_count(n_left, row_threshold),
        ceil(get_salt_count(n_pairs, pair_threshold) / right_salts),
    )
    hot_keys = counts.frame.filter(
        (n > row_threshold) | (n_pairs > pair_threshold)
    ).select(
        col("hot_key").alias(_HOT_KEY),
        left_salts.cast("int").alias(f"n_{_LEFT_SLICE}"),
        right_salts.cast("int").alias(f"n_{_RIGHT_SLICE}"),
    )
    return counts.reduced(hot_keys).frame


def _salt_join_side(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], scatter: str, copy: str
) -> DataFrame:
    """Assign each row one salt in the ``scatter`` column and replicate it for every ``copy`` salt of its key."""
    salted = df.withColumn(scatter, row_salt(df))
    with_salt_counts = salted.join(
        broadcast(hot_keys), struct(*on) == col(_HOT_KEY), "left"
    )
    n_salts, n_replicas = (coalesce(f"n_{name}", lit(1)) for name in (scatter, copy))
    return with_salt_counts.select(
        *map(quote_name, df.columns),
        pmod(scatter, n_salts).cast("int").alias(scatter),
        explode(sequence(lit(0), n_replicas - 1)).alias(copy),
    )
