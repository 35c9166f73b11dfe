"""Ranking operators: the top row per group, all rows tied for the maximum, or the top k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
)

from tallymill.operators.joins import join_lookup, row_salt
from tallymill.plans.lineage import store
from tallymill.session import shuffle_partitions

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the ``order_by`` columns of its greatest row. Nulls sort lowest.

    This uses an aggregation, so each task shuffles only one candidate per key.
    """
    maxima = df.groupBy(*key_cols).agg(F.max(struct(*order_by)).alias("winner"))
    return maxima.select(*key_cols, "winner.*")


def rows_at_group_max(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows with the maximum ``value_col`` in their group. Group columns must not be null.

    Each partition is first filtered to its local maxima, which are then joined to the group maxima.
    Even a group in which every row ties is therefore never shuffled to a single task.
    """
    local_rank = F.rank().over(
        Window.partitionBy(*group_cols, "task").orderBy(desc(value_col))
    )
    ranked = df.withColumn("task", spark_partition_id()).withColumn(
        "rank_in_task", local_rank
    )
    candidates = store(ranked.filter(col("rank_in_task") == 1).select(df.columns))
    maxima = candidates.reduced(
        candidates.frame.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))
    )
    return join_lookup(
        candidates.frame, maxima, [*group_cols, value_col], "left_semi"
    ).select(df.columns)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Up to the window group limit threshold, Spark keeps only each task's top k rows per group before
    shuffling. For a larger k, an extra step salts each group and takes the top k per salt first.
    """
    spark = df.sparkSession

    def take_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("slice", pmod(row_salt(df), shuffle_partitions(spark)))
        df = take_top_k(salted, [*group_cols, "slice"]).drop("slice", "rank")
    return take_top_k(df, group_cols)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``rank``. The global window sees only k rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive 0-based ``row_no`` following ``order_by``, without a global window over all rows."""
    ordered = df.orderBy(*order_by).withColumn("block", spark_partition_id())
    return number_within_blocks(ordered, []).drop("block")


def number_within_blocks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a 0-based ``row_no`` per group. Each ``block`` must be sorted and contiguous within a partition.

    Rows get consecutive ids within their partition, and only one row per block is sorted to compute the
    block offsets. The ids are materialized because recomputing them could partition the rows differently.
    """
    block_cols = [*group_cols, "block"]
    with_ids = store(df.withColumn("row_id", monotonically_increasing_id())).frame
    block_sizes = with_ids.groupBy(block_cols).agg(
        F.min("row_id").alias("first_id"), count("*").alias("size")
    )
    block_start = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("block")
    ) - col("size")
    offsets = block_sizes.select(
        *block_cols, (block_start - col("first_id")).alias("shift")
    )
    row_no = (col("row_id") + col("shift")).alias("row_no")
    return join_lookup(with_ids, offsets, block_cols).select(*df.columns, row_no)
