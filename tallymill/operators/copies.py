"""Collapse duplicate rows into counts, and expand counts back into rows."""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallymill.session import shuffle_partitions

COPIES_PER_CHUNK = 100_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``n_copies``."""
    return df.groupBy(df.columns).agg(count("*").alias("n_copies"))


def chunk_copy_numbers(
    df: DataFrame, count_col: str, copies_per_run: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replace ``count_col`` with ``copy_nos``, an array of 1-based copy numbers.

    Rows with more than ``copies_per_run`` copies are split into chunks and repartitioned to avoid skew.
    """
    n_copies = col(count_col)
    single_chunk_df = df.filter(n_copies.between(1, copies_per_run)).withColumn(
        "run_start", lit(1).cast("bigint")
    )
    multi_chunk_df = (
        df.filter(n_copies > copies_per_run)
        .withColumn(
            "run_start", explode(sequence(lit(1), n_copies, lit(copies_per_run)))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "run_start")
    )
    copy_numbers = sequence(
        "run_start", least(n_copies, col("run_start") + (copies_per_run - 1))
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn("copy_nos", copy_numbers)
        .drop(count_col, "run_start")
    )


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_run: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy_no``."""
    return (
        chunk_copy_numbers(df, count_col, copies_per_run)
        .withColumn("copy_no", explode("copy_nos"))
        .drop("copy_nos")
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number the duplicates of each row in ``copy_no``, without using a window function."""
    return repeat_rows(count_duplicates(df), "n_copies")


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch (a few thousand rows), without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation before its shuffle. Running this first
    prevents a heavily duplicated row from overloading a single shuffle partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
