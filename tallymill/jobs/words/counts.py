"""Exact and approximate word frequencies.

A word is a non-empty token of lower-cased text delimited by ASCII whitespace or ASCII punctuation.
All other characters, such as accents and no-break spaces, are treated as part of a word.
"""

import math
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from tallymill.functions.text import split_words
from tallymill.operators.ranking import top_k
from tallymill.sinks.files import write_text
from tallymill.sources.files import read_lines, repartition_if_skewed
from tallymill.sources.tables import read_table, repartition_if_few_row_groups

SEPARATORS = {"space": " ", "tab": "\t"}

# A frequent-items sketch tracking m words has a per-word error below 3.5 / m of the total word count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 1_000


def explode_words(df: DataFrame, text_col: str, *extra_cols: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` occurrence, keeping ``extra_cols``."""
    tokens = df.select(*extra_cols, explode(split_words(col(text_col))).alias("word"))
    return tokens.filter(col("word") != "")


def count_words(df: DataFrame, text_col: str, *group_cols: str) -> DataFrame:
    """Count occurrences ``n`` of each word by ``group_cols``, with partial aggregation before the shuffle."""
    return (
        explode_words(df, text_col, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n"))
    )


def estimate_frequent_words(
    df: DataFrame, text_col: str, share: float, error: float
) -> DataFrame:
    """Find every word with a relative frequency of at least ``share``, using fixed-size sketches.

    ``approx_n`` is off by at most ``error`` times ``total_words``, and no word below
    ``share - 2 * error`` is returned. The vocabulary is never shuffled, and the per-partition sketches
    are merged in two stages so that no single task receives all of them.
    """
    if not 0 < 2 * error < share:
        raise ValueError("The error must be positive and less than half of the share.")
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error)
    max_results = math.ceil(1 / (share - 2 * error))
    sketches = (
        explode_words(df, text_col)
        .groupBy((spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("total_words"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_results})"))
    candidates = merged.select(estimates.alias("word", "approx_n"), "total_words")
    return candidates.filter(col("approx_n") >= (share - error) * col("total_words"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``word`` in the documents with its occurrence count ``n``.

    Documents are not deduplicated. Use ``run_word_count`` to read text files and write the sorted
    counts.
    """
    return count_words(_read_documents(spark, data_dir), "text")


def top_words(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with their ``rank``.

    Ties are broken in code point order, so the result is deterministic.
    """
    ranked = top_k(word_count(spark, data_dir), [desc("n"), asc("word")], k)
    return ranked.select("rank", "word", "n")


def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Estimate the most frequent words (heavy hitters) without counting the full vocabulary.

    Returns every word with at least ``share`` of ``total_words``; ``approx_n`` is off by at most
    ``error`` times that total.
    """
    return estimate_frequent_words(
        _read_documents(spark, data_dir), "text", share, error
    )


def run_word_count(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    separator: Literal["space", "tab"] = "space",
) -> None:
    """Count the words in plain or gzip text files and write ``word n`` lines, sorted by word."""
    lines = repartition_if_skewed(
        read_lines(spark, input_folder).select("line"), input_folder
    )
    write_text(
        count_words(lines, "line").orderBy("word"), output_folder, SEPARATORS[separator]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, "documents").select("text")
    )
