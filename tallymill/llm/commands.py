"""Commands that apply one operator to a Parquet table and write the result to a new table.

Each reports its input and output row counts. Nothing is overwritten: the output folder must not exist.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import Report
from tallymill.llm.chat_format import format_reply_trees
from tallymill.llm.mixing import MAX_PASSES, named_weights, plan_mix
from tallymill.llm.near_duplicates import NearDuplicateRule, drop_near_duplicates
from tallymill.llm.passages import MIN_BYTES, remove_repeated_passages
from tallymill.llm.repetition import RepetitionLimits, drop_repetitive
from tallymill.llm.tokenising import BytePairTokenizer
from tallymill.plans.lineage import working_space
from tallymill.storage.folders import exists


def run_drop_repetitive(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    *,
    min_words: int = RepetitionLimits.min_words,
    max_repeat_percent: int = RepetitionLimits.max_repeat_percent,
) -> Report:
    """Filter out documents that are too short or too repetitive, and write the rest."""
    limits = RepetitionLimits(min_words, max_repeat_percent)
    return _run_operator(
        spark, documents, output_folder, lambda df: drop_repetitive(df, limits)
    )


def run_drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    *,
    similarity: float = NearDuplicateRule.similarity,
    shingle_words: int = NearDuplicateRule.shingle_words,
) -> Report:
    """Deduplicate documents, writing the first of each cluster of exact and near duplicates."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs at least one word."
        )
    rule = NearDuplicateRule(similarity, shingle_words)
    return _run_operator(
        spark, documents, output_folder, lambda df: drop_near_duplicates(df, rule)
    )


def run_cut_repeated_passages(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    *,
    min_bytes: int = MIN_BYTES,
) -> Report:
    """Remove passages that occur earlier in the corpus, and write the resulting documents."""
    return _run_operator(
        spark,
        documents,
        output_folder,
        lambda df: remove_repeated_passages(df, min_bytes),
    )


def run_mix(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    weights: Sequence[str],
    *,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> Report:
    """Write the documents in training order, mixed according to weights given as SOURCE=WEIGHT.

    Unlisted sources are excluded. A source missing from the table is an error, so a typo cannot skew the mix.
    """
    source_weights = _parse_weights(weights)

    def mix_sources(df: DataFrame) -> DataFrame:
        found_sources = (
            df.filter(col("source").isin(*source_weights))
            .select("source")
            .distinct()
            .collect()
        )
        if missing := sorted(
            source_weights.keys() - {row.source for row in found_sources}
        ):
            raise ValueError(f"No document comes from {', '.join(missing)}.")
        return plan_mix(
            df, named_weights(source_weights), share, max_passes, seed=seed
        ).documents()

    return _run_operator(spark, documents, output_folder, mix_sources)


def run_encode(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    *,
    vocabulary: str | None = None,
) -> Report:
    """Tokenise the documents and write them with token ids in place of text."""
    tokenizer = BytePairTokenizer(spark, vocabulary)
    return _run_operator(
        spark, documents, output_folder, lambda df: tokenizer.encode(df).drop("text")
    )


def run_decode(
    spark: SparkSession,
    encoded: str,
    output_folder: str,
    *,
    vocabulary: str | None = None,
) -> Report:
    """Decode tokenised documents and write them with text in place of token ids."""
    tokenizer = BytePairTokenizer(spark, vocabulary)
    return _run_operator(
        spark,
        encoded,
        output_folder,
        lambda df: tokenizer.decode(df).drop("token_ids", "n_tokens"),
    )


def run_format_chats(
    spark: SparkSession, messages: str, output_folder: str, *, n_branches: int = 1
) -> Report:
    """Write the best branches of each reply tree as training texts with their loss masks.

    The input table must have the columns conv_id, message_id, parent_id, role, text and score.
    """
    return _run_operator(
        spark, messages, output_folder, lambda df: format_reply_trees(df, n_branches)
    )


def _run_operator(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    operator: Callable[[DataFrame], DataFrame],
) -> Report:
    # Fail fast: Spark also rejects an existing folder, but only after the operator has done most of its work.
    if exists(spark, output_folder):
        raise FileExistsError(f"{output_folder} exists already; name a new folder.")
    df = spark.read.parquet(input_path)
    with working_space(spark):
        operator(df).write.parquet(output_folder)
    return {
        "rows_in": df.count(),
        "rows_out": spark.read.parquet(output_folder).count(),
    }


def _parse_weights(entries: Sequence[str]) -> dict[str, float]:
    weights = {}
    for entry in entries:
        source, separator, weight = entry.rpartition("=")
        if not separator or source in weights or not 0 < float(weight) < math.inf:
            raise ValueError(
                f"Give each source once, as SOURCE=WEIGHT with a positive weight, not as {entry!r}."
            )
        weights[source] = float(weight)
    return weights
