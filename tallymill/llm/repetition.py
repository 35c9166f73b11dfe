"""Repetition-based quality filters that measure duplicate n-grams and lines within a text.

Each document is evaluated independently, in a single pass without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, struct, when

from tallymill.llm.corpus import (
    limit_arrow_batch_size,
    read_corpus,
    get_unique_column_name,
)
from tallymill.llm.texts import (
    TextBuffer,
    WordSpans,
    hash_spans,
    offsets_to_group_ids,
    iter_text_chunks,
    rolling_hashes,
    flag_run_starts,
    mix64,
    split_words,
    segment_sums,
)
from tallymill.plans.barriers import with_column_once
from tallymill.sources.tables import repartition_if_few_row_groups

# Markup and decorative characters, counted for reporting.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet to be kept. Shares are fractions of its word characters.

    Short n-grams repeat by chance in any long text, so their thresholds are the most lenient.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_share: float = 0.3
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.7, 5: 0.4, 7: 0.35, 10: 0.25}
    )


def with_repetition_metrics(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and the filter result to each document.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words`` and ``dup_<n>gram_chars``: words covered by repeated 8-grams and characters
      covered by repeated n-grams, including the first occurrence;
    * ``base_failed``: the text has too few words or too many repeated words;
    * ``rejected_for`` (the first failed check, or null) and ``kept``.

    A value equal to its threshold passes. A null or blank text has no words and is rejected. Texts are
    not truncated, and identical rows get identical results.
    """
    limit_arrow_batch_size(documents.sparkSession)
    ngram_sizes = sorted(limits.max_ngram_shares)
    metric_names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    @arrow_udf(", ".join(f"{name} bigint" for name in metric_names))
    def metrics_udf(text: pa.Array) -> pa.Array:
        parts = [
            _compute_metrics(texts, ngram_sizes) for texts in iter_text_chunks(text)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate([part[name] for part in parts]) for name in metric_names],
            metric_names,
        )

    too_short = col("n_words") < limits.min_words
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    reason = when(too_short, "few_words").when(too_repetitive, "repeated_words")
    reason = reason.when(
        col("dup_line_chars") > limits.max_line_share * col("word_chars"),
        "repeated_lines",
    )
    for n in ngram_sizes:
        max_dup_chars = limits.max_ngram_shares[n] * col("word_chars")
        reason = reason.when(
            col(f"dup_{n}gram_chars") > max_dup_chars, f"repeated_{n}grams"
        )

    metrics_col = get_unique_column_name(documents, "measures")
    return (
        with_column_once(
            documents, metrics_col, metrics_udf(col("text").cast("binary"))
        )
        .withColumns({name: col(metrics_col)[name] for name in metric_names})
        .withColumns(
            {"base_failed": too_short | too_repetitive, "rejected_for": reason}
        )
        .withColumn("kept", isnull("rejected_for"))
        .drop(metrics_col)
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``with_repetition_metrics`` marks as kept, with their original columns."""
    packed = documents.select("text", struct("*").alias("row"))
    return with_repetition_metrics(packed, limits).filter("kept").select("row.*")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it is suitable for training."""
    documents = repartition_if_few_row_groups(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    metrics_df = with_repetition_metrics(documents).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics_df.select(
        *leading_cols,
        *(name for name in metrics_df.columns if name not in leading_cols),
    )


def _compute_metrics(
    texts: TextBuffer, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    continuation_bytes = np.flatnonzero(texts.data >> 6 == 2)
    continuation_word_ids = (
        np.searchsorted(words.starts, continuation_bytes, "right") - 1
    )
    char_counts = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words.starts))
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )
    in_duplicate_line, is_line_start = _flag_duplicate_lines(texts, words)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(char_counts, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": segment_sums(in_duplicate_line & is_line_start, words.offsets),
        "dup_line_chars": segment_sums(in_duplicate_line * char_counts, words.offsets),
    }

    word_hashes = _salt_hashes_by_text(
        hash_spans(texts.data, words.starts, words.ends),
        offsets_to_group_ids(words.offsets),
    )
    candidates = np.arange(len(word_hashes))
    for n, hashes in islice(
        rolling_hashes(word_hashes), max([REPEAT_WINDOW, *ngram_sizes])
    ):
        if n == REPEAT_WINDOW or n in ngram_sizes:
            # An n-gram can only repeat if its prefix does, so the candidate positions shrink as n grows.
            candidates = candidates[candidates < len(hashes)]
            candidates = candidates[_is_duplicated(hashes[candidates])]
            covered = np.zeros(len(word_hashes), bool)
            for offset in range(n):
                covered[candidates + offset] = True
            metrics[f"dup_{n}gram_chars"] = segment_sums(
                covered * char_counts, words.offsets
            )
            if n == REPEAT_WINDOW:
                metrics["n_repeat_words"] = segment_sums(covered, words.offsets)
    return metrics


def _flag_duplicate_lines(
    texts: TextBuffer, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for words whose line duplicates an earlier one in the same text, and words that start a line."""
    line_feeds = np.flatnonzero(texts.data == ord("\n"))
    line_offsets = np.union1d(line_feeds + 1, texts.offsets)
    word_line_ids = offsets_to_group_ids(np.searchsorted(words.starts, line_offsets))
    is_line_start = flag_run_starts(word_line_ids)
    line_ids = word_line_ids[is_line_start]
    starts = line_offsets[line_ids]
    ends = line_offsets[line_ids + 1]
    ends -= texts.data[ends - 1] == ord("\n")
    hashes = _salt_hashes_by_text(
        hash_spans(texts.data, starts, ends),
        np.searchsorted(texts.offsets, starts, "right"),
    )
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return is_duplicate[np.cumsum(is_line_start) - 1], is_line_start


def _salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their text id, so a single sort finds within-text duplicates for a whole chunk."""
    return mix64(mix64(hashes) + text_ids.astype(np.uint64))


def _is_duplicated(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
