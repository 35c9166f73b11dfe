"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One word bigram model is trained on the in-domain documents (the target) and another on all documents (the
background). To keep them comparable, they share a vocabulary and smoothing, and the background counts are
scaled to the target size. A document with lower cross-entropy under the target model than under the
background model resembles the target, rather than just being short or easy to predict.

Bigram counts are exact and cover every document. The vocabulary and counts stay distributed across the cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    try_divide,
)

from tallymill.llm.corpus import limit_arrow_batch_size, read_corpus
from tallymill.llm.count_tables import (
    COUNT_TABLE_SCHEMA,
    FAN_OUT,
    compute_corpus_totals,
    concat_totals,
    pack_int_rows,
    pack_entries,
    unpack_int_rows,
)
from tallymill.llm.lexicons import BLOCK_WORD_FIELDS, Lexicon, pack_words
from tallymill.llm.texts import (
    GOLDEN_RATIO_64,
    hash_spans,
    lengths_to_offsets,
    offsets_to_group_ids,
    iter_text_chunks,
    split_words,
)
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import store, working_space

PRIOR_WEIGHT = 1000.0

# Special token IDs precede the vocabulary IDs. ANY is the placeholder context used for unigram counts.
ANY, END, UNKNOWN, FIRST_WORD = range(4)

_DOCUMENT_FIELDS = (
    "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>"
)
_BLOCK_SCHEMA = f"block bigint, {_DOCUMENT_FIELDS}, tokens binary"
_SCORE_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_bits double, background_bits double"


@dataclass(frozen=True)
class _LanguageModels:
    """Parameters shared by both models. N-gram counts are supplied per block, in (target, background) order."""

    n_ids: int
    n_tokens: tuple[int, int]
    prior_weight: float

    @property
    def n_keys(self) -> int:
        return 4 ** self.n_ids.bit_length()

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return unigram keys followed by bigram keys. The odd multiplier spreads them without collisions."""
        # Every document ends with END, so END is also the context of the next document's first word.
        ngrams = np.concatenate(
            [ANY * self.n_ids + tokens, np.roll(tokens, 1) * self.n_ids + tokens]
        )
        return (ngrams.view(np.uint64) * GOLDEN_RATIO_64 & (self.n_keys - 1)).view(
            np.int64
        )

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a table of target and background n-gram counts for each block."""
        for batch in batches:
            for block in batch.to_pylist():
                keys = self.keys(unpack_int_rows(block["tokens"])[0])
                in_target = np.tile(np.repeat(block["in_target"], block["lengths"]), 2)
                unique_keys, n_background = np.unique(keys, return_counts=True)
                target_keys, target_counts = np.unique(
                    keys[in_target], return_counts=True
                )
                n_target = np.zeros_like(n_background)
                n_target[np.searchsorted(unique_keys, target_keys)] = target_counts
                entries = pack_entries(unique_keys, np.vstack([n_target, n_background]))
                yield pa.record_batch(
                    {"block": [block["block"]], "low": [0], "entries": [entries]}
                )

    def score(self, blocks: pa.Table, corpus_totals: pa.Table) -> pa.Table:
        """Compute the total loss in bits under each model for every document in one block."""
        (block,) = blocks.to_pylist()
        lengths = np.array(block["lengths"])
        in_target = np.array(block["in_target"])
        bits = np.zeros((2, len(lengths)))
        if lengths.any():
            doc_indices = offsets_to_group_ids(lengths_to_offsets(lengths))
            key_indices = np.unique(
                self.keys(unpack_int_rows(block["tokens"])[0]), return_inverse=True
            )[1].reshape(2, -1)
            doc_counts = [
                _count_ngrams_per_document(doc_indices, idx) for idx in key_indices
            ]
            train_masks = (in_target[doc_indices], np.ones(len(doc_indices), bool))
            for model_idx, (totals, in_train) in enumerate(
                zip(concat_totals(corpus_totals), train_masks)
            ):
                scale = max(self.n_tokens[0], 1) / max(self.n_tokens[model_idx], 1)
                n_unigram, n_bigram = (
                    scale * (totals[idx] - in_train * counts)
                    for idx, counts in zip(key_indices, doc_counts)
                )
                n_total = scale * (
                    self.n_tokens[model_idx] - in_train * lengths[doc_indices]
                )
                bits[model_idx] = np.bincount(
                    doc_indices,
                    self._losses(n_bigram, n_unigram, n_total, lengths),
                    len(lengths),
                )
        columns = [pa.array(block["doc_ids"], pa.int64()), in_target, lengths, *bits]
        return pa.table(
            columns,
            names=["doc_id", "in_target", "n_tokens", "target_bits", "background_bits"],
        )

    def _losses(
        self,
        n_bigram: np.ndarray,
        n_unigram: np.ndarray,
        n_total: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each token's loss in bits, using bigram counts smoothed with an add-one unigram prior."""
        offsets = lengths_to_offsets(lengths[lengths > 0])
        n_context = np.roll(n_unigram, 1)
        n_context[offsets[:-1]] = n_unigram[offsets[1:] - 1]
        unigram_prob = (n_unigram + 1) / (n_total + self.n_ids - 1)
        return -np.log2(
            (n_bigram + self.prior_weight * unigram_prob)
            / (n_context + self.prior_weight)
        )


def compute_cross_entropy_differences(
    documents: DataFrame,
    in_target: Column,
    min_word_fraction: float = 0.0,
    prior_weight: float = PRIOR_WEIGHT,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every document against those where ``in_target`` is true. A lower ``score`` means more similar.

    Returns one row per input row: ``doc_id``, ``in_target``, ``n_tokens`` (lowercased words plus an end token),
    ``target_loss`` and ``background_loss`` in bits per token, and ``score`` (target minus background loss).

    The vocabulary contains every word that occurs at least twice in the target, regardless of target size.
    ``min_word_fraction`` also sets a minimum relative frequency. All other words map to one unknown token.
    Scoring is leave-one-out: a document's own counts are excluded, but those of its duplicates are not.
    A text without words has no tokens and null scores, and long texts are not truncated. A null ``in_target``
    is treated as false. If the target is empty, the target model is uniform over all tokens.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(in_target, lit(False)).alias("in_target"),
        make_valid_utf8("text").alias("text"),
    )
    with working_space(spark) as store_result:
        vocabulary = _build_vocabulary(texts_df.filter("in_target"), min_word_fraction)
        word_blocks_df = texts_df.mapInArrow(
            _build_blocks,
            f"{_DOCUMENT_FIELDS}, {BLOCK_WORD_FIELDS}, n_target bigint, n_all bigint",
        )
        indexed_df = word_blocks_df.withColumn("block", monotonically_increasing_id())
        word_blocks = store(
            indexed_df, n_target=F.sum("n_target"), n_all=F.sum("n_all")
        )
        token_blocks = store(
            vocabulary.look_up(word_blocks, _tokenise_block, _BLOCK_SCHEMA, fan_out)
        )
        word_blocks.release()
        n_tokens = (
            word_blocks.measures["n_target"] or 0,
            word_blocks.measures["n_all"] or 0,
        )
        models = _LanguageModels(
            FIRST_WORD + vocabulary.n_words, n_tokens, prior_weight
        )

        count_tables_df = token_blocks.frame.mapInArrow(
            partial(_LanguageModels.count, models), COUNT_TABLE_SCHEMA
        )
        totals_by_block = compute_corpus_totals(
            count_tables_df, token_blocks.n_rows, models.n_keys, fan_out
        ).groupBy("block")
        cogrouped = token_blocks.frame.groupBy("block").cogroup(totals_by_block)
        scored_df = store_result(
            cogrouped.applyInArrow(
                lambda block, totals: models.score(block, totals), _SCORE_SCHEMA
            )
        ).frame
    losses = {
        f"{model}_loss": try_divide(f"{model}_bits", "n_tokens")
        for model in ("target", "background")
    }
    difference = col("target_loss") - col("background_loss")
    return (
        scored_df.withColumns(losses)
        .withColumn("score", difference)
        .drop("target_bits", "background_bits")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic. Lower is better."""
    labels_df = read_corpus(spark, data_dir, "labels")
    high_quality_df = (
        labels_df.filter("quality = 1 AND toxic = 0")
        .select("doc_id", lit(True).alias("good"))
        .distinct()
    )
    documents = join_lookup(
        read_corpus(spark, data_dir), high_quality_df, ["doc_id"], "left"
    )
    return compute_cross_entropy_differences(documents, col("good"))


def _build_vocabulary(target_df: DataFrame, min_word_fraction: float) -> Lexicon:
    """Build a lexicon of the target's word hashes that meet the minimum frequency."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes, counts = np.unique(
                _hash_words(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": word_hashes, "n": counts})

    word_counts_df = (
        target_df.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    stored_counts = store(word_counts_df, total=F.sum("n"))
    frequent_df = stored_counts.frame.filter(
        col("n") >= max(min_word_fraction * (stored_counts.measures["total"] or 0), 2)
    )
    vocabulary = Lexicon(frequent_df.select("word"))
    stored_counts.release()
    return vocabulary


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and the word count of each text."""
    hashes, n_words = [], []
    for texts in iter_text_chunks(pc.utf8_lower(column)):
        words = split_words(texts)
        hashes.append(hash_spans(texts.data, words.starts, words.ends).view(np.int64))
        n_words.append(np.diff(words.offsets))
    return np.concatenate(hashes), np.concatenate(n_words)


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of documents into a single block row."""
    for batch in batches:
        word_hashes, n_words = _hash_words(batch["text"])
        lengths = pa.array(n_words + (n_words > 0))
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "in_target": batch["in_target"],
            "lengths": lengths,
        }
        block = {
            name: pa.ListArray.from_arrays([0, len(batch)], values)
            for name, values in doc_columns.items()
        }
        n_target, n_total = (
            pc.sum(counts, min_count=0).as_py()
            for counts in (lengths.filter(batch["in_target"]), lengths)
        )
        yield pa.record_batch(
            {
                **block,
                **pack_words(word_hashes),
                "n_target": [n_target],
                "n_all": [n_total],
            }
        )


def _tokenise_block(block: pa.Table, numbers: np.ndarray) -> pa.Table:
    """Replace a block's words with token IDs. ``numbers`` holds each word's vocabulary ID, or 0 if unknown."""
    lengths = block["lengths"][0].values.to_numpy()
    token_ids = np.where(numbers > 0, numbers - 1 + FIRST_WORD, UNKNOWN)
    tokens = np.insert(token_ids, np.cumsum(lengths[lengths > 0] - 1), END)
    return block.select(["block", "doc_ids", "in_target", "lengths"]).append_column(
        "tokens", [[pack_int_rows(tokens[None])]]
    )


def _count_ngrams_per_document(
    doc_indices: np.ndarray, key_indices: np.ndarray
) -> np.ndarray:
    """Return, for each token, how often its n-gram occurs in the same document."""
    _, inverse, counts = np.unique(
        doc_indices << 32 | key_indices, return_inverse=True, return_counts=True
    )
    return counts[inverse]
