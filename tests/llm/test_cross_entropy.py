"""Tests for cross-entropy difference scores against a reference implementation and held-out labels."""

import math
import random
from collections import Counter
from itertools import islice, pairwise

import pytest
from pyspark.sql.functions import col

from tallymill.llm.corpus import read_corpus
from tallymill.llm.cross_entropy import (
    compute_cross_entropy_differences,
    quality_scores,
)
from tallymill.session import session_settings
from tests.llm.support import (
    collect_by_id,
    frame,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id bigint, text string, wanted boolean"


def compute_reference_scores(rows, min_word_share, prior_weight):
    tokenized = [(text or "").lower().split() for _, text, _ in rows]
    target_word_counts = Counter(
        word for tokens, row in zip(tokenized, rows) if row[2] for word in tokens
    )
    vocabulary = {
        word
        for word, n in target_word_counts.items()
        if n >= max(2, min_word_share * target_word_counts.total())
    }
    padded = [
        [
            "<end>",
            *(word if word in vocabulary else "<unknown>" for word in tokens),
            "<end>",
        ]
        for tokens in tokenized
    ]
    bigrams = [list(pairwise(tokens)) if len(tokens) > 2 else [] for tokens in padded]
    counts_per_doc = [
        Counter(key for pair in pairs for key in (pair, pair[1], ()))
        for pairs in bigrams
    ]
    target = sum(
        (counts for counts, row in zip(counts_per_doc, rows) if row[2]), Counter()
    )
    background = sum(counts_per_doc, Counter())

    def compute_loss(pairs, model, held_out):
        def get_scaled_count(key):
            return (model[key] - held_out[key]) * max(target[()], 1) / max(model[()], 1)

        def compute_bigram_prob(prev_word, word):
            unigram_prob = (get_scaled_count(word) + 1) / (
                get_scaled_count(()) + len(vocabulary) + 2
            )
            return (
                get_scaled_count((prev_word, word)) + prior_weight * unigram_prob
            ) / (get_scaled_count(prev_word) + prior_weight)

        return -sum(math.log2(compute_bigram_prob(*pair)) for pair in pairs) / len(
            pairs
        )

    for (doc_id, _, in_target), pairs, counts in zip(rows, bigrams, counts_per_doc):
        target_held_out = counts if in_target else Counter()
        losses = (
            (
                compute_loss(pairs, target, target_held_out),
                compute_loss(pairs, background, counts),
            )
            if pairs
            else None
        )
        yield doc_id, bool(in_target), len(pairs), *(
            (*losses, losses[0] - losses[1]) if losses else [None] * 3
        )


@pytest.mark.parametrize("fan_out", [3, 512])
def test_scores_match_reference_at_any_aggregation_depth(spark, fan_out):
    rng, vocabulary = random.Random(1), words(1, 300)
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    rows = [(i, text, rng.choice([True, False, None])) for i, text in enumerate(texts)]
    rows += [(None, texts[0].upper(), True), rows[1], (-1, " ".join(texts) * 5, False)]
    rows += [(-2, None, True), (-3, " ", False)] * 12
    documents_df = with_clashing_columns(frame(spark, rows, SCHEMA))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}
    ):
        scores_df = compute_cross_entropy_differences(
            documents_df, col("wanted"), 0.002, 5.0, fan_out
        )
    assert_rows_equal(scores_df, compute_reference_scores(rows, 0.002, 5.0))


def test_words_seen_twice_stay_in_vocabulary_of_large_target_corpus(spark):
    # All texts are synthetic, including the gibberish.
    rows = [
        (1, "amber lantern", True),
        (2, "amber lantern", True),
        (3, "amber lantern", False),
        (4, "xqz vvk", False),
    ]
    filler = [(-1, "a " * 2_100_000, True)]
    scores_df = compute_cross_entropy_differences(
        frame(spark, rows + filler, SCHEMA), col("wanted")
    ).filter("doc_id > 0")
    scores_by_id = collect_by_id(scores_df)
    assert scores_by_id[3]["target_loss"] < scores_by_id[4]["target_loss"]
    assert_rows_equal(
        scores_df, islice(compute_reference_scores(rows + filler, 0, 1000), len(rows))
    )


@pytest.mark.parametrize("fan_out", [3, 512])
def test_vocabulary_split_across_tasks_and_batches_is_not_broadcast(
    spark, monkeypatch, fan_out
):
    rng, vocabulary = random.Random(2), words(2, 400)
    rows = [(i, " ".join(rng.choices(vocabulary, k=40)), i % 2 == 0) for i in range(60)]
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_batch_conf):
        scores_df = compute_cross_entropy_differences(
            frame(spark, rows, SCHEMA), col("wanted"), fan_out=fan_out
        )
    assert_rows_equal(scores_df, compute_reference_scores(rows, 0, 1000))


@pytest.mark.parametrize(
    "rows", [[], [(1, "no target at all", False), (2, "at all", None)]]
)
def test_handles_empty_target_or_empty_corpus(spark, rows):
    assert_rows_equal(
        compute_cross_entropy_differences(frame(spark, rows, SCHEMA), col("wanted")),
        compute_reference_scores(rows, 1e-6, 1000),
    )


def test_held_out_good_documents_score_better_than_bad_ones(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "doc_id", "quality", table="labels"))
    target_ids = [
        doc_id for doc_id, is_good in labels.items() if is_good and doc_id % 4
    ]
    scores_by_id = collect_by_id(
        compute_cross_entropy_differences(
            read_corpus(spark, sample_dir), col("doc_id").isin(target_ids)
        )
    )
    good_scores, bad_scores = (
        [
            scores_by_id[doc_id]["score"]
            for doc_id in labels.keys() - target_ids
            if labels[doc_id] == quality
        ]
        for quality in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.7 * len(
        good_scores
    ) * len(bad_scores)


def test_every_sample_document_is_scored(spark, small_sample_dir):
    scores_by_id = collect_by_id(quality_scores(spark, small_sample_dir))
    assert (
        scores_by_id.keys()
        == dict(read_sample_rows(small_sample_dir, "doc_id", "text")).keys()
    )
    assert all(math.isfinite(row["score"]) for row in scores_by_id.values())
    assert any(row["in_target"] for row in scores_by_id.values())
