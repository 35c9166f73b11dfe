"""Tests for I-Match signatures, using Python term sets as the reference."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql.functions import left, lit, substring_index

from tallymill.llm.corpus import read_corpus
from tallymill.llm.fingerprints import (
    MIN_TERMS,
    IMatch,
    fingerprint_similarity,
    with_fingerprints,
)
from tallymill.session import session_settings
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, collect_rows


def test_primary_signatures_match_iff_terms_in_idf_range_match(spark, sample_dir):
    term_pattern = re.compile(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+"
    )
    terms_by_id = {
        doc_id: frozenset(term_pattern.findall(text.lower()))
        for doc_id, text in read_sample_rows(sample_dir, "doc_id", "text")
    }
    doc_frequencies = Counter(term for terms in terms_by_id.values() for term in terms)
    lexicon = {term for term, n in doc_frequencies.items() if 10 <= n <= 100}
    documents_df = read_corpus(spark, sample_dir)
    imatch = IMatch(
        documents_df,
        (math.log(len(terms_by_id) / 100), math.log(len(terms_by_id) / 10)),
    )
    assert imatch.n_terms == len(lexicon)

    signatures = dict(
        collect_rows(
            documents_df.select(
                "doc_id", substring_index(imatch.fingerprint("text"), "-", 1)
            )
        )
    )
    pairs = {
        (
            signatures[doc_id],
            terms & lexicon if len(terms & lexicon) >= MIN_TERMS else terms,
        )
        for doc_id, terms in terms_by_id.items()
    }
    assert (
        len(pairs)
        == len({signature for signature, _ in pairs})
        == len({terms for _, terms in pairs})
        < len(terms_by_id)
    )


def test_subset_signatures_tolerate_edits_that_change_primary_signature(spark):
    rng, vocabulary = random.Random(1), words(1, 2000)
    corpus = [["the", *rng.sample(vocabulary, 100)] for _ in range(200)]
    imatch = IMatch(frame(spark, enumerate(map(" ".join, corpus))))
    tokens = corpus[0]
    variants = [
        ", ".join(reversed(tokens[1:] * 2)).upper() + " unheardof",
        " ".join(tokens[:-1]),
        " ".join(tokens[:75] + corpus[1][:25]),
        " ".join(corpus[1]),
        " ".join([*map(str, range(300_000)), *tokens]),
    ]
    similarity_df = frame(spark, enumerate(variants)).select(
        fingerprint_similarity(
            imatch.fingerprint("text"), imatch.fingerprint(lit(" ".join(tokens)))
        )
    )
    same_terms, truncated, edited, unrelated, padded = (
        value for (value,) in collect_rows(similarity_df)
    )
    assert 1 == same_terms == padded > truncated > 0.5 > edited > 0.1 > unrelated


def test_lexicon_retains_rare_terms_in_corpus_of_long_texts(spark):
    long_df = spark.range(2100).select(
        lit(" ".join(map(str, range(4000)))).alias("text")
    )
    short_df = frame(
        spark, [("a b c d e rare",), ("a b c d e rare",), ("a b c d e",)], "text string"
    )
    imatch = IMatch(long_df.union(short_df))
    assert imatch.n_terms == 6
    assert short_df.select(imatch.fingerprint("text")).distinct().count() == 2


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, monkeypatch
):
    rng, vocabulary = random.Random(2), words(2, 2000)
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(1, 60)))) for i in range(100)
    ]
    rows += [
        rows[0],
        (None, rows[1][1].upper()),
        *[(-1, None), (-2, ""), (-3, "?!")] * 600,
    ]
    documents_df = with_clashing_columns(frame(spark, rows)).withColumn(
        "digest", lit("own")
    )
    imatch = IMatch(documents_df)
    text_cols = {"fingerprint": "text", "fingerprints": left("text", lit(90))}
    expected_df = documents_df.withColumns(
        {name: imatch.fingerprint(text_col) for name, text_col in text_cols.items()}
    )
    expected_rows = collect_rows(expected_df)

    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    with session_settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxBytesPerBatch": "8000"},
    ):
        assert_rows_equal(
            with_fingerprints(documents_df), [row[:-1] for row in expected_rows]
        )
        fingerprinted_df = IMatch(documents_df).sign(documents_df, **text_cols)
        assert fingerprinted_df.columns == expected_df.columns
        assert_rows_equal(fingerprinted_df, expected_rows)
        assert with_fingerprints(frame(spark, [])).count() == 0


def test_similarity_ignores_signatures_missing_from_both_fingerprints(spark):
    pairs_df = frame(
        spark,
        [("a---", "a---"), ("a-b--c", "x-b--"), ("a-", "b-")],
        "one string, other string",
    )
    assert_rows_equal(
        pairs_df.select(fingerprint_similarity("one", "other")),
        [(1.0,), (1 / 3,), (0.0,)],
    )


def test_edge_case_rows_are_fingerprinted(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "short"), (None, "short"), (5, "brief")]
    fingerprinted_df = with_fingerprints(
        with_clashing_columns(frame(spark, rows + rows[-1:]))
    )
    fingerprints = {
        doc_id: row["fingerprint"]
        for doc_id, row in collect_by_id(
            fingerprinted_df.select("doc_id", "fingerprint").distinct()
        ).items()
    }
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[None]
        and len(set(fingerprints.values())) == 3
    )
    assert_clashing_columns_intact(fingerprinted_df)
    assert with_fingerprints(frame(spark, [])).count() == 0
