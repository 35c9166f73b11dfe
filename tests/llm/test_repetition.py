"""Tests for repetition metrics against a pure-Python reference, and for the filters that use them."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tallymill.llm.corpus import WORD_PATTERN
from tallymill.llm.repetition import (
    drop_repetitive,
    with_repetition_metrics,
    repetition_report,
)
from tests.llm.support import (
    assert_clashing_columns_intact,
    collect_by_id,
    frame,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def compute_reference_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)

    def find_dup_ngram_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    line_counts = Counter(
        line for line in text.split("\n") if re.search(WORD_PATTERN, line)
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(n - 1 for n in line_counts.values()),
        "dup_line_chars": sum(
            (n - 1) * len("".join(re.findall(WORD_PATTERN, line)))
            for line, n in line_counts.items()
        ),
        "n_repeat_words": len(find_dup_ngram_positions(8)),
        "base_failed": len(words) < 20
        or 100 * len(find_dup_ngram_positions(8)) > 30 * len(words),
        **{
            f"dup_{n}gram_chars": sum(
                len(words[i]) for i in find_dup_ngram_positions(n)
            )
            for n in (3, 5, 7, 10)
        },
    }


def assert_metrics_match_reference(df, rows):
    actual = collect_by_id(df)
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        expected = compute_reference_metrics(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id]["kept"] and expected["base_failed"])


def test_metrics_match_reference_on_sample(spark, small_sample_dir):
    assert_metrics_match_reference(
        repetition_report(spark, small_sample_dir),
        read_sample_rows(small_sample_dir, "doc_id", "text"),
    )


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a b\n", "\n", "\r\n", "\t", "é#", "\xa0", "😀 ", "\x1c"]
    texts = [
        None,
        "",
        " \n \n",
        "x\nx",
        "x\nx ",
        "a " * 30,
        f"{generate_text(1, 170_000)} {generate_text(1, 9)}",
        generate_text(2, 30),
        generate_text(2, 30),
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(2, 10)], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    rows = list(enumerate(texts))
    assert_metrics_match_reference(with_repetition_metrics(frame(spark, rows)), rows)


def test_thresholds_reject_violations_and_accept_boundary_values(spark):
    def repeat_with_filler(phrase, n_repeats, n_filler_words):
        return " ".join(
            f"{phrase} {generate_text(100 + i, n_filler_words)}"
            for i in range(n_repeats)
        )

    expected = {
        generate_text(1, 19): "few_words",
        generate_text(1, 20): None,
        repeat_with_filler(generate_text(2, 9), 2, 21): None,
        repeat_with_filler(generate_text(2, 9), 2, 20): "repeated_words",
        "\n".join(
            f"navigation\n{word}" for word in generate_text(3, 15).split()
        ): "repeated_lines",
        repeat_with_filler(generate_text(4, 5), 6, 3): "repeated_5grams",
    }
    assert_rows_equal(
        with_repetition_metrics(frame(spark, enumerate(expected))).select(
            "text", "rejected_for"
        ),
        expected.items(),
    )


def test_drop_repetitive_preserves_columns_and_duplicate_rows(spark):
    valid_text = generate_text(1, 40)
    rows = [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
        (2, None),
        (3, "spam " * 50),
    ]
    documents = with_clashing_columns(frame(spark, rows)).withColumn(
        "kept", lit("mine")
    )
    filtered_df = drop_repetitive(documents)
    assert filtered_df.columns == documents.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"), [(None, "mine"), (1, "mine"), (1, "mine")]
    )
    assert_clashing_columns_intact(filtered_df)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert drop_repetitive(frame(spark, [])).count() == 0
