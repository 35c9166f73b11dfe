"""Tests for file-based word counts and the error bounds of approximate counts."""

import pytest

from tallymill.jobs.words.counts import (
    approx_frequent_words,
    estimate_frequent_words,
    run_word_count,
)
from tallymill.sources.files import read_lines, repartition_if_skewed
from tests.support import read_output_lines, collect_rows, query_sql_rows, write_lines


@pytest.mark.parametrize(("separator", "gap"), [("space", " "), ("tab", "\t")])
def test_word_count_output_is_sorted_by_word(spark, tmp_path, separator, gap):
    write_lines(tmp_path / "in" / "a.txt", ["Hello, hello world.", ""])
    input_dir = write_lines(tmp_path / "in" / "b.txt.gz", ["--World_ÉTÉ\x0bit's a b"])
    run_word_count(spark, input_dir, str(tmp_path / "out"), separator=separator)
    expected_counts = {"a b": 1, "hello": 2, "it": 1, "s": 1, "world": 2, "été": 1}
    assert read_output_lines(tmp_path / "out") == [
        f"{word}{gap}{n}" for word, n in expected_counts.items()
    ]


def test_repartitions_only_when_file_sizes_are_skewed(spark, tmp_path):
    for file_no in range(2 * spark.sparkContext.defaultParallelism):
        input_dir = write_lines(tmp_path / f"{file_no}.gz", ["a b"])
    balanced_df = read_lines(spark, input_dir)
    assert repartition_if_skewed(balanced_df, input_dir) is balanced_df
    write_lines(tmp_path / "large.gz", range(20_000))
    skewed_df = read_lines(spark, input_dir)
    assert repartition_if_skewed(skewed_df, input_dir) is not skewed_df


def test_approx_frequent_words_is_within_error_bounds(spark, any_dir):
    exact_counts = dict(query_sql_rows(any_dir, "word_count"))
    expected_total = sum(exact_counts.values())
    estimates = collect_rows(approx_frequent_words(spark, any_dir))
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * expected_total
    } <= {word for word, _, _ in estimates}
    for word, approx_n, total_words in estimates:
        assert total_words == expected_total
        assert exact_counts[word] >= 0.0008 * expected_total
        assert abs(approx_n - exact_counts[word]) <= 0.0001 * expected_total


@pytest.mark.parametrize(
    ("texts", "expected"), [([None, ""], []), (["a A b", None], [("a", 2, 3)])]
)
def test_estimate_frequent_words_handles_null_empty_and_short_text(
    spark, texts, expected
):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert (
        collect_rows(estimate_frequent_words(df, "text", share=0.5, error=0.01))
        == expected
    )
