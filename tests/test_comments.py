"""Tests for the file-based comment jobs. All comments and malformed lines are synthetic."""

import json

import pytest

from tallymill.jobs.comments.averages import (
    run_subreddit_average,
    run_subreddit_average_incremental,
)
from tallymill.jobs.comments.etl import run_comment_etl_split, run_comment_load
from tallymill.jobs.comments.profiles import (
    approx_subreddit_authors,
    run_approx_subreddit_authors,
)
from tallymill.jobs.comments.relative import compute_relative_scores, run_relative_score
from tests.support import (
    assert_rows_equal,
    read_output_lines,
    read_output_json,
    collect_rows,
    query_sql_rows,
    write_lines,
)


def make_comment(subreddit, score, author, **extra_fields):
    return json.dumps(
        {"subreddit": subreddit, "score": score, "author": author, **extra_fields}
    )


@pytest.fixture
def folder(tmp_path):
    january = [
        make_comment("be", 1, "u1", created_utc=0),
        make_comment("be", 3, "u2"),
        make_comment("we", -2, "u3"),
        "{",
        "{",
    ]
    february = [
        make_comment("we", 2, None),
        make_comment("xx", 5, "u5"),
        make_comment("xx", 0, "u6"),
        make_comment("be", "hidden", "u7"),
    ]
    write_lines(tmp_path / "in" / "01" / "a.json", january)
    write_lines(
        tmp_path / "in" / "02" / "b.json.gz",
        [*february, make_comment("we", 0, "u8", created_utc=86_400)],
    )
    return str(tmp_path / "in")


def test_subreddit_average_overwrites_output_in_each_format(spark, folder, tmp_path):
    templates = {
        "json": '{{"subreddit":"{}","average_score":{}}}',
        "csv": "{},{}",
        "tsv": "{}\t{}",
    }
    for output_format, template in templates.items():
        run_subreddit_average(
            spark, folder, str(tmp_path / "out"), output_format=output_format
        )
        expected = [
            template.format(*row) for row in (("be", 2.0), ("we", 0.0), ("xx", 2.5))
        ]
        assert sorted(read_output_lines(tmp_path / "out")) == expected


def test_incremental_runs_read_only_new_files(spark, folder, tmp_path):
    def run_incremental():
        dirs = (str(tmp_path / "state"), str(tmp_path / "out"))
        return run_subreddit_average_incremental(
            spark, folder, *dirs, output_format="csv"
        )["new_files"]

    assert run_incremental() == 2
    (tmp_path / "in" / "02" / "b.json.gz").write_text(
        "This is no gzip file, so opening it would fail."
    )
    write_lines(tmp_path / "in" / "03" / "c.json", [make_comment("be", 8, "u9")])
    assert [run_incremental(), run_incremental()] == [1, 0]
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "be,3,12,4.0",
        "we,3,0,0.0",
        "xx,2,5,2.5",
    ]


def test_etl_split_writes_zero_scores_to_negative_output(spark, folder, tmp_path):
    run_comment_etl_split(spark, folder, str(tmp_path / "out"))
    positive, negative = (
        read_output_json(tmp_path / "out" / sign) for sign in ("positive", "negative")
    )
    assert sorted(record["score"] for record in positive) == [1, 2, 3]
    assert sorted(record["score"] for record in negative) == [-2, 0]
    assert {"subreddit": "we", "score": 2, "author": None} in positive


def test_relative_scores_are_written_in_descending_order(spark, folder, tmp_path):
    run_relative_score(spark, folder, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "2.0\tu5",
        "1.5\tu2",
        "0.5\tu1",
        "0.0\tu6",
    ]


def test_relative_scores_avoid_catastrophic_cancellation_in_mean(spark):
    scores = [2**63 - 1, 2**63 - 1, 5, 1 - 2**63, 1 - 2**63]
    lines_df = spark.createDataFrame(
        [(make_comment("big", score, "u"),) for score in scores], "line string"
    )
    assert_rows_equal(
        compute_relative_scores(lines_df),
        [(float(score), "u", "big") for score in scores],
    )


def test_load_partitions_by_day_and_records_reject_reasons(spark, folder, namespace):
    for _ in range(2):
        assert run_comment_load(spark, folder, namespace.name) == {
            "comments": 7,
            "rejected_lines": 3,
        }
    partitions = collect_rows(
        spark.sql(f"SHOW PARTITIONS {namespace.qualify('comments')}")
    )
    assert partitions[:2] == [("day=1970-01-01",), ("day=1970-01-02",)]
    rejects_df = spark.table(namespace.qualify("comments_rejects"))
    expected = [("a.json", "not a JSON object")] * 2 + [
        ("b.json.gz", "score is not a 64-bit integer")
    ]
    assert_rows_equal(
        rejects_df.selectExpr("substring_index(file_name, '/', -1)", "reason"), expected
    )


def test_authors_are_counted_once_across_runs(spark, folder, tmp_path):
    dirs = (folder, str(tmp_path / "state"), str(tmp_path / "out"))
    run_approx_subreddit_authors(spark, *dirs)
    write_lines(
        tmp_path / "in" / "c.json",
        [make_comment("be", 1, "u1"), make_comment("gone", 1, "[deleted]")],
    )
    run_approx_subreddit_authors(spark, *dirs, output_format="csv")
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "be,3,2",
        "gone,1,0",
        "we,3,2",
        "xx,2,2",
    ]


def test_approx_author_counts_are_within_tolerance(spark, any_dir):
    query = "SELECT subreddit, count(*), count(DISTINCT nullif(author, '[deleted]')) FROM result GROUP BY 1"
    exact = {
        row[:2]: row[2] for row in query_sql_rows(any_dir, "parsed_comments", query)
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(approx_subreddit_authors(spark, any_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
