"""File-based tests for the page-view jobs. View counts and malformed lines are synthetic."""

import pytest

from tallymill.jobs.pageviews.leaders import (
    run_hourly_max_views,
    run_hourly_top_page,
    run_hourly_top_pages_with_ties,
)
from tallymill.jobs.pageviews.loading import run_pagecounts_load
from tests.support import (
    assert_rows_equal,
    export_files,
    read_output_lines,
    read_output_json,
    query_sql_rows,
    write_lines,
)

FIRST_HOUR = [
    "en A 5 1",
    "en B 5 1",
    "en B 5 1",
    "en Main_Page 99 1",
    "en Special:X 98 1",
    "fr C 97 1",
]


@pytest.fixture
def folder(tmp_path):
    lines = [
        *(f"20160801-000000 {line}" for line in FIRST_HOUR),
        '20160801-010001 en "Q 7 1',
    ]
    write_lines(
        tmp_path / "in" / "stamped.txt",
        [*lines, "20160801-020000 fr C 1 1", "", "20160801-030000 en A x 1"],
    )
    return str(tmp_path / "in")


def test_hourly_max_views_writes_maxima_and_counts_skipped_lines(
    spark, folder, tmp_path
):
    assert run_hourly_max_views(spark, folder, str(tmp_path / "out")) == {
        "skipped_lines": 2
    }
    assert read_output_lines(tmp_path / "out") == [
        "20160801-000000\t5",
        "20160801-010001\t7",
    ]


def test_hourly_top_page_breaks_ties_by_title_descending(spark, folder, tmp_path):
    report = run_hourly_top_page(spark, folder, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "20160801-000000\tB\t5",
        '20160801-010001\t"Q\t7',
    ]
    assert report["first_rows"][0] == {
        "hour": "20160801-000000",
        "title": "B",
        "views": 5,
    }


def test_top_pages_with_ties_from_hourly_files_match_reference_sql(
    spark, small_sample_dir, tmp_path
):
    input_dir = export_files(small_sample_dir, "pagecount_lines", tmp_path / "in")
    run_hourly_top_pages_with_ties(spark, input_dir, str(tmp_path / "out"))
    output_rows = [
        (row["hour"], row["title"], row["views"])
        for row in read_output_json(tmp_path / "out")
    ]
    assert output_rows == sorted(
        query_sql_rows(small_sample_dir, "hourly_top_pages_with_ties")
    )


def test_both_input_formats_load_into_one_table_idempotently(
    spark, folder, namespace, tmp_path
):
    write_lines(
        tmp_path / "in" / "pagecounts-20160801-000000.gz", [*FIRST_HOUR, "en  3 1"]
    )
    for _ in range(2):
        assert run_pagecounts_load(spark, folder, namespace.name) == {
            "records": 14,
            "rejected_lines": 3,
        }
    hourly_counts_df = (
        spark.table(namespace.qualify("page_views")).groupBy("hour").count()
    )
    assert_rows_equal(
        hourly_counts_df, [("20160801-00", 12), ("20160801-01", 1), ("20160801-02", 1)]
    )
    assert (
        spark.table(namespace.qualify("page_views_rejects"))
        .filter("file_name LIKE '%.gz'")
        .first()
        .line
        == "en  3 1"
    )
