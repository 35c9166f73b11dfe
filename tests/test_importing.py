"""Tests that query results are unchanged after exporting a table to raw files and reimporting it."""

import pytest

from tallymill.cli import discover_table_queries
from tallymill.jobs.importing import run_import_table
from tests.support import (
    assert_matches_sql,
    export_files,
    read_table_rows,
    write_csv_file,
    write_lines,
)


def as_csv(data_dir, table, folder):
    return write_csv_file(folder / "rows.csv", read_table_rows(data_dir, table))


def as_text(data_dir, table, folder):
    column_index = 1 if table == "documents" else 0
    return write_lines(
        folder / "all.txt",
        [row[column_index] or "" for row in read_table_rows(data_dir, table)],
    )


@pytest.mark.parametrize(
    ("table", "export", "query"),
    [
        ("documents", as_text, "top_words"),
        ("link_lines", as_text, "link_degrees"),
        ("log_lines", export_files, "log_reject_report"),
        ("pagecount_lines", export_files, "daily_top_pages"),
        ("purchases", as_csv, "customer_spend_profile"),
    ],
)
def test_import_round_trip_preserves_query_results(
    spark, small_sample_dir, tmp_path, table, export, query
):
    data_dir = str(tmp_path / "data")
    run_import_table(
        spark, table, export(small_sample_dir, table, tmp_path / "raw"), data_dir
    )
    assert_matches_sql(
        discover_table_queries()[query](spark, data_dir), small_sample_dir, query
    )
