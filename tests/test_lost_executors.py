"""Tests that results stay correct when shuffle files are lost mid-job, simulating executor loss."""

import pytest

from tallymill.cli import discover_table_queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "relative_score",
        "comment_load",
        "purchases_enriched",
        "log_table_upsert",
        "log_batched_load",
        "shortest_path",
    ],
)
def test_stage_retries_do_not_change_results(
    spark, sample_dir, vanishing_shuffles, name
):
    assert_matches_sql(
        discover_table_queries()[name](spark, sample_dir), sample_dir, name
    )
