"""Tests that the corpus operators return the same results when shuffle outputs are lost mid-job."""

import pytest

from tallymill.llm.cross_entropy import quality_scores
from tallymill.llm.mixing import source_mix
from tallymill.llm.near_duplicates import near_duplicate_report
from tallymill.llm.passages import repeated_passage_report
from tallymill.llm.sharding import shard_assignments
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        near_duplicate_report,
        repeated_passage_report,
        source_mix,
        quality_scores,
        shard_assignments,
    ],
)
def test_stage_retries_do_not_change_results(spark, small_sample_dir, request, query):
    baseline_rows = collect_rows(query(spark, small_sample_dir))
    request.getfixturevalue("vanishing_shuffles")
    assert_rows_equal(query(spark, small_sample_dir), baseline_rows)
