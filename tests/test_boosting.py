"""Tests for boosted trees: parity with Spark's GBTRegressor and cache footprint. All weather data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tallymill.jobs.forecast.features import FEATURES
from tallymill.jobs.forecast.model import fit_regressor
from tallymill.operators import boosting
from tallymill.session import session_settings
from tests.support import cached_sizes


def make_training_data(spark, n_rows, n_partitions=1):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "float(rand(1) * 120 - 60) AS latitude",
        "float(7) AS longitude",
        "float(greatest(rand(2) * 3000 - 1000, 0)) AS elevation",
        "int(id % 20 + 1) AS day_of_year",
        "float(round(randn(3) * 12, 1)) AS yesterday_tmax",
        "float(0.7 * yesterday_tmax - abs(latitude) / 5 - elevation / 200 + day_of_year / 2 + randn(4)) AS tmax",
    )


def assert_matches_spark_model(train_df, depth):
    actual = boosting.fit_boosted_trees(
        train_df,
        FEATURES,
        "tmax",
        n_trees=3,
        max_depth=depth,
        step_size=0.1,
        n_bins=128,
        seed=7,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    estimator = GBTRegressor(
        labelCol="tmax", maxIter=3, maxDepth=depth, stepSize=0.1, maxBins=128, seed=7
    )
    expected = estimator.fit(assembler.transform(train_df))
    predictions = (
        model.transform(assembler.transform(train_df)).select("prediction").collect()
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*predictions, atol=1e-9)
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )


@pytest.mark.parametrize(
    "n_rows, n_partitions, depth", [(1, 1, 3), (40, 1, 0), (40, 1, 7), (120_000, 3, 4)]
)
def test_model_matches_spark_gbt_regressor(spark, n_rows, n_partitions, depth):
    assert_matches_spark_model(make_training_data(spark, n_rows, n_partitions), depth)


def test_wide_tree_level_is_trained_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_NODES_PER_PASS", 3)
    assert_matches_spark_model(make_training_data(spark, 5_000), depth=4)


def test_training_cache_is_compact_and_released(spark):
    n_rows = 200_000
    with cached_sizes(spark) as snapshots:
        fit_regressor(make_training_data(spark, n_rows), max_depth=1)
    assert (
        0
        < max(sum(n_bytes for n_bytes, _ in sizes) for sizes in snapshots)
        < 70 * n_rows
    )
    assert snapshots[-1] == []


def test_task_count_scales_with_input_without_changing_model(spark, monkeypatch):
    rows_per_task = 500
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(boosting, "_LEAST_ROWS_PER_TASK", rows_per_task // 10)
    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", rows_per_task)
    train_df = make_training_data(spark, n_tasks * rows_per_task)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ), cached_sizes(spark) as snapshots:
        assert_matches_spark_model(train_df, depth=2)
    assert (
        max(n_partitions for sizes in snapshots for _, n_partitions in sizes) == n_tasks
    )
