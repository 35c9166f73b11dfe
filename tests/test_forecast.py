"""Tests for the temperature model on held-out data against the persistence baseline (previous day's tmax)."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import spark_partition_id

from tallymill.jobs.forecast import model, persistence, studies
from tallymill.jobs.forecast.persistence import (
    aggregate_consecutive_days,
    compute_persistence_errors,
    fit_persistence_regressions,
)
from tallymill.session import session_settings
from tallymill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_output_lines,
    get_physical_plan,
    run_sql,
    query_sql_rows,
    read_table_rows,
    write_csv_file,
    write_table,
)

COMPLETE_ROW_FILTER = "isfinite(tmax) AND isfinite(latitude) AND isfinite(longitude) AND isfinite(elevation)"


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def read_training_examples(data_dir):
    query = f"SELECT station, obs_date, tmax, yesterday_tmax FROM result WHERE {COMPLETE_ROW_FILTER} AND isfinite(yesterday_tmax)"
    return query_sql_rows(data_dir, "tmax_features", query)


@pytest.fixture(scope="module")
def examples(sample_dir):
    return read_training_examples(sample_dir)


def test_edge_case_input_yields_complete_examples_and_finite_predictions(
    spark, awkward_dir
):
    rows = model.tmax_model_train(spark, awkward_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        read_training_examples(awkward_dir)
    )
    assert np.isfinite([row.prediction for row in rows]).all()


def test_only_baseline_is_evaluated_without_training_data(spark, awkward_dir):
    (metrics,) = model.tmax_model_test(
        spark, awkward_dir, test_from=date(2000, 1, 1)
    ).collect()
    assert (metrics.n, metrics.rmse, metrics.r2) == (
        len(read_training_examples(awkward_dir)),
        None,
        None,
    )
    assert metrics.baseline_rmse > 0


def test_training_preserves_examples_and_rmse_is_comparable_to_baseline(
    spark, sample_dir, examples
):
    rows = model.tmax_model_train(spark, sample_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(examples)
    validation_rows = [row for row in rows if row.split == "validation"]
    assert len(validation_rows) == pytest.approx(
        len(rows) / 4, abs=2.5 * len(rows) ** 0.5
    )
    baseline_rmse = root_mean_square(
        row.yesterday_tmax - row.tmax for row in validation_rows
    )
    assert (
        root_mean_square(row.prediction - row.tmax for row in validation_rows)
        <= 1.15 * baseline_rmse
    )


def test_model_is_evaluated_on_held_out_year(spark, sample_dir, examples):
    test_pairs = [
        (tmax, yesterday_tmax)
        for _, day, tmax, yesterday_tmax in examples
        if day >= date(2024, 1, 1)
    ]
    (metrics,) = model.tmax_model_test(spark, sample_dir).collect()
    assert metrics.n == len(test_pairs)
    assert metrics.baseline_rmse == pytest.approx(
        root_mean_square(tmax - yesterday_tmax for tmax, yesterday_tmax in test_pairs)
    )
    assert metrics.rmse <= 1.25 * metrics.baseline_rmse
    assert metrics.r2 == pytest.approx(
        1 - metrics.rmse**2 / np.var([tmax for tmax, _ in test_pairs])
    )


def test_station_forecasts_are_close_to_latest_tmax(spark, sample_dir):
    latest_tmax_query = f"""
        SELECT DISTINCT ON (station) station, obs_date + 1, tmax FROM station_tmax
        WHERE obs_date IS NOT NULL AND {COMPLETE_ROW_FILTER} ORDER BY obs_date DESC, tmax DESC"""
    forecasts_df = model.tmax_forecast_tomorrow(spark, sample_dir)
    assert_rows_equal(
        forecasts_df.drop("prediction"), run_sql(sample_dir, latest_tmax_query)[1]
    )
    assert (
        0
        < root_mean_square(
            row.prediction - row.yesterday_tmax for row in forecasts_df.collect()
        )
        < 4
    )


def test_yesterday_tmax_has_highest_feature_importance(spark, sample_dir):
    rows = studies.tmax_feature_importances(spark, sample_dir).collect()
    for name, features in studies.FEATURE_SETS.items():
        importances = {row.feature: row.importance for row in rows if row.model == name}
        assert (
            tuple(importances) == features
            and min(importances.values()) >= 0
            and sum(importances.values()) == pytest.approx(1)
        )
    assert (
        max(
            (row.importance, row.feature)
            for row in rows
            if row.model == "with_yesterday"
        )[1]
        == "yesterday_tmax"
    )


def test_yesterday_tmax_reduces_validation_rmse(spark, sample_dir, examples):
    metrics = {
        (row.model, row.split): row
        for row in studies.tmax_yesterday_ablation(spark, sample_dir).collect()
    }
    assert len(metrics) == 4 and sum(row.n for row in metrics.values()) == 2 * len(
        examples
    )
    assert all(
        row.r2 > 0.5 and row.n_examples == len(examples) for row in metrics.values()
    )
    assert (
        metrics["with_yesterday", "validation"].rmse
        < metrics["without_yesterday", "validation"].rmse
    )


def test_tuning_saves_model_with_lowest_validation_rmse(
    spark, sample_dir, examples, tmp_path
):
    input_dir = write_csv_file(
        tmp_path / "in" / "highs.csv", read_table_rows(sample_dir, "station_tmax")
    )
    trials = studies.run_tmax_model_tuning(spark, input_dir, str(tmp_path / "model"))[
        "trials"
    ]
    assert [(trial["max_depth"], trial["n_examples"]) for trial in trials] == [
        (d, len(examples)) for d in (3, 5, 7)
    ]
    (best_trial,) = (trial for trial in trials if trial["chosen"])
    assert best_trial["validation_rmse"] == min(
        trial["validation_rmse"] for trial in trials
    )
    assert best_trial["validation_rmse"] <= 1.15 * root_mean_square(
        tmax - yesterday_tmax for *_, tmax, yesterday_tmax in examples
    )
    assert (
        PipelineModel.load(str(tmp_path / "model")).stages[-1].getMaxDepth()
        == best_trial["max_depth"]
    )


def test_saved_model_overwrites_previous_and_works_with_all_commands(
    spark, small_sample_dir, tmp_path
):
    input_dir = write_csv_file(
        tmp_path / "in" / "highs.csv", read_table_rows(small_sample_dir, "station_tmax")
    )
    model_dir = str(tmp_path / "model")
    assert model.run_tmax_model_train(spark, input_dir, model_dir, seed=1)["r2"] > 0.5
    history_df = read_table(spark, small_sample_dir, "station_tmax")
    columns = ["station", "obs_date", "prediction"]
    predictions = (
        model.train_and_save(history_df, model_dir, seed=2).select(columns).collect()
    )
    assert_rows_equal(
        PipelineModel.load(model_dir).transform(history_df).select(columns), predictions
    )
    assert all(
        type(stage).__module__.startswith("pyspark.")
        for stage in PipelineModel.load(model_dir).stages
    )
    assert model.run_tmax_model_test(spark, model_dir, input_dir)["n"] == len(
        predictions
    )

    today_dir = write_csv_file(
        tmp_path / "today" / "high.csv",
        [("hill", "2024-12-31", 49.25, -123.0, 330.0, 12.0)],
    )
    model.run_tmax_forecast_tomorrow(spark, model_dir, today_dir, str(tmp_path / "out"))
    forecast = model.run_tmax_forecast_place(
        spark, model_dir, 49.25, -123, 330, date(2024, 12, 31), 12
    )
    assert (
        read_output_lines(tmp_path / "out")[-1]
        == f"hill,2025-01-01,12.0,{forecast['prediction']}"
    )
    assert forecast["forecast_date"] == date(2025, 1, 1)


def test_baseline_does_not_materialise_observation_pairs(spark):
    """Joining two days with 200,000 distinct tmax values each would produce 4 * 10^10 pairs."""
    n = 200_000
    history_df = spark.range(2 * n).selectExpr(
        "'S' AS station",
        "DATE '2024-01-01' + int(id % 2) AS obs_date",
        "float(id DIV 2) AS tmax",
    )
    assert_rows_equal(
        compute_persistence_errors(history_df),
        [("202401", n * n, (n * n - 1) / (3 * n), ((n * n - 1) / 6) ** 0.5, -1.0)],
    )


def test_large_history_uses_more_shuffle_partitions_than_configured(spark):
    n_stations, n_days = 2_000, 300
    history_df = spark.range(0, n_stations * n_days, 1, 1).selectExpr(
        f"string(id DIV {n_days}) AS station",
        f"DATE '2024-01-01' + int(id % {n_days}) AS obs_date",
        "1F AS tmax",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_sizes = [
            n
            for _, n in aggregate_consecutive_days(history_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == n_stations * (n_days - 1)
    assert max(partition_sizes) <= 250_000


def test_baseline_shuffles_once_before_duplicating_rows(spark):
    history_df = spark.range(30_000).selectExpr(
        "string(id DIV 300) AS station",
        "DATE '2024-01-01' + int(id % 300) AS obs_date",
        "float(id % 7) AS tmax",
    )
    plan = get_physical_plan(aggregate_consecutive_days(history_df))
    assert plan.count("Exchange") == 1
    assert plan.rindex("stack(") < plan.index("Exchange")


def test_skewed_days_are_preaggregated_before_shuffle(spark):
    history_df = spark.range(30_000).selectExpr(
        "'S' AS station",
        "DATE '2024-01-31' + int(id % 2) AS obs_date",
        "float(id % 2) AS tmax",
    )
    n_tasks, skewed_months = persistence._estimate_tasks_and_skew(history_df)
    assert (
        persistence._preaggregate_skewed_months(
            history_df, skewed_months, n_tasks
        ).count()
        <= 2 * history_df.rdd.getNumPartitions()
    )
    assert_rows_equal(
        compute_persistence_errors(history_df), [("202402", 15_000**2, 1.0, 1.0, None)]
    )


@pytest.mark.parametrize("n_copies", [2, 900])
def test_consecutive_days_pair_across_month_boundaries_with_duplicates_and_nulls(
    spark, tmp_path, n_copies
):
    days = [
        start_date + timedelta(n)
        for start_date in (date(2023, 12, 30), date(2024, 2, 28))
        for n in (0, 1, 2, 3, 5)
    ]
    observations = [("quiet", day, float(n * n)) for n, day in enumerate(days)]
    observations += [
        ("busy", day, float(n + k % 3))
        for n, day in enumerate(days)
        for k in range(n_copies if n < 2 else 1)
    ]
    observations += [
        ("busy", None, 1.0),
        ("busy", days[1], None),
        ("busy", days[2], np.nan),
        ("quiet", days[2], np.inf),
    ]
    write_table(
        tmp_path,
        "station_tmax",
        [(station, day, 0.0, 0.0, 0.0, tmax) for station, day, tmax in observations],
    )
    history_df = read_table(spark, str(tmp_path), "station_tmax")
    assert_matches_sql(
        compute_persistence_errors(history_df), tmp_path, "tmax_persistence_baseline"
    )
    assert_matches_sql(
        fit_persistence_regressions(history_df), tmp_path, "station_persistence_fit"
    )


@pytest.mark.parametrize("n_copies", [1, 5_000])
def test_station_matching_is_null_safe(spark, n_copies):
    history_df = spark.range(2 * n_copies).selectExpr(
        "string(NULL) AS station",
        "DATE '2024-01-31' + int(id % 2) AS obs_date",
        "float(id % 2) AS tmax",
    )
    assert_rows_equal(
        compute_persistence_errors(history_df),
        [("202402", n_copies**2, 1.0, 1.0, None)],
    )
    assert_rows_equal(compute_persistence_errors(history_df.filter("tmax > 1")), [])


@pytest.mark.parametrize(
    "query", [model.tmax_model_train, model.tmax_forecast_tomorrow]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
