"""Persistence forecast (today's high equals yesterday's), the baseline for trained models.

Metrics are defined over all pairs of a high ``x`` on one day and a high ``y`` on the station's next
day. They are derived from per-day moments, so the pairs are never materialized.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    covar_pop,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    lpad,
    month,
    spark_partition_id,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)

from tallymill.jobs.weather.history import filter_valid_highs
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import Stored, store
from tallymill.session import shuffle_partitions
from tallymill.sources.tables import read_table

# A row takes a few bytes in a file or a shuffle, but about 700 during the sort and aggregation.
_ROWS_PER_TASK = 250_000

# Sampling only affects partitioning; every row is still aggregated.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10

# A (station, month) key is skewed if it has more than this fraction of a task's rows.
_SKEW_THRESHOLD = 0.05


def aggregate_consecutive_days(history: DataFrame) -> DataFrame:
    """Return one row per ``station`` and ``day`` with highs on both that day (y) and the previous day (x).

    Each row has ``n_pairs``, their total ``absolute_error``, and the ``mean_``, ``var_``, ``min_`` and
    ``max_`` columns for x and y.
    """
    n_tasks, skewed_keys = _estimate_tasks_and_skew(history)
    counts = _preaggregate_skewed_months(
        filter_valid_highs(history).select("station", "obs_date", "tmax"),
        skewed_keys,
        n_tasks,
    )
    # Each high is expanded into x and y rows after the shuffle, so only month-end rows are shuffled twice.
    months = array_distinct(
        array(_year_month("obs_date"), _year_month(date_add("obs_date", 1)))
    )
    by_month = counts.withColumn("month", explode(months)).repartition(
        n_tasks, "station", "month"
    )
    stack_expr = expr(
        "stack(2, date_add(obs_date, 1), count, 0L, obs_date, 0L, count) AS (day, n_x, n_y)"
    )
    stacked = by_month.select(
        "station", "month", col("tmax").cast("double").alias("value"), stack_expr
    )
    daily_values = stacked.filter(_year_month("day") == col("month"))
    value = col("value")
    # Running sums over a day's sorted values give each value's total absolute difference from all smaller ones.
    window = (
        Window.partitionBy("station", "month", "day")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_abs_error = sum(
        col(weight)
        * (
            value * F.sum(other_weight).over(window)
            - F.sum(col(other_weight) * value).over(window)
        )
        for weight, other_weight in (("n_x", "n_y"), ("n_y", "n_x"))
    )
    return (
        daily_values.withColumn("distance_down", partial_abs_error)
        .groupBy("station", "month", "day")
        .agg(
            (F.sum("n_x") * F.sum("n_y")).alias("n_pairs"),
            F.sum("distance_down").alias("absolute_error"),
            *_moments("x"),
            *_moments("y"),
        )
        .filter(col("n_pairs") > 0)
    )


def compute_persistence_errors(history: DataFrame) -> DataFrame:
    """Compute the MAE, RMSE and r2 of the persistence forecast per ``month``."""
    bias = col("mean_x") - col("mean_y")
    mse = _pair_weighted_mean(col("var_x") + col("var_y") + bias**2)
    mean_y = col("mean_y")
    variance = (
        _pair_weighted_mean(col("var_y") + mean_y**2) - _pair_weighted_mean(mean_y) ** 2
    )
    return (
        aggregate_consecutive_days(history)
        .groupBy(lpad(col("month").cast("string"), 6, "0").alias("month"))
        .agg(
            F.sum("n_pairs").alias("n"),
            (F.sum("absolute_error") / F.sum("n_pairs")).alias("mae"),
            sqrt(mse).alias("rmse"),
            when(_has_variance("y"), 1 - try_divide(mse, variance)).alias("r2"),
        )
    )


def fit_persistence_regressions(history: DataFrame) -> DataFrame:
    """Compute each station's least-squares regression of the daily high on yesterday's, and their correlation."""
    # Spark's numerically stable moment aggregates are unweighted, so pool days of equal weight first.
    pooled_stats = (
        aggregate_consecutive_days(history)
        .groupBy("station", col("n_pairs").alias("pairs_per_day"))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            covar_pop("mean_x", "mean_y").alias("covariance"),
            *_pooled_moments("x"),
            *_pooled_moments("y"),
        )
    )
    window = Window.partitionBy("station")
    weight = col("n_pairs")
    station_means = {
        f"centre_{axis}": F.sum(weight * col(f"mean_{axis}")).over(window)
        / F.sum(weight).over(window)
        for axis in "xy"
    }
    dx, dy = (col(f"mean_{axis}") - col(f"centre_{axis}") for axis in "xy")
    covariance = _pair_weighted_mean(col("covariance") + dx * dy)
    variance_x = _pair_weighted_mean(col("var_x") + dx * dx)
    variance_y = _pair_weighted_mean(col("var_y") + dy * dy)
    beta = when(_has_variance("x"), try_divide(covariance, variance_x))
    r = when(
        _has_variance("x") & _has_variance("y"),
        try_divide(covariance, sqrt(variance_x * variance_y)),
    )
    alpha = F.max("centre_y") - beta * F.max("centre_x")
    by_station = pooled_stats.withColumns(station_means).groupBy("station")
    return by_station.agg(
        F.sum(weight).alias("n"), alpha.alias("alpha"), beta.alias("beta"), r.alias("r")
    )


def tmax_persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for the persistence baseline, which predicts yesterday's high."""
    return compute_persistence_errors(read_table(spark, data_dir, "station_tmax"))


def station_persistence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the daily high on the previous day's high for each station.

    Returns the intercept ``alpha``, the slope ``beta`` and the correlation ``r``.
    """
    return fit_persistence_regressions(read_table(spark, data_dir, "station_tmax"))


def _year_month(date_col: Column | str) -> Column:
    return year(date_col) * 100 + month(date_col)


def _estimate_tasks_and_skew(history: DataFrame) -> tuple[int, Stored | None]:
    """Estimate the task count and find skewed (station, month) keys: at most 20 per task, usually none."""
    sampled = history.sample(_SAMPLE_FRACTION, seed=0).groupBy(
        "station", _year_month("obs_date").alias("month")
    )
    counts = store(sampled.count(), rows=F.sum("count"), most_rows=F.max("count"))
    n_sampled, max_key_count = (value or 0 for value in counts.measures.values())
    n_tasks = max(
        shuffle_partitions(history.sparkSession),
        math.ceil(n_sampled / _SAMPLE_FRACTION / _ROWS_PER_TASK),
    )
    count_threshold = max(_SKEW_THRESHOLD * n_sampled / n_tasks, _MIN_SAMPLED_ROWS)
    if max_key_count <= count_threshold:
        return n_tasks, None
    return n_tasks, counts.reduced(
        counts.frame.filter(col("count") > count_threshold).drop("count")
    )


def _preaggregate_skewed_months(
    highs: DataFrame, skewed_keys: Stored | None, n_tasks: int
) -> DataFrame:
    """Add a ``count`` column, pre-aggregating duplicates only for ``skewed_keys``, where the shuffle pays off."""
    unit_count = lit(1).cast("bigint").alias("count")
    if skewed_keys is None:
        return highs.select("*", unit_count)
    monthly = highs.withColumn("month", _year_month("obs_date"))
    join_keys = ["station", "month"]
    unskewed = join_lookup(monthly, skewed_keys, join_keys, "left_anti").select(
        *highs.columns, unit_count
    )
    # Map-side aggregation would hold a whole file's rows in memory. The source partition id salts duplicate rows.
    skewed = join_lookup(monthly, skewed_keys, join_keys, "left_semi").select(
        *highs.columns, spark_partition_id().alias("source")
    )
    return unskewed.union(
        skewed.repartition(n_tasks, *skewed.columns)
        .groupBy(skewed.columns)
        .count()
        .drop("source")
    )


def _moments(axis: str) -> list[Column]:
    n, value = col(f"n_{axis}"), col("value")
    mean = try_divide(F.sum(n * value), F.sum(n))
    mean_square = try_divide(F.sum(n * value * value), F.sum(n))
    return [
        mean.alias(f"mean_{axis}"),
        greatest(mean_square - mean * mean, lit(0.0)).alias(f"var_{axis}"),
        F.min(when(n > 0, value)).alias(f"min_{axis}"),
        F.max(when(n > 0, value)).alias(f"max_{axis}"),
    ]


def _pooled_moments(axis: str) -> list[Column]:
    return [
        avg(f"mean_{axis}").alias(f"mean_{axis}"),
        (avg(f"var_{axis}") + var_pop(f"mean_{axis}")).alias(f"var_{axis}"),
        F.min(f"min_{axis}").alias(f"min_{axis}"),
        F.max(f"max_{axis}").alias(f"max_{axis}"),
    ]


def _pair_weighted_mean(value: Column) -> Column:
    return F.sum(col("n_pairs") * value) / F.sum("n_pairs")


def _has_variance(axis: str) -> Column:
    return F.min(f"min_{axis}") < F.max(f"max_{axis}")
