"""Ablation and tuning of the temperature model. All variants share one split and are trained concurrently."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallymill.functions.statistics import rmse
from tallymill.jobs import Report
from tallymill.jobs.forecast.features import FEATURES, BASE_FEATURES, split_examples
from tallymill.jobs.forecast.model import (
    feature_importances,
    fit_regressor,
    regression_metrics,
    save_model,
)
from tallymill.operators.copies import union_all
from tallymill.operators.splitting import DEFAULT_SEED, TRAIN, VALIDATION, in_split
from tallymill.plans.concurrency import run_concurrently
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import STATION_HIGH_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path

FEATURE_SETS = {"with_yesterday": FEATURES, "without_yesterday": BASE_FEATURES}
DEPTHS = (3, 5, 7)

_TUNING_SCHEMA = "max_depth int, n_examples bigint, train_rmse double, validation_rmse double, chosen boolean"


def fit_feature_sets(examples: DataFrame) -> dict[str, PipelineModel]:
    """Fit one regressor per feature set: with and without yesterday's high."""
    train_set = examples.filter(in_split(TRAIN))
    regressors = run_concurrently(
        examples.sparkSession,
        lambda features: fit_regressor(train_set, features),
        list(FEATURE_SETS.values()),
    )
    return dict(zip(FEATURE_SETS, regressors))


def tune_depth(
    examples: DataFrame, depths: Sequence[int], model_folder: str
) -> DataFrame:
    """Fit a model per depth and save the ``chosen`` one: lowest validation RMSE, ties broken by smallest depth."""
    spark = examples.sparkSession
    rmse_cols = [
        rmse(when(in_split(split), col("prediction")), col("tmax")).alias(split)
        for split in (TRAIN, VALIDATION)
    ]

    def run_trial(depth: int) -> tuple[PipelineModel, Row]:
        regressor = fit_regressor(examples.filter(in_split(TRAIN)), max_depth=depth)
        return (
            regressor,
            regressor.transform(examples).agg(count("*"), *rmse_cols).first(),
        )

    depths = sorted(set(depths))
    regressors, metrics = zip(*run_concurrently(spark, run_trial, depths))
    best_index = min(
        range(len(depths)), key=lambda index: metrics[index][VALIDATION] or 0.0
    )
    save_model(spark, regressors[best_index], model_folder)
    rows = [
        (depth, *trial_metrics, depth == depths[best_index])
        for depth, trial_metrics in zip(depths, metrics)
    ]
    return spark.createDataFrame(rows, _TUNING_SCHEMA)


def tmax_feature_importances(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return gain-based feature importances for the models with and without yesterday's high."""
    rows = [
        (name, feature, importance)
        for name, regressor in fit_feature_sets(
            _load_examples(spark, data_dir, seed)
        ).items()
        for feature, importance in feature_importances(regressor).items()
    ]
    return spark.createDataFrame(
        rows, "model string, feature string, importance double"
    )


def tmax_yesterday_ablation(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare model metrics with and without yesterday's high as a feature.

    Training and validation metrics are reported separately to expose overfitting.
    """
    examples = _load_examples(spark, data_dir, seed)
    predictions = union_all(
        regressor.transform(examples).select(
            lit(name).alias("model"), "split", "tmax", "prediction"
        )
        for name, regressor in fit_feature_sets(examples).items()
    )
    n_examples = lit(examples.count()).cast("bigint").alias("n_examples")
    return predictions.groupBy("model", "split").agg(n_examples, *regression_metrics())


def tmax_model_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the maximum tree depth on the validation split.

    Saves the ``chosen`` model to a scratch path. ``run_tmax_model_tuning`` reads CSV files and saves to a given folder.
    """
    return tune_depth(
        _load_examples(spark, data_dir, seed),
        depths,
        new_scratch_path(spark, "tmax-model"),
    )


def run_tmax_model_tuning(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    *,
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Tune the tree depth on CSV files, save the best model and report the metrics for each depth."""
    examples = split_examples(read_csv(spark, input_folder, STATION_HIGH_SCHEMA), seed)
    trials = tune_depth(examples, depths, model_folder)
    return {"trials": [row.asDict() for row in trials.take(len(depths))]}


def _load_examples(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_examples(read_table(spark, data_dir, "station_tmax"), seed)
