"""Gradient-boosted tree model of the daily high: training, saving, evaluation and forecasting."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, date_sub, lit

from tallymill.functions.numbers import is_finite
from tallymill.functions.statistics import r_squared, rmse
from tallymill.jobs import Report
from tallymill.jobs.forecast.features import (
    FEATURES,
    build_feature_stage,
    build_examples,
    split_examples,
    with_day_of_year,
)
from tallymill.jobs.weather.history import POSITION_COLUMNS, filter_valid_highs
from tallymill.operators.boosting import fit_boosted_trees
from tallymill.operators.ranking import greatest_per_key
from tallymill.operators.splitting import DEFAULT_SEED, TRAIN, VALIDATION, in_split
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_csv
from tallymill.sinks.models import EmptyTrainingSetError, build_null_model, write_model
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import STATION_HIGH_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path

N_TREES = 20
DEFAULT_DEPTH = 5
STEP_SIZE = 0.1

# Trees can split a feature only at bin boundaries. With Spark's default of 32 bins, the binning
# error in yesterday's high would be about as large as its day-to-day variation.
_MAX_BINS = 128


def fit_regressor(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int = DEFAULT_DEPTH,
) -> PipelineModel:
    """Fit a regression pipeline that adds a ``prediction`` column based on the given features.

    Training scans ``examples`` several times, so pass a materialized DataFrame.
    """
    if examples.isEmpty():
        raise EmptyTrainingSetError("There are no examples to learn from.")
    gbt_model = fit_boosted_trees(
        examples,
        features,
        "tmax",
        n_trees=N_TREES,
        max_depth=max_depth,
        step_size=STEP_SIZE,
        n_bins=_MAX_BINS,
        seed=DEFAULT_SEED,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PipelineModel([assembler, gbt_model])


def save_model(spark: SparkSession, regressor: PipelineModel, folder: str) -> None:
    """Save the regressor with the feature stage prepended, overwriting any existing model.

    The saved pipeline accepts raw history rows and can be loaded with or without this package.
    """
    write_model(
        spark, PipelineModel([build_feature_stage(), *regressor.stages]), folder
    )


def score_history(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Return the same result as a saved model's ``transform``, using a salted join for skewed station-days."""
    return PipelineModel(model.stages[1:]).transform(build_examples(history))


def regression_metrics() -> list[Column]:
    """Return aggregate expressions for the ``n``, ``rmse`` and ``r2`` of scored examples."""
    predicted = col("prediction")
    actual = col("tmax")
    return [
        count("*").alias("n"),
        rmse(predicted, actual).alias("rmse"),
        r_squared(predicted, actual).alias("r2"),
    ]


def train_and_save(history: DataFrame, model_folder: str, seed: int) -> DataFrame:
    """Fit on the training split, save the model, and return all examples with their predictions."""
    examples = split_examples(history, seed)
    regressor = fit_regressor(examples.filter(in_split(TRAIN)))
    save_model(history.sparkSession, regressor, model_folder)
    return regressor.transform(examples)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the model's metrics and ``baseline_rmse``, the RMSE of predicting yesterday's high."""
    baseline_rmse = rmse(col("yesterday_tmax"), col("tmax")).alias("baseline_rmse")
    return predictions.agg(baseline_rmse, *regression_metrics()).select(
        "n", "baseline_rmse", "rmse", "r2"
    )


def forecast_next_day(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Use a saved model to predict the high for the day after each station's latest complete row."""
    latest = greatest_per_key(
        _filter_complete_rows(history),
        ["station"],
        ["obs_date", "tmax", *POSITION_COLUMNS],
    )
    next_days = latest.withColumn("obs_date", date_add("obs_date", 1))
    features = with_day_of_year(next_days).withColumnRenamed("tmax", "yesterday_tmax")
    _, *regressor_stages = model.stages
    return (
        PipelineModel(regressor_stages)
        .transform(features)
        .select(
            "station",
            col("obs_date").alias("forecast_date"),
            "yesterday_tmax",
            "prediction",
        )
    )


def tmax_model_train(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the forecasting model on a 75% training split and save it.

    Returns every example with its ``split`` and ``prediction``. ``run_tmax_model_train`` reads CSV
    files, saves the model to a given folder and reports its validation metrics.
    """
    history = read_table(spark, data_dir, "station_tmax")
    try:
        predictions = train_and_save(
            history, new_scratch_path(spark, "tmax-model"), seed
        )
    except EmptyTrainingSetError:
        predictions = build_null_model("prediction", "double").transform(
            split_examples(history, seed)
        )
    return predictions.select(
        "station", "obs_date", "tmax", "yesterday_tmax", "split", "prediction"
    )


def tmax_model_test(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Backtest the model on dates from ``test_from`` onwards.

    The model is trained on earlier dates, saved and reloaded. If there are no training examples, only the
    baseline is evaluated. ``run_tmax_model_test`` evaluates an existing model on CSV files.
    """
    history = read_table(spark, data_dir, "station_tmax")
    train_history = history.filter(col("obs_date") < lit(test_from))
    test_history_with_lookback = history.filter(
        col("obs_date") >= date_sub(lit(test_from), 1)
    )
    return evaluate(
        score_history(_train_and_reload(train_history), test_history_with_lookback)
    )


def tmax_forecast_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the high for the day after each station's latest complete observation.

    A model is trained, saved and reloaded first. ``run_tmax_forecast_tomorrow`` and
    ``run_tmax_forecast_place`` use an existing model.
    """
    history = read_table(spark, data_dir, "station_tmax")
    return forecast_next_day(_train_and_reload(_filter_complete_rows(history)), history)


def run_tmax_model_train(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    *,
    seed: int = DEFAULT_SEED
) -> Report:
    """Train the model on CSV files, save it, and report RMSE and r2 on the validation split."""
    predictions = train_and_save(
        read_csv(spark, input_folder, STATION_HIGH_SCHEMA), model_folder, seed
    )
    return evaluate(predictions.filter(in_split(VALIDATION))).first().asDict()


def run_tmax_model_test(
    spark: SparkSession, model_folder: str, input_folder: str
) -> Report:
    """Evaluate a saved model on CSV files and report its metrics and feature importances."""
    model = PipelineModel.load(model_folder)
    metrics = evaluate(
        score_history(model, read_csv(spark, input_folder, STATION_HIGH_SCHEMA))
    )
    return {**metrics.first().asDict(), "importances": feature_importances(model)}


def run_tmax_forecast_tomorrow(
    spark: SparkSession, model_folder: str, input_folder: str, output_folder: str
) -> None:
    """Read CSV history and write a saved model's next-day forecast for each station as CSV with a header."""
    history = read_csv(spark, input_folder, STATION_HIGH_SCHEMA)
    write_csv(
        forecast_next_day(PipelineModel.load(model_folder), history),
        output_folder,
        header=True,
    )


def run_tmax_forecast_place(
    spark: SparkSession,
    model_folder: str,
    latitude: float,
    longitude: float,
    elevation: float,
    today: date,
    todays_high: float,
) -> Report:
    """Predict tomorrow's high for a single location with a saved model."""
    row = ("place", today, *map(float, (latitude, longitude, elevation, todays_high)))
    forecast = forecast_next_day(
        PipelineModel.load(model_folder),
        spark.createDataFrame([row], STATION_HIGH_SCHEMA),
    )
    return forecast.select("forecast_date", "prediction").first().asDict()


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the squared-error reduction across all tree splits."""
    *_, assembler, gbt_model = model.stages
    return dict(
        zip(assembler.getInputCols(), gbt_model.featureImportances.toArray().tolist())
    )


def _filter_complete_rows(history: DataFrame) -> DataFrame:
    return filter_valid_highs(history).filter(is_finite(*POSITION_COLUMNS))


def _train_and_reload(history: DataFrame) -> PipelineModel:
    """Train, save and reload a model. If there are no training examples, the model predicts null."""
    train_set = store(build_examples(history))
    regressor = (
        fit_regressor(train_set.frame)
        if train_set.n_rows
        else build_null_model("prediction", "double")
    )
    folder = new_scratch_path(history.sparkSession, "tmax-model")
    save_model(history.sparkSession, regressor, folder)
    return PipelineModel.load(folder)
