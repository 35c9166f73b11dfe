"""Colour classifier experiments: validation accuracy, colour space comparison and error analysis."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import get_args

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit

from tallymill.jobs import Report
from tallymill.jobs.colours.model import (
    ColourSpace,
    fit_classifier,
    fit_classifier_or_fallback,
    predict_colour_names,
    split_and_count_votes,
    validation_metrics,
    get_class_coefficients,
)
from tallymill.operators.colour_spaces import RGB, with_rgb
from tallymill.operators.copies import repeat_rows, union_all
from tallymill.operators.splitting import DEFAULT_SEED, VALIDATION, in_split
from tallymill.plans.concurrency import run_concurrently
from tallymill.sinks.files import write_csv
from tallymill.sinks.models import EmptyTrainingSetError, write_model
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import COLOUR_VOTE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path

# The grid spans [-_GRID_EXTENT, _GRID_EXTENT] on the Lab a and b axes.
_GRID_EXTENT = 100


def compare_colour_spaces(vote_counts: DataFrame) -> DataFrame:
    """Return the validation accuracy of one ``model`` per colour space, all evaluated on the same split."""
    return _evaluate_per_colour_space(
        vote_counts,
        get_args(ColourSpace),
        lambda model: predict_colour_names(model, vote_counts).agg(
            *validation_metrics()
        ),
    )


def confusion_matrix(vote_counts: DataFrame, model: PipelineModel) -> DataFrame:
    """Count validation votes (``n``) by actual and predicted word, with a row for every pair of classes."""
    predictions = predict_colour_names(model, vote_counts.filter(in_split(VALIDATION)))
    pair_counts = predictions.groupBy("word", "predicted").agg(F.sum("n").alias("n"))
    classes = StringIndexer(inputCol="word", outputCol="label").fit(vote_counts).labels
    word_totals = vote_counts.groupBy("word").agg(F.sum("n").alias("word_votes"))
    class_pairs = word_totals.withColumn(
        "predicted", explode(lit(classes).cast("array<string>"))
    )
    matrix = class_pairs.join(pair_counts, ["word", "predicted"], "left").fillna(0)
    return matrix.select("word", "predicted", "n", "word_votes")


def predict_decision_regions(
    vote_counts: DataFrame, lightness: float, resolution: int
) -> DataFrame:
    """Return the RGB and Lab models' predictions for each cell ``i``, ``j`` of a square slice of Lab space."""
    if resolution < 2:
        raise ValueError("The grid needs at least two cells per side.")
    cells = vote_counts.sparkSession.range(resolution**2).select(
        floor(col("id") / resolution).cast("int").alias("i"),
        (col("id") % resolution).cast("int").alias("j"),
    )
    a, b = (
        2.0 * _GRID_EXTENT * col(index) / (resolution - 1) - _GRID_EXTENT
        for index in "ij"
    )
    coordinates = {"cell_l": lit(float(lightness)), "cell_a": a, "cell_b": b}
    grid = with_rgb(cells.withColumns(coordinates), list(coordinates))
    predictions = _evaluate_per_colour_space(
        vote_counts, ("rgb", "lab"), lambda model: predict_colour_names(model, grid)
    )
    return predictions.selectExpr(
        "model", "i", "j", "cell_a AS lab_a", "cell_b AS lab_b", *RGB, "predicted"
    )


def export_lab_model(vote_counts: DataFrame, folder: str) -> DataFrame:
    """Fit and save the Lab model, and return its weights. Nothing is saved if the training set is empty."""
    spark, weights = vote_counts.sparkSession, []
    with suppress(EmptyTrainingSetError):
        model = fit_classifier(vote_counts, "lab")
        write_model(spark, model, folder)
        weights = get_class_coefficients(model)
    schema = "word string, intercept double, weight_l double, weight_a double, weight_b double"
    return (
        vote_counts.groupBy("word")
        .agg(F.sum("n").alias("n_votes"))
        .join(spark.createDataFrame(weights, schema), "word")
    )


def colour_model_export(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Export the Lab classifier as a saved model and a table of weights.

    The model predicts the word with the highest sum of ``intercept`` and weighted Lab values.
    ``run_colour_model_export`` reads CSV files and saves the model to a permanent location.
    """
    return export_lab_model(
        _load_vote_counts(spark, data_dir, seed),
        new_scratch_path(spark, "colour-model"),
    )


def colour_classifier_rgb(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a colour-name classifier on raw RGB channels.

    Returns every valid vote with its ``split`` and ``predicted`` name. ``run_colour_classifier``
    reads CSV files and reports the validation accuracy.
    """
    return _predict_votes(_load_vote_counts(spark, data_dir, seed), "rgb")


def colour_classifier_lab(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a colour-name classifier in the perceptual Lab colour space.

    The pipeline includes the RGB to Lab conversion. Returns every valid vote with its ``split`` and
    ``predicted`` name. ``run_colour_classifier`` reads CSV files and reports the validation accuracy.
    """
    return _predict_votes(_load_vote_counts(spark, data_dir, seed), "lab")


def colour_model_comparison(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the accuracy of colour-name classifiers trained on RGB, Lab and HSV features.

    All three are evaluated on the same validation set. ``run_colour_model_comparison`` reads CSV files.
    """
    return compare_colour_spaces(_load_vote_counts(spark, data_dir, seed))


def colour_confusion_matrix(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the RGB model's confusion matrix on the validation set."""
    vote_counts = _load_vote_counts(spark, data_dir, seed)
    return confusion_matrix(vote_counts, fit_classifier_or_fallback(vote_counts, "rgb"))


def colour_prediction_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    lightness: float = 70,
    resolution: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the decision regions of the RGB and Lab colour-name classifiers.

    Both models are trained on the votes and then classify each grid cell in a slice of Lab space.
    ``run_colour_prediction_grid`` writes the grid for plotting.
    """
    return predict_decision_regions(
        _load_vote_counts(spark, data_dir, seed), lightness, resolution
    )


def run_colour_classifier(
    spark: SparkSession,
    input_folder: str,
    *,
    space: ColourSpace = "rgb",
    model_folder: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Train a colour-name classifier on CSV votes, report validation accuracy and optionally save the model."""
    vote_counts = split_and_count_votes(
        read_csv(spark, input_folder, COLOUR_VOTE_SCHEMA), seed
    )
    model = fit_classifier(vote_counts, space)
    if model_folder:
        write_model(spark, model, model_folder)
    return (
        predict_colour_names(model, vote_counts)
        .agg(*validation_metrics())
        .first()
        .asDict()
    )


def run_colour_model_export(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    *,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Train a Lab model on CSV votes, save it as a standard Spark ML pipeline and report its weights."""
    weights = export_lab_model(
        split_and_count_votes(read_csv(spark, input_folder, COLOUR_VOTE_SCHEMA), seed),
        model_folder,
    )
    return {"words": [row.asDict() for row in weights.collect()]}


def run_colour_model_comparison(
    spark: SparkSession, input_folder: str, *, seed: int = DEFAULT_SEED
) -> Report:
    """Report the validation accuracy of each colour space on CSV votes."""
    scores = compare_colour_spaces(
        split_and_count_votes(read_csv(spark, input_folder, COLOUR_VOTE_SCHEMA), seed)
    )
    return {row.model: row.accuracy for row in scores.take(len(get_args(ColourSpace)))}


def run_colour_prediction_grid(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    lightness: float = 70,
    resolution: int = 256,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train on CSV votes and write the models' predictions over a slice of Lab space for plotting."""
    vote_counts = split_and_count_votes(
        read_csv(spark, input_folder, COLOUR_VOTE_SCHEMA), seed
    )
    write_csv(
        predict_decision_regions(vote_counts, lightness, resolution),
        output_folder,
        header=True,
    )


def _load_vote_counts(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_and_count_votes(read_table(spark, data_dir, "colour_votes"), seed)


def _predict_votes(vote_counts: DataFrame, space: ColourSpace) -> DataFrame:
    """Score each aggregated colour and word row once, then expand back to one row per vote."""
    return repeat_rows(
        predict_colour_names(
            fit_classifier_or_fallback(vote_counts, space), vote_counts
        ),
        "n",
    ).drop("copy_no")


def _evaluate_per_colour_space(
    vote_counts: DataFrame,
    spaces: Sequence[ColourSpace],
    evaluate: Callable[[PipelineModel], DataFrame],
) -> DataFrame:
    models = run_concurrently(
        vote_counts.sparkSession,
        lambda space: fit_classifier(vote_counts, space),
        spaces,
    )
    return union_all(
        evaluate(model).select(lit(space).alias("model"), "*")
        for space, model in zip(spaces, models)
    )
