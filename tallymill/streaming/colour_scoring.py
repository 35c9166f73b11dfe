"""Streaming prediction of colour names with a pretrained model."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import Report
from tallymill.jobs.colours.model import (
    fit_classifier_or_fallback,
    predict_colour_names,
    split_and_count_votes,
)
from tallymill.jobs.colours.votes import filter_valid_votes
from tallymill.operators.splitting import DEFAULT_SEED
from tallymill.sinks.models import write_model
from tallymill.sources.schemas import COLOUR_VOTE_SCHEMA
from tallymill.sources.streams import stream_csv, stream_table
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace
from tallymill.storage.folders import has_success_marker
from tallymill.streaming.running import UNTIL_CAUGHT_UP, StopPolicy, run_stream

_OUTPUT = "named_colours"


def score_colour_stream(
    votes: DataFrame,
    model_factory: Callable[[], PipelineModel],
    namespace: Namespace,
    stop_policy: StopPolicy = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each valid vote and its prediction to the ``named_colours`` directory.

    ``model_factory`` is called only on the first run. The model is saved next to the output
    and loaded on every run, so predictions stay consistent across restarts.
    """
    spark = namespace.spark
    model_path = f"{namespace.location}/{_OUTPUT}_model"
    if not has_success_marker(spark, model_path):
        write_model(spark, model_factory(), model_path)
    predictions_df = predict_colour_names(
        PipelineModel.load(model_path), filter_valid_votes(votes)
    )
    output_path = f"{namespace.location}/{_OUTPUT}"
    run_stream(
        predictions_df.writeStream.format("parquet").option("path", output_path),
        namespace,
        _OUTPUT,
        stop_policy,
    )
    return spark.read.schema(predictions_df.schema).parquet(output_path)


def stream_colour_scoring(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score a stream of votes with a saved colour model.

    An RGB model is trained first. ``run_stream_colour_scoring`` applies an existing model to files
    arriving in a directory.
    """
    vote_counts = split_and_count_votes(
        read_table(spark, data_dir, "colour_votes"), seed
    )
    votes = stream_table(spark, data_dir, "colour_votes")
    return score_colour_stream(
        votes,
        lambda: fit_classifier_or_fallback(vote_counts, "rgb"),
        Namespace.scratch(spark, "colours"),
    )


def run_stream_colour_scoring(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Predict colour names with a saved model as CSV files of votes arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    score_colour_stream(
        stream_csv(spark, input_folder, COLOUR_VOTE_SCHEMA),
        lambda: PipelineModel.load(model_folder),
        Namespace(spark, namespace, location),
        stop_policy,
    )
    return stop_policy.report()
