"""Multinomial logistic regression classifier for colour names.

All pipeline stages are built into Spark, so a saved model can be loaded for inference without this package.
"""

from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tallymill.jobs.colours.votes import filter_valid_votes
from tallymill.operators.colour_spaces import (
    HSV,
    LAB,
    RGB,
    hsv_statement,
    lab_statement,
)
from tallymill.operators.splitting import TRAIN, VALIDATION, in_split, count_by_split
from tallymill.plans.lineage import store
from tallymill.sinks.models import STAGE_INPUT, EmptyTrainingSetError, build_null_model
from tallymill.storage.folders import new_scratch_path

ColourSpace = Literal["rgb", "lab", "hsv"]

_COLOUR_SPACES = {
    "rgb": ((), RGB),
    "lab": ((lab_statement,), LAB),
    "hsv": ((hsv_statement,), HSV),
}


def split_and_count_votes(votes: DataFrame, seed: int) -> DataFrame:
    """Randomly split the valid votes and materialise their count ``n`` per colour, word and split.

    The number of distinct colours is finite, so the result stays bounded as votes grow. Fitting with
    ``n`` as the sample weight gives the same model as fitting on the individual votes.
    """
    return store(count_by_split(filter_valid_votes(votes), seed=seed)).frame


def fit_classifier(vote_counts: DataFrame, space: ColourSpace) -> PipelineModel:
    """Fit a classifier on the training split only. The model takes r, g and b and adds ``predicted``.

    Inference does not require ``word``, so a label unseen in training just counts as a misclassification.
    """
    train_df = vote_counts.filter(in_split(TRAIN))
    label_indexer = StringIndexer(inputCol="word", outputCol="label").fit(train_df)
    if not label_indexer.labels:
        raise EmptyTrainingSetError("There are no usable votes to learn from.")
    conversions, feature_cols = _COLOUR_SPACES[space]
    feature_stages = [
        *(
            SQLTransformer(statement=conversion(STAGE_INPUT))
            for conversion in conversions
        ),
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
    ]
    features_df = PipelineModel([*feature_stages, label_indexer]).transform(train_df)
    lr_model = LogisticRegression(family="multinomial", weightCol="n").fit(features_df)
    if lr_model.numClasses <= 2:
        # A binary model's training summary references the session and is not serialisable. Save and reload to drop it.
        path = new_scratch_path(vote_counts.sparkSession, "regression")
        lr_model.save(path)
        lr_model = LogisticRegressionModel.load(path)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    return PipelineModel([*feature_stages, lr_model, label_decoder])


def fit_classifier_or_fallback(
    vote_counts: DataFrame, space: ColourSpace
) -> PipelineModel:
    """Like ``fit_classifier``, but fall back to a model that predicts null if the training set is empty."""
    try:
        return fit_classifier(vote_counts, space)
    except EmptyTrainingSetError:
        return build_null_model("predicted", "string")


def get_class_coefficients(model: PipelineModel) -> list[tuple]:
    """Return ``(word, intercept, *weights)`` for each class, with one weight per unscaled feature."""
    *_, lr_model, label_decoder = model.stages
    words = label_decoder.getLabels()
    # Spark gives a single-class model an infinite intercept, although any value yields the same prediction.
    intercepts = (
        lr_model.interceptVector.toArray().tolist() if len(words) > 1 else [0.0]
    )
    coefficients = lr_model.coefficientMatrix.toArray().tolist()
    return [
        (word, intercept, *weights)
        for word, intercept, weights in zip(words, intercepts, coefficients)
    ]


def predict_colour_names(model: PipelineModel, colours: DataFrame) -> DataFrame:
    """Add ``predicted`` to a batch or streaming DataFrame of colours, dropping the model's intermediate columns."""
    return model.transform(colours).select(*colours.columns, "predicted")


def validation_metrics() -> list[Column]:
    """Return the ``n_votes``, ``n_validation`` and validation ``accuracy`` aggregates for scored vote counts."""
    is_validation = in_split(VALIDATION)
    n_validation, n_correct = (
        F.sum(when(condition, col("n")).otherwise(0))
        for condition in (
            is_validation,
            is_validation & (col("predicted") == col("word")),
        )
    )
    return [
        F.sum("n").alias("n_votes"),
        n_validation.alias("n_validation"),
        try_divide(n_correct, n_validation).alias("accuracy"),
    ]
