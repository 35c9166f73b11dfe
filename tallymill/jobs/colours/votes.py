"""Vote preprocessing: colour space conversion, label indexing and the train/validation split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc

from tallymill.operators.colour_spaces import RGB, in_gamut, with_hsv, with_lab
from tallymill.operators.ranking import number_rows
from tallymill.operators.splitting import (
    DEFAULT_SEED,
    DEFAULT_WEIGHTS,
    TRAIN,
    VALIDATION,
    random_split,
)
from tallymill.sources.tables import read_table

VOTE_COLUMNS = (*RGB, "word")


def filter_valid_votes(votes: DataFrame) -> DataFrame:
    """Filter to votes whose RGB channels are in range, and select the colour and word columns."""
    return votes.filter(in_gamut()).select(*VOTE_COLUMNS)


def index_labels(votes: DataFrame) -> DataFrame:
    """Return each ``word`` with its vote count ``n`` and a 0-based ``label``, ranked by descending count, then word."""
    counts = votes.groupBy("word").agg(count("*").alias("n"))
    ranked = number_rows(counts, [desc("n"), asc("word")])
    return ranked.select("word", col("row_no").cast("int").alias("label"), "n")


def rgb_to_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Lab coordinates (lightness, green-red and blue-yellow) to each vote.

    Use ``with_lab`` directly for custom column names and channel ranges.
    """
    return with_lab(
        read_table(spark, data_dir, "colour_votes"), passthrough=VOTE_COLUMNS
    )


def rgb_to_hsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hue, saturation and value, each in the range 0 to 1, to each vote.

    Use ``with_hsv`` directly for custom column names and channel ranges.
    """
    return with_hsv(
        read_table(spark, data_dir, "colour_votes"), passthrough=VOTE_COLUMNS
    )


def colour_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each colour name a label index, starting at 0 for the most frequent.

    Joining on ``word`` encodes votes, and joining on ``label`` decodes predictions.
    """
    return index_labels(read_table(spark, data_dir, "colour_votes"))


def colour_random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_weight: float = DEFAULT_WEIGHTS[TRAIN],
    validation_weight: float = DEFAULT_WEIGHTS[VALIDATION],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the votes into training and validation sets; deterministic for a given ``seed``."""
    weights = {TRAIN: train_weight, VALIDATION: validation_weight}
    return random_split(read_table(spark, data_dir, "colour_votes"), weights, seed)
