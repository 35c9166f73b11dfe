"""Feature engineering: build training examples from station history."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, dayofyear

from tallymill.functions.numbers import is_finite
from tallymill.jobs.weather.history import POSITION_COLUMNS
from tallymill.operators.joins import salted_join
from tallymill.operators.splitting import random_split
from tallymill.plans.lineage import store
from tallymill.sinks.models import STAGE_INPUT
from tallymill.sources.tables import read_table

BASE_FEATURES = (*POSITION_COLUMNS, "day_of_year")
FEATURES = (*BASE_FEATURES, "yesterday_tmax")


def with_day_of_year(df: DataFrame) -> DataFrame:
    """Add a ``day_of_year`` column derived from ``obs_date``."""
    return df.withColumn("day_of_year", dayofyear("obs_date"))


def with_yesterday(history: DataFrame) -> DataFrame:
    """Add ``day_of_year`` and the lag feature ``yesterday_tmax``, with one row per previous-day match.

    The inner self-join drops a station's first day and any day that follows a gap.
    """
    lagged = history.select(
        "station",
        date_add("obs_date", 1).alias("obs_date"),
        col("tmax").alias("yesterday_tmax"),
    )
    return salted_join(with_day_of_year(history), lagged, ["station", "obs_date"])


def build_examples(history: DataFrame) -> DataFrame:
    """Build examples from consecutive days, keeping those whose label and features are all finite."""
    return with_yesterday(history).filter(is_finite("tmax", *FEATURES))


def build_feature_stage() -> SQLTransformer:
    """Express ``build_examples`` as a pipeline stage that plain Spark can load. Relies on AQE for skewed keys."""
    finite_predicate = " AND ".join(
        f"abs({name}) < double('inf')" for name in ("tmax", *FEATURES)
    )
    return SQLTransformer(statement=f"""
        SELECT *
        FROM (SELECT *, dayofyear(obs_date) AS day_of_year FROM {STAGE_INPUT})
        JOIN (SELECT station, date_add(obs_date, 1) AS obs_date, tmax AS yesterday_tmax FROM {STAGE_INPUT})
        USING (station, obs_date)
        WHERE {finite_predicate}""")


def split_examples(history: DataFrame, seed: int) -> DataFrame:
    """Build the examples, assign each a random ``split`` and materialize the result.

    The self-join runs first. Splitting first would drop every row whose previous day fell in the other split.
    """
    return store(random_split(build_examples(history), seed=seed)).frame


def tmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features by joining each observation to the station's previous day.

    Nulls are preserved; the models filter out incomplete rows.
    """
    return with_yesterday(read_table(spark, data_dir, "station_tmax"))
