"""Data quality rules for raw readings, and the extracts and aggregations built on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, substring, unix_date, when

from tallymill.functions.times import parse_compact_date
from tallymill.plans.barriers import with_column_once
from tallymill.sinks.files import write_json
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import OBSERVATION_SCHEMA
from tallymill.sources.tables import read_table

# Observation types for the daily high, the daily low and precipitation.
HIGH = "TMAX"
LOW = "TMIN"
PRECIPITATION = "PRCP"

# Values are recorded in tenths of a degree or a millimetre.
TENTHS = 10

PASSED_QUALITY_CHECK = "(qflag IS NULL OR qflag = '')"


def is_observation_type(*obs_types: str) -> Column:
    """Return a predicate matching any of the given observation types."""
    return col("observation").isin(*obs_types)


def observation_day() -> Column:
    """Parse ``obs_date`` as a yyyyMMdd date, returning null if it is invalid."""
    return parse_compact_date(col("obs_date"))


def filter_valid_readings(observations: DataFrame, *obs_types: str) -> DataFrame:
    """Keep readings of the given types that passed the quality check and have a non-null value."""
    has_type_and_value = is_observation_type(*obs_types) & col("obs_value").isNotNull()
    return observations.filter(PASSED_QUALITY_CHECK).filter(has_type_and_value)


def pivot_latest_values(observations: DataFrame, **obs_types: str) -> DataFrame:
    """Pivot each named observation type into a column with its latest valid value per ``station`` and ``obs_date``.

    Ties on arrival date resolve to the greatest value. Arrival date and value are packed into one
    order-preserving long, because taking the max of a struct would force a sort-based aggregation.
    """
    radix = 2**32
    sort_key = unix_date("arrived").cast("bigint") * radix + (
        col("obs_value").cast("bigint") + radix // 2
    )
    latest_values = [
        (
            pmod(F.max(when(is_observation_type(obs_type), sort_key)), radix)
            - radix // 2
        ).alias(name)
        for name, obs_type in obs_types.items()
    ]
    return (
        filter_valid_readings(observations, *obs_types.values())
        .groupBy("station", "obs_date")
        .agg(*latest_values)
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``obs_date``, adding the parsed date as ``day``."""
    return with_column_once(df, "day", observation_day()).filter(col("day").isNotNull())


def get_country_highs(observations: DataFrame, country: str) -> DataFrame:
    """Return quality-checked daily highs, in degrees, for stations whose id starts with ``country``."""
    is_country_high = is_observation_type(HIGH) & col("station").startswith(country)
    return (
        observations.filter(PASSED_QUALITY_CHECK)
        .filter(is_country_high)
        .select(
            "station",
            col("obs_date").alias("date"),
            (col("obs_value") / TENTHS).alias("tmax"),
        )
    )


def aggregate_monthly_climate(observations: DataFrame) -> DataFrame:
    """Aggregate mean and extreme temperatures and total precipitation per station and month."""
    daily_values = filter_valid_dates(
        pivot_latest_values(
            observations, high=HIGH, low=LOW, precipitation=PRECIPITATION
        )
    )
    return daily_values.groupBy(
        "station", substring("obs_date", 1, 6).alias("month")
    ).agg(
        count("*").alias("n_days"),
        (avg("high") / TENTHS).alias("mean_tmax"),
        (F.max("high") / TENTHS).alias("highest"),
        (avg("low") / TENTHS).alias("mean_tmin"),
        (F.min("low") / TENTHS).alias("lowest"),
        (F.sum("precipitation") / TENTHS).alias("total_prcp"),
    )


def weather_etl(
    spark: SparkSession, data_dir: str, *, country: str = "CA"
) -> DataFrame:
    """Extract one country's quality-checked daily highs, in degrees.

    Duplicates and corrections are kept. ``run_weather_etl`` reads CSV files and writes gzip JSON lines.
    """
    return get_country_highs(read_table(spark, data_dir, "observations"), country)


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings into one climate summary per station and month.

    Corrections supersede earlier values. Readings with a quality flag or an invalid date are excluded.
    """
    return aggregate_monthly_climate(read_table(spark, data_dir, "observations"))


def run_weather_etl(
    spark: SparkSession, input_folder: str, output_folder: str, *, country: str = "CA"
) -> None:
    """Extract one country's quality-checked daily highs from CSV files to gzip JSON lines."""
    highs = get_country_highs(
        read_csv(spark, input_folder, OBSERVATION_SCHEMA), country
    )
    write_json(highs, output_folder, gzip=True)
