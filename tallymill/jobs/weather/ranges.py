"""Daily temperature ranges.

After quality filtering, every high is paired with every low for the same station and date, so
duplicate readings and corrections each produce a separate range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tallymill.jobs.weather.readings import (
    HIGH,
    LOW,
    PASSED_QUALITY_CHECK,
    TENTHS,
    is_observation_type,
    filter_valid_readings,
)
from tallymill.operators.copies import repeat_rows
from tallymill.operators.joins import join_lookup, salted_join
from tallymill.operators.ranking import rows_at_group_max
from tallymill.sinks.files import sort_globally, write_csv
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import OBSERVATION_SCHEMA
from tallymill.sources.tables import read_table

_STATION_DAY_KEY = ["date", "station"]

_VIEWS = {
    "valid_readings": f"""
        SELECT obs_date AS date, station, observation, obs_value
        FROM weather_observations WHERE {PASSED_QUALITY_CHECK}""",
    "daily_highs": f"""
        SELECT date, station, obs_value AS t_max FROM valid_readings WHERE observation = '{HIGH}'""",
    "daily_lows": f"""
        SELECT date, station, obs_value AS t_min FROM valid_readings WHERE observation = '{LOW}'""",
    "daily_max_ranges": f"""
        WITH extremes AS (
            SELECT date,
                   max(obs_value) FILTER (WHERE observation = '{HIGH}') AS highest,
                   min(obs_value) FILTER (WHERE observation = '{LOW}') AS lowest
            FROM valid_readings WHERE observation IN ('{HIGH}', '{LOW}')
            GROUP BY date, station)
        SELECT date, max(bigint(highest) - lowest) / {TENTHS} AS max_range
        FROM extremes GROUP BY date""",
}


def get_max_daily_ranges(observations: DataFrame) -> DataFrame:
    """Return ``date``, ``station`` and ``range`` for every high/low pair with its date's maximum range.

    Only a station's extremes can produce the maximum, so highs are never joined to lows: the maximum
    rows are found from the extremes, then repeated once per pair of readings with those values.
    """
    readings = filter_valid_readings(observations, HIGH, LOW).selectExpr(
        "obs_date AS date", "station", "observation", "obs_value"
    )
    high, low = (
        when(is_observation_type(obs_type), col("obs_value").cast("bigint"))
        for obs_type in (HIGH, LOW)
    )
    extremes = (
        readings.groupBy(_STATION_DAY_KEY)
        .agg(F.max(high).alias("highest"), F.min(low).alias("lowest"))
        .withColumn("range", (col("highest") - col("lowest")) / TENTHS)
    )
    max_ranges = rows_at_group_max(extremes, ["date"], "range")
    n_pairs = count_if(high == col("highest")) * count_if(low == col("lowest"))
    pair_counts = (
        join_lookup(readings, max_ranges, _STATION_DAY_KEY)
        .groupBy(*_STATION_DAY_KEY, "range")
        .agg(n_pairs.alias("n_pairings"))
    )
    return repeat_rows(pair_counts, "n_pairings").drop("copy_no")


def create_range_views(observations: DataFrame) -> DataFrame:
    """Register each step of the range calculation as a temporary view, and return the final one.

    The views are ``valid_readings``, ``daily_highs``, ``daily_lows``, ``station_ranges``,
    ``daily_max_ranges`` and ``ranges_with_daily_max``.
    """
    spark = observations.sparkSession
    observations.createOrReplaceTempView("weather_observations")
    for name, query in _VIEWS.items():
        spark.sql(query).createOrReplaceTempView(name)

    pairs = salted_join(
        spark.table("daily_highs"), spark.table("daily_lows"), _STATION_DAY_KEY
    )
    ranges = pairs.withColumn(
        "range", (col("t_max").cast("bigint") - col("t_min")) / TENTHS
    )
    ranges.createOrReplaceTempView("station_ranges")
    with_max = join_lookup(ranges, spark.table("daily_max_ranges"), ["date"])
    with_max.createOrReplaceTempView("ranges_with_daily_max")
    return with_max


def daily_max_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations with the largest temperature range, in degrees, on each date.

    All ties are kept. ``run_daily_max_temp_range`` reads CSV files and writes the sorted result.
    """
    return get_max_daily_ranges(read_table(spark, data_dir, "observations"))


def temp_range_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose each step of the temperature range calculation as a temporary SQL view.

    Returns the final view: every high/low pair with its ``range`` and the date's
    ``max_range``. ``run_temp_range_views`` reads CSV files.
    """
    return create_range_views(read_table(spark, data_dir, "observations"))


def run_daily_max_temp_range(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Compute each day's maximum ranges from CSV files, and write them as sorted CSV with a header."""
    max_ranges = get_max_daily_ranges(read_csv(spark, input_folder, OBSERVATION_SCHEMA))
    write_csv(sort_globally(max_ranges, *_STATION_DAY_KEY), output_folder, header=True)


def run_temp_range_views(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Register the range views over CSV files, then query and write each day's maximum ranges."""
    create_range_views(read_csv(spark, input_folder, OBSERVATION_SCHEMA))
    max_ranges = spark.sql(
        "SELECT date, station, max_range FROM ranges_with_daily_max WHERE range = max_range"
    )
    write_csv(sort_globally(max_ranges, *_STATION_DAY_KEY), output_folder, header=True)
