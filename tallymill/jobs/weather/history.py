"""Station history of daily highs: temperature anomalies and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, month

from tallymill.functions.numbers import is_finite
from tallymill.jobs.weather.readings import (
    HIGH,
    TENTHS,
    pivot_latest_values,
    filter_valid_dates,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import greatest_per_key
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_csv
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import DELIVERED_OBSERVATION_SCHEMA, STATION_HIGH_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path

POSITION_COLUMNS = ("latitude", "longitude", "elevation")


def filter_valid_highs(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and a finite ``tmax``."""
    return history.filter(col("obs_date").isNotNull() & is_finite("tmax"))


def compute_anomalies(history: DataFrame) -> DataFrame:
    """Return each high with its station's calendar-month mean (``normal``) and the difference (``anomaly``)."""
    highs = filter_valid_highs(history).select(
        "station", "obs_date", "tmax", month("obs_date").alias("month")
    )
    normals = highs.groupBy("station", "month").agg(avg("tmax").alias("normal"))
    return join_lookup(highs, normals, ["station", "month"]).select(
        "station",
        "obs_date",
        "tmax",
        "normal",
        (col("tmax") - col("normal")).alias("anomaly"),
    )


def find_new_history_rows(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest version of each high missing from the history, with its station's last known position."""
    latest_readings = filter_valid_dates(pivot_latest_values(observations, high=HIGH))
    highs = store(
        latest_readings.select(
            "station",
            col("day").alias("obs_date"),
            (col("high") / TENTHS).cast("float").alias("tmax"),
        ),
        first_day=F.min("obs_date"),
    )
    # New readings overlap only the end of a long history, and this filter is pushed down to the scan.
    overlap = history.filter(col("obs_date") >= lit(highs.measures["first_day"]))
    missing = highs.frame.join(
        overlap.select("station", "obs_date").distinct(),
        ["station", "obs_date"],
        "left_anti",
    )
    valid_positions = history.filter(
        col("obs_date").isNotNull() & is_finite(*POSITION_COLUMNS)
    )
    latest_positions = greatest_per_key(
        valid_positions, ["station"], ["obs_date", *POSITION_COLUMNS]
    ).drop("obs_date")
    return join_lookup(missing, latest_positions, ["station"]).select(
        "station", "obs_date", *POSITION_COLUMNS, "tmax"
    )


def tmax_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily high temperature anomalies relative to each station's monthly normal.

    The ``normal`` is the station's mean high in that calendar month over all years.
    """
    return compute_anomalies(read_table(spark, data_dir, "station_tmax"))


def tmax_history_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily highs missing from the temperature model's history.

    The rows are written as CSV in the history's schema and read back. ``run_tmax_history_extend`` does
    the same with input and output folders.
    """
    new_rows = find_new_history_rows(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "station_tmax"),
    )
    folder = new_scratch_path(spark, "new-history")
    write_csv(new_rows, folder)
    return read_csv(spark, folder, STATION_HIGH_SCHEMA)


def run_tmax_history_extend(
    spark: SparkSession,
    observations_folder: str,
    history_folder: str,
    output_folder: str,
) -> None:
    """Write the daily highs missing from the history CSV files as CSV with the same schema."""
    new_rows = find_new_history_rows(
        read_csv(spark, observations_folder, DELIVERED_OBSERVATION_SCHEMA),
        read_csv(spark, history_folder, STATION_HIGH_SCHEMA),
    )
    write_csv(new_rows, output_folder)
