"""Upsert weather readings into a table that keeps the latest version of each."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.weather.readings import observation_day
from tallymill.operators.splitting import split_by_arrival_date
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import DELIVERED_OBSERVATION_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, TableSpec
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable

# Precedence includes every value column, so the result does not depend on batch merge order.
CURRENT_OBSERVATIONS = KeyedTableSpec(
    TableSpec(
        "observations", f"{DELIVERED_OBSERVATION_SCHEMA}, day date", partition_by="day"
    ),
    key=("station", "obs_date", "observation"),
    precedence=("arrived", "obs_value", "qflag", "mflag", "sflag", "obstime"),
)


def merge_observations(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert readings into the table, scanning only the day partitions present in the batch."""
    table.merge(batch.withColumn("day", observation_day()))


def observations_upsert(
    spark: SparkSession, data_dir: str, *, n_deliveries: int = 2
) -> DataFrame:
    """Upsert readings into a table, keeping the latest version of each.

    The readings are merged in ``n_deliveries`` batches, in arrival order. ``run_observations_upsert``
    upserts one batch of CSV files.
    """
    table = KeyedTable(Namespace.scratch(spark, "weather"), CURRENT_OBSERVATIONS)
    for batch in split_by_arrival_date(
        read_table(spark, data_dir, "observations"), n_deliveries
    ):
        merge_observations(table, batch)
    return table.read().drop("day")


def run_observations_upsert(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> None:
    """Upsert CSV readings, with the arrival date as the last column, into the table observations."""
    table = KeyedTable(Namespace(spark, namespace, location), CURRENT_OBSERVATIONS)
    merge_observations(
        table, read_csv(spark, input_folder, DELIVERED_OBSERVATION_SCHEMA)
    )
