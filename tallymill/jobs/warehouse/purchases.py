"""Purchase tables: date-partitioned appends, upserts, and a denormalized table."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from tallymill.jobs import Report
from tallymill.jobs.warehouse.declarations import read_file_inputs, read_table_inputs
from tallymill.jobs.warehouse.spending import AUGUST, compute_daily_means
from tallymill.operators.joins import join_lookup
from tallymill.operators.splitting import split_by_arrival_date
from tallymill.plans.concurrency import run_concurrently
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_csv
from tallymill.sources.files import CSV_DIALECT, read_csv
from tallymill.sources.lines import FolderLineSource, LineSource, TableLineSource
from tallymill.sources.schemas import DELIVERED_PURCHASE_SCHEMA, PURCHASE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.additive import append_new_files
from tallymill.storage.catalog import Namespace, Table, TableSpec, repartition_for_write
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable
from tallymill.storage.ledger import IngestionStats

# Preserve quoted newlines. This makes files unsplittable, but each holds only one write task's output.
_LOSSLESS_CSV_OPTIONS = {**CSV_DIALECT, "multiLine": "true", "lineSep": "\n"}

DAILY_PURCHASES = TableSpec(
    "daily_purchases",
    PURCHASE_SCHEMA,
    partition_by="pdate",
    format="csv",
    options=_LOSSLESS_CSV_OPTIONS,
)
DELIVERED_PURCHASES = replace(
    DAILY_PURCHASES, name="delivered_purchases", columns=DELIVERED_PURCHASE_SCHEMA
)
CURRENT_PURCHASES = KeyedTableSpec(
    TableSpec("current_purchases", DELIVERED_PURCHASE_SCHEMA, partition_by="pdate"),
    key=("purchid",),
    precedence=("arrived", "amount", "pdate", "custid", "pmid", "amenid"),
    keys_move=True,
)
ENRICHED_PURCHASES = TableSpec(
    "enriched_purchases",
    "purchid string, pdate date, amount decimal(7,2), province string, mtype string, amenity string",
)

# (dimension table, join key, column) for each attribute added to the enriched table.
_DIMENSION_LOOKUPS = (
    ("customers", "custid", "province"),
    ("paymentmethods", "pmid", "mtype"),
    ("amenities", "amenid", "amenity"),
)


def append_daily_purchases(source: LineSource, table: Table) -> IngestionStats:
    """Append purchases from new files to the table's ``pdate=`` CSV partitions, and register the partitions.

    Late-arriving and null-date rows are appended to the existing data. Reloading a file is a no-op.
    """
    return append_new_files(
        table, source, lambda purchases, _: repartition_for_write(purchases, "pdate")
    )


def audit_batches(purchases: DataFrame) -> DataFrame:
    """Summarize each arrival date's additions to new and existing partitions, with running totals."""
    partition_totals = purchases.groupBy("arrived", "pdate").agg(
        count("*").alias("n"), F.sum("amount").alias("amount")
    )
    is_first = col("arrived") == F.min("arrived").over(Window.partitionBy("pdate"))
    cumulative_window = Window.orderBy("arrived")
    return (
        partition_totals.withColumn("is_first", is_first)
        .groupBy("arrived")
        .agg(
            F.sum("n").alias("n_added"),
            count_if("is_first").alias("n_new_dates"),
            F.sum(when(col("is_first"), 0).otherwise(col("n"))).alias("n_to_old_dates"),
            F.sum(F.sum("n")).over(cumulative_window).alias("n_stored"),
            F.sum(F.sum("amount"))
            .over(cumulative_window)
            .cast("decimal(17,2)")
            .alias("total_stored"),
        )
    )


def build_unique_lookup(df: DataFrame, key: str, column: str) -> DataFrame:
    """Build a lookup with the minimum non-null value per key, so joins against it cannot fan out."""
    return df.dropna(subset=[key, column]).groupBy(key).agg(F.min(column).alias(column))


def write_enriched_purchases(
    inputs: Mapping[str, DataFrame], namespace: Namespace
) -> Table:
    """Overwrite the enriched table with every purchase and its province, payment type and amenity type."""
    lookups = [
        build_unique_lookup(inputs[name], key, column)
        for name, key, column in _DIMENSION_LOOKUPS
    ]
    enriched = inputs["purchases"]
    for (_, key, _), lookup in zip(
        _DIMENSION_LOOKUPS, run_concurrently(namespace.spark, store, lookups)
    ):
        enriched = join_lookup(
            enriched, lookup, [key], "left", keys_like=inputs["purchases"]
        ).drop(key)
    table = namespace.table(ENRICHED_PURCHASES)
    table.replace(enriched)
    return table


def purchases_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases to a date-partitioned CSV table, and return counts and totals per partition.

    The counts and totals are read back through the registered table.
    ``run_purchases_partitioned_table`` appends from input files.
    """
    return (
        _load_daily_table(spark, data_dir)
        .groupBy("pdate")
        .agg(
            count("*").alias("n_rows"),
            count("amount").alias("n_amounts"),
            F.sum("amount").alias("total_amount"),
        )
    )


def august_daily_spend_partitioned(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = AUGUST,
    first_day: int = 1,
    last_day: int = 5,
) -> DataFrame:
    """Compute the same means as ``august_daily_spend``, using partition pruning to skip other dates.

    The partitioned table is written first. ``run_daily_spend`` reads an existing one.
    """
    return compute_daily_means(
        _load_daily_table(spark, data_dir), month, first_day, last_day
    )


def purchases_delivery_ledger(
    spark: SparkSession, data_dir: str, *, n_runs: int = 2
) -> DataFrame:
    """Append daily batches to the date-partitioned table, and return audit metrics for each batch.

    The batches are appended over ``n_runs`` runs, then the metrics are computed from the table.
    """
    table = Namespace.scratch(spark, "external").table(DELIVERED_PURCHASES)
    for purchases in split_by_arrival_date(
        read_table(spark, data_dir, "purchases"), n_runs
    ):
        append_daily_purchases(
            TableLineSource(
                purchases.withColumn("file_name", concat_ws("", "arrived"))
            ),
            table,
        )
    return audit_batches(table.read())


def purchases_daily_merge(
    spark: SparkSession, data_dir: str, *, n_deliveries: int = 2
) -> DataFrame:
    """Upsert purchases into a date-partitioned table, keeping the latest version of each.

    Purchases are merged in ``n_deliveries`` batches, and a corrected date moves the purchase to another
    partition. ``run_purchases_daily_merge`` upserts one batch of CSV files.
    """
    purchases = read_table(spark, data_dir, "purchases")
    table = KeyedTable(Namespace.scratch(spark, "sales"), CURRENT_PURCHASES)
    for batch in split_by_arrival_date(purchases, n_deliveries):
        table.merge(batch)
    return table.read().select(purchases.columns)


def purchases_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize purchases with province, payment type and amenity type, so analysts need no joins.

    Unmatched keys yield null, and no purchase is dropped or duplicated. ``run_purchases_enriched``
    builds a persistent table from files.
    """
    inputs = read_table_inputs(spark, data_dir, "amenid", "amenity")
    return write_enriched_purchases(inputs, Namespace.scratch(spark, "sales")).read()


def run_purchases_partitioned_table(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> Report:
    """Append a folder's new purchase CSV files to the external table daily_purchases."""
    source = FolderLineSource(
        spark, input_folder, partial(read_csv, schema=PURCHASE_SCHEMA, multi_line=True)
    )
    return append_daily_purchases(
        source, Namespace(spark, namespace, location).table(DAILY_PURCHASES)
    )._asdict()


def run_daily_spend(
    spark: SparkSession,
    namespace: str,
    output_folder: str,
    *,
    location: str | None = None,
    month: int = AUGUST,
    first_day: int = 1,
    last_day: int = 5,
) -> None:
    """Write the daily mean amount in daily_purchases as CSV, for a range of days in a month."""
    purchases = (
        Namespace(spark, namespace, location).existing_table(DAILY_PURCHASES).read()
    )
    write_csv(
        compute_daily_means(purchases, month, first_day, last_day),
        output_folder,
        header=True,
    )


def run_purchases_daily_merge(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> None:
    """Upsert CSV purchases, with the arrival date as the last column, into the table current_purchases."""
    table = KeyedTable(Namespace(spark, namespace, location), CURRENT_PURCHASES)
    table.merge(
        read_csv(spark, input_folder, DELIVERED_PURCHASE_SCHEMA, multi_line=True)
    )


def run_purchases_enriched(
    spark: SparkSession,
    source_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> None:
    """Build the table enriched_purchases from the warehouse's source files."""
    write_enriched_purchases(
        read_file_inputs(spark, source_folder), Namespace(spark, namespace, location)
    )


def _load_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Namespace.scratch(spark, "external").table(DAILY_PURCHASES)
    append_daily_purchases(
        TableLineSource(
            read_table(spark, data_dir, "purchases").withColumn(
                "file_name", lit("purchases")
            )
        ),
        table,
    )
    return table.read()
