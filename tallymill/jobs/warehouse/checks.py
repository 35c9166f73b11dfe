"""Data quality checks that validate warehouse inputs against their table definitions."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    md5,
    struct,
    substring,
)

from tallymill.jobs.warehouse.declarations import (
    TABLE_DEFINITIONS,
    Declaration,
    read_file_inputs,
    read_table_inputs,
)
from tallymill.operators.copies import union_all
from tallymill.plans.lineage import store
from tallymill.session import session_settings
from tallymill.sinks.files import write_csv
from tallymill.sources.tables import read_table

_BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"

# Gives a false positive rate of about 1%, until the filter reaches Spark's 8 MB limit at 6.7 million keys.
_BITS_PER_KEY = 10

# Above this fraction or count of duplicate keys, the filter is not selective enough to justify the extra join.
_MAX_DUPLICATE_FRACTION = 0.25
_MAX_DUPLICATE_KEYS = 2**25


def duplicate_keys(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate primary keys. ``n_versions`` is 1 when the rows are exact duplicates."""

    def check_table(table_def: Declaration) -> DataFrame:
        rows = _get_input_records(inputs, table_def.name).filter(
            col(table_def.key).isNotNull()
        )
        non_key_columns = [column for column in rows.columns if column != table_def.key]
        version = struct(["line"] if table_def.name == "amenities" else non_key_columns)
        key_counts = rows.groupBy(col(table_def.key).alias("key_value")).agg(
            count("*").alias("n_rows"), count_distinct(version).alias("n_versions")
        )
        # Skip the prefilter for amenities: their keys are parsed from JSON, which is too costly to do twice.
        duplicates = (
            key_counts.filter("n_rows > 1")
            if table_def.name == "amenities"
            else _find_duplicates_with_key_prefilter(key_counts)
        )
        return duplicates.select(_table_name(table_def), "*")

    return union_all(map(check_table, TABLE_DEFINITIONS.values()))


def orphans(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values with no parent row. Both sides are reduced to one row per id before the join."""

    def check_foreign_key(
        child: Declaration, column: str, parent: Declaration
    ) -> DataFrame:
        child_keys = (
            _get_input_records(inputs, child.name)
            .select(col(column).alias("missing_id"))
            .dropna()
        )
        parent_keys = _get_input_records(inputs, parent.name).select(
            col(parent.key).alias("missing_id")
        )
        key_counts = child_keys.groupBy("missing_id").agg(count("*").alias("n_rows"))
        orphan_keys = key_counts.join(parent_keys.distinct(), "missing_id", "left_anti")
        return orphan_keys.select(
            _table_name(child), lit(column).alias("column_name"), "*"
        )

    return union_all(
        check_foreign_key(child, column, TABLE_DEFINITIONS[parent])
        for child in TABLE_DEFINITIONS.values()
        for column, parent in child.foreign_keys.items()
    )


def column_checks(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and length violations in every string column, using a single pass over each table."""

    def check_table(table_def: Declaration) -> DataFrame:
        column_metrics = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(col(column).isNull()).alias("n_null"),
                count_if(table_def.too_long(column)).alias("n_too_long"),
            )
            for column in table_def.limits
        ]
        summary = _get_input_records(inputs, table_def.name).agg(
            array(column_metrics).alias("columns")
        )
        return summary.select(_table_name(table_def), inline("columns"))

    return union_all(map(check_table, TABLE_DEFINITIONS.values()))


def compute_control_totals(purchases: DataFrame) -> DataFrame:
    """Compute the row count, exact total amount and id checksum for reconciling a data transfer.

    Each partition contributes one partial aggregate. All three are exact sums, so they are
    independent of partition count and row order.
    """
    id_hash = conv(substring(md5("purchid"), 1, 8), 16, 10).cast("decimal(20,0)")
    return purchases.agg(
        count("*").alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        (F.sum(id_hash) % 2**32).cast("bigint").alias("id_checksum"),
    )


def partition_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals of the purchases, for reconciling a load with its source."""
    return compute_control_totals(read_table(spark, data_dir, "purchases"))


def warehouse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting rows.

    Use ``run_warehouse_checks`` to check source files.
    """
    return duplicate_keys(read_table_inputs(spark, data_dir, "amenid"))


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing customer, payment method or amenity.

    Use ``run_warehouse_checks`` to check source files.
    """
    return orphans(read_table_inputs(spark, data_dir, "amenid"))


def warehouse_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for nulls and length violations before loading.

    Use ``run_warehouse_checks`` to check source files.
    """
    return column_checks(
        read_table_inputs(spark, data_dir, *TABLE_DEFINITIONS["amenities"].limits)
    )


def run_warehouse_checks(
    spark: SparkSession, source_folder: str, output_folder: str
) -> None:
    """Check the warehouse's source files and write the results as CSV, one folder per check."""
    inputs = read_file_inputs(spark, source_folder)
    for check in (duplicate_keys, orphans, column_checks):
        write_csv(check(inputs), f"{output_folder}/{check.__name__}", header=True)


def _find_duplicates_with_key_prefilter(key_counts: DataFrame) -> DataFrame:
    """Return rows with ``n_rows`` > 1, counting only the keys first so that few full rows are shuffled.

    The number of duplicate keys is unbounded, so they are never broadcast. Instead, Spark builds a Bloom
    filter from them and applies it at the scan. The join removes any false positives.
    """
    key_observation = Observation()
    duplicates = store(
        key_counts.drop("n_versions")
        .observe(key_observation, count(lit(1)).alias("n"))
        .filter("n_rows > 1")
    )
    if duplicates.n_rows > min(
        _MAX_DUPLICATE_FRACTION * key_observation.get["n"], _MAX_DUPLICATE_KEYS
    ):
        return key_counts.filter("n_rows > 1")

    # Compact the keys into a few files, because a single task merges the Bloom filters from all scan tasks.
    keys = store(duplicates.frame.hint("rebalance")).frame
    n_keys = max(duplicates.n_rows, 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        f"{_BLOOM_FILTER_CONF_PREFIX}.applicationSideScanSizeThreshold": "0",
        f"{_BLOOM_FILTER_CONF_PREFIX}.creationSideThreshold": str(sys.maxsize),
        f"{_BLOOM_FILTER_CONF_PREFIX}.expectedNumItems": str(n_keys),
        f"{_BLOOM_FILTER_CONF_PREFIX}.maxNumItems": str(n_keys),
        f"{_BLOOM_FILTER_CONF_PREFIX}.numBits": str(_BITS_PER_KEY * n_keys),
    }
    with session_settings(key_counts.sparkSession, settings):
        # Spark only builds a Bloom filter from a join side with a predicate, even one that every row satisfies.
        return store(
            keys.filter("n_rows > 1").join(
                key_counts.drop("n_rows").hint("merge"), "key_value"
            )
        ).frame


def _get_input_records(inputs: Mapping[str, DataFrame], name: str) -> DataFrame:
    return inputs[name].filter("is_record") if name == "amenities" else inputs[name]


def _table_name(table_def: Declaration) -> Column:
    return lit(table_def.name).alias("table_name")
