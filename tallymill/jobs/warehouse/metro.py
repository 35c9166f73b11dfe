"""Identify metro-area customers by the first three characters of their postal code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, lit, substring

from tallymill.operators.joins import join_lookup
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, TableSpec

METRO_PREFIXES = ("V5D", "V5F", "V6D", "V6Q", "V7U")
PREFIXES = TableSpec("metro_prefixes", "city string, pcprefix string")
METRO_VIEW = "metro_customers"


def build_prefix_table(
    spark: SparkSession, prefixes: Sequence[str], city: str = "Metro"
) -> DataFrame:
    """Build a lookup table of ``city`` and ``pcprefix`` from a list of postal prefixes."""
    prefix_col = explode(lit(list(prefixes)).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(
        lit(city).alias("city"), prefix_col.alias("pcprefix")
    )


def flag_metro(customers: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add an ``in_metro`` flag (1 or 0) to every customer row. Duplicate prefixes do not duplicate rows."""
    prefix_lookup = prefixes.select("pcprefix", lit(1).alias("in_metro")).distinct()
    with_prefix = customers.withColumn("pcprefix", substring("postalcode", 1, 3))
    return join_lookup(with_prefix, prefix_lookup, ["pcprefix"], "left").select(
        *customers.columns, coalesce("in_metro", lit(0)).alias("in_metro")
    )


def create_metro_view(namespace: Namespace) -> DataFrame:
    """Create the ``metro_customers`` view in a loaded warehouse; it reflects changes to the prefix table."""
    prefix_query = f"SELECT pcprefix FROM {namespace.qualify(PREFIXES.name)}"
    return namespace.publish_view(
        METRO_VIEW,
        f"""
        SELECT custid, int(EXISTS ({prefix_query} WHERE pcprefix = left(postalcode, 3))) AS in_metro
        FROM {namespace.qualify("customers")}""",
    )


def metro_customer_view(
    spark: SparkSession, data_dir: str, *, prefixes: Sequence[str] = METRO_PREFIXES
) -> DataFrame:
    """Register the temporary view ``metro_customers`` with an ``in_metro`` flag for every customer row.

    Use ``flag_metro`` to pass the prefixes as a DataFrame. A loaded warehouse has a persistent view
    with the same name.
    """
    customers = read_table(spark, data_dir, "customers").select("custid", "postalcode")
    flagged = flag_metro(customers, build_prefix_table(spark, prefixes))
    flagged.select("custid", "in_metro").createOrReplaceTempView(METRO_VIEW)
    return spark.table(METRO_VIEW)
