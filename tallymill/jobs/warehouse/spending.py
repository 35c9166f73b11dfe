"""Spending reports by payment type, region, cuisine and date.

Key uniqueness is not enforced, so a purchase counts once for every combination of rows it matches.
Those combinations are never materialized: duplicate keys are reduced to a ``weight`` and purchases
are pre-aggregated, so neither hot keys nor duplicate ids cause a join explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    explode,
    lower,
    percentile_approx,
    split,
    trim,
    when,
)

from tallymill.functions.numbers import rounded_mean
from tallymill.jobs.warehouse.amenities import parse_amenities
from tallymill.jobs.warehouse.declarations import TABLE_DEFINITIONS
from tallymill.jobs.warehouse.metro import (
    METRO_PREFIXES,
    PREFIXES,
    flag_metro,
    build_prefix_table,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.medians import exact_median
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_csv
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace

RESTAURANT = "restaurant"
METRO_PROVINCE = "BC"
AUGUST = 8


def mean_by_payment_type(
    methods: DataFrame, customers: DataFrame, purchases: DataFrame, province: str
) -> DataFrame:
    """Return the mean purchase amount per ``mtype``, for payment methods whose owner lives in ``province``."""
    owners = _deduplicate_with_weights(
        customers.filter(col("province") == province), "custid"
    )
    method_weights = (
        join_lookup(methods.select("pmid", "custid", "mtype"), owners, ["custid"])
        .groupBy("pmid", "mtype")
        .agg(F.sum("weight").alias("weight"))
    )
    method_totals = _totals_by_key(purchases, "pmid").join(method_weights, "pmid")
    return method_totals.groupBy("mtype").agg(_weighted_mean().alias("avg_amount"))


def spend_by_region(
    customers: DataFrame, purchases: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return purchase count, mean and median by home region: metro area, rest of its province, or elsewhere."""
    region_cols = ["from_metro", "from_bc_non_metro"]
    rest_of_province = col("province").eqNullSafe(METRO_PROVINCE) & (
        col("in_metro") == 0
    )
    customer_regions = flag_metro(
        customers.select("custid", "province", "postalcode"), prefixes
    ).withColumns(
        {
            "from_metro": col("in_metro"),
            "from_bc_non_metro": rest_of_province.cast("int"),
        }
    )
    matched = join_lookup(
        purchases.select("custid", "amount"),
        _deduplicate_with_weights(customer_regions, "custid", *region_cols),
        ["custid"],
    )
    histogram = store(
        matched.groupBy(*region_cols, "amount").agg(F.sum("weight").alias("weight"))
    ).frame
    average = rounded_mean(col("total"), col("n")).alias("average")
    means = _weighted_totals_by_key(histogram, *region_cols).select(
        *region_cols, "n", average
    )
    return means.join(
        exact_median(histogram, region_cols, "amount", "weight", band_width=100),
        region_cols,
        "left",
    )


def mean_spend_for_cuisine(
    amenities: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    prefixes: DataFrame,
    cuisine: str,
) -> DataFrame:
    """Return the mean purchase amount by ``in_metro`` at restaurants whose cuisine tag contains ``cuisine``."""
    restaurants = _filter_restaurants(amenities).filter(
        col("cuisines").contains(cuisine.lower())
    )
    restaurant_purchases = join_lookup(
        purchases.select("amenid", "custid", "amount"),
        _deduplicate_with_weights(restaurants, "amenid"),
        ["amenid"],
    )
    customer_weights = _deduplicate_with_weights(
        flag_metro(customers.select("custid", "postalcode"), prefixes),
        "custid",
        "in_metro",
    )
    customer_totals = _weighted_totals_by_key(restaurant_purchases, "custid").join(
        customer_weights, "custid"
    )
    return (
        customer_totals.groupBy("in_metro")
        .agg(_weighted_mean().alias("avg_amount"))
        .orderBy("in_metro")
    )


def compute_daily_means(
    purchases: DataFrame, month: int, first_day: int, last_day: int
) -> DataFrame:
    """Return the mean purchase amount per date for the given days of a month in any year, sorted by date.

    The filter references only ``pdate``, which allows partition pruning on tables partitioned by it.
    """
    in_date_range = (F.month("pdate") == month) & dayofmonth("pdate").between(
        first_day, last_day
    )
    mean = rounded_mean(F.sum("amount"), count("amount")).alias("avg_amount")
    return purchases.filter(in_date_range).groupBy("pdate").agg(mean).orderBy("pdate")


def estimate_daily_quantiles(
    purchases: DataFrame, accuracy: int, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the count and approximate percentiles of amounts per date, using mergeable quantile sketches.

    Each estimate is an observed amount with a relative rank error of at most 1 / ``accuracy``.
    """
    estimates = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    columns = [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        purchases.dropna(subset=["pdate", "amount"])
        .groupBy("pdate")
        .agg(count("*").alias("n"), *columns)
    )


def totals_by_cuisine(amenities: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the restaurant count, purchase count and total spend per cuisine.

    A purchase counts in full toward each cuisine its restaurant serves.
    """
    cuisine_entries = _filter_restaurants(amenities).select(
        "amenid", explode(split("cuisines", ";")).alias("entry")
    )
    restaurant_cuisines = cuisine_entries.select(
        "amenid", trim("entry").alias("cuisine")
    ).filter(col("cuisine") != "")
    amenity_totals = _totals_by_key(
        purchases.filter(col("amount").isNotNull()), "amenid"
    )
    return (
        restaurant_cuisines.distinct()
        .join(amenity_totals, "amenid")
        .groupBy("cuisine")
        .agg(
            count("*").alias("n_places"),
            F.sum("n").alias("n_purchases"),
            F.sum("total").cast("decimal(17,2)").alias("total_amount"),
        )
    )


def spend_by_payment_type(
    spark: SparkSession, data_dir: str, *, province: str = "ON"
) -> DataFrame:
    """Compare mean credit and debit purchase amounts for a province's residents.

    A purchase is attributed to the owner of its payment method, regardless of who made it.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("paymentmethods", "customers", "purchases")
    )
    return mean_by_payment_type(*tables, province)


def spend_by_home_region(
    spark: SparkSession, data_dir: str, *, prefixes: Sequence[str] = METRO_PREFIXES
) -> DataFrame:
    """Compare spending by customers from the metro area, the rest of the province and elsewhere.

    The median is exact, and refunds are included as negative amounts.
    """
    tables = (read_table(spark, data_dir, name) for name in ("customers", "purchases"))
    return spend_by_region(*tables, build_prefix_table(spark, prefixes))


def sushi_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    cuisine: str = "sushi",
    prefixes: Sequence[str] = METRO_PREFIXES,
) -> DataFrame:
    """Compare mean purchase amounts of metro and non-metro customers at restaurants serving ``cuisine``.

    The result is sorted by ``in_metro``.
    """
    tables = (read_table(spark, data_dir, name) for name in ("purchases", "customers"))
    return mean_spend_for_cuisine(
        _read_amenities(spark, data_dir),
        *tables,
        build_prefix_table(spark, prefixes),
        cuisine,
    )


def august_daily_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = AUGUST,
    first_day: int = 1,
    last_day: int = 5,
) -> DataFrame:
    """Return the mean purchase amount per day, by default from 1 to 5 August.

    Each year has separate rows, and the result is sorted by date.
    """
    return compute_daily_means(
        read_table(spark, data_dir, "purchases"), month, first_day, last_day
    )


def spend_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restaurant revenue by cuisine."""
    return totals_by_cuisine(
        _read_amenities(spark, data_dir), read_table(spark, data_dir, "purchases")
    )


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2_000
) -> DataFrame:
    """Return the approximate ``p50``, ``p90`` and ``p99`` purchase amounts per day."""
    return estimate_daily_quantiles(read_table(spark, data_dir, "purchases"), accuracy)


def run_spending_reports(
    spark: SparkSession,
    location: str,
    output_folder: str,
    *,
    namespace: str = "warehouse",
    province: str = "ON",
    cuisine: str = "sushi",
    month: int = AUGUST,
    first_day: int = 1,
    last_day: int = 5,
) -> None:
    """Write every spending report from a loaded warehouse as CSV, one folder per report."""
    warehouse = Namespace(spark, namespace, location)
    amenities, customers, methods, purchases = (
        warehouse.loaded_table(TABLE_DEFINITIONS[name].spec).read()
        for name in ("amenities", "customers", "paymentmethods", "purchases")
    )
    prefixes = warehouse.existing_table(PREFIXES).read()
    reports = {
        "by_payment_type": mean_by_payment_type(
            methods, customers, purchases, province
        ),
        "by_home_region": spend_by_region(customers, purchases, prefixes),
        "at_cuisine": mean_spend_for_cuisine(
            amenities, purchases, customers, prefixes, cuisine
        ),
        "by_day": compute_daily_means(purchases, month, first_day, last_day),
        "by_cuisine": totals_by_cuisine(amenities, purchases),
    }
    for name, report in reports.items():
        write_csv(report, f"{output_folder}/{name}", header=True)


def _read_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_amenities(
        read_table(spark, data_dir, "amenity_lines"), "amenid", "amenity", "tags"
    )


def _filter_restaurants(amenities: DataFrame) -> DataFrame:
    cuisines = lower(col("tags")["cuisine"]).alias("cuisines")
    return amenities.filter(col("amenity") == RESTAURANT).select("amenid", cuisines)


def _deduplicate_with_weights(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, with their row count as ``weight``."""
    return df.groupBy(*columns).agg(count("*").alias("weight"))


def _totals_by_key(purchases: DataFrame, key: str) -> DataFrame:
    """Return the sum (``total``) and count (``n``) of non-null amounts per key."""
    return purchases.groupBy(key).agg(
        F.sum("amount").alias("total"), count("amount").alias("n")
    )


def _weighted_totals_by_key(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate like ``_totals_by_key``, counting each row as ``weight`` purchases."""
    amount, weight = col("amount"), col("weight")
    weighted_count = F.sum(when(amount.isNotNull(), weight).otherwise(0))
    return purchases.groupBy(*keys).agg(
        F.sum(amount * weight).alias("total"), weighted_count.alias("n")
    )


def _weighted_mean() -> Column:
    weight = col("weight")
    return rounded_mean(F.sum(col("total") * weight), F.sum(col("n") * weight))
