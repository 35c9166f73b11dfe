"""Customer-level aggregates: purchase flags and spend profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, count, desc, lit, mode

from tallymill.operators.joins import join_lookup
from tallymill.operators.medians import exact_median, array_median
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.lineage import store
from tallymill.sources.tables import read_table

MAX_COLLECTED_ROWS = 50_000


def compute_purchase_flags(
    customers: DataFrame, payment_methods: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Flag whether each customer has a payment method, purchase and refund. Each join side has one row per id."""
    method_flags = payment_methods.select(
        "custid", lit(1).alias("has_method")
    ).distinct()
    purchase_flags = purchases.groupBy("custid").agg(
        lit(1).alias("has_purchase"),
        (F.min("amount") < 0).cast("int").alias("has_refund"),
    )
    customer_ids = customers.select("custid").distinct()
    return (
        customer_ids.join(method_flags, "custid", "left")
        .join(purchase_flags, "custid", "left")
        .fillna(0)
    )


def build_spend_profiles(
    purchases: DataFrame, max_collected_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute each customer's purchase count, total and exact median amount, and most visited amenity.

    Purchases are counted first to detect skew. A customer's rows are normally collected in one task, which
    is fastest; customers with more than ``max_collected_rows`` are aggregated from value counts instead.
    """
    valid_purchases = purchases.dropna(subset=["custid", "amount"]).select(
        "custid", "amenid", "amount"
    )
    skewed_keys = store(
        valid_purchases.groupBy("custid")
        .count()
        .filter(col("count") > max_collected_rows)
    )
    if not skewed_keys.n_rows:
        return _profiles_from_rows(valid_purchases)
    non_skewed, skewed = (
        join_lookup(valid_purchases, skewed_keys, ["custid"], how)
        for how in ("left_anti", "left_semi")
    )
    return _profiles_from_rows(non_skewed).unionByName(_profiles_from_counts(skewed))


def customer_purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by whether they have a payment method, a purchase and a refund.

    Returns one row per customer id, with each flag set to 1 or 0.
    """
    table_names = ("customers", "paymentmethods", "purchases")
    return compute_purchase_flags(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchases per customer: count, total amount, median amount and favourite amenity.

    Refunds count as purchases. Ties for the most visited amenity are broken by the smallest id.
    """
    return build_spend_profiles(read_table(spark, data_dir, "purchases"))


def _profiles_from_rows(purchases: DataFrame) -> DataFrame:
    # Partial aggregation does not reduce the data for collect_list, so shuffle the raw rows.
    by_customer = purchases.repartition("custid").groupBy("custid")
    return by_customer.agg(
        count("*").alias("n_purchases"),
        F.sum("amount").alias("total_amount"),
        array_median(collect_list("amount")).alias("median_amount"),
        mode("amenid", deterministic=True).alias("favourite_amenid"),
    )


def _profiles_from_counts(purchases: DataFrame) -> DataFrame:
    histogram = store(
        purchases.groupBy("custid", "amount").agg(count("*").alias("n"))
    ).frame
    totals = histogram.groupBy("custid").agg(
        F.sum("n").alias("n_purchases"),
        F.sum(col("amount") * col("n")).cast("decimal(17,2)").alias("total_amount"),
    )
    medians = exact_median(histogram, ["custid"], "amount", "n", band_width=100)
    visit_counts = (
        purchases.dropna(subset=["amenid"]).groupBy("custid", "amenid").count()
    )
    favourites = top_k_per_group(
        visit_counts, ["custid"], [desc("count"), asc("amenid")], 1
    )
    profiles = totals.join(medians, "custid").join(favourites, "custid", "left")
    return profiles.selectExpr(
        *totals.columns, "median AS median_amount", "amenid AS favourite_amenid"
    )
