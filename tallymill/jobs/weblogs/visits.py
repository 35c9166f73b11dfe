"""Sessionisation: group each host's requests into sessions (visits) using an inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    struct,
    unix_seconds,
)

from tallymill.jobs.weblogs.parsing import parse_requests
from tallymill.sources.tables import read_table

SESSION_TIMEOUT_SECONDS = 1_800


def sessionise_requests(
    requests: DataFrame, max_pause: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per session. A session ends after more than ``max_pause`` seconds of inactivity.

    Requests are pre-aggregated per host into time buckets too short to contain such a gap. The window
    then has at most one row per bucket, which limits skew from busy hosts. Requests with a null timestamp
    are dropped.
    """
    if max_pause < 0:
        raise ValueError("The pause must not be negative.")
    time_bucket = floor(unix_seconds("datetime") / (max_pause + 1)).alias("slot")
    bucket_totals = requests.groupBy("host", time_bucket).agg(
        F.min(struct("datetime", "path")).alias("entry"),
        F.max("datetime").alias("ended"),
        count("*").alias("n_requests"),
        F.sum("bytes").alias("total_bytes"),
    )
    host_window = Window.partitionBy("host").orderBy("slot")
    gap_seconds = unix_seconds("entry.datetime") - unix_seconds(
        lag("ended").over(host_window)
    )
    return (
        bucket_totals.filter(isnotnull("ended"))
        .withColumn("after_pause", gap_seconds > max_pause)
        .withColumn("visit_no", count_if("after_pause").over(host_window))
        .groupBy("host", "visit_no")
        .agg(
            F.min("entry")["datetime"].alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("total_bytes").alias("total_bytes"),
            F.min("entry")["path"].alias("entry_path"),
        )
        .drop("visit_no")
    )


def log_visits(
    spark: SparkSession, data_dir: str, *, max_pause: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionise each host's requests, returning start and end times, traffic totals and the entry path.

    If several paths share a session's first second, the lexicographically smallest is its ``entry_path``.
    """
    return sessionise_requests(
        parse_requests(read_table(spark, data_dir, "log_lines")), max_pause
    )
