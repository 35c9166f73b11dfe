"""Traffic reports computed directly from raw log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    when,
)

from tallymill.functions.numbers import decimal_sum
from tallymill.functions.statistics import distinct_sketch, pearson
from tallymill.functions.times import utc_day, utc_hour
from tallymill.jobs import Report
from tallymill.jobs.weblogs.parsing import (
    parse_requests,
    request_time,
    skip_reason,
    with_bytes,
)
from tallymill.operators.ranking import rows_at_group_max
from tallymill.plans.barriers import with_column_once
from tallymill.sources.files import read_lines
from tallymill.sources.tables import read_table


def correlate_requests_and_bytes(requests: DataFrame) -> DataFrame:
    """Correlate request count with total bytes per host, returning host count ``n``, ``r`` and ``r2``."""
    host_totals = requests.groupBy("host").agg(
        count("*").alias("x"), decimal_sum("bytes").alias("y")
    )
    correlation = host_totals.agg(
        count("*").alias("n"), pearson(col("x"), col("y")).alias("r")
    )
    return correlation.withColumn("r2", col("r") * col("r"))


def audit_log_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines, parsed requests, skipped lines by reason, and invalid timestamps."""
    reason = col("reason")
    return (
        with_column_once(with_bytes(lines), "reason", skip_reason())
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count("bytes").alias("n_requests"),
            *(
                count_if(reason == code).alias(f"n_{code}")
                for code in ("blank", "no_bytes", "other")
            ),
            (count("bytes") - count(when(reason.isNull(), request_time()))).alias(
                "n_bad_time"
            ),
        )
    )


def summarise_hosts(requests: DataFrame) -> DataFrame:
    """Aggregate traffic per host. Requests with a null timestamp count in all but first and last seen."""
    return requests.groupBy("host").agg(
        count("*").alias("n_requests"),
        F.sum("bytes").alias("total_bytes"),
        count_distinct("path").alias("n_paths"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def get_hourly_top_paths(requests: DataFrame) -> DataFrame:
    """Return the most requested paths in each UTC ``hour``."""
    by_path = _with_period(requests, "hour", utc_hour(col("datetime"))).groupBy(
        "hour", "path"
    )
    path_totals = by_path.agg(
        count("*").alias("n_requests"), F.sum("bytes").alias("total_bytes")
    )
    return rows_at_group_max(path_totals, ["hour"], "n_requests")


def estimate_daily_hosts(requests: DataFrame) -> DataFrame:
    """Return exact ``n_requests`` and ``approx_hosts`` per UTC ``day``. Shuffles HLL sketches, not hosts."""
    approx_hosts = hll_sketch_estimate(distinct_sketch(col("host")))
    by_day = _with_period(requests, "day", utc_day(col("datetime"))).groupBy("day")
    return by_day.agg(
        count("*").alias("n_requests"), approx_hosts.alias("approx_hosts")
    )


def log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between request count and total bytes per host.

    Returns one row with the host count ``n``, Pearson's ``r`` and ``r2``. The last two are null unless
    both quantities vary. Use ``run_log_correlation`` to read from log files.
    """
    return correlate_requests_and_bytes(_read_requests(spark, data_dir))


def log_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parsed and rejected line counts per file, so that no line is dropped silently.

    Requests, blank lines, lines without a byte count and other rejects add up to ``n_lines``.
    """
    return audit_log_lines(read_table(spark, data_dir, "log_lines"))


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's request count, total bytes, distinct path count, and first and last timestamps."""
    return summarise_hosts(_read_requests(spark, data_dir))


def log_hourly_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most requested paths per hour, including ties, with their total bytes.

    Requests are grouped by event time, regardless of which file they were logged in.
    """
    return get_hourly_top_paths(_read_requests(spark, data_dir))


def approx_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily request counts, and distinct host counts estimated to within a few percent."""
    return estimate_daily_hosts(_read_requests(spark, data_dir))


def run_log_correlation(spark: SparkSession, input_folder: str) -> Report:
    """Report r and r2 of requests and bytes per host, from plain or gzip log files."""
    requests = parse_requests(read_lines(spark, input_folder))
    return correlate_requests_and_bytes(requests).first().asDict()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, data_dir, "log_lines"))


def _with_period(requests: DataFrame, col_name: str, period: Column) -> DataFrame:
    """Add ``period`` as column ``col_name`` and drop requests without a valid timestamp."""
    return with_column_once(requests, col_name, period).filter(
        col(col_name).isNotNull()
    )
