"""Streaming aggregations of comments, page views, weather readings and purchases.

Each keeps one state row per output row and shares its parsing code with the batch jobs.
Partial aggregation before the shuffle limits a hot key to one row per task and batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, substring_index, trunc

from tallymill.jobs import Report
from tallymill.jobs.comments.averages import aggregate_score_totals, with_average_score
from tallymill.jobs.comments.parsing import parse_comments
from tallymill.jobs.pageviews.leaders import get_hourly_top_article
from tallymill.jobs.pageviews.parsing import ENGLISH, parse_hourly_records
from tallymill.jobs.warehouse.purchases import build_unique_lookup
from tallymill.jobs.weather.readings import (
    HIGH,
    LOW,
    TENTHS,
    pivot_latest_values,
    observation_day,
)
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import store
from tallymill.sources.files import read_csv
from tallymill.sources.schemas import (
    DELIVERED_OBSERVATION_SCHEMA,
    PAYMENT_METHOD_SCHEMA,
    PURCHASE_SCHEMA,
)
from tallymill.sources.streams import stream_csv, stream_lines, stream_table
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, TableSpec
from tallymill.storage.keyed import KeyedTableSpec
from tallymill.streaming.running import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    UNTIL_CAUGHT_UP,
    StopPolicy,
    accumulate_stream_totals,
    upsert_stream,
)

FORUM_MEANS = KeyedTableSpec(
    TableSpec(
        "forum_means",
        "subreddit string, n_comments bigint, average_score double, bucket int",
        partition_by="bucket",
    ),
    key=("subreddit",),
)
HOURLY_LEADERS = KeyedTableSpec(
    TableSpec(
        "hourly_leaders",
        "hour string, title string, views bigint, day string",
        partition_by="day",
    ),
    key=("hour",),
)
STATION_RANGES = KeyedTableSpec(
    TableSpec(
        "station_ranges",
        "station string, obs_date string, tmax double, tmin double, range double, day date",
        partition_by="day",
    ),
    key=("station", "obs_date"),
)
DAILY_SPEND = KeyedTableSpec(
    TableSpec(
        "daily_spend",
        "pdate date, mtype string, n_purchases bigint, total_amount decimal(17,2), last_batch bigint, month date",
        partition_by="month",
    ),
    key=("month", "pdate", "mtype"),
)

_FORUM_BUCKETS = 8


def keep_forum_means(
    lines: DataFrame, namespace: Namespace, schedule: StopPolicy = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Maintain each subreddit's comment count and average score in the ``forum_means`` table."""
    averages_df = with_average_score(
        aggregate_score_totals(parse_comments(lines))
    ).drop("total_score")
    bucketed_df = averages_df.withColumn(
        "bucket", pmod(F.hash("subreddit"), _FORUM_BUCKETS)
    )
    return upsert_stream(
        bucketed_df, namespace, FORUM_MEANS, schedule, LARGE_STATE_CONF
    ).drop("bucket")


def keep_hourly_leaders(
    lines: DataFrame, namespace: Namespace, schedule: StopPolicy = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Maintain each hour's most viewed English article in the ``hourly_leaders`` table."""
    top_articles_df = get_hourly_top_article(parse_hourly_records(lines, ENGLISH))
    with_day_df = top_articles_df.withColumn("day", substring_index("hour", "-", 1))
    return upsert_stream(
        with_day_df, namespace, HOURLY_LEADERS, schedule, SMALL_STATE_CONF
    ).drop("day")


def keep_station_ranges(
    observations: DataFrame,
    namespace: Namespace,
    schedule: StopPolicy = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain each station's daily temperature range in ``station_ranges``, using the latest high and low.

    Both readings share one state row, so they are paired without a stream-stream join
    and corrections update them in place.
    """
    high, low = col("high"), col("low")
    columns_in_degrees = {
        "tmax": high / TENTHS,
        "tmin": low / TENTHS,
        "range": (high - low) / TENTHS,
    }
    ranges_df = (
        pivot_latest_values(observations, high=HIGH, low=LOW)
        .withColumns(columns_in_degrees)
        .drop("high", "low")
    )
    complete_ranges_df = ranges_df.filter(col("range").isNotNull()).withColumn(
        "day", observation_day()
    )
    return upsert_stream(
        complete_ranges_df, namespace, STATION_RANGES, schedule, LARGE_STATE_CONF
    ).drop("day")


def keep_daily_spend(
    purchases: DataFrame,
    methods: DataFrame,
    namespace: Namespace,
    schedule: StopPolicy = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the purchase count and total spend per day and payment type in the ``daily_spend`` table."""
    payment_type_lookup = store(build_unique_lookup(methods, "pmid", "mtype"))

    def compute_subtotals(batch_df: DataFrame) -> DataFrame:
        by_day_and_type = join_lookup(
            batch_df, payment_type_lookup, ["pmid"], "left"
        ).groupBy("pdate", "mtype")
        subtotals_df = by_day_and_type.agg(
            count("*").alias("n_purchases"), F.sum("amount").alias("total_amount")
        )
        return subtotals_df.withColumn("month", trunc("pdate", "month"))

    projected_df = purchases.select("pmid", "pdate", "amount")
    return accumulate_stream_totals(
        projected_df, compute_subtotals, namespace, DAILY_SPEND, schedule
    ).drop("month")


def stream_subreddit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subreddit's comment count and average score as comments arrive.

    ``run_stream_subreddit_average`` streams from a directory of files.
    """
    lines = stream_table(spark, data_dir, "comment_lines")
    return keep_forum_means(lines, Namespace.scratch(spark, "forum"))


def stream_hourly_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each hour's most viewed English article as page views arrive.

    Ties are broken by title, descending. ``run_stream_hourly_top_page`` streams from a directory of files.
    """
    lines = stream_table(spark, data_dir, "pagecount_lines")
    return keep_hourly_leaders(lines, Namespace.scratch(spark, "pageviews"))


def stream_station_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's daily high, low and temperature range as readings and corrections arrive.

    A day is emitted once it has both readings. ``run_stream_station_range`` streams from a directory of files.
    """
    observations = stream_table(spark, data_dir, "observations")
    return keep_station_ranges(observations, Namespace.scratch(spark, "weather"))


def stream_spend_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily spend per payment type as purchases arrive.

    Unknown payment methods are grouped under a null ``mtype``. ``run_stream_spend_by_payment_type``
    streams from a directory of files.
    """
    purchases = stream_table(spark, data_dir, "purchases")
    methods = read_table(spark, data_dir, "paymentmethods")
    return keep_daily_spend(purchases, methods, Namespace.scratch(spark, "sales"))


def run_stream_subreddit_average(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Update the forum_means table as comment files arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    target = Namespace(spark, namespace, location)
    keep_forum_means(stream_lines(spark, input_folder), target, stop_policy)
    return stop_policy.report()


def run_stream_hourly_top_page(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Update the hourly_leaders table as hourly page-view files arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    target = Namespace(spark, namespace, location)
    keep_hourly_leaders(stream_lines(spark, input_folder), target, stop_policy)
    return stop_policy.report()


def run_stream_station_range(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Update the station_ranges table as CSV files of readings arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    observations = stream_csv(spark, input_folder, DELIVERED_OBSERVATION_SCHEMA)
    keep_station_ranges(
        observations, Namespace(spark, namespace, location), stop_policy
    )
    return stop_policy.report()


def run_stream_spend_by_payment_type(
    spark: SparkSession,
    input_folder: str,
    methods_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Update the daily_spend table as CSV files of purchases arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    keep_daily_spend(
        stream_csv(spark, input_folder, PURCHASE_SCHEMA),
        read_csv(spark, methods_folder, PAYMENT_METHOD_SCHEMA),
        Namespace(spark, namespace, location),
        stop_policy,
    )
    return stop_policy.report()
