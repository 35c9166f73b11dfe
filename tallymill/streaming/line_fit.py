"""Simple linear regression over a stream of ``x y`` messages.

Each fit keeps only a few central moments as state, regardless of the number of points.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, lit, struct, when

from tallymill.functions.numbers import is_finite
from tallymill.functions.statistics import line_fit
from tallymill.functions.text import space_field
from tallymill.functions.times import utc_day, utc_hour
from tallymill.jobs import Report
from tallymill.operators.copies import drop_local_duplicates
from tallymill.plans.barriers import with_column_once
from tallymill.sources.schemas import MESSAGE_SCHEMA
from tallymill.sources.streams import stream_parquet, stream_table, stream_topic
from tallymill.storage.catalog import Namespace, TableSpec
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable
from tallymill.streaming.running import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    UNTIL_CAUGHT_UP,
    StopPolicy,
    run_stream,
    for_each_update,
    upsert_stream,
)

DEFAULT_TIME_LIMIT = 600

_FIT_SCHEMA = "n bigint, alpha double, beta double"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

HOURLY_FITS = KeyedTableSpec(
    TableSpec(
        "hourly_line_fits",
        f"hour timestamp, {_FIT_SCHEMA}, day date",
        partition_by="day",
    ),
    key=("hour",),
)


def parse_points(messages: DataFrame) -> DataFrame:
    """Parse ``x`` and ``y`` from UTF-8 payloads that start with two finite numbers, dropping other messages."""
    text = col("payload").cast("string")
    is_point = is_valid_utf8(text) & text.rlike(
        rf"\A{_NUMBER_PATTERN} {_NUMBER_PATTERN}(?: |\z)"
    )
    x, y = (space_field(text, position).try_cast("double") for position in (1, 2))
    parsed_df = with_column_once(
        messages, "point", when(is_point, struct(x.alias("x"), y.alias("y")))
    )
    return parsed_df.select("shard", "msg_offset", "sent_at", "point.*").filter(
        is_finite("x", "y")
    )


def fit_running_line(
    messages: DataFrame,
    namespace: Namespace,
    schedule: StopPolicy = UNTIL_CAUGHT_UP,
    deduplicate: bool = False,
    on_estimate: Callable[[Row], None] | None = None,
) -> DataFrame:
    """Maintain a cumulative linear regression in a single-row table and return the latest estimate.

    ``on_estimate`` is called with the cumulative estimate after each batch. With ``deduplicate``, every
    message's shard and offset are kept in state, so duplicates are dropped however late they arrive.
    """
    points_df = parse_points(messages)
    if deduplicate:
        points_df = drop_local_duplicates(points_df.drop("sent_at")).dropDuplicates(
            ["shard", "msg_offset"]
        )
    table_name = "deduplicated_line_fit" if deduplicate else "line_fit"
    table = KeyedTable(
        namespace,
        KeyedTableSpec(
            TableSpec(table_name, f"{_FIT_SCHEMA}, scope string", "scope"),
            key=("scope",),
        ),
    )

    def publish_estimate(estimate_df: DataFrame) -> None:
        table.merge(estimate_df.withColumn("scope", lit("all")))
        if on_estimate:
            on_estimate(estimate_df.first())

    writer = for_each_update(
        points_df.agg(*line_fit(col("x"), col("y"))), publish_estimate
    ).outputMode("complete")
    run_stream(
        writer,
        namespace,
        table_name,
        schedule,
        LARGE_STATE_CONF if deduplicate else SMALL_STATE_CONF,
    )
    # A global aggregation returns one row even if no batch has run yet and the table is empty.
    return table.read().selectExpr(
        "coalesce(max(n), 0) AS n", "max(alpha) AS alpha", "max(beta) AS beta"
    )


def fit_hourly_lines(
    messages: DataFrame, namespace: Namespace, schedule: StopPolicy = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Maintain one linear regression per UTC hour of ``sent_at`` in the ``hourly_line_fits`` table."""
    by_hour = parse_points(messages).groupBy(utc_hour(col("sent_at")).alias("hour"))
    fits_df = by_hour.agg(*line_fit(col("x"), col("y"))).withColumn(
        "day", utc_day(col("hour"))
    )
    return upsert_stream(
        fits_df, namespace, HOURLY_FITS, schedule, SMALL_STATE_CONF
    ).drop("day")


def stream_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line with intercept ``alpha`` and slope ``beta`` to a stream of noisy points.

    Runs until the input table is fully processed. ``run_stream_line_fit`` reads from a directory or
    Kafka topic, prints each estimate and has a time limit.
    """
    return fit_running_line(
        stream_table(spark, data_dir, "xy_messages"), Namespace.scratch(spark, "fits")
    )


def stream_line_fit_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line to the stream, deduplicating messages so redeliveries get no extra weight.

    ``run_stream_line_fit`` does the same when ``deduplicate`` is set.
    """
    messages = stream_table(spark, data_dir, "xy_messages")
    return fit_running_line(
        messages, Namespace.scratch(spark, "fits"), deduplicate=True
    )


def stream_line_fit_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression line per event-time hour to track drift over time.

    ``run_stream_line_fit_hourly`` reads from a directory or Kafka topic.
    """
    return fit_hourly_lines(
        stream_table(spark, data_dir, "xy_messages"), Namespace.scratch(spark, "fits")
    )


def run_stream_line_fit(
    spark: SparkSession,
    source: str,
    namespace: str,
    *,
    location: str | None = None,
    brokers: str | None = None,
    deduplicate: bool = False,
    follow: bool = False,
    time_limit: float | None = DEFAULT_TIME_LIMIT,
) -> Report:
    """Fit a line to messages from a directory, or a Kafka topic if brokers are given, printing each estimate."""
    stop_policy = StopPolicy(follow, time_limit)
    estimate_df = fit_running_line(
        _read_message_stream(spark, source, brokers),
        Namespace(spark, namespace, location),
        stop_policy,
        deduplicate,
        on_estimate=lambda row: print(
            f"n={row.n} alpha={row.alpha} beta={row.beta}", flush=True
        ),
    )
    return estimate_df.first().asDict() | stop_policy.report()


def run_stream_line_fit_hourly(
    spark: SparkSession,
    source: str,
    namespace: str,
    *,
    location: str | None = None,
    brokers: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Update the hourly_line_fits table with messages from a directory, or a Kafka topic if brokers are given."""
    stop_policy = StopPolicy(follow, time_limit)
    target = Namespace(spark, namespace, location)
    fit_hourly_lines(_read_message_stream(spark, source, brokers), target, stop_policy)
    return stop_policy.report()


def _read_message_stream(
    spark: SparkSession, source: str, brokers: str | None
) -> DataFrame:
    return (
        stream_topic(spark, brokers, source)
        if brokers
        else stream_parquet(spark, source, MESSAGE_SCHEMA)
    )
