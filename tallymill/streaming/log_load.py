"""Streaming ingestion of web logs, storing each line exactly once.

Each batch is deduplicated against the existing rows in its files' buckets. The query itself
is stateless, because deduplication state would grow without bound, by one entry per line.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import Report
from tallymill.jobs.weblogs.parsing import parse_requests, skip_reason, with_bytes
from tallymill.jobs.weblogs.upserts import file_bucket
from tallymill.plans.concurrency import run_concurrently
from tallymill.sources.files import number_lines
from tallymill.sources.streams import stream_lines, stream_table
from tallymill.storage.catalog import Namespace, TableSpec
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable
from tallymill.streaming.running import (
    UNTIL_CAUGHT_UP,
    StopPolicy,
    run_stream,
    for_each_batch,
)

_LINE_KEY_COLUMNS = ("file_name", "line_no")

STREAMED_REQUESTS = KeyedTableSpec(
    TableSpec(
        "streamed_requests",
        "file_name string, line_no bigint, host string, datetime timestamp, path string, "
        "bytes bigint, file_bucket int",
        partition_by="file_bucket",
    ),
    key=_LINE_KEY_COLUMNS,
)
STREAMED_REJECTS = KeyedTableSpec(
    TableSpec(
        "streamed_requests_rejects",
        "file_name string, line_no bigint, line string, reason string, file_bucket int",
        partition_by="file_bucket",
    ),
    key=_LINE_KEY_COLUMNS,
)


def load_continuously(
    lines: DataFrame,
    namespace: Namespace,
    schedule: StopPolicy = UNTIL_CAUGHT_UP,
    identify: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each batch's parsed requests and rejected lines into separate tables, and return the requests.

    Lines must have ``file_name`` and ``line_no`` columns. If they do not, pass ``identify`` to add them per batch.
    """
    requests_table = KeyedTable(namespace, STREAMED_REQUESTS)
    rejects_table = KeyedTable(namespace, STREAMED_REJECTS)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        numbered_df = identify(batch_df) if identify else batch_df
        rejected_df = with_bytes(numbered_df).filter(col("bytes").isNull())
        updates_by_table = {
            requests_table: parse_requests(
                numbered_df, *_LINE_KEY_COLUMNS, file_bucket(requests_table)
            ),
            rejects_table: rejected_df.select(
                *_LINE_KEY_COLUMNS,
                "line",
                skip_reason().alias("reason"),
                file_bucket(rejects_table),
            ),
        }
        run_concurrently(
            batch_df.sparkSession,
            lambda table: table.merge(updates_by_table[table]),
            list(updates_by_table),
        )

    run_stream(
        for_each_batch(lines, load_batch),
        namespace,
        STREAMED_REQUESTS.table.name,
        schedule,
    )
    return requests_table.read().drop("file_bucket")


def stream_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into a requests table, deduplicating by file name and line number.

    Rejected lines go to a separate table. ``run_stream_log_load`` streams from a directory of log files.
    """
    return load_continuously(
        stream_table(spark, data_dir, "log_lines"), Namespace.scratch(spark, "weblogs")
    )


def run_stream_log_load(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    follow: bool = False,
    time_limit: float | None = None,
) -> Report:
    """Load log files into the streamed_requests table as they arrive in a directory."""
    stop_policy = StopPolicy(follow, time_limit)
    load_continuously(
        stream_lines(spark, input_folder),
        Namespace(spark, namespace, location),
        stop_policy,
        identify=lambda batch_df: number_lines(batch_df, input_folder),
    )
    return stop_policy.report()
