"""Idempotent upserts into a log table: a redelivered request overwrites its existing row."""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tallymill.jobs.weblogs.parsing import parse_requests
from tallymill.operators.splitting import build_file_range_filters
from tallymill.sources.files import number_lines, read_lines
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, TableSpec
from tallymill.storage.keyed import KeyedTableSpec, KeyedTable

KEYED_REQUESTS = KeyedTableSpec(
    TableSpec(
        "keyed_requests",
        "host string, id string, datetime timestamp, path string, bytes bigint, file_bucket int",
        partition_by="file_bucket",
    ),
    key=("host", "id"),
)


def file_bucket(table: KeyedTable) -> Column:
    """Return the partition column. The bucket count is fixed, and a load scans only its own files' buckets."""
    return table.bucket_of(col("file_name")).alias("file_bucket")


def parse_requests_with_ids(
    numbered_lines: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Parse requests and add an ``id`` of ``<file_name>:<line_no>``, which is stable across redeliveries."""
    request_id = concat_ws(":", "file_name", "line_no").alias("id")
    return parse_requests(numbered_lines, request_id, *extra_cols)


def log_table_upsert(
    spark: SparkSession, data_dir: str, *, n_loads: int = 2
) -> DataFrame:
    """Upsert overlapping loads into a log table without creating duplicates.

    Each of the ``n_loads`` redelivers some files from the previous load. Returns one row per host and
    ``<file_name>:<line_no>``. Use ``run_log_table_upsert`` to upsert a single folder.
    """
    lines = read_table(spark, data_dir, "log_lines")
    target = KeyedTable(Namespace.scratch(spark, "weblogs"), KEYED_REQUESTS)
    for prev_range, next_range in pairwise(
        build_file_range_filters(lines, n_loads + 1)
    ):
        target.merge(
            parse_requests_with_ids(
                lines.filter(prev_range | next_range), file_bucket(target)
            )
        )
    return target.read().drop("file_bucket")


def run_log_table_upsert(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    table: str,
    *,
    location: str | None = None,
) -> None:
    """Upsert a folder of log files into a table. The files may have been appended to or loaded before."""
    spec = replace(KEYED_REQUESTS, table=replace(KEYED_REQUESTS.table, name=table))
    lines = number_lines(read_lines(spark, input_folder), input_folder)
    target = KeyedTable(Namespace(spark, namespace, location), spec)
    target.merge(parse_requests_with_ids(lines, file_bucket(target)))
