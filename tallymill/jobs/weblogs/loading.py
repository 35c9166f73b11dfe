"""The append-only log table, partitioned by host bucket, and the reports that read it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
)

from tallymill.jobs import Report
from tallymill.jobs.weblogs.parsing import parse_requests
from tallymill.jobs.weblogs.traffic import correlate_requests_and_bytes
from tallymill.jobs.weblogs.upserts import parse_requests_with_ids
from tallymill.sinks.files import write_csv
from tallymill.sources.files import number_lines, read_lines
from tallymill.sources.lines import FolderLineSource, LineSource, TableLineSource
from tallymill.sources.tables import read_table
from tallymill.storage.additive import append_new_files
from tallymill.storage.catalog import Namespace, Table, TableSpec, repartition_for_write
from tallymill.storage.connectors import ConnectorTable
from tallymill.storage.ledger import IngestionStats

REQUESTS = TableSpec(
    "requests",
    "host string, datetime timestamp, path string, bytes bigint, id string, host_bucket int",
    partition_by="host_bucket",
)
EXAMPLE_HOSTS = (
    "proxy.drethmoor.example",
    "pla0.venokri.example",
    "10.0.0.4",
    "absent.example",
)


def append_requests(source: LineSource, table: Table) -> IngestionStats:
    """Append requests from files that have not yet been ingested into the table.

    Each row gets a unique ``id``, so identical requests remain distinct. All requests for a host are
    written to one bucket, in files sorted by host.
    """

    def prepare_for_write(lines: DataFrame, load_id: int) -> DataFrame:
        requests = parse_requests(lines).withColumn(
            "host_bucket", table.bucket_of(col("host"))
        )
        unique_id = concat_ws("-", lit(load_id), monotonically_increasing_id())
        with_ids = repartition_for_write(requests, "host_bucket").withColumn(
            "id", unique_id
        )
        return with_ids.sortWithinPartitions("host_bucket", "host")

    return append_new_files(table, source, prepare_for_write)


def get_requests_by_host(table: Table, hosts: Sequence[str]) -> DataFrame:
    """Return all stored requests for the given hosts, scanning only their buckets."""
    bucket_filter = col("host_bucket").isin(
        [table.bucket_of(lit(host)) for host in hosts]
    )
    return (
        table.read()
        .filter(bucket_filter & col("host").isin(list(hosts)))
        .drop("id", "host_bucket")
    )


def total_bytes(requests: DataFrame) -> DataFrame:
    """Return ``n_requests`` and ``total_bytes``; both are 0 for empty input."""
    return requests.agg(
        count("*").alias("n_requests"),
        coalesce(F.sum("bytes"), lit(0)).alias("total_bytes"),
    )


def log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into a new table, assigning each request a unique ``id``.

    Returns the table's contents. ``run_log_load`` appends files to a persistent table.
    """
    return _load_requests_table(spark, data_dir).read().drop("host_bucket")


def log_host_lookup(
    spark: SparkSession, data_dir: str, *, hosts: Sequence[str] = EXAMPLE_HOSTS
) -> DataFrame:
    """Look up all requests for the given hosts without a full table scan.

    The table is loaded first. ``run_log_host_lookup`` reads an existing one by name.
    """
    return get_requests_by_host(_load_requests_table(spark, data_dir), hosts)


def log_table_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate request count with bytes per host, reading a stored table instead of raw lines.

    The table is loaded first. ``run_log_table_correlation`` reads an existing one by name.
    """
    return correlate_requests_and_bytes(log_load(spark, data_dir))


def log_total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and total bytes in a stored log table.

    The table is loaded first. ``run_log_total_bytes`` reads an existing one by name.
    """
    return total_bytes(log_load(spark, data_dir))


def run_log_load(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    table: str,
    *,
    location: str | None = None,
    connector: str | None = None,
) -> Report | None:
    """Append requests from a folder's new plain or gzip log files to a table.

    A file that has grown since it was loaded is counted in changed_files; use log-table-upsert for such files.
    With a connector, rows are written to that keyed store instead. Request ids are then derived from
    input position, so rerunning a load overwrites its own rows.
    """
    if connector:
        lines = number_lines(read_lines(spark, input_folder))
        ConnectorTable(spark, connector, namespace, table).append(
            parse_requests_with_ids(lines)
        )
        return None
    requests_table = Namespace(spark, namespace, location).table(
        replace(REQUESTS, name=table)
    )
    return append_requests(
        FolderLineSource(spark, input_folder), requests_table
    )._asdict()


def run_log_host_lookup(
    spark: SparkSession,
    namespace: str,
    table: str,
    output_folder: str,
    hosts: Sequence[str],
    *,
    location: str | None = None,
) -> None:
    """Write the given hosts' requests from a stored log table as CSV with a header."""
    requests_table = Namespace(spark, namespace, location).existing_table(
        replace(REQUESTS, name=table)
    )
    write_csv(get_requests_by_host(requests_table, hosts), output_folder, header=True)


def run_log_table_correlation(
    spark: SparkSession,
    namespace: str,
    table: str,
    *,
    location: str | None = None,
    connector: str | None = None,
) -> Report:
    """Report the correlation (r and r2) between request count and bytes per host, from a stored log table."""
    requests = _read_stored_requests(spark, namespace, table, location, connector)
    return correlate_requests_and_bytes(requests).first().asDict()


def run_log_total_bytes(
    spark: SparkSession,
    namespace: str,
    table: str,
    *,
    location: str | None = None,
    connector: str | None = None,
) -> Report:
    """Report the number of requests and the bytes served, from a stored log table."""
    return (
        total_bytes(_read_stored_requests(spark, namespace, table, location, connector))
        .first()
        .asDict()
    )


def _load_requests_table(spark: SparkSession, data_dir: str) -> Table:
    table = Namespace.scratch(spark, "weblogs").table(REQUESTS)
    append_requests(TableLineSource(read_table(spark, data_dir, "log_lines")), table)
    return table


def _read_stored_requests(
    spark: SparkSession,
    namespace: str,
    table: str,
    location: str | None,
    connector: str | None,
) -> DataFrame:
    if connector:
        return ConnectorTable(spark, connector, namespace, table).read()
    return (
        Namespace(spark, namespace, location)
        .existing_table(replace(REQUESTS, name=table))
        .read()
    )
