"""Exactly-once file ingestion into append-only partitioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.sources.lines import LineSource
from tallymill.storage.catalog import Table
from tallymill.storage.ledger import FileLedger, IngestionStats


def append_new_files(
    table: Table, source: LineSource, transform: Callable[[DataFrame, int], DataFrame]
) -> IngestionStats:
    """Apply ``transform(df, run_id)`` to the source's new files and append the result to the table.

    Existing rows are never overwritten, even in partitions that receive new data. Each run is written to a
    staging folder, committed to the ledger, and only then moved into the table. After an interruption, the
    next call rewrites the run or completes the move. Concurrent writers are not supported.
    """
    ledger = FileLedger(table.spark, f"{table.folder}/_loaded_files")

    def get_staging_path(run_id: int) -> str:
        return f"{table.folder}/_incoming-{run_id % 2}"

    def write_run(df: DataFrame, run_id: int) -> None:
        table.adopt(get_staging_path(run_id - 1))
        table.write_beside(transform(df, run_id), get_staging_path(run_id))

    stats = ledger.take_in(source, write_run)
    table.adopt(get_staging_path(ledger.last_run()))
    return stats
