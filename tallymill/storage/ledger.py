"""Track which input files an incremental job has ingested."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, pmod, struct, xxhash64

from tallymill.plans.lineage import store
from tallymill.sinks.files import write_parquet
from tallymill.sources.lines import LineSource
from tallymill.storage.folders import (
    list_child_names,
    has_success_marker,
    write_success_marker,
)


class IngestionStats(NamedTuple):
    """Counts of newly ingested files and of files whose size changed after ingestion, which are not reloaded."""

    new_files: int
    changed_files: int


class FileLedger:
    """A log of the file names and sizes ingested by each numbered run. Concurrent writers are not supported.

    A run commits by writing its file list as its last step. An interrupted run leaves no
    committed entry, so the next run reuses its ID and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last_run(self) -> int:
        """Return the ID of the latest committed run, or 0 if there is none."""
        n_started_runs = sum(
            name.startswith("run-")
            for name in list_child_names(self._spark, self._folder)
        )
        return (
            n_started_runs
            if has_success_marker(self._spark, self._entry(n_started_runs))
            else max(n_started_runs - 1, 0)
        )

    def take_in(
        self, source: LineSource, write_run: Callable[[DataFrame, int], None]
    ) -> IngestionStats:
        """Ingest new files by passing their rows to ``write_run``, splitting the backlog into runs as needed.

        ``write_run`` also receives the run ID and must overwrite any earlier output for that ID.
        """
        last_run_id = self.last_run()
        files_df = source.files()
        ingested_df = self._spark.read.schema(files_df.schema).parquet(
            *map(self._entry, range(1, last_run_id + 1))
        )
        is_new = isnull("seen")
        candidate_files = store(
            files_df.join(
                ingested_df.select("file_name", struct("length").alias("seen")),
                "file_name",
                "left",
            ),
            new_files=count_if(is_new),
            changed_files=count_if(col("length") != col("seen.length")),
        )
        stats = IngestionStats(**candidate_files.measures)
        n_runs = math.ceil(stats.new_files / source.files_per_run)
        for run_id in range(last_run_id + 1, last_run_id + 1 + n_runs):
            in_run = pmod(xxhash64("file_name"), n_runs) == run_id % n_runs
            run_files = candidate_files.narrowed(
                candidate_files.frame.filter(is_new & in_run).drop("seen")
            )
            write_run(source.lines(run_files), run_id)
            write_parquet(run_files.frame, self._entry(run_id))
            write_success_marker(self._spark, self._entry(run_id))
        return stats

    def _entry(self, run_id: int) -> str:
        return f"{self._folder}/run-{run_id}"
